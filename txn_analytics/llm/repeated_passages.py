"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words whose word sequence also starts elsewhere, in
another document or the same one, has all its words removed. Repeats are found by doubling:
what repeats at one length, and that alone, is looked at again at twice that length.

1. A quarter of the window: each window is represented by the run of that many words in it with
   the smallest hash. Equal windows choose equal runs, and neighbouring windows mostly share
   theirs, so few rows are counted.
2. Half the window: a run that repeats is extended to twice its length, to the right where the
   window has room for it and to the left elsewhere, so that equal windows still agree.
3. The window: around extended runs that repeat, windows are counted one by one. Where a run's
   surroundings are the same at each of its places, all its windows repeat and need no count.

A passage may be so common that its rows would overload one task. Rows that meet their equals
within one batch know already that they repeat; only one of them goes to the task that counts
the passage, so that task gets at most one row for each batch. Who meets whom depends on the
order of rows, so ``docs`` should be read from storage, where a repeated task finds the same order.

Words are separated by space and the control characters 9 to 13. Null and empty texts have
no words. Repeated rows repeat each other's windows, so all of them lose those words. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.llm.storage import stored

_TAGS = "key long, counts boolean, known boolean"
_RUNS = f"row long, first int, last int, longer long, stretch long, {_TAGS}"
_LONGER_RUNS = f"row long, first int, last int, stretch long, mixed boolean, {_TAGS}"
_WINDOWS = f"row long, first int, {_TAGS}"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))


class WordSequence:
    """The words of a text, with hashes of any stretch of them from sums over its prefixes."""

    def __init__(self, text: str | None):
        import xxhash

        self.words = (text or "").encode().split()
        n = len(self.words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, n)
        powers = np.full(n, _BASE, np.uint64)
        inverses = np.full(n + 1, _INVERSE, np.uint64)
        inverses[0] = 1
        self.inverses = np.cumprod(inverses, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)))

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        x ^= x >> _MIX[2]
        x *= _MIX[0]
        x ^= x >> _MIX[2]
        x *= _MIX[1]
        return x ^ (x >> _MIX[2])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` words, in order."""
        n = max(0, len(self.words) - size + 1)
        return self.hashes(slice(0, n), slice(size, size + n))

    def runs(self, window: int) -> tuple[np.ndarray, ...]:
        """The runs that represent the windows: the first and last window each represents, and the
        hashes of the run, of the run at twice its length and of all its windows together. The
        leftmost run wins a tie."""
        size = -(-window // 4)
        twice = min(2 * size, window)
        short = self.windows(size)
        at = np.arange(len(short) - window + size)
        run = at + np.lib.stride_tricks.sliding_window_view(short, window - size + 1).argmin(1)
        longer = np.where(run + twice <= at + window, run, run + size - twice)
        new = (run[1:] != run[:-1]) | (longer[1:] != longer[:-1])
        first = np.flatnonzero(np.concatenate(([True], new)))
        last = np.append(first[1:], len(at)) - 1
        longer = longer[first]
        return first, last, short[run[first]], self.hashes(longer, longer + twice), self.hashes(first, last + window)


def _apart(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys to shuffle by: its hash for a row that counts, and any place for the others."""
    return np.where(counts, hashes, hashes + np.arange(len(hashes), dtype=np.uint64) * np.uint64(_BASE))


def _tags(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key``, ``counts`` (the first row of its hash) and ``known`` (other rows have that hash)."""
    _, first, group, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    counts = np.zeros(len(hashes), bool)
    counts[first] = True
    return _apart(hashes, counts), counts, n[group] > 1


def _batch(schema: str, columns: Iterable[np.ndarray]) -> pa.RecordBatch:
    names, kinds = zip(*(f.split() for f in schema.split(", ")))
    types = {"long": np.int64, "int": np.int32, "boolean": np.bool_}
    return pa.RecordBatch.from_arrays([pa.array(c.astype(types[k])) for c, k in zip(columns, kinds)], list(names))


def _text_runs(window: int):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = WordSequence(text)
                if len(words.words) >= window:
                    runs = words.runs(window)
                    found.append((np.full(len(runs[0]), row), *runs))
            if found:
                row, first, last, run, longer, stretch = map(np.concatenate, zip(*found))
                yield _batch(_RUNS, (row, first, last, longer, stretch, *_tags(run)))

    return fn


def _longer_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tags for runs at twice their length. ``known`` says that the whole stretch of a row's windows
    repeats, ``mixed`` that its run has other stretches too. Of rows with equal stretches one is
    enough to compare windows with, so only that one can be mixed."""
    for batch in batches:
        if not batch.num_rows:
            continue
        row, first, last, longer, stretch = (c.to_numpy() for c in batch.columns)
        longer, stretch = longer.view(np.uint64), stretch.view(np.uint64)
        _, leads, known = _tags(stretch ^ (longer * np.uint64(_BASE)))
        _, group = np.unique(longer, return_inverse=True)
        mixed = leads & (np.bincount(group, leads)[group] > 1)
        counts = _tags(longer)[1]
        yield _batch(_LONGER_RUNS, (row, first, last, stretch, mixed, _apart(longer, counts), counts, known))


def _text_windows(window: int):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                first = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges]))
                found.append((np.full(len(first), row), first, WordSequence(text).hashes(first, first + window)))
            if found:
                row, first, hashes = map(np.concatenate, zip(*found))
                yield _batch(_WINDOWS, (row, first, *_tags(hashes)))

    return fn


def _kept_type(last: str) -> T.StructType:
    return T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add(last, T.StringType())


def without_spans(text: str | None, firsts: np.ndarray, ends: np.ndarray) -> tuple[int, list[bytes]]:
    """The number of words, and the words outside the spans ``[firsts, ends)`` of word places."""
    words = (text or "").encode().split()
    if not len(firsts):
        return len(words), words
    edges = np.bincount(firsts, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _kept_words(batches: Iterator[tuple[pa.Array, ...]], last: str, describe: Callable[[bytes], str]) -> Iterator[pa.Array]:
    """Per text: its words, how many were removed, and ``describe`` of what stays."""

    def places(lists: pa.ListArray) -> list[np.ndarray]:
        values = lists.values.to_numpy(zero_copy_only=False)
        offsets = lists.offsets.to_numpy()
        return [values[a:b] for a, b in zip(offsets, offsets[1:])]

    for texts, firsts, ends in batches:
        rows = [without_spans(t.as_py(), a, b) for t, a, b in zip(texts, places(firsts), places(ends))]
        yield pa.StructArray.from_arrays(
            [
                pa.array([n for n, _ in rows], pa.int64()),
                pa.array([n - len(kept) for n, kept in rows], pa.int64()),
                pa.array([describe(b" ".join(kept)) for _, kept in rows], pa.string()),
            ],
            ["n_words", "n_removed", last],
        )


@F.arrow_udf(_kept_type("kept_text"))
def _kept(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    yield from _kept_words(batches, "kept_text", bytes.decode)


@F.arrow_udf(_kept_type("kept_sha256"))
def _kept_digest(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    yield from _kept_words(batches, "kept_sha256", lambda kept: hashlib.sha256(kept).hexdigest())


def with_repeated_spans(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``firsts`` and ``ends``: the repeated spans of words, by the places of
    their first words and of the words after them. Spans may overlap; without any, both arrays
    are empty."""
    rows = docs.select(
        F.xxhash64(F.col(id_col).cast("long"), text_col).alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    same = Window.partitionBy("key")
    n = F.count_if("counts").over(same)

    runs = rows.select("row", "text").mapInArrow(_text_runs(window), _RUNS)
    repeated = runs.withColumn("n", n).where("known or n > 1").select("row", "first", "last", "longer", "stretch")
    in_order = repeated.sortWithinPartitions("longer", "stretch", "row", "first")  # the same if a task is repeated

    counted = F.when(F.col("counts"), F.col("stretch"))
    differ = F.max(F.col("counts") & F.col("mixed")).over(same) | (F.min(counted).over(same) != F.max(counted).over(same))
    candidates = stored(
        in_order.mapInArrow(_longer_runs, _LONGER_RUNS)
        .select("*", n.alias("n"), differ.alias("differ"))
        .select(
            "row",
            "first",
            "last",
            F.when(F.col("counts"), F.col("differ")).otherwise(F.col("mixed")).alias("open"),
            (F.col("known") | (F.col("counts") & (F.col("n") > 1) & ~F.col("differ"))).alias("settled"),
        )
        .where("open or settled"),
        "repeats",
    )

    ranges = candidates.where("open").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    open_texts = rows.join(ranges, "row").select("row", "text", "ranges").sortWithinPartitions("row")
    windows = open_texts.mapInArrow(_text_windows(window), _WINDOWS).withColumn("n", n).where("known or n > 1")
    spans = (
        windows.select("row", "first", (F.col("first") + window).alias("end"))
        .unionAll(candidates.where("settled").select("row", "first", (F.col("last") + window).alias("end")))
        .groupBy("row")
        .agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))
    )
    none = F.array().cast("array<int>")
    return rows.join(spans, "row", "left").select(
        "doc_id", "text", F.coalesce("firsts", none).alias("firsts"), F.coalesce("ends", none).alias("ends")
    )


def remove_repeats(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words that
    stay, joined by single spaces."""
    found = with_repeated_spans(docs, window, id_col, text_col)
    return found.select("doc_id", _kept("text", "firsts", "ends").alias("kept")).select("doc_id", "kept.*")


def repeat_digests(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`remove_repeats`, with the SHA-256 of the kept text in its place."""
    found = with_repeated_spans(docs, window, id_col, text_col)
    return found.select("doc_id", _kept_digest("text", "firsts", "ends").alias("kept")).select("doc_id", "kept.*")
