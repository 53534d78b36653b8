"""Alignment of the tokens of two tokenizers over the same texts.

``A`` is a byte-level byte-pair vocabulary of the tokenizers library, given a space before each
text; ``B`` is a sentencepiece model, which adds that space itself. Both cut the same bytes, so
tokens are laid side by side by byte offsets. Offsets where both have a border cut a text into
groups, and a token of A and one of B are linked where their bytes overlap. Over the whole
corpus it is counted how often each pair of ids is linked.

Byte offsets come from the libraries' own spans: character offsets of A and byte spans of B. They
are coarse where several tokens share a character; there the tokens' decoded bytes, one for each
fallback token of B, give the borders.

Texts are first cut before spaces and line breaks that follow another character, where neither
tokenizer has a token that reaches across. Most of these segments return many times, so each task
keeps the alignment of those it has seen, up to a fixed number.

A text has no tokens if it is null or empty or if the decoded tokens are not exactly its bytes,
which happens where it holds the character that B writes for a space. Strings of special tokens
inside a text are plain text. Texts are never cut short. Rows are told apart by a number of
their own, so repeated rows and null ids are counted like others; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.llm.storage import stored

SPACE = "▁"  # how B writes a space
CACHED_SEGMENTS = 200_000
LEARNT_CHARACTERS = 20_000  # of new segments that are tokenised at once
BATCH_ROWS = 1000
SLICE_CHARACTERS = 1_000_000  # of texts that are held as segments at once

# White space as both tokenizers see it, and the part of it that never starts a segment.
_OTHER_WHITE = r"\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE = r" \n" + _OTHER_WHITE
_TENS = np.array([10, 100, 1000, 10_000, 100_000, 1_000_000, 10_000_000])  # ids have up to eight digits
_SEGMENT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+(?:[{_OTHER_WHITE}][{_WHITE}]*[^{_WHITE}]+)*(?:[{_OTHER_WHITE}][{_WHITE}]*)?|[{_WHITE}]+")


class Aligned(NamedTuple):
    """Tokens of both tokenizers over one piece of text."""

    counts: bytes  # tokens of A and B, groups and links, as 64-bit numbers
    pairs: bytes  # the linked ids, A's in the upper half of a 64-bit number
    groups: str  # ids by group: ``a1,a2|b1;a3|b2,b3``


def byte_symbols() -> dict[str, int]:
    """The characters that a byte-level vocabulary writes for bytes: printable Latin-1 characters
    stand for themselves, all others follow from character 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def overlaps(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> list[Aligned]:
    """The alignment of each piece of a text between ``cuts``, offsets where both tokenizers have a
    border. Tokens are given by their ids and end offsets."""
    borders = np.union1d(ends_a, ends_b)  # between two of them lie one token of A and one of B
    pairs = ids_a[np.searchsorted(ends_a, borders)] << 32 | ids_b[np.searchsorted(ends_b, borders)]
    groups = np.intersect1d(ends_a, ends_b, assume_unique=True)
    until_a, until_b = (np.searchsorted(ends, groups, "right") for ends in (ends_a, ends_b))

    # Ids in the order of the written groups, each with the sign that follows it.
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    signs = np.full(len(written), ",")
    group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
    written[np.arange(len(ids_a)) + np.concatenate(([0], until_b))[group_a]] = ids_a
    written[np.arange(len(ids_b)) + until_a[group_b]] = ids_b
    signs[until_a - 1 + np.concatenate(([0], until_b[:-1]))] = "|"
    signs[until_a + until_b - 1] = ";"
    text = "".join(chain.from_iterable(zip(map(str, written.tolist()), signs.tolist())))
    text_ends = np.concatenate(([0], np.cumsum(np.searchsorted(_TENS, written, "right") + 2)))

    by_cut = np.stack([np.searchsorted(x, cuts, "right") for x in (ends_a, ends_b, groups, borders)], 1).astype(np.int64)
    counts = np.diff(by_cut, axis=0, prepend=np.zeros((1, 4), np.int64))
    text_cuts = text_ends[by_cut[:, 0] + by_cut[:, 1]].tolist()
    pair_bytes, pair_cuts = pairs.tobytes(), (8 * by_cut[:, 3]).tolist()
    count_bytes = counts.tobytes()
    return [
        Aligned(count_bytes[32 * k : 32 * k + 32], pair_bytes[p0:p1], text[t0 : t1 - 1])
        for k, (p0, p1, t0, t1) in enumerate(zip([0, *pair_cuts], pair_cuts, [0, *text_cuts], text_cuts))
    ]


class Aligner:
    """Aligns texts, and remembers the segments it has seen lately."""

    def __init__(self, vocabulary_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(vocabulary_a)
        self.a.encode_special_tokens = True
        symbols = byte_symbols()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = {i: bytes(map(symbols.__getitem__, t)) for t, i in vocabulary.items() if all(c in symbols for c in t)}
        self.b = SentencePieceProcessor(model_proto=model_b)
        ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in ids]
        self.fallback = np.array([self.b.is_byte(i) for i in ids])
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        # A piece that goes on after a space or holds a line break would reach across segments.
        self.whole = any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces)
        self.recent: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def tokens_a(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Ids, end offsets in bytes, and all decoded bytes."""
        found = self.a.encode(text, add_special_tokens=False)
        ids = found.ids
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        decoded = [self.bytes_a[i] for i in ids]
        ends = spans[:, 1]
        if not text.isascii():
            code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
            ends = np.concatenate(([0], np.cumsum(widths)))[ends]
            for k in np.flatnonzero(spans[1:, 0] < spans[:-1, 1]):  # the next token has a part of this character
                ends[k] = (ends[k - 1] if k else 0) + len(decoded[k])
        return np.array(ids, np.int64), ends, b"".join(decoded)

    def tokens_b(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Ids, end offsets in bytes, and all decoded bytes."""
        # A line break never merges with what follows, so the text is read as it is inside a longer
        # one. The space that the model adds and the line break are two tokens before it.
        pieces = self.b.encode("\n" + text, return_type="proto").pieces
        ids = [p.id for p in pieces][2:]
        ends = np.array([p.end for p in pieces][2:], np.int64) - 1
        numbers = np.array(ids, np.int64)
        for k in np.flatnonzero(self.fallback[numbers]):
            ends[k] = (ends[k - 1] if k else 0) + 1
        return numbers, ends, b"".join([self.bytes_b[i] for i in ids])

    def _learn(self, segments: list[str]) -> None:
        """Align segments that may stand next to each other, all at once."""
        text = "".join(segments)
        if SPACE in text:
            self.recent.update((s, None) for s in segments if SPACE in s)
            segments = [s for s in segments if SPACE not in s]
            if not segments:
                return
            text = "".join(segments)
        ids_a, ends_a, bytes_a = self.tokens_a(text)
        ids_b, ends_b, bytes_b = self.tokens_b(text)
        if bytes_a == bytes_b == text.encode():
            cuts = np.cumsum([len(s.encode()) for s in segments])
            self.recent.update(zip(segments, overlaps(ids_a, ends_a, ids_b, ends_b, cuts)))
        elif len(segments) == 1:
            self.recent[text] = None
        else:
            for segment in segments:
                self._learn([segment])

    def _look_up(self, segments: set[str]) -> None:
        """Have all of ``segments`` among the recent ones."""
        if len(self.recent) > CACHED_SEGMENTS:
            self.recent, self.older = {}, self.recent
        new = segments - self.recent.keys()
        for segment in new & self.older.keys():
            self.recent[segment] = self.older[segment]
        together, size = [], 0
        for segment in new - self.older.keys():
            if self.whole or segment[-1].isspace():  # only at the end of a text
                self._learn([segment])
            else:
                together.append(segment)
                size += len(segment)
                if size > LEARNT_CHARACTERS:
                    self._learn(together)
                    together, size = [], 0
        if together:
            self._learn(together)

    def align(self, texts: list[str | None]) -> Iterator[Aligned | None]:
        """The alignment of each text, or None if it has no tokens."""
        at = 0
        while at < len(texts):
            until, size = at, 0
            while until < len(texts) and (until == at or size < SLICE_CHARACTERS):
                size += len(texts[until] or "")
                until += 1
            cut = [[] if not t else [" " + t] if self.whole else _SEGMENT.findall(" " + t) for t in texts[at:until]]
            self._look_up(set().union(*cut))
            for segments in cut:
                parts = list(map(self.recent.__getitem__, segments))
                if not parts or None in parts:
                    yield None
                    continue
                counts, pairs, groups = zip(*parts)
                totals = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 4).sum(0)
                yield Aligned(totals.tobytes(), b"".join(pairs), ";".join(groups))
            at = until


_ROW = "doc_id long, n_a long, n_b long, n_groups long, n_links long, pairs array<struct<a:int,b:int,n:int>>"


def _align_rows(vocabulary_a: str, model_b: bytes, last: str, describe: Callable[[str], str]):
    none = Aligned(bytes(32), b"", "")

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary_a, model_b)
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            counts, pairs, times, last_column = [], [], [], []
            for aligned in aligner.align(batch.column(1).to_pylist()):
                found = aligned or none
                counts.append(np.frombuffer(found.counts, np.int64))
                distinct, n = np.unique(np.frombuffer(found.pairs, np.int64), return_counts=True)
                pairs.append(distinct)
                times.append(n)
                last_column.append(describe(found.groups) if found.groups else "")
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in pairs]))).astype(np.int32)
            flat = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
            items = [flat >> 32, flat & 0xFFFFFFFF, np.concatenate(times) if times else flat]
            struct = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in items], ["a", "b", "n"])
            totals = np.array(counts, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(totals[:, k]) for k in range(4)],
                    pa.ListArray.from_arrays(pa.array(offsets), struct),
                    pa.array(last_column, pa.string()),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "pairs", last],
            )

    return fn


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, best)``: how often each pair of ids is linked in all of ``aligned``, and
    whether no other pair with that id of B is linked more often."""
    pairs = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("count"))
    pairs = stored(pairs, "token-links")
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    return pairs.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokens(
    docs: DataFrame,
    vocabulary_a: str,
    model_b: str,
    digests: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links;
    ``n_best``, the links whose pair is the most frequent of its id of B in the corpus;
    ``count_sum``, the sum over links of their pair's count in the corpus; and ``groups``, the ids
    by group as ``a1,a2|b1;a3|b2,b3``. With ``digests``, the last column is ``groups_sha256``
    instead. It is empty, not hashed, where a document has no tokens.

    ``vocabulary_a`` and ``model_b`` are paths of tokenizer files; their content travels with the job.
    """
    last = "groups_sha256" if digests else "groups"
    describe = (lambda groups: hashlib.sha256(groups.encode()).hexdigest()) if digests else str
    vocabulary = json.dumps(json.loads(Path(vocabulary_a).read_text()))
    align = _align_rows(vocabulary, Path(model_b).read_bytes(), last, describe)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = stored(
        rows.mapInArrow(align, f"{_ROW}, {last} string").withColumn("row", F.monotonically_increasing_id()), "aligned-tokens"
    )
    links = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.*")
    sums = (
        links.join(stored(link_counts(aligned), "token-links"), ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), last,
    )
