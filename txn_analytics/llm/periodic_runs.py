"""Runs of words that repeat with a period, such as looping text.

A run is a stretch of words with smallest period *q* (words *q* apart are equal) that is at least
``least_words`` long and ``least_periods`` periods long, and that neither neighbouring word
extends. All runs of a text are found as follows:

1. Inside a run, every three consecutive words occur several times. Stretches of the text
   without that property hold no run and are left out, which for ordinary prose is everything.
2. Each stretch and its reversal get a suffix tree, built by Ukkonen's algorithm. An Euler tour
   of the tree with range minima gives the lowest common ancestor of two suffixes in constant
   time, and with it the longest common extension of any two places, to either side.
3. Every run has a period that starts with the longest Lyndon word at its place, for the order
   of the words or for its reverse (Bannai et al., *The "Runs" Theorem*, 2017). So the longest
   Lyndon word at each place is a candidate period, extended to both sides.

Words are separated by space and the control characters 9 to 13 and compared unchanged. Null,
empty and blank texts have no words and no runs. Texts are never cut; memory grows with the
longest periodic stretch of one text. Every row is judged for itself, so repeated rows get
equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_TYPE = "struct<start:long,length:long,period:long>"


class SuffixTree:
    """The suffix tree of a sequence of whole numbers from 1, with common extensions."""

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, 0]  # 0 ends the sequence and comes before all others
        self._build()
        self._tour()

    def _build(self) -> None:
        s = self.symbols
        n = len(s)
        starts, ends, links = [0], [0], [0]  # of each node's edge from its parent
        children: list[dict[int, int] | None] = [{}]  # None for a leaf
        leaves = []  # the leaf of each suffix, in order of the suffixes

        def node(start: int, end: int, kids: dict[int, int] | None) -> int:
            starts.append(start)
            ends.append(end)
            links.append(0)
            children.append(kids)
            return len(starts) - 1

        at, edge, length, pending = 0, 0, 0, 0
        for i, symbol in enumerate(s):
            unlinked = 0
            pending += 1
            while pending:
                if not length:
                    edge = i
                kids = children[at]
                below = kids.get(s[edge])
                if below is None:
                    kids[s[edge]] = node(i, n, None)
                    leaves.append(kids[s[edge]])
                    if unlinked:
                        links[unlinked], unlinked = at, 0
                else:
                    start = starts[below]
                    span = min(ends[below], i + 1) - start
                    if length >= span:
                        at, edge, length = below, edge + span, length - span
                        continue
                    if s[start + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = at
                        break
                    leaf = node(i, n, None)
                    leaves.append(leaf)
                    starts[below] = start + length
                    fork = node(start, start + length, {symbol: leaf, s[start + length]: below})
                    kids[s[edge]] = fork
                    if unlinked:
                        links[unlinked] = fork
                    unlinked = fork
                pending -= 1
                if at:
                    at = links[at]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self.starts, self.ends, self.children, self.leaves = starts, ends, children, leaves

    def _tour(self) -> None:
        """Euler tour: the length of text above each node visited, and where each leaf is."""
        place = [0] * len(self.starts)
        depths = []
        stack = [(0, 0)]
        while stack:
            at, depth = stack.pop()
            if at < 0:  # back at an inner node
                depths.append(depth)
                continue
            depth += self.ends[at] - self.starts[at]
            place[at] = len(depths)
            depths.append(depth)
            kids = self.children[at]
            if kids:
                for symbol in sorted(kids, reverse=True):
                    stack.append((-1, depth))
                    stack.append((kids[symbol], depth))
        self.places = np.array(place)[self.leaves]  # by suffix
        minima = [np.array(depths, np.int32)]
        while 2 ** len(minima) <= len(depths):
            half = 2 ** (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        self.minima = minima

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common from their starts."""
        left, right = np.minimum(self.places[a], self.places[b]), np.maximum(self.places[a], self.places[b])
        level = np.frexp(right - left + 1)[1] - 1
        out = np.empty(len(left), np.int64)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.minima[k][left[of]], self.minima[k][right[of] - 2**k + 1])
        return out

    def order(self, descending: bool) -> np.ndarray:
        """The rank of each suffix. A suffix comes before those that it begins, in either order."""
        if not descending:
            return np.argsort(np.argsort(self.places))
        rank, found = {}, 0
        stack = [0]
        while stack:
            at = stack.pop()
            kids = self.children[at]
            if kids is None:
                rank[at] = found
                found += 1
                continue
            stack += [kids[symbol] for symbol in sorted(kids) if symbol]
            if 0 in kids:
                stack.append(kids[0])
        return np.array([rank[leaf] for leaf in self.leaves])


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place: up to the next smaller suffix."""
    values = ranks.tolist()
    after = [len(values)] * len(values)
    stack: list[int] = []
    for i, rank in enumerate(values):
        while stack and values[stack[-1]] > rank:
            after[stack.pop()] = i
        stack.append(i)
    return np.array(after) - np.arange(len(values))


def all_runs(symbols: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Rows of start, length and period for the runs of numbers from 1, sorted by start and period."""
    n = len(symbols)
    ahead, back = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    found = []
    for descending in (False, True):
        period = lyndon_lengths(ahead.order(descending))[:n]
        first = np.arange(n)
        usable = first + period <= n
        first, period = first[usable], period[usable]
        right = ahead.common(first, first + period)
        # In the reversal, the suffix at n - i starts with the word before place i.
        left = back.common(n - first, n - first - period)
        found.append(np.stack((first - left, left + period + right, period), 1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(symbols: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` that hold all runs: within each, every three consecutive words
    occur as often as they must in a run."""
    times = min(least_periods - 1, max(least_words, least_periods) - 2)
    if len(symbols) < max(least_words, 3):
        return [(0, len(symbols))] if len(symbols) >= least_words else []
    x = symbols.astype(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    triples = (x[:-2] * odd + x[1:-1]) * odd + x[2:]  # equal triples have equal numbers
    starts = np.arange(len(triples))
    stretch = np.zeros(len(triples), np.uint64)
    while len(starts):
        _, of, counts = np.unique(triples[starts] ^ (stretch << np.uint64(40)), return_inverse=True, return_counts=True)
        kept = counts[of] >= times
        left = starts[kept]
        done = len(left) > 0.9 * len(starts)
        starts = left
        stretch = np.cumsum(np.diff(starts, prepend=-1) != 1).astype(np.uint64)
        if done:
            break
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    spans = [(int(part[0]), int(part[-1]) + 3) for part in np.split(starts, cuts)]
    return [(a, b) for a, b in spans if b - a >= least_words]


def text_runs(words: list[bytes], least_words: int, least_periods: int) -> np.ndarray:
    """Rows of start, length and period for the runs of a text's words."""
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
    found = [np.empty((0, 3), np.int64)]
    for start, end in repeating_stretches(symbols, least_words, least_periods):
        runs = all_runs(symbols[start:end], least_words, least_periods)
        runs[:, 0] += start
        found.append(runs)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words with only the first period of each run left."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(least_words: int = 6, least_periods: int = 4) -> Callable[[Column | str], Column]:
    """A column function giving ``struct(runs, collapsed_text)`` of a text column: the runs in
    order of start and period, and the text without their repetitions, joined by single spaces."""
    if least_periods < 2:
        raise ValueError("a run has at least two periods")

    @F.arrow_udf(f"struct<runs:array<{RUN_TYPE}>,collapsed_text:string>")
    def fn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, texts = [], []
            for text in batch:
                words = (text.as_py() or "").encode().split()
                runs.append(text_runs(words, least_words, least_periods))
                texts.append(b" ".join(collapsed(words, runs[-1])).decode())
            flat = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
            items = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), items), pa.array(texts, pa.string())], ["runs", "collapsed_text"]
            )

    return fn


def run_digests(
    docs: DataFrame, least_words: int = 6, least_periods: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_runs``, the run that repeats most often (``start``,
    ``length``, ``period``, ``exponent_milli``; null without a run; the first one of a tie), and
    digests of all runs and of the collapsed text."""
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), periodic_runs(least_words, least_periods)(text_col).alias("found"))
    runs = F.col("found.runs")
    most = F.aggregate(
        runs,
        F.lit(None).cast(RUN_TYPE),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        most.alias("most"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed_text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
