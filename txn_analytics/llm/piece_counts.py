"""Token counts of a byte-pair vocabulary without producing token ids.

A text's symbols (its characters) sit in a doubly linked list; a heap holds every adjacent
pair that is a vocabulary piece. The best-ranked pair, leftmost on ties, is popped and merged
until none is left. The number of tokens is the number of initial symbols minus the number
of merges, with a character outside the vocabulary counting once per UTF-8 byte.

Texts are first cut where no vocabulary piece can reach across: before a run of spaces, and
around line breaks. Most segments are words that return many times, so each task keeps the
counts of the segments it has seen, up to a fixed number.

Null and empty texts have 0 bytes and 0 tokens. Texts are never truncated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
CACHED_SEGMENTS = 400_000
LONGEST_CACHED = 48

# Letters, digits and marks are cut apart if no piece mixes them.
_LETTER = r"[^\W\d_²]"
_FINE = re.compile(rf" *{_LETTER}+| *(?:(?!{_LETTER})[^ \n])+|\n| +")
_COARSE = re.compile(r" *[^ \n]+|\n| +")
_MIXED = re.compile(rf"{_LETTER}(?!{_LETTER}).|(?!{_LETTER})[^{SPACE}]{_LETTER}", re.S)


def merge_count(symbols: str, ranks: dict[str, int]) -> int:
    """How many pairs of adjacent symbols are merged, lowest rank first, leftmost on ties."""
    n = len(symbols)
    text = list(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    rank = ranks.get
    # The rank of the pair that starts at each symbol; None where there is no such piece.
    pair = list(map(rank, map(add, symbols, symbols[1:])))
    pair.append(None)
    heap = [r << 32 | i for i, r in enumerate(pair) if r is not None]
    heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        i = entry & 0xFFFFFFFF
        if pair[i] != entry >> 32:
            continue  # one of the two has been merged meanwhile
        merges += 1
        j = after[i]
        merged = text[i] = text[i] + text[j]
        pair[j] = None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            r = pair[i] = rank(merged + text[k])
            if r is not None:
                heappush(heap, r << 32 | i)
        else:
            pair[i] = None
        h = before[i]
        if h >= 0:
            r = pair[h] = rank(text[h] + merged)
            if r is not None:
                heappush(heap, r << 32 | h)
    return merges


class PieceCounter(dict):
    """Maps a segment of text to its number of tokens; ``count`` handles whole texts."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = type(proto.pieces[0])
        usable = {kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED}
        scores = {p.piece: p.score for p in proto.pieces if p.type in usable}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[s] for piece, s in scores.items()}
        self.segments = _COARSE if any(map(_MIXED.search, self.ranks)) else _FINE

    def __missing__(self, segment: str) -> int:
        symbols = segment.replace(" ", SPACE)
        extra = 0  # bytes beyond the first of characters outside the vocabulary
        if not segment.isascii():
            extra = sum(len(c.encode()) - 1 for c in symbols if c not in self.ranks)
        n = len(symbols) - merge_count(symbols, self.ranks) + extra
        if len(segment) <= LONGEST_CACHED:
            self[segment] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self) > CACHED_SEGMENTS:
            self.clear()
        plain = " " + text.replace(SPACE, " ")
        return sum(map(self.__getitem__, self.segments.findall(plain)))


def piece_counts(model_path: str) -> Callable[[Column | str], Column]:
    """A column function giving ``struct(n_bytes long, n_tokens long)`` of a text column.

    ``model_path`` is a sentencepiece byte-pair model; its content travels with the job.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("n_bytes long, n_tokens long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            n_bytes = pa.array([len(t.encode()) for t in texts], pa.int64())
            n_tokens = pa.array(map(counter.count, texts), pa.int64())
            yield pa.StructArray.from_arrays([n_bytes, n_tokens], ["n_bytes", "n_tokens"])

    return counts
