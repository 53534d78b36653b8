"""Packing tokenised documents into training sequences by shortest-pack-first.

Documents are tokenised once and cut into pieces of at most ``max_tokens`` ids. Packing
works on the histogram of piece lengths alone: lengths are placed longest first, each into
the shortest open pack that exists (if it does not fit there, it fits nowhere), and packs
with the same content are kept as one pattern with a count. Patterns are then joined back to
the pieces by their rank among the pieces of the same length.

The histogram and the patterns are bounded by the sequence length, not by the corpus, so
they are handled on the driver. Ranks are numbered in buckets whose number follows the most
frequent length, so one length held by a third of all pieces spreads over many tasks.

Null and empty texts give a piece that holds the end-of-text id alone. Repeated rows are
packed like any other.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txn_analytics.llm.storage import stored

CACHED_WORDS = 400_000
LONGEST_CACHED = 64
RANK_BUCKET_ROWS = 200_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_SLOTS = "length long, slots array<struct<first_rank:long,pieces:long,first_sequence:long,offset:long>>"

# Texts of these characters alone have one lower case and one composed form.
_SIMPLE_TEXT = re.compile(r"[\x00-\x7fÀ-ÖØ-öø-ÿ]*")
# The word rule of the tokenizers that ``WordEncoder`` shortens, for such texts in lower case.
_SIMPLE_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^ \t-\ra-zà-öø-ÿß0-9]+")
_STRETCH = re.compile(r"[^ \t-\r]+")
# Byte-level vocabularies write bytes that don't print as the characters from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class WordEncoder(dict):
    """Encodes texts to ids, as little-endian 32-bit integers, by way of their words.

    For tokenizers that drop white space, where a text's ids are its words' ids in a row; most
    words return many times, so a task keeps the ids of those it has seen, up to a fixed
    number. If the tokenizer proves to lower-case texts and split them by the rule above,
    simple texts are split here and only new words go to its byte-pair model. Other texts
    take the whole tokenizer, one stretch between white space at a time.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        probe = "Probe ÉTÉ, it's we'LL word... * #a_b\x00 x) 12a 3-4 SSß 'Tis"
        self.direct = self._simple(probe) == self._stretch(probe)

    def __missing__(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
        ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def _simple(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _SIMPLE_WORDS.findall(text.lower())))

    def _stretch(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if len(self) > CACHED_WORDS:
            self.clear()
        if self.direct and _SIMPLE_TEXT.fullmatch(text) and not self.special.search(text):
            return self._simple(text)
        return b"".join(map(self._either, _STRETCH.findall(text)))

    def _either(self, stretch: str) -> bytes:
        simple = self.direct and _SIMPLE_TEXT.fullmatch(stretch) and not self.special.search(stretch)
        return self._simple(stretch) if simple else self._stretch(stretch)


def _token_pieces(tokenizer_json: str, end_id: int, max_tokens: int):
    end = array("I", [end_id]).tobytes()

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = memoryview(encoder.encode(text) + end)
                total = len(ids) // 4
                for start in range(0, total, max_tokens):
                    part = ids[4 * start : 4 * (start + max_tokens)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    return fn


def shortest_pack_first(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns ``(number of packs, lengths in each)`` that hold every piece of the histogram."""
    packs: list = []  # used tokens, tie-breaker, number of packs, content as a linked list
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            made += 2
            if packs and packs[0][0] + length <= max_tokens:
                used, _, count, content = heapq.heappop(packs)
                taken = min(left, count)
                if count > taken:
                    heapq.heappush(packs, (used, made, count - taken, content))
                heapq.heappush(packs, (used + length, made + 1, taken, (length, content)))
                left -= taken
            else:
                heapq.heappush(packs, (length, made, left, (length, None)))
                left = 0
    patterns = []
    for _, _, count, content in packs:
        lengths = []
        while content:
            lengths.append(content[0])
            content = content[1]
        patterns.append((count, tuple(reversed(lengths))))
    return patterns


def pattern_slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """Per length, the places for its pieces in order of rank: ``(first rank, pieces of this
    length per sequence, first sequence, offset of the first such piece)``."""
    slots: dict[int, list] = {}
    next_rank: dict[int, int] = {}
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length, same in groupby(lengths):  # equal lengths lie side by side: longest first
            pieces = len(list(same))
            rank = next_rank.get(length, 0)
            slots.setdefault(length, []).append((rank, pieces, sequence, offset))
            next_rank[length] = rank + count * pieces
            offset += length * pieces
        sequence += count
    return slots


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens`` (with the end-of-text id), ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(rows.mapInArrow(_token_pieces(tokenizer_json, end_id, max_tokens), _PIECES), "packing")

    # At most ``max_tokens`` rows, whatever the size of the corpus.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pattern_slots(shortest_pack_first(histogram, max_tokens))
    places = spark.createDataFrame(list(slots.items()), _SLOTS)

    buckets = max(histogram.values(), default=0) // RANK_BUCKET_ROWS + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("length", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (
        dealt.withColumn("nth", F.row_number().over(within) - 1)
        .join(bases, ["length", "bucket"])
        .withColumn("rank", F.col("base") + F.col("nth"))
    )
    # One row per length, bounded by the sequence length.
    placed = ranked.join(F.broadcast(places), "length").withColumn(
        "slot", F.element_at(F.filter("slots", lambda s: s["first_rank"] <= F.col("rank")), -1)
    )
    nth = F.col("rank") - F.col("slot.first_rank")
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("slot.first_sequence") + F.floor(nth / F.col("slot.pieces"))).cast("long").alias("sequence_id"),
        (F.col("slot.offset") + F.pmod(nth, F.col("slot.pieces")) * F.col("length")).cast("long").alias("offset"),
    )
