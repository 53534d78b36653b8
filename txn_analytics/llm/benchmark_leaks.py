"""Benchmark passages in documents, found by pigeonhole edit matching.

Texts are compared as lower-case words joined by single spaces. An item may differ from a
passage by a number of edits in proportion to its length. It is split into one piece more
than that budget, so a passage within the budget holds at least one piece unchanged. All
pieces are searched at once with an automaton; around each hit, Myers' bit-parallel algorithm
gives the least number of edits between the item and any stretch of the document there. Hits
whose surroundings lack more of the item's character trigrams than the budget can undo (three
for each edit) are passed over first.

The items travel to the tasks in blocks of bounded size, and the documents are read once per
block; the documents themselves are never shuffled.

Items too short for a single edit match only as whole words; in scripts written without spaces a
word may end anywhere. Ordinary text can contain a short item by chance. Documents with one are
dropped all the same, unless ``ordinary_share`` says from which share of documents on a short item
is ordinary text.

Null and empty texts and items match nothing. Repeated items each match. Without documents or
items the result is empty or all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDIT_SHARE = 0.08
SHORT_ITEM_CHARS = 40  # below this, an item may be taken for ordinary text if the caller wishes
BLOCK_CHARS = 8_000_000  # items sent to the tasks at once

_WORDS = re.compile(r"[^\W_]+")
# Thai to Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_LEAKS = "doc_id long, item_id long, edits long"


def plain(text: str | None) -> str:
    return " ".join(_WORDS.findall((text or "").lower()))


def least_edits(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any substring of ``text`` (Myers 1999)."""
    m = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, m
    for c in text:
        eq = masks.get(c, 0)
        across = (((eq & up) + up) ^ up) | eq | down
        plus = down | ~(across | up) & full
        minus = up & across
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
        plus = plus << 1 & full  # a match may start anywhere in the text
        minus = minus << 1 & full
        up = minus | ~((eq | down) | plus) & full
        down = plus & (eq | down)
        best = min(best, score)
    return best


def _is_border(text: str, at: int) -> bool:
    """Whether a word may start or end before the character at ``at``."""
    around = text[max(0, at - 1) : at + 1]
    return at in (0, len(text)) or " " in around or _UNSPACED.search(around) is not None


def trigrams(text: str) -> set[tuple[str, str, str]]:
    return set(zip(text, text[1:], text[2:]))


def pieces_of(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces that cover the item, with their places in it."""
    cuts = [round(i * len(item) / (budget + 1)) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class LeakFinder:
    """Finds the items of one block in a text."""

    def __init__(self, items: list[tuple[int, str]], max_edit_share: float):
        import ahocorasick

        self.items = [(item_id, text, int(len(text) * max_edit_share)) for item_id, text in items]
        self.trigrams = [trigrams(text) for _, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces_of(text, budget):
                places.setdefault(piece, []).append((n, at))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        if places:
            self.pieces.make_automaton()

    def leaks(self, text: str | None) -> dict[int, int]:
        """Item number to its fewest edits, for the items within their budget."""
        words = plain(text)
        if not words or not self.items:
            return {}
        result = {}
        spans: dict[int, list[list[int]]] = {}
        for end, (size, found) in self.pieces.iter(words):
            for n, at in found:
                _, item, budget = self.items[n]
                begin = end + 1 - size - at
                if not budget:
                    if n not in result and _is_border(words, begin) and _is_border(words, end + 1):
                        result[n] = 0
                    continue
                span = [max(0, begin - budget), begin + len(item) + budget]
                known = spans.setdefault(n, [])
                if known and abs(span[0] - known[-1][0]) <= budget:  # the same passage again
                    known[-1] = [min(known[-1][0], span[0]), max(known[-1][1], span[1])]
                else:
                    known.append(span)
        for n, places in spans.items():
            _, item, budget = self.items[n]
            edits = len(item)
            for a, b in places:
                around = words[a:b]
                if item in around:
                    edits = 0
                    break
                if len(self.trigrams[n] - trigrams(around)) <= 3 * budget:
                    edits = min(edits, least_edits(item, around))
            if edits <= budget:
                result[n] = edits
        return result


def _find(items: list[tuple[int, str]], max_edit_share: float):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LeakFinder(items, max_edit_share)
        for batch in batches:
            rows = [
                (doc_id, finder.items[n][0], edits)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for n, edits in finder.leaks(text).items()
            ]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

    return fn


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items that have words, normalised, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select(F.col(id_col).cast("long"), text_col).toLocalIterator():
        text = plain(row[1])
        if not text:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    yield block


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = MAX_EDIT_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and item it contains: ``doc_id``, ``item_id``, ``edits``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = [
        rows.mapInArrow(_find(block, max_edit_share), _LEAKS)
        for block in item_blocks(items, item_id_col, item_text_col, block_chars)
    ]
    return reduce(DataFrame.unionAll, found)


def _count_documents(texts: list[str]):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LeakFinder(list(enumerate(texts)), 0.0)
        counts = Counter()
        for batch in batches:
            counts[-1] += batch.num_rows  # all documents
            for text in batch.column(0).to_pylist():
                counts.update(finder.leaks(text).keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (counts.keys(), counts.values())], ["n", "docs"])

    return fn


def without_ordinary_text(
    docs: DataFrame, text_col: str, items: list[tuple[int, str]], ordinary_share: float
) -> list[tuple[int, str]]:
    """``items`` without the short ones that more than ``ordinary_share`` of the documents contain."""
    short = sorted({text for _, text in items if len(text) < SHORT_ITEM_CHARS})
    if not short:
        return items
    rows = docs.select(text_col).mapInArrow(_count_documents(short), "n long, docs long").groupBy("n").agg(F.sum("docs"))
    counts = dict(rows.collect())  # at most one row per short item
    most = ordinary_share * counts.pop(-1, 0)
    ordinary = {short[n] for n, found in counts.items() if found > most}
    return [item for item in items if item[1] not in ordinary]


def _is_clean(items: list[tuple[int, str]], max_edit_share: float):
    @F.arrow_udf("boolean")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(items, max_edit_share)
        for batch in batches:
            yield pa.array([not finder.leaks(text) for text in batch.to_pylist()], pa.bool_())

    return clean


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = MAX_EDIT_SHARE,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    ordinary_share: float | None = None,
) -> DataFrame:
    """The documents that contain none of the items.

    With ``ordinary_share``, items shorter than ``SHORT_ITEM_CHARS`` that a larger share of the
    documents contains word for word are ignored, and documents stay that hold no other item.
    """
    clean = docs
    for block in item_blocks(items, item_id_col, item_text_col, block_chars):
        if ordinary_share is not None:
            block = without_ordinary_text(docs, text_col, block, ordinary_share)
        clean = clean.where(_is_clean(block, max_edit_share)(text_col))
    return clean
