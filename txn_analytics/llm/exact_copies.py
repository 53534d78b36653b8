"""Exact deduplication of texts by Grace hashing.

Texts are equal if they are identical after lower-casing A-Z. Spark first deals texts out by
their digest; each task then builds an open-addressing hash table of the complete contents
it receives. Once the table is full, contents it does not hold go to spill files by the next
bits of their digest, and each file is handled the same way with a fresh table, recursively,
until everything has fitted. A content in the table absorbs all its copies, so a text that
makes up a third of the corpus takes one entry. The same table runs over each input
partition before the shuffle, so that copies within it travel once.

Null counts as the empty text. Of equal texts the row with the largest id stays; null ids
are smaller than all others. Repeated rows are copies like any other.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_BYTES = 64 << 20  # content that a task's table holds before it spills
SPILL_FILES = 16

_HEADS = "text_sha256 binary, content binary, keep_id long, group_size long"
_GROUPS = "text_sha256 binary, keep_id long, group_size long"

# digest, complete content, largest id, number of rows; then the row with that id, if wanted
Record = tuple


class ContentTable:
    """Open addressing with linear probing; equal digests are settled by the whole content."""

    def __init__(self, limit: int):
        self.limit = limit
        self.size = 0
        self.rows: list[list] = []
        self.slots = [-1] * 1024

    def _slot(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8], "little") & mask
        while (row := self.slots[at]) >= 0:
            if self.rows[row][1] == content:
                return at
            at = (at + 1) & mask
        return at

    def absorb(self, record: Record) -> bool:
        """Count a record whose content the table holds; False if it does not."""
        row = self.slots[self._slot(record[0], record[1])]
        if row < 0:
            return False
        held = self.rows[row]
        if record[2] is not None and (held[2] is None or record[2] > held[2]):
            held[2] = record[2]
            held[4:] = record[4:]
        held[3] += record[3]
        return True

    def insert(self, record: Record) -> bool:
        """Add a new content; False if the table is full. One content always fits."""
        if self.rows and self.size + len(record[1]) > self.limit:
            return False
        self.slots[self._slot(record[0], record[1])] = len(self.rows)
        self.rows.append(list(record))
        self.size += len(record[1]) + 200
        if 2 * len(self.rows) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, row in enumerate(self.rows):
                self.slots[self._slot(row[0], row[1])] = i
        return True


def grace_distinct(records: Iterable[Record], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """One record per distinct content, with the largest id and the summed counts."""
    table = ContentTable(limit)
    with ExitStack() as stack:
        spills: list = []
        for record in records:
            if table.absorb(record) or (not spills and table.insert(record)):
                continue
            if not spills:  # from here on the table takes no new content
                spills = [stack.enter_context(tempfile.TemporaryFile()) for _ in range(SPILL_FILES)]
            # Digest bytes from the end: the first ones choose the slot and the Spark partition.
            pickle.dump(record, spills[record[0][-1 - level % 24] % SPILL_FILES])
        yield from table.rows
        del table
        for spill in spills:
            spill.seek(0)
            yield from grace_distinct(_unspilled(spill), limit, level + 1)
            spill.close()


def _unspilled(spill) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(spill)
        except EOFError:
            return


def normalised(text: str | None) -> bytes:
    return (text or "").encode().lower()  # bytes.lower() changes A-Z only


def _batches(records: Iterable[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held: list = []
    size = 0
    for record in records:
        held.append(record)
        size += len(record[1])
        if size > 8 << 20 or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_ARROW_HEADS = pa.schema(
    [("text_sha256", pa.binary()), ("content", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
)


def _local_heads(limit: int):
    """Distinct contents of the rows seen so far, handed on whenever the table is full."""

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(limit)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                content = normalised(text)
                record = (hashlib.sha256(content).digest(), content, doc_id, 1)
                if not table.absorb(record) and not table.insert(record):
                    yield from _batches(table.rows, _ARROW_HEADS)
                    table = ContentTable(limit)
                    table.insert(record)
        yield from _batches(table.rows, _ARROW_HEADS)

    return fn


def _merged_heads(limit: int):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for out in _batches(grace_distinct(records, limit), _ARROW_HEADS):
            yield out.select(["text_sha256", "keep_id", "group_size"])

    return fn


@F.arrow_udf(T.BinaryType())
def content_digest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of the normalised text."""
    for batch in texts:
        yield pa.array([hashlib.sha256(normalised(t)).digest() for t in batch.to_pylist()], pa.binary())


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``text_sha256`` (binary), ``keep_id``, ``group_size``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    heads = rows.mapInArrow(_local_heads(table_bytes // 2), _HEADS)
    return heads.repartition("text_sha256").mapInArrow(_merged_heads(table_bytes), _GROUPS)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the id that stays of its group),
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the normalised text).

    Texts are compared in full when groups are formed; only their digests travel back to
    the documents.
    """
    members = docs.select(F.col(id_col).cast("long").alias("doc_id"), content_digest(text_col).alias("text_sha256"))
    return members.join(copy_groups(docs, id_col, text_col, table_bytes), "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def _survivors(text_at: int, id_at: int, limit: int, merging: bool):
    """Whole rows in place of heads: of each content, the row with the largest id.

    The last column is the digest, which is not known before the shuffle."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                content = normalised(row[text_at])
                yield hashlib.sha256(content).digest(), content, row[id_at], 1, row

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = first.schema.names
        out, size = [], 0
        for digest, content, _, _, row in grace_distinct(records(chain([first], batches)), limit):
            out.append(row if merging else (*row[:-1], digest))
            size += len(content)
            if size > 8 << 20 or len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), first.schema.types)], names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), first.schema.types)], names)

    return fn


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents without exact copies: one row per distinct text, with all its columns.

    Of rows that share the largest id any one stays. Each text is shuffled once per input
    partition that holds it."""
    digest = "text_sha256"
    while digest in docs.columns:
        digest = "_" + digest
    rows = docs.withColumn(digest, F.lit(None).cast("binary"))
    text_at, id_at = docs.columns.index(text_col), docs.columns.index(id_col)
    local = rows.mapInArrow(_survivors(text_at, id_at, table_bytes // 2, merging=False), rows.schema)
    return local.repartition(digest).mapInArrow(_survivors(text_at, id_at, table_bytes, merging=True), rows.schema).drop(digest)
