"""Near-duplicate groups by SimHash.

A fingerprint has 64 bits; bit *i* is set if it is set in over half the XXH64 hashes of the
document's word shingles. Documents link if their fingerprints differ in few bits.

To find the links, each distinct fingerprint is embedded as the vector of its segments' bit
counts. The Manhattan distance of two such vectors is a lower bound of the number of
differing bits, so linked fingerprints lie within that range of each other. The range join
runs on a grid: with the axes dealt into ``g`` blocks and at most ``d`` differing bits, at
least ``g - d`` blocks agree exactly, so two linked points share a cell in at least one of
the ``C(g, d)`` projections onto ``g - d`` blocks. Points that share a cell are compared bit
by bit; in small cells, where all pairs are taken at once, the lower bound goes first.

Within a cell only a spanning forest of the links is produced, never all pairs: a search
takes each point once and drops what it reaches. A crowded cell is dealt into parts, and
each pair of parts is searched by its own task.

Null and empty texts have fingerprint zero and link like any other. A null id is never
chosen as a group's smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_analytics.llm.components import smallest_reachable
from txn_analytics.llm.storage import stored

SEGMENT_BITS = 2
BLOCKS = 7  # blocks of axes on the grid
SMALL_CELL = 8  # points of a cell that are compared pair by pair
CELL_POINTS = 20_000  # a cell with more points is dealt into parts


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit integer."""
    import xxhash

    words = (text or "").encode().lower().split()  # both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(shingle_words: int) -> Callable[[Column | str], Column]:
    """A column function giving the signed 64-bit fingerprint of a text column."""

    @F.arrow_udf("long")
    def fn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t, shingle_words) for t in batch.to_pylist()], pa.int64())

    return fn


def segment_counts(fp: Column, bits: int = SEGMENT_BITS) -> list[Column]:
    """The embedding: the number of set bits in each segment of ``bits`` bits."""
    mask = (1 << bits) - 1
    return [F.bit_count(F.shiftrightunsigned(fp, at).bitwiseAND(F.lit(mask).cast("long"))) for at in range(0, 64, bits)]


def grid_cells(points: DataFrame, max_bits: int, blocks: int = BLOCKS) -> DataFrame:
    """``(cell, fp)`` for every projection of each point of ``points (fp long)``."""
    axes = segment_counts(F.col("fp"))
    keyed = points.select(
        "fp", *[F.xxhash64(*axes[b * len(axes) // blocks : (b + 1) * len(axes) // blocks]).alias(f"b{b}") for b in range(blocks)]
    )
    # A cell goes by a hash: should two cells share one, the points are compared all the same.
    cells = [F.xxhash64(*(f"b{b}" for b in chosen)) for chosen in combinations(range(blocks), blocks - max_bits)]
    return keyed.select(F.explode(F.array(*cells)).alias("cell"), "fp")


def _bit_counts(x: np.ndarray) -> np.ndarray:
    """Per number, the bits set in each segment of SEGMENT_BITS = 2, packed in one number."""
    low = np.uint64(0x5555555555555555)
    return (x & low) + ((x >> np.uint64(1)) & low)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed segment counts (two bits each, values 0 to 2)."""
    total = np.zeros(np.broadcast(a, b).shape, np.uint8)
    three = np.uint64(3)
    for at in range(0, 64, 2):
        s = np.uint64(at)
        total += np.abs(((a >> s) & three).astype(np.int8) - ((b >> s) & three).astype(np.int8)).astype(np.uint8)
    return total


def spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly the points reachable from each other in steps of at most
    ``max_bits`` differing bits. Every point is compared only with those not reached yet."""
    links = []
    left = np.unique(points)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
                left = left[~near]
    return links


def _cell_links(max_bits: int):
    """Links within the cells of a partition sorted by cell."""

    def links_of(cells: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        out_a, out_b = [], []
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        sizes = np.diff(np.append(starts, len(cells)))
        # Small cells are compared all at once: each point with the one ``step`` places on.
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        for step in range(1, SMALL_CELL):
            i = np.flatnonzero((cells[step:] == cells[:-step]) & small[step:])
            a, b = fps[i], fps[i + step]
            near = np.flatnonzero(_apart(_bit_counts(a), _bit_counts(b)) <= max_bits)  # the lower bound
            near = near[np.bitwise_count(a[near] ^ b[near]) <= max_bits]
            out_a.append(a[near])
            out_b.append(b[near])
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            links = np.array(spanning_links(fps[start : start + size], max_bits), np.uint64).reshape(-1, 2)
            out_a.append(links[:, 0])
            out_b.append(links[:, 1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64), pa.int64()) for x in (out_a, out_b)], ["a", "b"]
        )

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.concatenate((cells, batch.column(0).to_numpy(zero_copy_only=False)))
            fps = np.concatenate((fps, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if len(cells) and cells[0] != cells[-1]:
                open_from = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
                yield links_of(cells[:open_from], fps[:open_from])
                cells, fps = cells[open_from:], fps[open_from:]
        if len(cells):
            yield links_of(cells, fps)

    return fn


def fingerprint_links(points: DataFrame, max_bits: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of ``points (fp long)`` within
    ``max_bits`` bits of each other, directly or through others that link likewise."""
    cells = grid_cells(points, max_bits)
    crowded = (
        cells.groupBy("cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > cell_points)
        .select("cell", F.ceil(F.col("n") / (cell_points // 2)).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    # A point of part p meets every other part q in the group of the unordered pair {p, q}.
    groups = F.transform(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
        lambda q: F.xxhash64("cell", F.least(F.coalesce(part, F.lit(0)), q), F.greatest(F.coalesce(part, F.lit(0)), q)),
    )
    dealt = cells.join(crowded, "cell", "left").select(F.explode(groups).alias("cell"), "fp")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_cell_links(max_bits), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_hash, fp, component_id)`` for every document."""
    marked = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),  # tells rows that share an id apart
            fingerprints(shingle_words)(text_col).alias("fp"),
        ),
        "fingerprints",
    )
    points = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = smallest_reachable(fingerprint_links(points.select("fp"), max_bits))
    rooted = points.join(roots, points["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(groups, "fp")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links of at most ``max_bits`` differing bits."""
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with one id per group, the smallest. Null ids stay, and rows of one group
    that share the smallest id all stay. Rows that share an id but not a text are judged apart."""
    groups = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    others = stored(groups.where("doc_id <> component_id").select("doc_id", "text_hash"), "near-duplicates")
    same = (docs[id_col] == others["doc_id"]) & (F.xxhash64(docs[text_col]) == others["text_hash"])
    return docs.join(others, same, "left_anti")
