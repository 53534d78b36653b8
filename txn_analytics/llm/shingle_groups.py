"""Near-duplicate groups by the similarity of documents' word shingles.

Documents link if their sets of distinct word shingles have a Jaccard similarity of at least
``percent`` per cent. Three steps find the links:

1. Signatures. Every distinct set gets ``CHUNKS * CHUNK_VALUES`` MinHash values of ``BITS`` bits.
   Two sets agree in each value with a probability equal to their similarity.
2. Multi-index Hamming join. Signatures are split into ``CHUNKS`` chunks. Signatures that
   differ in fewer than ``2 * CHUNKS`` values have, by pigeonhole, a chunk that differs in at
   most one. Each chunk is therefore entered once for every single value that may be wrong, with
   that value left out, and such sets share an entry for certain. Beyond the bound most still
   do: at a similarity of exactly 0.8 one pair in 40,000 shares none, and fewer above it.
3. Check. Sets that share entries, directly or through others, form a candidate group. Within
   it, the full sets are compared, and only true links are kept.

No step writes all pairs. An entry links its sets to one of them, and a candidate group yields
links that connect exactly what is linked in truth: a search takes each set once and drops what
it reaches. A group with very many shingles is dealt into parts, and each pair of parts is
searched by its own task. Equal sets are one set throughout, so copies cost nothing.

Words are separated by space and the control characters 9 to 13; A-Z are lower-cased. A text with
fewer words than a shingle has one shingle, its whole word sequence. Null, empty and blank texts
have an empty set and link with nothing: each is its own group. A null id is never a group's
smallest id; a group of null ids only has a null group id, and all its documents are kept. Rows
that share an id are told apart by their texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txn_analytics.llm.components import smallest_reachable
from txn_analytics.llm.storage import stored

CHUNKS = 10
CHUNK_VALUES = 6
BITS = 16
PART_SHINGLES = 1_500_000  # a candidate group with more shingles is dealt into parts

_U64 = np.uint64
_RANDOM = np.random.default_rng(20)
_MULTIPLIERS = _RANDOM.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=_U64) * _U64(2) + _U64(1)
_WEIGHTS = _RANDOM.integers(0, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=_U64) * _U64(2) + _U64(1)
_ENTRY_SALTS = _RANDOM.integers(0, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=_U64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U64(33))) * _U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U64(33))) * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The sorted 64-bit hashes of the text's distinct shingles."""
    import xxhash

    words = (text or "").encode().lower().split()  # both treat ASCII only
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), _U64, len(words))
    size = min(shingle_words, len(words))
    if not size:
        return hashes
    joined = np.full(len(words) - size + 1, size, _U64)
    for k in range(size):
        joined = _mixed(joined + hashes[k : len(words) - size + 1 + k])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that is not empty, cut to ``BITS`` bits."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(_U64).max, _U64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_MULTIPLIERS[:, None] * shingles[at : at + 4096]).min(1), out=least)
    return _mixed(least) & _U64((1 << BITS) - 1)


def entries(signatures: np.ndarray) -> np.ndarray:
    """For every signature, a row of one number for each chunk and each value left out of it.
    Numbers are equal if chunk, place left out and the other values are."""
    terms = signatures.reshape(-1, CHUNKS, CHUNK_VALUES) * _WEIGHTS
    others = terms.sum(2, dtype=_U64, keepdims=True) - terms
    return _mixed(others ^ _ENTRY_SALTS).reshape(len(signatures), -1)


def _describe(shingle_words: int):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column(2)]
            sizes = np.array([len(s) for s in sets], np.int64)
            found = [signature(s) for s in sets if len(s)]
            width = CHUNKS * CHUNK_VALUES
            numbers = entries(np.array(found, _U64).reshape(-1, width)).view(np.int64).ravel()
            offsets = np.concatenate(([0], np.cumsum((sizes > 0) * width))).astype(np.int32)
            set_ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], _U64).view(np.int64)
            columns = [batch.column(0), batch.column(1), pa.array(set_ids), pa.array(sizes)]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "set_id", "n_shingles", "entries"])

    return fn


def set_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between places of ``sets`` that connect exactly the sets reachable from each other
    in steps of at least ``percent`` per cent similarity. Each set is compared only with those
    not reached yet whose size allows that similarity."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    own = [numbers[a:b] for a, b in zip(bounds, bounds[1:])]
    marked = np.zeros(numbers.max() + 1, np.int64)
    reached = np.zeros(len(sets), bool)
    links = []

    def laid_out(places: np.ndarray):
        sizes = np.array([len(own[i]) for i in places])
        return places, sizes, np.concatenate([own[i] for i in places]), np.concatenate(([0], np.cumsum(sizes)))

    places, sizes, flat, starts = laid_out(order)
    alive = len(sets)
    for first in order:
        if reached[first]:
            continue
        reached[first] = True
        alive -= 1
        queue = [first]
        while queue and alive:
            if alive < 0.7 * len(places):
                places, sizes, flat, starts = laid_out(places[~reached[places]])
            at = queue.pop()
            size = len(own[at])
            low, high = np.searchsorted(100 * sizes, percent * size), np.searchsorted(percent * sizes, 100 * size, "right")
            if low >= high:
                continue
            marked[own[at]] = 1
            common = np.add.reduceat(marked[flat[starts[low] : starts[high]]], starts[low:high] - starts[low])
            marked[own[at]] = 0
            near = 100 * common >= percent * (size + sizes[low:high] - common)
            found = places[low:high][near & ~reached[places[low:high]]]
            reached[found] = True
            alive -= len(found)
            links += [(int(at), int(i)) for i in found]
            queue += found.tolist()
    return links


def _group_links(shingle_words: int, percent: int):
    """Links within the groups of a partition sorted by group."""

    def links_of(set_ids: list[int], texts: list[str]) -> pa.RecordBatch:
        distinct = dict(zip(set_ids, texts))
        ids = list(distinct)
        links = set_links([shingle_set(t, shingle_words) for t in distinct.values()], percent)
        return pa.RecordBatch.from_arrays([pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, set_ids, texts = None, [], []
        for batch in batches:
            for key, set_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != group:
                    if len(set_ids) > 1:
                        yield links_of(set_ids, texts)
                    group, set_ids, texts = key, [], []
                set_ids.append(set_id)
                texts.append(text.as_py())
        if len(set_ids) > 1:
            yield links_of(set_ids, texts)

    return fn


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per entry of a batch, with one of its sets. The batch's other sets in the entry are
    linked to that one by rows of their own (``linked``), so that an entry that holds a large share of
    all sets gets one row per batch."""
    for batch in batches:
        lists = batch.column(1)
        numbers = lists.flatten().to_numpy()
        set_ids = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        order = np.lexsort((set_ids, numbers))
        numbers, set_ids = numbers[order], set_ids[order]
        first = np.concatenate(([True], numbers[1:] != numbers[:-1])) if len(numbers) else np.empty(0, bool)
        heads = set_ids[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(numbers) else set_ids
        others = np.unique(np.stack((heads, set_ids), 1)[heads != set_ids], axis=0)
        # A link's own number deals it out; should it equal an entry, more sets are compared.
        entry = np.concatenate((numbers[first], others[:, 1]))
        linked = pa.array(np.concatenate((set_ids[first], others[:, 1])), mask=np.arange(len(entry)) < first.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry), pa.array(np.concatenate((set_ids[first], others[:, 0]))), linked], ["entry", "set_id", "linked"]
        )


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``(set_id, group_id)`` for all of ``sets (set_id long, entries array<long>)`` that share an
    entry with another set; a group holds what is connected by shared entries. Sets may repeat."""
    entered = sets.select("set_id", "entries").mapInArrow(_entered, "entry long, set_id long, linked long")
    chained = entered.withColumn("before", F.lag("set_id").over(Window.partitionBy("entry").orderBy("set_id")))
    links = chained.select(F.col("set_id").alias("a"), F.explode(F.array("before", "linked")).alias("b")).where("a <> b")
    roots = smallest_reachable(links)
    return roots.select(F.col("node").alias("set_id"), F.col("root").alias("group_id")).unionAll(
        roots.select(F.col("root").alias("set_id"), F.col("root").alias("group_id")).distinct()
    )


def similar_document_groups(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept``, which is true for the document with that id."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    schema = "doc_id long, text_hash long, set_id long, n_shingles long, entries array<long>"
    described = stored(rows.mapInArrow(_describe(shingle_words), schema), "shingles")
    filled = described.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("text_hash", "doc_id")).alias("example"),
        F.max("n_shingles").alias("n_shingles"),
    )

    groups = candidate_groups(filled)
    members = stored(sets.join(groups, "set_id").select("set_id", "group_id", "n_shingles", "example.*"), "shingles")
    parts = members.groupBy("group_id").agg(
        F.when(F.sum("n_shingles") > part_shingles, F.ceil(2 * F.sum("n_shingles") / part_shingles)).otherwise(1).cast("int").alias("parts")
    )
    part = F.pmod("set_id", "parts").cast("int")
    # A set of part p meets every other part q in the task of the unordered pair {p, q}.
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.xxhash64("group_id", F.least(part, q), F.greatest(part, q))
    )
    dealt = members.join(parts, "group_id").select(
        "set_id", "text_hash", F.col("doc_id").alias("example_id"), F.explode(tasks).alias("task")
    )
    # Both sides grow with the corpus, so texts are always shuffled, and skewed parts are split.
    texts = rows.join(dealt.hint("merge"), (rows["text_hash"] == dealt["text_hash"]) & rows["doc_id"].eqNullSafe(dealt["example_id"]))
    links = (
        texts.select("task", "set_id", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_group_links(shingle_words, percent), "a long, b long")
    )

    roots = smallest_reachable(links)
    rooted = sets.join(roots, sets["set_id"] == roots["node"], "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("set_id", "component_id")
    linked = filled.select("doc_id", "n_shingles", "set_id").join(components, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
