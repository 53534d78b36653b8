"""Groups of similar documents against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from txn_analytics.llm import shingle_groups

WORDS = [f"word{i}" for i in range(60)] + ["Épsilon", "zeta"]


def _rows() -> list[tuple[int | None, str | None]]:
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 80))) for _ in range(60)]
    for _ in range(250):  # edited again and again, so that groups are chains
        words = rnd.choice(texts).split()
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    rows += [(1000 + i, t.upper().replace(" ", "\t\n")) for i, t in enumerate(texts[:20])]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "alone"), (2004, "ALONE"), (2005, "ab " * 5000)]
    return rows + [(None, texts[0]), (None, None), (None, "none has an id"), (7, texts[7]), (7, texts[8])]


def _shingles(text: str | None, size: int) -> frozenset:
    words = [w.encode().lower() for w in (text or "").split()]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("part_shingles", [shingle_groups.PART_SHINGLES, 300])  # the small parts split every group
def test_similar_document_groups(spark, part_shingles):
    rows = _rows()
    sets = [_shingles(t, 2) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    want = Counter()
    for i, (doc_id, _) in enumerate(rows):
        smallest = min((rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None), default=None)
        want[(doc_id, len(sets[i]), smallest, doc_id == smallest)] += 1
    docs = spark.createDataFrame([(*r, -1, "clash") for r in rows], "doc_id long, text string, set_id long, entry string")
    got = shingle_groups.similar_document_groups(docs, 2, 80, part_shingles=part_shingles)
    assert Counter(map(tuple, got.collect())) == want


def test_signatures_that_differ_in_few_values_share_an_entry():
    rnd = np.random.default_rng(1)
    values = shingle_groups.CHUNKS * shingle_groups.CHUNK_VALUES
    for _ in range(500):
        a = rnd.integers(0, 1 << shingle_groups.BITS, values, dtype=np.uint64)
        b = a.copy()
        b[rnd.choice(values, 2 * shingle_groups.CHUNKS - 1, replace=False)] += np.uint64(1)
        assert np.intersect1d(*shingle_groups.entries(np.stack((a, b)))).size


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_groups.similar_document_groups(docs, 2, 80).count() == 0
