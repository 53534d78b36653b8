"""The whole corpus pipeline over a small table made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def test_copies_leaks_and_bad_texts_go(spark, scratch):
    rnd = random.Random(12)

    def story(words=150):
        return " ".join("".join(rnd.choices(SYLLABLES, k=3)) for _ in range(words))

    good = {i: story() for i in range(100)}
    bad = {200 + i: " ".join(w.upper() + "!!" for w in story(80).split()) for i in range(60)}
    item = "which of these seven rivers crosses the old border twice before it reaches the northern sea"
    copies = {300 + i: good[i].title() for i in range(5)}  # equal but for case; the largest id stays
    near = {400: good[10] + " end", 401: good[10] + " end."}
    leaks = {500: f"{story(60)} {item} {story(60)}", 501: f"{story(60)} {item.replace('seven', 'sevn')} {story(60)}"}
    texts = good | bad | copies | near | leaks
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(900, None, None, None, None), (901, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{scratch}/documents.parquet"
    )
    labels = [(i, int(i not in bad)) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    packed = {r["doc_id"] for r in pieces} - {900, 901}
    assert packed.isdisjoint(bad) and packed.isdisjoint(leaks)
    assert packed >= set(copies) and packed.isdisjoint(range(5))
    assert len(packed & {10, *near}) == 1
    assert packed >= set(good) - {0, 1, 2, 3, 4, 10}

    filled = defaultdict(int)
    for r in pieces:
        filled[r["sequence_id"]] += r["length"]
    total = sum(filled.values())
    assert max(filled.values()) <= 4096
    assert len(filled) <= 1.3 * total / 4096 + 1  # texts of nearly one length pack worst
