"""Periodic runs against a search for every period, on words made up for the test."""

from __future__ import annotations

import hashlib
import random

from txn_analytics.llm import periodic_runs


def _runs(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            primitive = not any(stretch[r:] == stretch[:-r] for r in range(1, period))
            if end - start >= max(least_words, least_periods * period) and primitive:
                found.add((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _looping_words(rnd: random.Random) -> list[str]:
    letters, words = "abcd"[: rnd.randint(1, 4)], []
    for _ in range(rnd.randint(0, 6)):
        loop = rnd.choices(letters, k=rnd.randint(1, 7))
        words += loop * rnd.randint(1, 6) + rnd.choices(letters, k=rnd.randint(0, 3))
    return words


def test_all_runs_are_found():
    rnd = random.Random(1)
    for _ in range(3000):
        words, limits = _looping_words(rnd), rnd.choice([(6, 4), (2, 2), (5, 3), (1, 2)])
        got = periodic_runs.text_runs([w.encode() for w in words], *limits)
        assert list(map(tuple, got.tolist())) == _runs(words, *limits), (words, limits)


def test_common_extensions():
    rnd = random.Random(2)
    symbols = rnd.choices([1, 2], k=200)
    tree = periodic_runs.SuffixTree(symbols)
    for a, b in (rnd.sample(range(200), 2) for _ in range(500)):
        n = 0
        while max(a, b) + n < 200 and symbols[a + n] == symbols[b + n]:
            n += 1
        assert tree.common([a], [b])[0] == n


def test_digests(spark):
    rnd = random.Random(3)
    texts = [" ".join(_looping_words(rnd)) for _ in range(80)]
    texts += [None, "", " \n", "a\tb\x0b" * 9, "Z z " * 3000, "x", "ä ä ä ä ä ä", "one two three four five six"]
    rows = [*enumerate(texts), (None, texts[0]), (3, texts[3]), (3, texts[4])]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, runs string, period int")
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = _runs(words, 6, 4)
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        best = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        want.append((doc_id, len(runs), *best, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))))
    assert sorted(map(repr, map(tuple, periodic_runs.run_digests(docs).collect()))) == sorted(map(repr, want))
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
