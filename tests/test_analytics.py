"""Sessions, sketches, statistics, models and the cumulative totals table, each against
a brute-force computation on rows the test builds (made up, with a dominant user)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txn_analytics.operators import breakdowns, event_time, models, sketches

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "partition int, offset long, user string, productType string, eventType string, category string, amount int, timestamp timestamp"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = []
    for i in range(6000):
        user = "hot" if rnd.random() < 0.35 else f"u{rnd.randint(0, 300)}"
        minutes = rnd.choice([rnd.randint(0, 30 * 24 * 60), rnd.randint(0, 200)])
        amount = rnd.choice([0, rnd.randint(1, 1000), rnd.randint(1, 1000), None, -3, 10])
        pt = rnd.choice(["physical", "digital", "service", "subscription", "Digital", None])
        cat = rnd.choice(["apparel", "app", "tutoring", "meal_kit", "x y z", None])
        et = rnd.choice(["purchase", "refund", "chargeback", "inquiry", None])
        ts = None if i % 97 == 0 else T0 + dt.timedelta(minutes=minutes, seconds=rnd.randint(0, 59))
        out.append((i % 12, i, user, pt, et, cat, amount, ts))
    out[5] = (5, 5, "hot", "digital", "purchase", "app", 2147483647, T0)  # one extreme amount
    return out


@pytest.fixture(scope="module")
def typed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def _accepted(rows):
    return pd.DataFrame([r for r in rows if r[6] is not None and r[6] > 0], columns=SCHEMA.replace(",", "").split()[::2])


def test_sessions_match_brute_force(typed, rows):
    acc = _accepted(rows).dropna(subset=["user", "timestamp"]).sort_values(["user", "timestamp"])
    want = set()
    for user, g in acc.groupby("user"):
        start = prev = None
        n = total = 0
        for ts, amt in zip(g["timestamp"], g["amount"]):
            if prev is not None and ts - prev >= pd.Timedelta(minutes=30):
                want.add((user, start, prev + pd.Timedelta(minutes=30), n, total))
                start, n, total = ts, 0, 0
            if start is None:
                start = ts
            n, total, prev = n + 1, total + int(amt), ts
        want.add((user, start, prev + pd.Timedelta(minutes=30), n, total))
    want = {(u, s.to_pydatetime(), e.to_pydatetime(), n, t) for u, s, e, n, t in want}
    assert {tuple(r) for r in event_time.user_sessions(typed).collect()} == want


def test_heavy_hitters(spark, typed, rows):
    acc = _accepted(rows).dropna(subset=["user"])
    exact = acc["user"].value_counts()
    n = len(acc)
    accepted = typed.repartition(5).where("amount > 0 AND user IS NOT NULL")
    got = {r["user"]: r["records"] for r in sketches.heavy_hitters(accepted, "user", 0.01).collect()}
    assert set(exact[exact >= 0.01 * n].index) <= set(got)
    assert all(exact[u] >= (0.01 - 2 * sketches.MARGIN) * n for u in got)
    assert all(abs(exact[u] - c) <= sketches.MARGIN * n for u, c in got.items())


def test_percentiles_and_distinct_are_close(typed, rows):
    acc = _accepted(rows)
    got = {r["category"]: r for r in breakdowns.amount_percentiles_by_category(typed).collect()}
    for cat, g in acc.groupby("category", dropna=False):
        r = got[None if pd.isna(cat) else cat]
        vals = np.sort(g["amount"].to_numpy())
        assert r["records"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(vals == r[name])[0] + 1
            assert ranks.size and min(abs(ranks - q * len(vals))) <= 0.01 * len(vals) + 1
    days = acc.dropna(subset=["user", "timestamp"])
    exact = days.groupby(days["timestamp"].dt.date)["user"].nunique()
    approx = {r["day"]: r["users"] for r in breakdowns.approx_distinct_users_daily(typed).collect()}
    assert set(approx) == set(exact.index)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact.index)


def test_outliers_and_trend(typed, rows):
    acc = _accepted(rows).dropna(subset=["category"])
    want = set()
    for cat, g in acc.groupby("category"):
        mu, sd = g["amount"].mean(), g["amount"].std(ddof=0)
        if sd > 0:
            z = (g["amount"] - mu) / sd
            want |= {(p, o) for p, o, zz in zip(g["partition"], g["offset"], z) if abs(zz) > 3}
    got = {(r["partition"], r["offset"]) for r in models.amount_outlier_scores(typed).collect()}
    assert got == want and (5 % 12, 5) in got

    acc = _accepted(rows).dropna(subset=["timestamp"])
    acc = acc[acc["productType"].isin(["physical", "digital", "service", "subscription"])]
    trend = {r["productType"]: r for r in models.daily_revenue_trend(typed).collect()}
    assert set(trend) == {"physical", "digital", "service", "subscription"}
    for pt, r in trend.items():
        g = acc[acc["productType"] == pt]
        idx = (g["timestamp"].dt.normalize() - pd.Timestamp(T0)).dt.days
        y = np.zeros(30)
        for d, a in zip(idx, g["amount"]):
            if 0 <= d < 30:
                y[d] += a
        slope, intercept = np.polyfit(np.arange(30), y, 1)
        assert r["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        assert r["days"] == 30


def test_chargeback_model_learns_a_signal(spark):
    # made-up rows where chargebacks concentrate in one category
    rnd = random.Random(3)
    data = []
    for i in range(4000):
        cat = rnd.choice(["risky", "safe1", "safe2"])
        cb = rnd.random() < (0.7 if cat == "risky" else 0.05)
        data.append((0, i, f"u{i % 50}", "digital", "chargeback" if cb else "purchase", cat, rnd.randint(1, 1000), T0))
    df = spark.createDataFrame(data, SCHEMA)
    scored = models.chargeback_risk_model(df, features=1 << 10)
    assert models.area_under_roc(scored) > 0.8
    probs = [r["chargeback_probability"] for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_spend_clusters_assign_every_user(spark, typed, rows):
    cats = spark.createDataFrame([("apparel", "physical"), ("app", "digital"), ("tutoring", "service")], "category string, product_type string")
    out = models.user_spend_clusters(typed, cats, k=3)
    users = _accepted(rows).dropna(subset=["user"])["user"].unique()
    got = out.collect()
    assert sorted(r["user"] for r in got) == sorted(users)
    assert all(0 <= r["cluster"] < 3 for r in got)


def test_spend_clusters_take_any_number_of_categories(spark):
    # made-up users who spend on two of 600 categories each, three to one, or on unlisted ones
    data = [(0, 2 * i + j, f"u{i}", "digital", "purchase", f"c{(i + j) % 600}", 30 - 20 * j, T0) for i in range(600) for j in (0, 1)]
    data += [(1, 0, "stranger", "digital", "purchase", None, 5, T0), (1, 1, "stranger", "digital", "purchase", "c0", 4, T0)]
    cats = spark.createDataFrame([(f"c{i}",) for i in range(600)] + [(None,)], "category string")
    got = {r["user"]: (r["totalAmount"], r["top_category"], r["top_share"]) for r in models.user_spend_clusters(spark.createDataFrame(data, SCHEMA), cats).collect()}
    assert got == {**{f"u{i}": (40, f"c{i}", 0.75) for i in range(600)}, "stranger": (9, "other", 5 / 9)}


def test_heavy_hitters_on_the_stored_topic(spark, sf001):
    from txn_analytics.plans import topic_reports

    rows = topic_reports.typed(spark, sf001).where("amount > 0 AND user IS NOT NULL")
    n = rows.count()
    exact = {r["user"]: r["count"] for r in rows.groupBy("user").count().collect()}
    got = {r["user"]: r["records"] for r in topic_reports.heavy_hitter_users(spark, sf001).collect()}
    eps = n / 2000
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and exact[u] - eps <= c <= exact[u] for u, c in got.items())
    assert all(abs(c - exact[u]) <= 0.001 * n for u, c in got.items())


def _rank_ok(values, value, q, slack):
    vals = np.sort(np.asarray(values))
    ranks = np.nonzero(vals == value)[0] + 1
    return ranks.size > 0 and min(abs(ranks - q * len(vals))) <= slack * len(vals) + 1


def test_approximate_reports_on_the_stored_topic(spark, sf001):
    from txn_analytics.functions.timefmt import seconds_between
    from txn_analytics.plans import topic_reports

    acc = topic_reports.typed(spark, sf001).where("amount > 0").toPandas()
    got = {r["category"]: r for r in topic_reports.amount_percentiles_by_category(spark, sf001).collect()}
    for cat, g in acc.groupby(acc["category"].fillna("\\0")):
        r = got[None if cat == "\\0" else cat]
        assert r["records"] == len(g)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(g["amount"], r[name], q, 0.01)

    days = acc.dropna(subset=["user", "timestamp"])
    exact = days.groupby(days["timestamp"].dt.date)["user"].nunique()
    approx = {r["day"]: r["users"] for r in topic_reports.approx_distinct_users_daily(spark, sf001).collect()}
    assert set(approx) == set(exact.index)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact.index)

    typed = topic_reports.typed(spark, sf001, extra=("record_time",)).where("timestamp IS NOT NULL")
    delays = typed.select("partition", seconds_between(F.col("record_time"), F.col("timestamp")).alias("d")).toPandas()
    for r in topic_reports.event_delay_quantiles(spark, sf001).collect():
        d = delays[delays["partition"] == r["partition"]]["d"]
        assert r["records"] == len(d)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(d, r[name], q, 0.01)


def test_models_on_degenerate_input(spark, typed):
    cats = spark.createDataFrame([("app", "digital")], "category string, product_type string")
    assert models.user_spend_clusters(typed.where("false"), cats).count() == 0
    one = models.user_spend_clusters(typed.where("user = 'hot'"), cats).collect()
    assert len(one) == 1 and one[0]["cluster"] == 0
    assert models.chargeback_risk_model(typed.where("false")).count() == 0
    scored = models.chargeback_risk_model(typed.where("eventType = 'purchase'"))
    assert {r["chargeback_probability"] for r in scored.collect()} <= {0.0}
