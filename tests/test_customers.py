"""Customer reports and live alerts against plain Python, over small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from txn_analytics.functions.records import typed_rows
from txn_analytics.operators import customers, quality
from txn_analytics.plans import customer_reports as jobs
from txn_analytics.schema import TRANSACTION_SCHEMA

START = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def _rows(seed: int, n: int = 600) -> list[tuple]:
    rnd = random.Random(seed)
    return [
        (
            rnd.choice(["a", "a", "a", "b", "c", "d", "E", None]),
            rnd.choice(["digital", None]),
            rnd.choice(["purchase", "purchase", "purchase", "refund", "chargeback"]),
            rnd.choice(["app", "game", "book", "ring", None]),
            rnd.choice([5, 5, 7, 0, None]),
            rnd.choice([START + dt.timedelta(minutes=rnd.randrange(40 * 24 * 60)), None]),
        )
        for _ in range(n)
    ]


@pytest.fixture(scope="module")
def typed(spark):
    return spark.createDataFrame(_rows(1), TRANSACTION_SCHEMA).cache()


def _dated(rows):
    return [r for r in rows if r[0] is not None and (r[4] or 0) > 0 and r[5] is not None]


def test_retention_cohorts(typed):
    weeks = defaultdict(set)
    for r in _dated(_rows(1)):
        weeks[r[0]].add(r[5].date() - dt.timedelta(days=r[5].weekday()))
    size = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    want = {(c, k, size[c], n, n / size[c]) for (c, k), n in active.items()}
    assert set(map(tuple, customers.user_retention_cohorts(typed).collect())) == want


def test_cross_sell_rules(typed):
    baskets = defaultdict(set)
    for user, _, event, category, amount, _ in _rows(1, 60):
        if user and category and event == "purchase" and (amount or 0) > 0:
            baskets[user].add(category)
    n = len(baskets)
    held = Counter(c for b in baskets.values() for k in range(1, 5) for c in combinations(sorted(b), k))
    least = 3 / n
    want = set()
    for items, users in held.items():
        for also in items if len(items) > 1 and users >= 3 else ():
            bought = tuple(i for i in items if i != also)
            confidence = users / held[bought]
            want.add((bought, also, users, round(confidence, 9), round(confidence / (held[(also,)] / n), 9)))
    rows = typed.sparkSession.createDataFrame(_rows(1, 60), TRANSACTION_SCHEMA)
    got = customers.category_cross_sell(rows.unionAll(rows), least).collect()
    assert {(tuple(r[0]), r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in got} == want and len(got) == len(want)
    assert customers.category_cross_sell(rows.limit(0)).count() == 0


def test_revenue_restatements(typed):
    rows = typed.withColumn("record_time", F.col("timestamp") + F.expr("make_dt_interval(amount % 4)"))
    change, records = Counter(), Counter()
    for r in _rows(1):
        if r[5] is not None and (r[4] or 0) > 0:
            key = r[5].date(), (r[5] + dt.timedelta(days=r[4] % 4)).date()
            change[key] += r[4]
            records[key] += 1
    want = {(d, p, records[d, p], c, sum(x for (e, q), x in change.items() if e == d and q <= p)) for (d, p), c in change.items()}
    assert set(map(tuple, customers.revenue_restatements(rows).collect())) == want


def test_payload_types(spark):
    texts = [
        '{"a":1,"b":"1","c":null,"d":[1],"e":{"a":"x"},"f":true}',
        '{ "a" : 1.0 , "b":1e3,"A":-5}',
        '{"a":123456789012345678901234567890,"a":"again","a":"more","b":1.5}',
        '{"a":-0,"b":12345678901234567890123456789012345678901234567890}',
        '{"a":1}]', '{"a":1} {"a":2}', "[]", '[{"a":1}]', "junk", "", None, "{}", "7",
    ]
    rows = [(t, START + i * HOUR) for i, t in enumerate(texts)]
    got = {tuple(r) for r in quality.payload_type_drift(spark.createDataFrame(rows, "json string, record_time timestamp")).collect()}
    found = defaultdict(list)
    members = ["a:integer b:string c:null d:array e:object f:boolean", "a:decimal b:decimal A:integer",
               "a:integer a:string b:decimal", "a:integer b:integer"]
    for i, line in enumerate(members):
        for member in line.split():
            found[tuple(member.split(":"))].append(START + i * HOUR)
    assert got == {(*k, len(v), min(v), max(v)) for k, v in found.items()}


def _envelopes(rows: list[tuple]) -> list[tuple]:
    out = []
    for i, (user, _, _, _, amount, at) in enumerate(rows):
        at = at or START
        value = json.dumps({"user": user, "amount": amount, "timestamp": at.isoformat()}).encode()
        out.append((None, value, "t", 0, i, at, 0))
    return out


def _breaches(rows: list[tuple], limit: int) -> set[tuple]:
    times = defaultdict(list)
    for user, _, _, _, amount, at in rows:
        if user and (amount or 0) > 0:
            times[user].append(at or START)
    return {(u, t.date()) for u, ts in times.items() for t in ts if sum(t - HOUR < x <= t for x in ts) > limit}


def test_jobs_on_the_stored_topic(spark, sf0001):
    rows = typed_rows(spark.read.parquet(f"{sf0001}/topic_messages.parquet").withColumnRenamed("timestamp", "record_time"),
                      keep=("record_time",)).where("amount > 0").collect()
    days = defaultdict(set)
    for r in rows:
        if r["user"] is not None and r["timestamp"] is not None:
            days[r["timestamp"].date()].add(r["user"])
    for r in jobs.active_users_by_span(spark, sf0001).collect():
        exact = len(set().union(*(u for d, u in days.items() if 0 <= (r["day"] - d).days < r["span_days"])))
        assert abs(r["users"] - exact) <= 0.05 * exact
    alerts = {(r["user"], r["day"]) for r in jobs.live_velocity_alerts(spark, sf0001).collect()}
    assert alerts == _breaches([(r["user"], 0, 0, 0, r["amount"], r["record_time"]) for r in rows], 5)
    cohorts = jobs.user_retention_cohorts(spark, sf0001).where("weeks_later = 0").agg(F.sum("cohort_users"), F.min("share")).first()
    assert tuple(cohorts) == (len(set().union(*days.values())), 1.0)
    assert jobs.category_cross_sell(spark, sf0001).where("confidence > 1 or users < 1").count() == 0
    assert jobs.purchase_reversal_rates(spark, sf0001).where("share > 1").count() == 0
    last = jobs.revenue_restatements(spark, sf0001).groupBy("event_day").agg(F.max_by("totalRevenue", "reported_day").alias("n"))
    assert last.agg(F.sum("n")).first()[0] == sum(r["amount"] for r in rows if r["timestamp"] is not None)
