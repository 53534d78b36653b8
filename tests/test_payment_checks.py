"""Payment checks against plain Python over the stored tables and over small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from txn_analytics.functions.records import typed_rows
from txn_analytics.operators.repair import recovered_amount
from txn_analytics.schema import TRANSACTION_FIELDS, TRANSACTION_SCHEMA
from txn_analytics.sources.tables import read_envelopes, read_table

START = dt.datetime(2026, 3, 1)


def _accepted(spark, directory, *tables):
    rows = []
    for table in tables:
        typed = typed_rows(read_envelopes(spark, directory, table), keep=()).where("amount > 0")
        rows += [tuple(r) for r in typed.select(*TRANSACTION_FIELDS).collect()]
    return rows


def _made_up(spark):
    """Few kinds of payment, many of them equal, close together or at the same instant."""
    rnd = random.Random(5)
    rows = [
        (
            rnd.choice(["a", "a", "a", "b", None]),
            rnd.choice(["digital", None]),
            rnd.choice(["purchase", "refund", "chargeback", "inquiry"]),
            "c",
            rnd.choice([5, 5, 7, 0, None]),
            None if rnd.random() < 0.02 else START + dt.timedelta(seconds=150 * rnd.randrange(400)),
        )
        for _ in range(3000)
    ]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA), [r for r in rows if r[4]]


def _reversals(rows):
    groups = defaultdict(list)
    turn = {"purchase": 0, "refund": 1, "chargeback": 2}
    for user, product, event, category, amount, t in set(rows):
        if user is not None and t is not None and event in turn:
            groups[user, product, category, amount].append((t, turn[event], event))
    out = Counter()
    for key, events in groups.items():
        open_purchases = deque()
        for t, _, event in sorted(events):
            if event == "purchase":
                open_purchases.append(t)
            else:
                out[(*key, event, t, open_purchases.popleft() if open_purchases else None)] += 1
    return out


def _duplicates(rows, gap=dt.timedelta(minutes=5)):
    groups = defaultdict(list)
    for *same, t in set(rows):
        if same[0] is not None and t is not None:
            groups[tuple(same)].append(t)
    out = Counter()
    for same, times in groups.items():
        runs = []
        for t in sorted(times):
            if runs and t - runs[-1][-1] <= gap:
                runs[-1].append(t)
            else:
                runs.append([t])
        out.update((*same, r[0], r[-1], len(r), same[4] * (len(r) - 1)) for r in runs if len(r) > 1)
    return out


def _peaks(rows):
    users = defaultdict(list)
    for r in rows:
        if r[0] is not None and r[5] is not None:
            users[r[0]].append(r[5])
    out = Counter()
    for user, times in users.items():
        times.sort()
        best, first = (0, None), 0
        for i, t in enumerate(times):
            while times[first] <= t - dt.timedelta(hours=1):
                first += 1
            if i + 1 == len(times) or times[i + 1] > t:
                best = max(best, (i + 1 - first, t), key=lambda b: b[0])
        out[(user, *best)] += 1
    return out


def _recovered(payload):
    """The amount by a plain JSON reader."""
    try:
        members = json.loads(payload, object_pairs_hook=list)
    except (TypeError, ValueError):
        return None
    if not (isinstance(members, list) and payload.strip().startswith("{")):
        return None
    source = [v for k, v in members if k == "amount"] or [v for k, v in members if k.lower() == "amount"]
    if len(source) != 1 or isinstance(source[0], bool):
        return None
    value = source[0]
    if isinstance(value, int) or isinstance(value, str) and re.fullmatch("[0-9]+", value):
        return int(value) if 1 <= int(value) <= 2**31 - 1 else None
    return None


def test_recovered_amounts(spark):
    amounts = ['"5"', '"005"', '" 5"', '"5\\n"', "5", "5.0", "1e3", "0", "-5", '"-5"', "null", "true", "[5]", '"٥"', "2147483647", "2147483648"]
    payloads = [f'{{"{name}": {a}}}' for name in ("amount", "Amount", "AMOUNT", "amounts") for a in amounts]
    payloads += ['{"amount":null,"Amount":5}', '{"Amount":5,"AMOUNT":5}', '{"x":{"amount":5}}', '[{"amount":5}]']
    payloads += ['{"amount":"5"} junk', "{}", "", None, '{"Amount":"12","user":"a"}']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = {r[0]: r[1] for r in df.select("p", recovered_amount(F.col("p"))).collect()}
    assert got == {p: _recovered(p) for p in payloads}
