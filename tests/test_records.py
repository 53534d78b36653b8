"""Decoding, lenient parsing, time casts, validation, summaries and formats on made-up
edge-case payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payloads import EDGE_CASES, envelope_rows
from txn_analytics.functions import records as rec
from txn_analytics.functions.validation import filter_accepted, filter_rejected
from txn_analytics.operators import quality
from txn_analytics.schema import ENVELOPE_SCHEMA
from txn_analytics.sinks import files


@pytest.fixture(scope="module")
def typed(spark):
    env = spark.createDataFrame(envelope_rows(), ENVELOPE_SCHEMA)
    return rec.typed_rows(env).cache()


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_routes(typed):
    accepted = {r["offset"] + 1 for r in filter_accepted(typed).collect()}
    rejected = {r["offset"] + 1 for r in filter_rejected(typed).collect()}
    assert accepted == {c for c, route, _ in EDGE_CASES if route == "A"}
    assert rejected == {c for c, route, _ in EDGE_CASES if route == "R"}


def test_parsed_fields(typed):
    rows = _by_offset(typed)
    assert rows[13]["user"] == "42"  # a number in a text field keeps its JSON text
    assert rows[11]["timestamp"] == dt.datetime(2024, 1, 1)  # +03:00 honoured
    assert rows[1]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 10, 123456)  # cut, not rounded
    assert rows[10]["timestamp"] is None and rows[10]["amount"] == 9
    for case in (16, 17, 18, 19, 20, 21, 22):
        assert all(rows[case - 1][f] is None for f in ("user", "productType", "amount", "timestamp"))


def test_time_layouts(spark):
    texts = [
        ("2026-03-10 13:34:21", dt.datetime(2026, 3, 10, 13, 34, 21)),
        ("2026-03-01T18:11:49-05:30", dt.datetime(2026, 3, 1, 23, 41, 49)),
        ("2026-03-01T00:00:00.5Z", dt.datetime(2026, 3, 1, 0, 0, 0, 500000)),
        ("2026-02-30T10:00:00Z", None),
        ("03/04/2026 10:00", None),
        ("2026-03-01", None),
        ("", None),
        ("n/a", None),
        ("2026-03-01T00:00:00Z\n", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(rec.event_time(F.col("t"))).collect()]
    assert got == [want for _, want in texts]


def test_time_is_read_in_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-10 13:34:21",)], "t string")
        row = df.select(
            F.unix_micros(rec.event_time(F.col("t"))).alias("us"),
            rec.audit_line(F.lit("u"), F.lit(None), F.lit(None), F.lit(None), F.lit(5), rec.event_time(F.col("t"))).alias("line"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["us"] == int(dt.datetime(2026, 3, 10, 13, 34, 21, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert row["line"] == "u | 5 | 2026-03-10 13:34:21"


def test_audit_lines(typed):
    lines = {r["offset"] + 1: r["line"] for r in rec.format_audit_line(typed).collect()}
    assert lines[1] == "u1 | digital | purchase | game | 100 | 2024-01-01 00:00:00"
    assert lines[2] == "u1 | digital | purchase | game | 50 | 2024-01-01 00:00:10.123456"
    assert lines[6] == "u1 | digital | purchase | game | 2024-01-01 00:00:00"
    assert lines[11] == "u3 | digital | purchase | game | 9"
    assert lines[12] == "u1 | digital | purchase | game | 1 | 2024-01-01 00:00:00"
    assert lines[15] == "4"
    assert lines[23] == "a | b | digital | purchase | game | 6 | 2024-01-01 00:00:00"
    assert all(lines[c] == "" for c in range(16, 23))


def test_quarantine_lines(spark, typed, scratch):
    path = f"{scratch}/quarantine"
    files.write_quarantine(typed, path)
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert len(lines) == 13
    assert '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":0,"timestamp":"2024-01-01T00:00:20.123Z"}' in lines
    assert '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","timestamp":"2024-01-01T00:00:00.000Z"}' in lines
    assert lines.count("{}") == 7


def test_audit_sink_appends(spark, typed, scratch):
    path = f"{scratch}/audit"
    files.write_audit(typed, path)
    files.write_audit(typed, path)
    assert spark.read.text(path).count() == 2 * len(EDGE_CASES)


def test_rejection_reasons(typed):
    reasons = {r["reason"]: r["records"] for r in quality.rejection_reasons(typed).collect()}
    assert reasons == {"unparseable": 7, "amount_missing": 4, "amount_zero": 1, "amount_negative": 1}


def test_encode_parse_roundtrip(spark):
    rows = [
        ("u1", "digital", "refund", "game", 5, dt.datetime(2026, 3, 1, 0, 0, 0)),
        ("u\"2\\", "physical", "purchase", "apparel", 0, dt.datetime(2026, 3, 1, 0, 0, 0, 123000)),
        ("ü3 ", "service", "inquiry", "x | y", 2147483647, dt.datetime(2026, 3, 1, 0, 0, 0, 123456)),
    ]
    df = spark.createDataFrame(rows, "user string, productType string, eventType string, category string, amount int, timestamp timestamp")
    enc = rec.encode_records(df)
    values = [r["value"].decode() for r in enc.collect()]
    assert values[0] == '{"user":"u1","productType":"digital","eventType":"refund","category":"game","amount":5,"timestamp":"2026-03-01T00:00:00Z"}'
    assert values[1].endswith('"timestamp":"2026-03-01T00:00:00.123Z"}')
    assert values[2].endswith('"timestamp":"2026-03-01T00:00:00.123456Z"}')
    back = rec.cast_event_time(rec.parse_transactions(rec.decode_payload(enc, keep=())))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_only_one_whole_json_object_is_parsed(spark):
    # Made-up payloads around one valid object.
    one = '{"user":"a","amount":5}'
    texts = [one, f"  {one}\n", one + " junk", one + one, f"{one},{one}", "{'user':'a','amount':5}", f"[{one}]", "", "7", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, json string")
    got = {r["i"]: (r["user"], r["amount"]) for r in rec.parse_transactions(df).collect()}
    assert got == {i: ("a", 5) if i < 2 else (None, None) for i in range(len(texts))}


def test_rewritten_batch_leaves_no_old_lines(spark, scratch):
    rows = spark.createDataFrame(
        [(1, None, None, None, None, 0, None)],
        "batch_id long, user string, productType string, eventType string, category string, amount int, timestamp timestamp",
    )
    files.write_quarantine(rows, scratch, "batch_id", 1)
    assert spark.read.text(f"{scratch}/batch_id=1").count() == 1
    files.write_quarantine(rows.where("amount > 0"), scratch, "batch_id", 1)
    assert spark.read.text(f"{scratch}/batch_id=1").count() == 0


def test_only_one_whole_object_is_parsed(spark):
    whole = '{"user":"a","amount":5}'
    texts = ["]", "] junk", '],[{"user":"b"}', ',"end":1', '],"end":1,"x":[1', '},"end":1,"x":{"y":1']
    rows = [(0, whole), (1, '{"user":"a","amount":5,"tags":["x]",[1]]}'), *((2 + i, whole + t) for i, t in enumerate(texts))]
    got = _by_offset(rec.parse_transactions(spark.createDataFrame(rows, "offset long, json string")))
    assert [(r["user"], r["amount"]) for _, r in sorted(got.items())] == [("a", 5)] * 2 + [(None, None)] * len(texts)
    members = quality.payload_schema_drift(spark.createDataFrame(rows, "offset long, json string"))
    assert {r[0] for r in members.collect()} == {"tags"}
