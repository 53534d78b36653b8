"""The streaming consumer over envelope files, one file per trigger.

Files are made up for the tests from edge-case payloads and valid rows; each file becomes
one micro-batch, so batch ids follow the files.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payloads import envelope_rows

ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def _valid(user, amount, when, event="purchase"):
    return json.dumps(
        {"user": user, "productType": "digital", "eventType": event, "category": "app",
         "amount": amount, "timestamp": when.strftime("%Y-%m-%dT%H:%M:%SZ")},
        separators=(",", ":"),
    )


def _write(directory, name, rows):
    os.makedirs(directory, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in rows], ARROW_SCHEMA)
    pq.write_table(table, os.path.join(directory, name))
    time.sleep(0.05)  # distinct modification times keep the files in order


T0 = dt.datetime(2026, 3, 1, 12, 0)
FILE_A = [(0, "A", _valid("u1", 10, T0)), (1, "A", _valid("u2", 20, T0)), (2, "R", _valid("u1", 0, T0))]
FILE_B = [(3, "A", _valid("u1", 5, T0 + dt.timedelta(hours=1))), (4, "R", "not json")]
# The last file holds a row dated a year earlier and the same payload twice.
FILE_C = [
    (5, "A", _valid("u3", 7, T0 - dt.timedelta(days=365))),
    (6, "A", _valid("u1", 1, T0 + dt.timedelta(hours=2))),
    (7, "A", _valid("u1", 1, T0 + dt.timedelta(hours=2))),
]


def _arriving(when, *args, **kwargs):
    """Topic records with their record time set to ``when``."""
    at = when.replace(tzinfo=dt.timezone.utc)
    return [(*r[:5], at, *r[6:]) for r in envelope_rows(*args, **kwargs)]


def test_producer_settings_types(tmp_path):
    from txn_analytics.plans.producer_jobs import ProducerSettings

    conf = tmp_path / "app.ini"
    conf.write_text("[producer]\ninterval_seconds = 2.5\nrows_per_batch = 4\nretries = 7\n")
    s = ProducerSettings.load(str(conf), environ={"TXN_PRODUCER_PARTITIONS": "3"})
    assert s.interval_seconds == 2.5 and s.rows_per_batch == 4 and s.partitions == 3
    assert s.retries == 7 and s.acks == "all"
    assert ProducerSettings().rows_per_batch == 1  # one record per interval
