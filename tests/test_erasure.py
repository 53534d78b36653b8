"""Erasure of users, on rows made up for the tests and on the stored topic."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F
from txn_analytics.schema import ENVELOPE_SCHEMA
from txn_analytics.session import new_run_dir, remove_run_dir
from txn_analytics.sinks import erasure

NOON = dt.datetime(2026, 3, 1, 12)
TEXTS = [
    b'{"user":"ana_1"}', b'{"user":"ana_12"}', b'{"user":"xana_1"}', b"ANA_1", "Ána_1".encode(), "ａna_1 x".encode(),
    "ana_1２".encode(), "ana_1é".encode(), b"ana_1\xff", b"\xffana_1", b"ana.1", b"a.b", b"acb", b"", None, b"-ana_1-",
]


def _named(value, names):
    """The rule, restated: the name stands alone in the text without accents, case and width."""
    plain = unicodedata.normalize("NFKD", (value or b"").decode(errors="replace"))
    plain = "".join(c for c in plain if unicodedata.category(c) != "Mn").lower()
    places = [(m.start(), m.start() + len(n)) for n in names for m in re.finditer(f"(?={re.escape(n)})", plain)]
    word = re.compile("[a-z0-9_]")
    return any(not word.match(plain[a - 1 : a] or " ") and not word.match(plain[b : b + 1] or " ") for a, b in places)


def _envelope(spark):
    rows = []
    for i, text in enumerate(TEXTS):
        rows.append((None, text, i))
        rows.append((text, b"other", len(TEXTS) + i))
    columns = "key binary, value binary, offset long"
    df = spark.createDataFrame([(bytearray(k) if k is not None else None, bytearray(v) if v is not None else None, o) for k, v, o in rows], columns)
    made = {"topic": F.lit("t"), "partition": (F.col("offset") % 2).cast("int"), "timestamp": F.lit(NOON), "timestampType": F.lit(0)}
    df = df.withColumns(made)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA])


def test_lines_of_other_users_stay_as_they_are(spark, scratch):
    lines = [(1, "ana_1 | x"), (1, "b | ana_1x\r"), (1, ""), (2, '{"user":"b"}'), (2, '{"user":"ÁNA_1"}')]
    spark.createDataFrame(lines, "batch_id long, value string").write.partitionBy("batch_id").text(f"{scratch}/old")
    erasure.erase_lines(spark, f"{scratch}/old", f"{scratch}/new", ["ana_1"])
    left = spark.read.option("lineSep", "\n").text(f"{scratch}/new").select("batch_id", "value").collect()
    assert sorted(map(tuple, left)) == sorted(lines[1:4])


def test_only_own_folders_are_removed(spark, scratch):
    with pytest.raises(ValueError):
        remove_run_dir(spark, scratch)
    path = new_run_dir(spark, "removal")
    spark.range(3).write.parquet(path)
    remove_run_dir(spark, path)
    with pytest.raises(ValueError):
        remove_run_dir(spark, path)
