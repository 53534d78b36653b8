"""Erasure of users' payments from stored outputs, as privacy law demands.

Each function writes a new version of an output to ``target``, a folder that does not exist
yet, and leaves the old version as it is. A run that stops halfway has lost nothing; it is
repeated with another ``target``. Once readers use the new version, the owner of the old one
removes it.

Every output is read once and written without a shuffle, in as many files as before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.names import mentions
from txn_analytics.schema import ENVELOPE_SCHEMA
from txn_analytics.sinks.archive import ARCHIVE_SCHEMA, RECORD_KEY
from txn_analytics.sinks.files import read_stored


def erase_from_archive(spark: SparkSession, path: str, target: str, users: Sequence[str]) -> DataFrame:
    """Erase the archived records whose key or value names one of ``users``.

    An erased record leaves its topic, partition and offset behind, and the time of erasure, so
    that a later archiving run does not bring it back. Returns, per ``day`` and ``partition``
    that held records, how many were ``erased`` and how many ``kept``.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    held = read_stored(spark, path, ARCHIVE_SCHEMA)
    named = mentions(F.col("key"), users) | mentions(F.col("value"), users)
    marked = held.withColumn("erased_at", F.coalesce("erased_at", F.when(named, now)))
    emptied = [f for f in ENVELOPE_SCHEMA.fieldNames() if f not in RECORD_KEY]
    marked.select(
        "day", *RECORD_KEY, "erased_at", *[F.when(F.col("erased_at").isNull(), F.col(f)).alias(f) for f in emptied]
    ).write.partitionBy("day").parquet(target)
    return (
        read_stored(spark, target, ARCHIVE_SCHEMA)
        .groupBy("day", "partition")
        .agg(F.count_if(F.col("erased_at") == now).alias("erased"), F.count_if(F.col("erased_at").isNull()).alias("kept"))
        .where("erased + kept > 0")
    )


def erase_lines(spark: SparkSession, path: str, target: str, users: Sequence[str]) -> None:
    """Erase the lines that name one of ``users`` from an audit log or quarantine, stored per
    batch or not. Other lines stay the same byte for byte."""
    lines = spark.read.option("lineSep", "\n").text(path)
    batches = [c for c in lines.columns if c != "value"]
    lines.where(~mentions(F.col("value"), users)).write.option("lineSep", "\n").partitionBy(*batches).text(target)
