"""Stored tables, read by name from a directory of Parquet datasets (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.schema import ENVELOPE_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_envelopes(spark: SparkSession, root: str, name: str = "topic_messages") -> DataFrame:
    """Topic records stored as envelope files, with the topic source's column layout."""
    return read_table(spark, root, name).select(*ENVELOPE_SCHEMA.fieldNames())
