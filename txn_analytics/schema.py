"""Schemas and fixed vocabularies of the transaction data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The six payload fields, in wire order.
TRANSACTION_FIELDS = ("user", "productType", "eventType", "category", "amount", "timestamp")

# The four grouping keys of the group summary.
GROUP_KEYS = ("user", "productType", "eventType", "category")

# The JSON payload as it is parsed: every field nullable, the event time still text.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("productType", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# The columns of a streaming topic source (the "envelope" of a record).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Progress log of a consumer query: one row per batch attempt and topic partition.
BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Typed transaction (as stored by the producer side, and the shape of a quarantined row).
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("productType", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Product types and event types that producers draw from.
PRODUCT_TYPES = ("physical", "digital", "service", "subscription")
EVENT_TYPES = ("purchase", "refund", "chargeback", "inquiry")

DEFAULT_TOPIC = "transactions"


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Fail early when ``df`` lacks a column.

    Some column names are also SQL functions (``user`` resolves to ``current_user()`` on a
    frame without such a column), so a missing column must be an error, not a silent value.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; frame has {df.columns}")
    return df
