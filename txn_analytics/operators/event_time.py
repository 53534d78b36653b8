"""Event-time analytics: windows, sessions, lateness and delays.

Batch versions count every row however late; the streaming counterpart with a watermark
lives in ``txn_analytics.streaming.windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txn_analytics.functions.timefmt import seconds_between
from txn_analytics.functions.validation import filter_accepted
from txn_analytics.schema import require_columns


def _windowed_revenue(typed: DataFrame, duration: str, slide: str | None) -> DataFrame:
    require_columns(typed, "amount", "timestamp")
    win = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    return (
        filter_accepted(typed)
        .where(F.col("timestamp").isNotNull())
        .groupBy(win.alias("w"))
        .agg(
            F.sum(F.col("amount").cast("long")).alias("totalRevenue"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "totalRevenue",
            "transactions",
        )
    )


def hourly_revenue(typed: DataFrame) -> DataFrame:
    """Accepted revenue in tumbling one-hour event-time windows on UTC hour boundaries."""
    return _windowed_revenue(typed, "1 hour", None)


def sliding_revenue(typed: DataFrame, duration: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Accepted revenue in overlapping event-time windows; each row lies in duration/slide windows."""
    return _windowed_revenue(typed, duration, slide)


def event_time_skew(
    typed: DataFrame, late_seconds: float = 3600.0, ahead_seconds: float = 300.0
) -> DataFrame:
    """Rows whose event time is over an hour before, or over five minutes after, record time.

    ``typed`` needs ``record_time`` beside the typed fields.
    """
    require_columns(typed, "timestamp", "record_time", "user", "amount")
    skew = seconds_between(F.col("timestamp"), F.col("record_time"))
    return (
        typed.where(F.col("timestamp").isNotNull())
        .select(
            "partition",
            "offset",
            "user",
            "amount",
            F.col("timestamp").alias("event_time"),
            "record_time",
            skew.alias("skew_seconds"),
        )
        .where((F.col("skew_seconds") < -late_seconds) | (F.col("skew_seconds") > ahead_seconds))
        .withColumn(
            "direction", F.when(F.col("skew_seconds") < 0, F.lit("late")).otherwise(F.lit("future"))
        )
    )


def event_delay_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition: rows and the 50th, 95th, 99th percentile of record minus event time.

    A mergeable quantile sketch per partition; a partition holding most of the topic is
    still summarised in parallel by every task that reads it.
    """
    require_columns(typed, "partition", "timestamp", "record_time")
    delay = seconds_between(F.col("record_time"), F.col("timestamp"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        typed.where(F.col("timestamp").isNotNull())
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "partition",
            "records",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def user_sessions(typed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's accepted rows, split where consecutive event times are
    ``gap_minutes`` or more apart. A session ends ``gap_minutes`` after its last row.

    Two levels, so that no task needs a user's whole history:

    1. Rows are cut into chunks of ``gap_minutes`` per user. No gap fits inside a chunk, so
       each is one *segment* row (first and last time, rows, amount). The sums are partial
       before the shuffle, so a user holding a third of all rows costs few rows.
    2. Segments are merged per user in time order: a segment continues the previous one
       when it starts less than ``gap_minutes`` after the previous one ends. A user has at
       most one segment per chunk of time, so this step is bounded by the
       time span, not by the number of rows.
    """
    require_columns(typed, "user", "amount", "timestamp")
    gap = gap_minutes * 60 * 1_000_000
    rows = (
        filter_accepted(typed)
        .where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        .select("user", F.col("amount").cast("long").alias("amount"), F.unix_micros("timestamp").alias("t"))
        .withColumn("chunk", F.floor(F.col("t") / gap).cast("long"))
    )
    segments = rows.groupBy("user", "chunk").agg(
        F.min("t").alias("t0"),
        F.max("t").alias("t1"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
    )
    by_user = Window.partitionBy("user").orderBy("t0")
    prev_end = F.lag("t1").over(by_user)
    sessions = segments.withColumn(
        "starts", (prev_end.isNull() | (F.col("t0") - prev_end >= gap)).cast("int")
    ).withColumn("session", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        sessions.groupBy("user", "session")
        .agg(
            F.min("t0").alias("t0"),
            F.max("t1").alias("t1"),
            F.sum("n").alias("transactions"),
            F.sum("total").alias("totalAmount"),
        )
        .select(
            "user",
            F.timestamp_micros("t0").alias("session_start"),
            F.timestamp_micros(F.col("t1") + gap).alias("session_end"),
            "transactions",
            "totalAmount",
        )
    )
