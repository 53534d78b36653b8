"""Reports over the producers' log lines.

Lines may be shipped twice, so identical rows count once. Messages are classified by their
exact, case-sensitive start: ``delivered to <topic>: <payload>``, ``send attempt failed on
<topic>: <error>``, ``gave up after <n> retries on <topic>: <error>`` (possibly followed by
stack-trace lines) and ``producer started``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.records import cast_event_time, parse_transactions
from txn_analytics.functions.timefmt import utc_date, utc_hour
from txn_analytics.schema import require_columns

SENT = "delivered to "
FAILED = "send attempt failed on "
EXHAUSTED = "gave up after "
STARTED = "producer started"


def distinct_lines(log: DataFrame) -> DataFrame:
    require_columns(log, "logged_at", "level", "fiber", "message")
    return log.select("logged_at", "level", "fiber", "message").distinct()


def delivery_report(log: DataFrame) -> DataFrame:
    """Per UTC hour: sends, failed attempts, exhausted sends and producer starts."""
    msg = F.col("message")
    return (
        distinct_lines(log)
        .groupBy(utc_hour(F.col("logged_at")).alias("hour"))
        .agg(
            F.count_if(msg.startswith(SENT)).alias("sent"),
            F.count_if(msg.startswith(FAILED)).alias("failed_attempts"),
            F.count_if(msg.startswith(EXHAUSTED)).alias("exhausted"),
            F.count_if(msg.startswith(STARTED)).alias("starts"),
        )
    )


def failure_reasons(log: DataFrame) -> DataFrame:
    """Failed attempts and exhausted sends per error class: the text after the message's
    first ': ' up to the next ':' (the exception name)."""
    msg = F.col("message")
    error_class = F.regexp_extract(msg, r"^(?s).*?: ([^:]*)", 1)
    return (
        distinct_lines(log)
        .where(msg.startswith(FAILED) | msg.startswith(EXHAUSTED))
        .groupBy(error_class.alias("error_class"))
        .agg(
            F.count_if(msg.startswith(FAILED)).alias("failed_attempts"),
            F.count_if(msg.startswith(EXHAUSTED)).alias("exhausted"),
        )
    )


def sent_revenue(log: DataFrame, topic: str = "transactions") -> DataFrame:
    """Payloads of successful sends, parsed like topic payloads, summarised per UTC day of
    logging: sends, revenue of positive amounts and zero-amount payloads."""
    prefix = f"{SENT}{topic}: "
    msg = F.col("message")
    payloads = (
        distinct_lines(log)
        .where(msg.startswith(prefix))
        .select("logged_at", F.expr(f"substring(message, {len(prefix) + 1})").alias("json"))
    )
    typed = cast_event_time(parse_transactions(payloads))
    amt = F.col("amount")
    return typed.groupBy(utc_date(F.col("logged_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.sum(F.when(amt > 0, amt.cast("long"))).alias("totalRevenue"),
        F.count_if(amt == 0).alias("zero_amount"),
    )
