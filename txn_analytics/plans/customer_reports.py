"""Reports on how customers stay, buy and return goods, each ``(spark, data_dir) -> DataFrame``.

They read ``topic_messages`` and, for what shop customers buy and return, ``checkout_messages``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.functions.records import typed_rows
from txn_analytics.operators import customers
from txn_analytics.plans.topic_reports import TOPIC_TABLE, typed
from txn_analytics.session import new_run_dir
from txn_analytics.sources.tables import read_envelopes, table_path
from txn_analytics.sources.topic import TopicSource
from txn_analytics.streaming import activity, velocity


def active_users_by_span(
    spark: SparkSession, data_dir: str, path: str | None = None, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Weekly and monthly active users for every day, from stored daily sketches.

    ``path`` names lasting sketches, to which only new records are added; without it they are new
    ones below the session's shared folder. The answer is read from the sketches alone.
    """
    path = path or new_run_dir(spark, "active-users")
    activity.update_sketches(spark, TopicSource(path=table_path(data_dir, TOPIC_TABLE)), path)
    return customers.active_users_by_span(activity.read_sketches(spark, path), spans)


def live_velocity_alerts(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Users who paid more than ``limit`` times within an hour, one alert per user and day, raised
    while the topic is streamed."""
    root = new_run_dir(spark, "velocity-alerts")
    source = TopicSource(path=table_path(data_dir, TOPIC_TABLE))
    velocity.start_velocity_alerts(
        spark, source, f"{root}/alerts", f"{root}/_checkpoint", limit, available_now=True
    ).awaitTermination()
    return velocity.read_alerts(spark, f"{root}/alerts")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of users' first payment, the share of them active in each later week."""
    return customers.user_retention_cohorts(typed(spark, data_dir))


def category_cross_sell(spark: SparkSession, data_dir: str, least: float = 0.02) -> DataFrame:
    """Categories that shop customers buy together, as rules for offering one more."""
    return customers.category_cross_sell(typed_rows(read_envelopes(spark, data_dir, "checkout_messages")), least)


def purchase_reversal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day, the share of purchases refunded or charged back by each age."""
    rows = [typed_rows(read_envelopes(spark, data_dir, table), keep=()) for table in (TOPIC_TABLE, "checkout_messages")]
    return customers.purchase_reversal_rates(rows[0].unionAll(rows[1]))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's revenue changed after it was first reported, as late payments arrived."""
    return customers.revenue_restatements(typed(spark, data_dir, extra=("record_time",)))
