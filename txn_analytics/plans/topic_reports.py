"""Named reports over the stored topic, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables as ``<name>.parquet``: ``topic_messages`` (records in the
layout of a topic source), ``user_dictionary`` and ``category_dictionary``. Every report
reads the whole topic; typed rows come from ``decode -> parse -> cast`` on the fly, and
only the envelope columns a report uses are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions import records as rec
from txn_analytics.functions.validation import filter_accepted, filter_rejected
from txn_analytics.operators import breakdowns, event_time, models, quality, sketches, summaries
from txn_analytics.sources.tables import read_envelopes, read_table

TOPIC_TABLE = "topic_messages"


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored topic records (envelope columns)."""
    return read_envelopes(spark, data_dir, TOPIC_TABLE)


def typed(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the topic with ``partition``, ``offset`` and the ``extra`` envelope
    columns; the record time is available as ``record_time``."""
    env = topic(spark, data_dir).withColumnRenamed("timestamp", "record_time")
    return rec.typed_rows(env, keep=("partition", "offset", *extra))


# --- record path -------------------------------------------------------------------------


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's time and payload text, like a console dump from the beginning."""
    return topic(spark, data_dir).select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("payload"),
    )


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text (``json``), with partition and offset."""
    return rec.decode_payload(topic(spark, data_dir))


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads parsed leniently into the six fields; the event time stays text."""
    return rec.parse_transactions(rec.decode_payload(topic(spark, data_dir)))


def cast_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows: parsed fields with the event time as a UTC instant or NULL."""
    return typed(spark, data_dir)


def filter_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with a positive amount."""
    return filter_accepted(typed(spark, data_dir))


def filter_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose amount is NULL, zero or negative (junk included)."""
    return filter_rejected(typed(spark, data_dir))


def format_audit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit line of every typed row."""
    return rec.format_audit_line(typed(spark, data_dir))


# --- summaries ---------------------------------------------------------------------------


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: accepted amounts by user, product type, event type and
    category over the whole topic, with each group's latest event time."""
    return summaries.group_summary(typed(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross accepted revenue over the whole topic (NULL when nothing is accepted)."""
    return summaries.total_revenue(typed(spark, data_dir))


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected row counts over the whole topic."""
    return summaries.validity_counts(typed(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch summary of the whole topic taken as one batch, stamped with its time."""
    return summaries.batch_summary(typed(spark, data_dir))


def daily_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch summary per UTC day of event time; undated rows form the NULL day."""
    return breakdowns.daily_batch_summary(typed(spark, data_dir))


# --- breakdowns --------------------------------------------------------------------------


def revenue_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue, rows and latest event time per user."""
    return breakdowns.revenue_by(typed(spark, data_dir), "user")


def revenue_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue, rows and latest event time per product type."""
    return breakdowns.revenue_by(typed(spark, data_dir), "productType")


def revenue_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue, rows and latest event time per event type."""
    return breakdowns.revenue_by(typed(spark, data_dir), "eventType")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue, rows and latest event time per category."""
    return breakdowns.revenue_by(typed(spark, data_dir), "category")


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue rolled up from (type, category, event type) to the grand total."""
    return breakdowns.summary_rollup(typed(spark, data_dir))


def product_type_daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue per event day with one column per product type."""
    return breakdowns.product_type_daily_pivot(typed(spark, data_dir))


def event_type_mix_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows per user and event type."""
    return breakdowns.event_type_mix_by_user(typed(spark, data_dir))


def top_users_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the highest accepted revenue."""
    return breakdowns.top_users_by_revenue(typed(spark, data_dir))


def top_categories_per_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue categories of each product type."""
    return breakdowns.top_categories_per_product_type(typed(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, rows and revenue per event day."""
    return breakdowns.daily_active_users(typed(spark, data_dir))


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per event day from a HyperLogLog sketch per day."""
    return breakdowns.approx_distinct_users_daily(typed(spark, data_dir))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last accepted event time and active days per user."""
    return breakdowns.user_first_last_seen(typed(spark, data_dir))


def rejection_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected rows and the rejected share per user."""
    return breakdowns.rejection_rate_by_user(typed(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted amounts in buckets of width 100."""
    return breakdowns.amount_histogram(typed(spark, data_dir))


def amount_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category."""
    return breakdowns.amount_percentiles_by_category(typed(spark, data_dir))


# --- event time --------------------------------------------------------------------------


def event_time_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue per one-hour event-time window, late rows included."""
    return event_time.hourly_revenue(typed(spark, data_dir))


def sliding_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted revenue in one-hour windows starting every 15 minutes."""
    return event_time.sliding_revenue(typed(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions of activity split by 30-minute gaps of event time."""
    return event_time.user_sessions(typed(spark, data_dir))


def event_time_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated over an hour before, or over five minutes after, their record time."""
    return event_time.event_time_skew(typed(spark, data_dir, extra=("record_time",)))


def event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of record time minus event time per topic partition."""
    return event_time.event_delay_quantiles(typed(spark, data_dir, extra=("record_time",)))


# --- data quality ------------------------------------------------------------------------


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per reason."""
    return quality.rejection_reasons(typed(spark, data_dir))


def unparseable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload yields no field, with key and payload text."""
    return quality.unparseable_payloads(typed(spark, data_dir, extra=("key", "value")))


def bad_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose event-time text is present but names no instant."""
    return quality.bad_event_times(parse_transactions(spark, data_dir))


def category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows whose category is not listed under their product type."""
    categories = read_table(spark, data_dir, "category_dictionary")
    return quality.category_mismatches(typed(spark, data_dir), categories)


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of accepted rows missing from the user dictionary."""
    users = read_table(spark, data_dir, "user_dictionary")
    return quality.unknown_users(typed(spark, data_dir), users)


def transactions_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows dated before their user joined the dictionary."""
    users = read_table(spark, data_dir, "user_dictionary")
    return quality.transactions_before_registration(typed(spark, data_dir), users)


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose message key differs from the payload's user."""
    env = topic(spark, data_dir)
    parsed = rec.parse_transactions(rec.decode_payload(env, keep=("partition", "offset", "key")))
    return quality.key_payload_mismatch(parsed)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload member names outside the six-field schema, with record counts."""
    return quality.payload_schema_drift(rec.decode_payload(topic(spark, data_dir)))


def payload_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON types each payload member arrives with, and since when."""
    records = topic(spark, data_dir).withColumnRenamed("timestamp", "record_time")
    return quality.payload_type_drift(rec.decode_payload(records, keep=("record_time",)))


def redelivered_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once in a partition."""
    return quality.redelivered_payloads(topic(spark, data_dir))


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with repeated deliveries dropped (the first offset kept)."""
    return quality.dedupe_redeliveries(topic(spark, data_dir))


def hourly_record_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes, keyless and unparseable records per UTC hour of record time."""
    rows = typed(spark, data_dir, extra=("key", "value", "record_time"))
    return quality.hourly_record_volume(rows)


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset and time ranges, keyless and distinct keys."""
    return quality.partition_offset_ranges(topic(spark, data_dir))


# --- sketches, statistics and models ------------------------------------------------------


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least 1% of accepted rows, from a sketch of fixed size."""
    rows = filter_accepted(typed(spark, data_dir)).where(F.col("user").isNotNull())
    return sketches.heavy_hitters(rows, "user", share=0.01)


def amount_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows over three standard deviations from their category's mean."""
    return models.amount_outlier_scores(typed(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through each product type's daily revenue in March 2026."""
    return models.daily_revenue_trend(typed(spark, data_dir))


def user_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered by their spending shares across dictionary categories."""
    categories = read_table(spark, data_dir, "category_dictionary")
    return models.user_spend_clusters(typed(spark, data_dir), categories)


def chargeback_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out transactions scored by a chargeback model trained on the rest."""
    return models.chargeback_risk_model(typed(spark, data_dir))


def net_revenue_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net (purchases minus refunds and chargebacks) accepted revenue per user."""
    return breakdowns.net_revenue_by_user(typed(spark, data_dir))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition and day: volume, keyless records, keys and the hottest key's share."""
    return quality.partition_key_skew(topic(spark, data_dir))
