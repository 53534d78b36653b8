"""Revenue breakdowns over accepted typed rows.

All of them are one aggregation pass with partial aggregation before the shuffle, so a user
or category holding a large share of the rows is combined map-side and never lands whole
in one task. Keys compare exactly as text; NULL forms its own group unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txn_analytics.functions.timefmt import utc_date
from txn_analytics.functions.validation import filter_accepted, is_accepted
from txn_analytics.operators.summaries import batch_summary_by
from txn_analytics.schema import EVENT_TYPES, PRODUCT_TYPES, require_columns


def _amount():
    return F.col("amount").cast("long")


def revenue_by(typed: DataFrame, key: str) -> DataFrame:
    """Gross revenue, row count and latest event time of accepted rows per value of ``key``."""
    require_columns(typed, key, "amount", "timestamp")
    return (
        filter_accepted(typed)
        .groupBy(key)
        .agg(
            F.sum(_amount()).alias("totalAmount"),
            F.count(F.lit(1)).alias("transactions"),
            F.max("timestamp").alias("transactionRegisteredAt"),
        )
    )


def summary_rollup(typed: DataFrame) -> DataFrame:
    """Totals at four levels: (productType, category, eventType), (productType, category),
    productType, and the grand total.

    ``level`` counts the rolled-up columns, which tells a rolled-up NULL from a NULL key.
    """
    require_columns(typed, "productType", "category", "eventType", "amount")
    return (
        filter_accepted(typed)
        .rollup("productType", "category", "eventType")
        .agg(
            F.bit_count(F.grouping_id()).cast("int").alias("level"),
            F.sum(_amount()).alias("totalAmount"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .select("productType", "category", "eventType", "level", "totalAmount", "transactions")
    )


def product_type_daily_pivot(typed: DataFrame) -> DataFrame:
    """Accepted revenue per UTC event day, one column per product type plus ``other``.

    A conditional sum per column pivots in the same pass as the aggregation; each column is
    NULL when the day has no such row.
    """
    require_columns(typed, "productType", "amount", "timestamp")
    pt = F.col("productType")
    known = pt.isin(*PRODUCT_TYPES)
    cols = [F.sum(F.when(pt == p, _amount())).alias(p) for p in PRODUCT_TYPES]
    other = F.sum(F.when(~F.coalesce(known, F.lit(False)), _amount())).alias("other")
    return (
        filter_accepted(typed)
        .where(F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(*cols, other)
    )


def event_type_mix_by_user(typed: DataFrame) -> DataFrame:
    """Per user, accepted rows under each event type; ``other`` takes every other value."""
    require_columns(typed, "user", "eventType", "amount")
    et = F.col("eventType")
    known = F.coalesce(et.isin(*EVENT_TYPES), F.lit(False))
    return (
        filter_accepted(typed)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(*[F.count_if(et == e).alias(e) for e in EVENT_TYPES], F.count_if(~known).alias("other"))
    )


def top_users_by_revenue(typed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the highest accepted revenue, ties by user text ascending.

    Revenue is aggregated first; the top-n then runs as a per-partition top-n plus a merge
    (no global sort), and only ``n`` rows are ranked at the end.
    """
    require_columns(typed, "user", "amount")
    per_user = (
        filter_accepted(typed)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.sum(_amount()).alias("totalAmount"))
    )
    order = [F.col("totalAmount").desc(), F.col("user").asc()]
    top = per_user.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user", "totalAmount"
    )


def top_categories_per_product_type(typed: DataFrame, n: int = 3) -> DataFrame:
    """For each known product type, its ``n`` categories with the highest accepted revenue.

    Categories of any text count, those of other product types included; ties go to the
    smaller category text. The ranking window sees one row per (type, category) only.
    """
    require_columns(typed, "productType", "category", "amount")
    per_cat = (
        filter_accepted(typed)
        .where(F.col("productType").isin(*PRODUCT_TYPES) & F.col("category").isNotNull())
        .groupBy("productType", "category")
        .agg(F.sum(_amount()).alias("totalAmount"))
    )
    w = Window.partitionBy("productType").orderBy(F.col("totalAmount").desc(), F.col("category"))
    return (
        per_cat.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("productType", "rank", "category", "totalAmount")
    )


def daily_active_users(typed: DataFrame) -> DataFrame:
    """Per UTC event day: distinct users (exact), accepted rows and revenue."""
    require_columns(typed, "user", "amount", "timestamp")
    return (
        filter_accepted(typed)
        .where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(
            F.count_distinct("user").alias("users"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum(_amount()).alias("totalAmount"),
        )
    )


def approx_distinct_users_daily(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event day, distinct users estimated with a HyperLogLog++ sketch per day.

    Sketches merge across tasks, so memory per day is fixed however many users there are.
    """
    require_columns(typed, "user", "amount", "timestamp")
    return (
        filter_accepted(typed)
        .where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("user", rsd).alias("users"))
    )


def user_first_last_seen(typed: DataFrame) -> DataFrame:
    """Per user: first and last accepted event time and the number of active UTC days."""
    require_columns(typed, "user", "amount", "timestamp")
    ts = F.col("timestamp")
    return (
        filter_accepted(typed)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.min(ts).alias("first_seen"),
            F.max(ts).alias("last_seen"),
            F.count_distinct(utc_date(ts)).alias("active_days"),
        )
    )


def daily_batch_summary(typed: DataFrame) -> DataFrame:
    """The batch summary per UTC event day; rows without an event time form the NULL day."""
    require_columns(typed, "amount", "timestamp")
    return batch_summary_by(typed.withColumn("day", utc_date(F.col("timestamp"))), ["day"])


def rejection_rate_by_user(typed: DataFrame) -> DataFrame:
    """Per user: accepted and rejected rows and the rejected share."""
    require_columns(typed, "user", "amount")
    return (
        typed.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count_if(is_accepted()).alias("accepted"), F.count_if(~is_accepted()).alias("rejected"))
        .withColumn(
            "rejected_share",
            F.col("rejected").cast("double") / (F.col("accepted") + F.col("rejected")),
        )
    )


def amount_histogram(typed: DataFrame, width: int = 100) -> DataFrame:
    """Accepted amounts in buckets ``[k * width, (k + 1) * width)``: rows and amount per bucket."""
    require_columns(typed, "amount")
    bucket = (F.floor(F.col("amount") / width) * width).cast("int")
    return (
        filter_accepted(typed)
        .groupBy(bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(_amount()).alias("totalAmount"))
    )


def amount_percentiles_by_category(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of accepted amounts per category.

    Quantile sketches (Greenwald-Khanna) merge across tasks; every returned value is an
    amount of the group, with rank error about ``1 / accuracy`` of the group size.
    """
    require_columns(typed, "category", "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        filter_accepted(typed)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "category",
            "records",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def net_revenue_by_user(typed: DataFrame) -> DataFrame:
    """Per user over accepted rows: gross revenue (every event type adds), the amounts of
    purchases, refunds and chargebacks, and net = purchases - refunds - chargebacks.

    Inquiries and unknown event types count in gross only. One conditional aggregate.
    """
    require_columns(typed, "user", "eventType", "amount")
    et = F.col("eventType")

    def part(name: str):
        return F.coalesce(F.sum(F.when(et == name, _amount())), F.lit(0).cast("long"))

    return (
        filter_accepted(typed)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.sum(_amount()).alias("gross"),
            part("purchase").alias("purchases"),
            part("refund").alias("refunds"),
            part("chargeback").alias("chargebacks"),
        )
        .withColumn("net", F.col("purchases") - F.col("refunds") - F.col("chargebacks"))
    )
