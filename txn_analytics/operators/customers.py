"""How customers stay, buy and return goods: active users, cohorts, baskets and reversals."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txn_analytics.functions.timefmt import MICROS_PER_HOUR, utc_date
from txn_analytics.functions.validation import filter_accepted
from txn_analytics.operators.payments import dated_payments, reversal_matching
from txn_analytics.schema import require_columns

SKETCH_LOG_SIZE = 14  # a standard error of 0.8%, in at most 16 KB a day


def daily_user_sketches(typed: DataFrame) -> DataFrame:
    """Per UTC day of event time, a sketch of the distinct users with accepted rows: ``day, users``.

    Sketches of a day can be merged, and a user that is in several of them counts once.
    """
    return (
        dated_payments(typed)
        .groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(F.hll_sketch_agg("user", SKETCH_LOG_SIZE).alias("users"))
    )


def merged_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch per group of ``keys``, of the users in any of the group's sketches."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("users").alias("users"))


def active_users_by_span(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Per stored day and span, the approximate number of users active on that day or on the
    ``span_days - 1`` days before it. Days that have no users of their own give no row."""
    days = sketches.select("day").distinct()
    lengths = F.explode(F.array(*[F.lit(int(n)) for n in spans])).alias("span_days")
    counted_on = F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("day")
    spread = sketches.select("day", "users", lengths).select(counted_on, "span_days", "users")
    return merged_sketches(spread.join(days, "day"), "day", "span_days").select(
        "day", "span_days", F.hll_sketch_estimate("users").alias("users")
    )


def user_retention_cohorts(typed: DataFrame) -> DataFrame:
    """Per week of users' first payment and number of weeks since, the users active again.

    Weeks begin on Monday, 00:00 UTC. Rows are reduced to one per user and active week before
    a user's weeks are brought together, so no user is too large for a task.
    """
    day = utc_date(F.col("timestamp"))
    active = dated_payments(typed).select("user", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user"))
    counts = (
        active.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user is active in the first week of their cohort.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share")
    )


def category_cross_sell(typed: DataFrame, least: float = 0.02) -> DataFrame:
    """Rules from categories that users bought to one they also bought.

    A user's basket is the set of categories of their accepted purchases. Sets of categories that
    at least the share ``least`` of all baskets hold are found by frequent-pattern growth.
    ``confidence`` is the share of baskets with ``bought`` that also hold ``also``, and ``lift``
    how many times that is the share among all baskets.
    """
    require_columns(typed, "user", "eventType", "category", "amount")
    schema = "bought array<string>, also string, users long, confidence double, lift double"
    bought = (
        filter_accepted(typed)
        .where((F.col("eventType") == "purchase") & F.col("user").isNotNull() & F.col("category").isNotNull())
        .select("user", "category")
        .distinct()
    )
    baskets = bought.groupBy("user").agg(F.collect_list("category").alias("items")).select("items").persist()
    try:
        n = baskets.count()
        if not n:
            return typed.sparkSession.createDataFrame([], schema)
        fewest = max(1, -int(-Fraction(str(least)) * n // 1))  # exactly the share is enough
        model = FPGrowth(itemsCol="items", minSupport=(fewest - 0.5) / n, minConfidence=0.0).fit(baskets)
        return model.associationRules.select(
            F.array_sort("antecedent").alias("bought"),
            F.get("consequent", F.lit(0)).alias("also"),
            F.round(F.col("support") * n).cast("long").alias("users"),
            "confidence",
            "lift",
        )
    finally:
        baskets.unpersist()


def purchase_reversal_rates(typed: DataFrame) -> DataFrame:
    """Per purchase day and kind of reversal, how many purchases were reversed at each age in whole
    days, and the share of the day's purchases reversed up to that age."""
    purchases = (
        dated_payments(typed)
        .where("eventType = 'purchase'")
        .select("user", "productType", "category", "amount", "timestamp")
        .distinct()
        .groupBy(utc_date(F.col("timestamp")).alias("purchase_day"))
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    age = F.floor((F.unix_micros("reversed_at") - F.unix_micros("purchased_at")) / F.lit(24 * MICROS_PER_HOUR)).cast("int")
    reversals = (
        reversal_matching(typed)
        .where(F.col("purchased_at").isNotNull())
        .groupBy(utc_date(F.col("purchased_at")).alias("purchase_day"), "eventType", age.alias("age_days"))
        .agg(F.count(F.lit(1)).alias("reversals"))
    )
    up_to = Window.partitionBy("purchase_day", "eventType").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return reversals.join(purchases, "purchase_day").select(
        "purchase_day", "eventType", "age_days", "purchases", "reversals",
        (F.sum("reversals").over(up_to) / F.col("purchases")).alias("share"),
    )


def revenue_restatements(typed: DataFrame) -> DataFrame:
    """Per event day and day of report (UTC date of ``record_time``), the accepted rows that came in,
    their revenue, and the event day's whole revenue as known at the end of that day."""
    require_columns(typed, "amount", "timestamp", "record_time")
    changes = (
        filter_accepted(typed)
        .where(F.col("timestamp").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("event_day"), utc_date(F.col("record_time")).alias("reported_day"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("amount").cast("long")).alias("change"))
    )
    known = Window.partitionBy("event_day").orderBy("reported_day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("totalRevenue", F.sum("change").over(known))
