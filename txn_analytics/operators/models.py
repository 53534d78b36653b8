"""Statistics and models over accepted transactions.

* ``amount_outlier_scores``: z-scores against per-category mean and deviation.
* ``daily_revenue_trend``: least-squares line per product type through daily revenue.
* ``user_spend_clusters``: k-means over each user's spending shares by category.
* ``chargeback_risk_model``: logistic regression scoring the chance of a chargeback.

All statistics are algebraic aggregates computed in one pass with partial aggregation;
the models are Spark ML estimators, trained on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.timefmt import utc_date
from txn_analytics.functions.validation import filter_accepted
from txn_analytics.schema import PRODUCT_TYPES, require_columns


def amount_outlier_scores(typed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Accepted rows whose amount is more than ``threshold`` population standard deviations
    from the mean of its category (categories with zero deviation give no rows).

    Mean and deviation come from one aggregate per category, joined back to the rows.
    """
    require_columns(typed, "partition", "offset", "category", "amount")
    rows = filter_accepted(typed).where(F.col("category").isNotNull())
    stats = rows.groupBy("category").agg(
        F.avg(F.col("amount").cast("double")).alias("mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("sd"),
    ).where(F.col("sd") > 0)
    z = (F.col("amount") - F.col("mean")) / F.col("sd")
    return (
        rows.join(stats, ["category"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("partition", "offset", "category", "amount", "z")
    )


def daily_revenue_trend(
    typed: DataFrame, first_day: dt.date = dt.date(2026, 3, 1), days: int = 30
) -> DataFrame:
    """Ordinary least-squares line through each product type's daily accepted revenue.

    Days with no revenue count as 0 at their index, so the fit needs only two sums per
    type: ``sum(y)`` and ``sum(x * y)`` over the rows (x = day index); the sums over x are
    fixed by ``days``. All four product types are returned.
    """
    require_columns(typed, "productType", "amount", "timestamp")
    day_index = F.datediff(utc_date(F.col("timestamp")), F.lit(first_day))
    rows = filter_accepted(typed).where(
        F.col("productType").isin(*PRODUCT_TYPES) & day_index.between(0, days - 1)
    )
    sums = rows.groupBy("productType").agg(
        F.sum(F.col("amount").cast("double")).alias("sy"),
        F.sum(F.col("amount").cast("double") * day_index).alias("sxy"),
    )
    n = float(days)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    spark = typed.sparkSession
    types = spark.createDataFrame([(p,) for p in PRODUCT_TYPES], "productType string")
    sy = F.coalesce(F.col("sy"), F.lit(0.0))
    sxy = F.coalesce(F.col("sxy"), F.lit(0.0))
    slope = (F.lit(n) * sxy - F.lit(sx) * sy) / F.lit(n * sxx - sx * sx)
    return (
        types.join(sums, ["productType"], "left")
        .withColumn("slope", slope)
        .select(
            "productType",
            "slope",
            ((sy - F.col("slope") * F.lit(sx)) / F.lit(n)).alias("intercept"),
            F.lit(days).cast("int").alias("days"),
        )
    )


# Length of the vectors that hold a user's shares; categories are hashed to a place in them.
SHARE_FEATURES = 1024

CLUSTER_SCHEMA = "user string, cluster int, totalAmount bigint, top_category string, top_share double"


def spend_shares(typed: DataFrame, categories: DataFrame, features: int = SHARE_FEATURES) -> DataFrame:
    """Per user: accepted revenue, the category with the largest share of it, that share, and
    all shares as a vector. Categories that are not listed count as ``other``, NULL included.

    Rows are summed per user and category first, so a busy user is combined before the shuffle
    and any number of categories will do.
    """
    require_columns(typed, "user", "category", "amount")
    listed = categories.select("category", F.lit(True).alias("listed")).where(F.col("category").isNotNull()).distinct()
    sums = (
        filter_accepted(typed)
        .where(F.col("user").isNotNull())
        .groupBy("user", "category")
        .agg(F.sum(F.col("amount").cast("double")).alias("amount"))
        .join(listed, ["category"], "left")
        .groupBy("user", F.when(F.col("listed"), F.col("category")).otherwise("other").alias("category"))
        .agg(F.sum("amount").alias("amount"))
    )
    place = F.pmod(F.xxhash64("category"), F.lit(features)).cast("int")
    places = sums.groupBy("user", place.alias("place")).agg(
        F.sum("amount").alias("amount"), F.max(F.struct("amount", "category")).alias("top")
    )
    per_user = places.groupBy("user").agg(
        F.sum("amount").alias("total"),
        F.max("top").alias("top"),
        F.map_from_entries(F.collect_list(F.struct("place", "amount"))).alias("amounts"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(features - 1)),
        lambda i: F.coalesce(F.try_element_at("amounts", i), F.lit(0.0)) / F.col("total"),
    )
    rows = per_user.select(
        "user",
        F.col("total").cast("long").alias("totalAmount"),
        F.col("top.category").alias("top_category"),
        (F.col("top.amount") / F.col("total")).alias("top_share"),
        array_to_vector(shares).alias("shares"),
    )
    # The assembler stores the mostly empty vectors sparsely; the hint spares it a look at the rows.
    sized = VectorSizeHint(inputCol="shares", size=features, handleInvalid="optimistic").transform(rows)
    return VectorAssembler(inputCols=["shares"], outputCol="features").transform(sized).drop("shares")


def user_spend_clusters(
    typed: DataFrame, categories: DataFrame, k: int = 6, seed: int = 42
) -> DataFrame:
    """Spending profiles: users clustered by k-means on their category shares.

    Returns per user the cluster, total accepted revenue and the category with the largest
    share, among those of the category dictionary and ``other``.
    """
    features = spend_shares(typed, categories).persist(StorageLevel.MEMORY_AND_DISK)
    users = features.count()
    if users == 0:
        return features.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    # k-means needs at least two clusters and as many points as clusters.
    if users < 2:
        clustered = features.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=max(2, min(k, users)), seed=seed, featuresCol="features", predictionCol="cluster")
        clustered = model.fit(features).transform(features)
    return clustered.select("user", F.col("cluster").cast("int").alias("cluster"), "totalAmount", "top_category", "top_share")


def _holdout(cols: list[str], test_share: float) -> Column:
    """Deterministic split by a hash of the record id, independent of partitioning."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(1000)) < int(test_share * 1000)


def chargeback_risk_model(
    typed: DataFrame, test_share: float = 0.2, features: int = 1 << 18
) -> DataFrame:
    """Train logistic regression on hashed user, product type and category plus the log
    amount, and score held-out rows.

    Returns the held-out rows with ``chargeback_probability``; :func:`area_under_roc` rates
    them. Hashing keeps the feature space fixed however many users there are.
    """
    require_columns(typed, "partition", "offset", "user", "productType", "category", "amount", "eventType")
    rows = (
        filter_accepted(typed)
        .select(
            "partition",
            "offset",
            F.coalesce("user", F.lit("")).alias("user"),
            F.coalesce("productType", F.lit("")).alias("productType"),
            F.coalesce("category", F.lit("")).alias("category"),
            "amount",
            F.log1p(F.col("amount").cast("double")).alias("log_amount"),
            (F.col("eventType") == "chargeback").cast("double").alias("label"),
        )
        .where(F.col("label").isNotNull())
        .withColumn("holdout", _holdout(["partition", "offset"], test_share))
    )
    hasher = FeatureHasher(
        inputCols=["user", "productType", "category", "log_amount"],
        categoricalCols=["user", "productType", "category"],
        outputCol="features",
        numFeatures=features,
    )
    train = rows.where(~F.col("holdout"))
    held = rows.where(F.col("holdout"))
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    if stats["n"] == 0 or stats["rate"] in (0.0, 1.0):
        # Nothing to learn from: every held-out row gets the training base rate.
        rate = float(stats["rate"] or 0.0)
        return held.select(
            "partition", "offset", "user", "productType", "category", "amount",
            F.col("label").cast("int").alias("is_chargeback"),
            F.lit(rate).alias("chargeback_probability"),
        )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[hasher, lr]).fit(train)
    return model.transform(held).select(
        "partition",
        "offset",
        "user",
        "productType",
        "category",
        "amount",
        F.col("label").cast("int").alias("is_chargeback"),
        vector_to_array("probability")[1].alias("chargeback_probability"),
    )


def area_under_roc(scored: DataFrame) -> float:
    """How well the scores of :func:`chargeback_risk_model` rank chargebacks above other rows."""
    labelled = scored.select(F.col("is_chargeback").cast("double").alias("label"), "chargeback_probability")
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="chargeback_probability").evaluate(labelled)

