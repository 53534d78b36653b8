"""Synthetic transactions drawn from the dictionaries, reproducible for a seed.

Row ``i`` depends only on ``(seed, i)``: every draw is a 64-bit hash of the seed, a field
tag and the id, reduced to the size of its domain. The same parameters therefore give the
same rows however the ids are partitioned, in a table or spread over stream batches.

* user: uniform over the user dictionary (its users numbered in text order),
* productType, eventType: uniform over the four values each,
* category: uniform over the categories the category dictionary lists for the drawn type,
* amount: 0 with probability 0.1, else uniform on 1..1000,
* timestamp: ``t0 + i * interval``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators.ordering import with_dense_index
from txn_analytics.schema import EVENT_TYPES, PRODUCT_TYPES

DEFAULT_INTERVAL_SECONDS = 10.0
ZERO_AMOUNT_SHARE_PER_10 = 1  # one draw in ten makes the amount 0
MAX_AMOUNT = 1000


def _draw(seed: int, tag: str, n: int | Column) -> Column:
    """A uniform integer in ``[0, n)`` for the current row's ``id``."""
    size = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("id")), size.cast("long"))


class Dictionaries:
    """The user and category dictionaries prepared for drawing.

    ``users`` gets a dense index in user-text order (distributed numbering, no collect);
    categories are grouped per product type into a sorted list (a few dozen rows).
    """

    def __init__(self, users: DataFrame, categories: DataFrame) -> None:
        self.users = with_dense_index(users.select("user").distinct(), ["user"], "user_idx").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self.user_count = self.users.count()
        if self.user_count == 0:
            raise ValueError("the user dictionary is empty")
        self.categories = categories.groupBy(F.col("product_type").alias("productType")).agg(
            F.array_sort(F.collect_list("category")).alias("choices")
        )
        present = {
            r["productType"]: r["n"]
            for r in self.categories.select("productType", F.size("choices").alias("n")).collect()
        }
        empty = [p for p in PRODUCT_TYPES if not present.get(p)]
        if empty:
            raise ValueError(f"the category dictionary lists nothing for {empty}")


def draw_transactions(
    ids: DataFrame,
    dictionaries: Dictionaries,
    seed: int,
    t0: dt.datetime,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Transactions for the ``id`` column of ``ids`` (other columns are kept)."""
    pts = F.array(*[F.lit(p) for p in PRODUCT_TYPES])
    ets = F.array(*[F.lit(e) for e in EVENT_TYPES])
    start_us = int(t0.replace(tzinfo=t0.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    step_us = int(round(interval_seconds * 1_000_000))
    amount = F.when(_draw(seed, "zero", 10) < ZERO_AMOUNT_SHARE_PER_10, F.lit(0)).otherwise(
        _draw(seed, "amount", MAX_AMOUNT) + 1
    )
    # Users are looked up first: only ids move between tasks, and the other fields are drawn after that.
    # A task's share of the dictionary fits in memory, so a table's many rows need no sorting.
    users = dictionaries.users if ids.isStreaming else dictionaries.users.hint("shuffle_hash")
    with_user = ids.withColumn("user_idx", _draw(seed, "user", dictionaries.user_count)).join(users, ["user_idx"])
    drawn = with_user.select(
        *ids.columns,
        "user",
        F.element_at(pts, (_draw(seed, "productType", len(PRODUCT_TYPES)) + 1).cast("int")).alias("productType"),
        F.element_at(ets, (_draw(seed, "eventType", len(EVENT_TYPES)) + 1).cast("int")).alias("eventType"),
        amount.cast("int").alias("amount"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us)).alias("timestamp"),
    )
    out = drawn.join(F.broadcast(dictionaries.categories), ["productType"]).withColumn(
        "category",
        F.element_at("choices", (_draw(seed, "category", F.size("choices")) + 1).cast("int")),
    )
    keep = [c for c in ids.columns if c != "id"]
    return out.select(
        "id", *keep, "user", "productType", "eventType", "category", "amount", "timestamp"
    )


def generate_transactions(
    spark: SparkSession,
    n: int,
    dictionaries: Dictionaries,
    seed: int = 0,
    t0: dt.datetime | None = None,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """A table of ``n`` transactions with ids ``0..n-1``."""
    t0 = t0 or dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return draw_transactions(spark.range(n), dictionaries, seed, t0, interval_seconds)


def generate_stream(
    spark: SparkSession,
    rows_per_batch: int,
    dictionaries: Dictionaries,
    seed: int = 0,
    t0: dt.datetime | None = None,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """An unbounded stream: batch ``k`` carries ids ``k*r .. k*r + r - 1`` (``r`` =
    ``rows_per_batch``), drawn exactly as ``generate_transactions`` draws them, plus
    ``batch_id``. Pace it with a processing-time trigger of ``r * interval``."""
    t0 = t0 or dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ids = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
        .select(F.col("value").alias("id"))
        .withColumn("batch_id", F.floor(F.col("id") / rows_per_batch).cast("long"))
    )
    return draw_transactions(ids, dictionaries, seed, t0, interval_seconds).select(
        "batch_id", "id", "user", "productType", "eventType", "category", "amount", "timestamp"
    )
