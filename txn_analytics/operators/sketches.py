"""Frequent items from Spark's built-in sketch, whose size is fixed whatever the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED_ITEMS = 10_000
MARGIN = 0.0025  # share of the rows by which an estimate may fall short


def heavy_hitters(items: DataFrame, col: str, share: float = 0.01, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Items holding at least ``share`` of the rows, with estimated counts.

    An item is returned if its estimate reaches ``share - MARGIN`` of the rows, so none with
    an exact share of at least ``share`` is missed. At most ``1 / (share - MARGIN)`` items can
    qualify, which bounds how many are asked for.
    """
    wanted = int(1.5 / (share - MARGIN))
    found = items.select(F.col(col).cast("string").alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(item, {wanted}, {tracked})").alias("top")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= (share - MARGIN) * F.col("n"))
        .select(F.col("item").alias(col), F.col("count").alias("records"))
    )
