"""Checks on typed transactions before they are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.records import (
    decode_payload,
    event_time,
    parse_transactions,
    payload_json,
)
from txn_analytics.schema import TRANSACTION_FIELDS, require_columns


def outbound_checks(rows: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Rows failing each check (a row may fail several): ``zero_amount`` (amount not above
    0), ``category_mismatch`` ((productType, category) not in the category dictionary) and
    ``unknown_user`` (user not in the user dictionary); all three rows always present.

    For the user check rows are first collapsed to distinct users with their row counts, so the join with the user
    dictionary sees each user once, however skewed the rows are.
    """
    require_columns(rows, "user", "productType", "category", "amount")
    pairs = categories.select(
        F.col("product_type").alias("productType"), "category", F.lit(True).alias("_known_pair")
    ).distinct()
    flagged = rows.join(pairs, ["productType", "category"], "left")
    row_checks = flagged.agg(
        F.count_if(~F.coalesce(F.col("amount") > 0, F.lit(False))).alias("zero_amount"),
        F.count_if(F.col("_known_pair").isNull()).alias("category_mismatch"),
    ).select(
        F.stack(
            F.lit(2),
            F.lit("zero_amount"),
            F.col("zero_amount"),
            F.lit("category_mismatch"),
            F.col("category_mismatch"),
        ).alias("check_name", "rows")
    )
    per_user = rows.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    known = users.select(F.col("user").alias("_known"))
    # The condition on the count keeps the anti-join above the aggregation (one row per user).
    unknown = per_user.join(
        known, (per_user["user"] == known["_known"]) & (per_user["n"] > 0), "left_anti"
    ).agg(
        F.lit("unknown_user").alias("check_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
    )
    return row_checks.unionByName(unknown)


def roundtrip_mismatches(rows: DataFrame) -> DataFrame:
    """Encode typed rows as topic values, parse them back and count the rows whose six
    fields changed (NULL compared as a value).

    Originals and their encoding travel in the same row, so the comparison needs no join;
    the only shuffle-free aggregate is the final count.
    """
    require_columns(rows, *TRANSACTION_FIELDS)
    originals = [f"orig_{f}" for f in TRANSACTION_FIELDS]
    with_value = rows.select(
        *[F.col(f).alias(o) for f, o in zip(TRANSACTION_FIELDS, originals)],
        payload_json().cast("binary").alias("value"),
    )
    parsed = parse_transactions(decode_payload(with_value, keep=originals))
    back = parsed.withColumn("timestamp", event_time(F.col("timestamp")))
    same = reduce(
        lambda a, b: a & b,
        [F.col(f).eqNullSafe(F.col(o)) for f, o in zip(TRANSACTION_FIELDS, originals)],
    )
    return back.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~same).alias("mismatched"))
