"""Validity of a typed row. Only the amount decides: a positive amount is accepted.

Accepted and rejected are complements built from one predicate, so every row falls on
exactly one side, NULL amounts (and so all junk) included on the rejected side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.records import all_fields_null
from txn_analytics.schema import require_columns


def is_accepted(amount: Column | None = None) -> Column:
    """``amount > 0`` as a never-NULL boolean."""
    a = F.col("amount") if amount is None else amount
    return F.coalesce(a > 0, F.lit(False))


def filter_accepted(typed: DataFrame) -> DataFrame:
    """Rows with a positive amount; other fields may be NULL or inconsistent."""
    require_columns(typed, "amount")
    return typed.where(F.col("amount") > 0)


def filter_rejected(typed: DataFrame) -> DataFrame:
    """Rows whose amount is NULL, zero or negative: the complement of ``filter_accepted``."""
    require_columns(typed, "amount")
    return typed.where(~is_accepted())


def rejection_reason() -> Column:
    """Why a row is rejected, or NULL when it is accepted.

    ``unparseable`` (no field at all), ``amount_missing`` (amount NULL for any other cause:
    absent, null, quoted, fractional, out of range, misnamed), ``amount_zero``,
    ``amount_negative``.
    """
    a = F.col("amount")
    return (
        F.when(all_fields_null(), F.lit("unparseable"))
        .when(a.isNull(), F.lit("amount_missing"))
        .when(a == 0, F.lit("amount_zero"))
        .when(a < 0, F.lit("amount_negative"))
    )
