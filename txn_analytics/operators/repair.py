"""Recovering amounts of rejected records that were readable but quoted or misnamed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.functions.records import one_json_array
from txn_analytics.schema import TRANSACTION_FIELDS, require_columns

MAX_AMOUNT = 2**31 - 1


def recovered_amount(payload: Column) -> Column:
    """The positive 32-bit amount of a payload whose amount is text made of digits, or stands
    under a name in other letter case; NULL if there is none or several could be meant."""
    objects = one_json_array(payload, T.ArrayType(T.MapType(T.StringType(), T.StringType())))

    def amount(found: Column) -> Column:
        members = F.map_entries(F.when(F.size(found) == 1, F.get(found, F.lit(0))))
        exact = F.filter(members, lambda m: m["key"] == "amount")
        alike = F.filter(members, lambda m: m["key"].rlike(r"(?i)\Aamount\z"))
        source = F.when(F.size(exact) > 0, exact).otherwise(alike)
        text = F.when(F.size(source) == 1, F.get(source, F.lit(0))["value"])
        number = F.regexp_extract(text, r"\A0*([0-9]{1,10})\z", 1).try_cast("long")
        return F.when(number.between(1, MAX_AMOUNT), number).cast("int")

    return F.element_at(F.transform(F.array(objects), amount), 1)


def repair_amounts(typed: DataFrame) -> DataFrame:
    """The rows without an amount, with what could be recovered from ``value`` (the payload) as
    their amount; NULL where nothing could."""
    require_columns(typed, "value", *TRANSACTION_FIELDS)
    return typed.where(F.col("amount").isNull()).withColumn("amount", recovered_amount(F.col("value").cast("string")))
