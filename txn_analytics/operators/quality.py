"""Data-quality checks over topic records and typed rows.

Typed inputs here carry the envelope columns the check needs beside the six fields:
``partition``, ``offset`` and, where stated, ``key`` (bytes), ``payload`` (text),
``value`` (bytes) or ``record_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.functions.records import all_fields_null, event_time, one_json_array, typed_rows
from txn_analytics.functions.timefmt import utc_date, utc_hour
from txn_analytics.functions.validation import filter_accepted, filter_rejected, rejection_reason
from txn_analytics.schema import TRANSACTION_FIELDS, require_columns


def rejection_reasons(typed: DataFrame) -> DataFrame:
    """Rejected rows per reason (unparseable, amount_missing, amount_zero, amount_negative)."""
    return (
        filter_rejected(typed)
        .groupBy(rejection_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unparseable_payloads(typed: DataFrame) -> DataFrame:
    """Records whose payload yields no field at all, with their key and payload text.

    ``typed`` needs ``key`` and ``value`` (bytes) kept from the envelope.
    """
    require_columns(typed, "partition", "offset", "key", "value", *TRANSACTION_FIELDS)
    return typed.where(all_fields_null()).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("payload"),
        F.length("value").cast("int").alias("payload_bytes"),
    )


def bad_event_times(parsed: DataFrame) -> DataFrame:
    """Parsed rows (event time still text) whose time text is present but names no instant."""
    require_columns(parsed, "partition", "offset", "user", "amount", "timestamp")
    text = F.col("timestamp")
    return parsed.where(text.isNotNull() & event_time(text).isNull()).select(
        "partition", "offset", "user", "amount", text.alias("timestamp_text")
    )


def category_mismatches(typed: DataFrame, categories: DataFrame) -> DataFrame:
    """Accepted rows whose (productType, category) is not a pair of the category dictionary.

    Matching is exact text.
    """
    require_columns(typed, "productType", "category", "amount")
    pairs = categories.select(
        F.col("product_type").alias("productType"), F.col("category")
    ).distinct()
    rows = filter_accepted(typed).where(
        F.col("productType").isNotNull() & F.col("category").isNotNull()
    )
    return (
        rows.join(pairs, ["productType", "category"], "left_anti")
        .groupBy("productType", "category")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("amount").cast("long")).alias("totalAmount"))
    )


def unknown_users(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Users of accepted rows that the user dictionary does not list, compared exactly.

    Rows are aggregated per user before the anti-join, so the join sees one row per user
    and a dominant user cannot skew it; the dictionary side grows with the user base and is
    joined by shuffle unless adaptive execution finds it small.
    """
    require_columns(typed, "user", "amount", "timestamp")
    per_user = (
        filter_accepted(typed)
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("amount").cast("long")).alias("totalAmount"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    # The condition on the row count (always true) keeps the optimizer from pushing the
    # anti-join below the aggregation, which would join every row instead of every user.
    known = users.select(F.col("user").alias("_known"))
    return per_user.join(
        known, (per_user["user"] == known["_known"]) & (per_user["records"] > 0), "left_anti"
    )


def key_payload_mismatch(typed: DataFrame) -> DataFrame:
    """Records whose key text differs from the payload's user, NULL counting as a value."""
    require_columns(typed, "partition", "offset", "key", "user")
    key_text = F.col("key").cast("string")
    return typed.where(~key_text.eqNullSafe(F.col("user"))).select(
        "partition", "offset", key_text.alias("key_text"), "user"
    )


def payload_schema_drift(decoded: DataFrame) -> DataFrame:
    """Top-level member names outside the six-field schema, with the records holding each."""
    require_columns(decoded, "json")
    objects = one_json_array(F.col("json"), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    names = F.array_distinct(F.json_object_keys(F.col("json")))
    return (
        decoded.where((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull())
        .select(F.explode(names).alias("field"))
        .where(~F.col("field").isin(*TRANSACTION_FIELDS))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def payload_type_drift(decoded: DataFrame) -> DataFrame:
    """Per top-level member name and JSON type it arrives with, the records and the earliest and
    latest ``record_time``. Only texts that are one JSON object count.

    Numbers are ``integer`` if written without fraction and exponent, and ``decimal`` otherwise.
    """
    require_columns(decoded, "json", "record_time")
    objects = one_json_array(F.col("json"), T.ArrayType(T.MapType(T.StringType(), T.VariantType())))
    texts = one_json_array(F.col("json"), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    single = F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))

    def member(entry: Column, place: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(entry["value"]), F.lit("VOID"))
        # Large whole numbers and fractions share a type; there, the number as written decides.
        written = F.get(F.map_values(F.get(texts, F.lit(0))), place)
        json_type = (
            F.when(kind == "STRING", "string")
            .when(kind == "BIGINT", "integer")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .when(written.rlike("^-?[0-9]+$"), "integer")
            .otherwise("decimal")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    members = F.array_distinct(F.transform(F.map_entries(single), member))
    return (
        decoded.select("record_time", F.explode(members).alias("m"))
        .groupBy("m.field", "m.json_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )


def _by_repetition(envelope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with a value, divided by whether another one of equal partition, key and value may
    exist. Equal records always have equal digests; different ones that share a digest only end
    up among those to compare.

    Digests are counted, so that tasks hold no payloads of records that came once. Counting is
    partial, so a payload repeated very many times is counted where it is read.
    """
    columns = ["partition", "offset", "key", "value"]
    records = envelope.where(F.col("value").isNotNull()).select(*columns, F.xxhash64("partition", "key", "value").alias("_digest"))
    repeated = records.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_digest").hint("shuffle_hash")
    return tuple(records.join(repeated, "_digest", how).select(*columns) for how in ("left_anti", "left_semi"))


def redelivered_payloads(envelope: DataFrame) -> DataFrame:
    """Groups of records with the same partition, key and value bytes at several offsets.

    NULL keys group together. Aggregation is partial, so a payload repeated very many
    times is counted map-side and never collected into one task.
    """
    require_columns(envelope, "partition", "offset", "key", "value")
    _, repeated = _by_repetition(envelope)
    return (
        repeated.groupBy("partition", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") > 1)
        .select(
            "partition",
            F.col("key").cast("string").alias("key_text"),
            F.col("value").cast("string").alias("payload"),
            "copies",
            "first_offset",
            "last_offset",
        )
    )


def dedupe_redeliveries(envelope: DataFrame) -> DataFrame:
    """Typed rows with repeated deliveries dropped: per (partition, key, value) the record
    with the smallest offset is kept; records with a NULL value are all kept.

    Only records that may be repeated are grouped; the others pass as they are.
    """
    require_columns(envelope, "partition", "offset", "key", "value")
    once, repeated = _by_repetition(envelope)
    firsts = repeated.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset"))
    nulls = envelope.where(F.col("value").isNull()).select(*once.columns)
    return typed_rows(once.unionByName(firsts).unionByName(nulls))


def transactions_before_registration(typed: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted rows dated before their user was added to the user dictionary.

    One pass over the rows. A small dictionary is broadcast by Spark's own size check; with a large
    one both sides are shuffled by user, and adaptive execution splits a dominant user's rows.
    """
    require_columns(typed, "partition", "offset", "user", "amount", "timestamp")
    registered = users.where(F.col("added_at").isNotNull()).select("user", "added_at")
    return (
        filter_accepted(typed)
        .join(registered, ["user"])
        .where(F.col("timestamp") < F.col("added_at"))
        .select("partition", "offset", "user", "amount", F.col("timestamp").alias("event_time"), "added_at")
    )


def hourly_record_volume(typed: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, payload bytes, keyless and unparseable records.

    ``typed`` needs ``key``, ``value`` and ``record_time`` kept from the envelope.
    """
    require_columns(typed, "key", "value", "record_time", *TRANSACTION_FIELDS)
    return (
        typed.groupBy(utc_hour(F.col("record_time")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.length("value").cast("long")), F.lit(0).cast("long")).alias("payload_bytes"),
            F.count_if(F.col("key").isNull()).alias("keyless"),
            F.count_if(all_fields_null()).alias("unparseable"),
        )
    )


def partition_offset_ranges(envelope: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, record-time range, keyless records and
    distinct keys (bytes compared exactly)."""
    require_columns(envelope, "partition", "offset", "timestamp", "key")
    return envelope.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_record_time"),
        F.max("timestamp").alias("last_record_time"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def partition_key_skew(envelope: DataFrame) -> DataFrame:
    """Per topic partition and UTC day of record time: records, keyless records, distinct
    keys and the records and share of the most frequent key, to size consumers for hot keys.

    Counts per key are partial aggregates, so the hot key itself is combined map-side.
    """
    require_columns(envelope, "partition", "key", "timestamp")
    per_key = envelope.groupBy(
        "partition", utc_date(F.col("timestamp")).alias("day"), "key"
    ).agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    return (
        per_key.groupBy("partition", "day")
        .agg(
            F.sum("n").alias("records"),
            F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("long").alias("keyless"),
            F.count_if(keyed).alias("distinct_keys"),
            F.max(F.when(keyed, F.col("n"))).alias("top_key_records"),
        )
        .withColumn("top_key_share", F.col("top_key_records") / F.col("records"))
    )
