"""Publishing transactions to the topic.

Records are keyed by user with the JSON payload as value, so all records of a user share a
topic partition and stay in order. With Kafka the writer by default asks for acknowledgement
by all in-sync replicas and retries a failed send up to 3 times with backoff from 100 ms,
doubling; Spark retries a failed task on top, so a record may be published more than
once after a failure but is never skipped.

Without a broker, records are appended as envelope files: each gets a partition from a hash
of its key and offsets numbered on from the partition's current end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.records import encode_records
from txn_analytics.operators.ordering import with_dense_index
from txn_analytics.schema import DEFAULT_TOPIC, ENVELOPE_SCHEMA

DEFAULT_PARTITIONS = 12
ACKS = "all"
RETRIES = 3
RETRY_BACKOFF_MS = 100


def kafka_producer_options(
    bootstrap_servers: str, topic: str = DEFAULT_TOPIC, acks: str = ACKS, retries: int = RETRIES
) -> dict[str, str]:
    """Options of Spark's Kafka sink. Retries back off from 100 ms, doubling, and repeat no record
    on the broker if ``acks`` and ``retries`` allow for that (all replicas, at least one)."""
    servers = ",".join(s.strip() for s in bootstrap_servers.split(",") if s.strip())
    if not servers:
        raise ValueError("bootstrap_servers lists no server")
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": acks,
        "kafka.retries": str(retries),
        "kafka.retry.backoff.ms": str(RETRY_BACKOFF_MS),
        "kafka.retry.backoff.max.ms": str(RETRY_BACKOFF_MS * 2**retries),
        "kafka.enable.idempotence": str(acks in ("all", "-1") and retries > 0).lower(),
    }


def partition_of(key: Column, value: Column, partitions: int) -> Column:
    """The topic partition of a record: a hash of the key, or of the value when keyless."""
    return F.pmod(F.xxhash64(F.coalesce(key, value)), F.lit(partitions)).cast("int")


def topic_records(
    typed: DataFrame,
    topic: str = DEFAULT_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    record_time: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed transactions as keyed topic records: key, value, topic, partition, timestamp, and
    the columns named in ``keep``."""
    records = encode_records(typed, keep)
    return records.select(
        *keep,
        "key",
        "value",
        F.lit(topic).alias("topic"),
        partition_of(F.col("key"), F.col("value"), partitions).alias("partition"),
        (F.current_timestamp() if record_time is None else record_time).alias("timestamp"),
    )


def append_envelopes(records: DataFrame, path: str, start_offsets: DataFrame | None = None) -> None:
    """Append records to envelope files, numbering offsets per partition from
    ``start_offsets`` (``partition, next_offset``; 0 when absent)."""
    numbered = with_dense_index(records, ["key", "value"], "seq", group_col="partition")
    if start_offsets is not None:
        numbered = numbered.join(F.broadcast(start_offsets), ["partition"], "left")
        base = F.coalesce(F.col("next_offset"), F.lit(0))
    else:
        base = F.lit(0)
    out = numbered.withColumn("offset", (base + F.col("seq")).cast("long")).withColumn(
        "timestampType", F.lit(0)
    )
    out.select(*ENVELOPE_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def publish_kafka(
    records: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, acks: str = ACKS, retries: int = RETRIES
) -> None:
    """Write ``key``/``value`` records to a Kafka topic."""
    records.select("key", "value").write.format("kafka").options(
        **kafka_producer_options(bootstrap_servers, topic, acks, retries)
    ).save()
