"""Producer-side jobs, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``outbound_transactions`` (typed transactions waiting to be published),
``producer_log``, ``user_dictionary`` and ``category_dictionary``. Generated volumes follow
the size of the user dictionary, so the jobs grow with the data they draw from.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.config import load_settings
from txn_analytics.functions import records as rec
from txn_analytics.operators import outbound, producer_logs
from txn_analytics.schema import ENVELOPE_SCHEMA
from txn_analytics.session import new_run_dir
from txn_analytics.sinks import topic as topic_sink_ops
from txn_analytics.sources import generator
from txn_analytics.sources.tables import read_table

# Generated rows per known user in the generator and producer jobs.
ROWS_PER_USER = 100
SEED = 42
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def dictionaries(spark: SparkSession, data_dir: str) -> generator.Dictionaries:
    return generator.Dictionaries(
        read_table(spark, data_dir, "user_dictionary"),
        read_table(spark, data_dir, "category_dictionary"),
    )


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``100 x |users|`` seeded transactions drawn from the dictionaries."""
    d = dictionaries(spark, data_dir)
    return generator.generate_transactions(spark, ROWS_PER_USER * d.user_count, d, seed=SEED, t0=START)


def generate_stream(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """The first ``batches`` triggers of the paced generator stream (``|users|`` rows per
    batch, one batch per second of processing time), stored per batch and read back."""
    d = dictionaries(spark, data_dir)
    root = new_run_dir(spark, "generate_stream")
    stream = generator.generate_stream(spark, d.user_count, d, seed=SEED, t0=START)
    query = (
        stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(
            lambda df, _bid: df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{root}/rows")
        )
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        while True:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= batches - 1:
                break
            if query.exception() is not None:
                raise query.exception()
            time.sleep(0.2)
    finally:
        query.stop()
    rows = spark.read.parquet(f"{root}/rows").withColumn("batch_id", F.col("batch_id").cast("long"))
    return rows.where(F.col("batch_id") < batches).select(
        "batch_id", "id", "user", "productType", "eventType", "category", "amount", "timestamp"
    )


@dataclasses.dataclass(frozen=True)
class ProducerSettings:
    """Where the producer publishes and how fast; ``[producer]`` section, ``TXN_PRODUCER_*``."""

    output_path: str | None = None
    bootstrap_servers: str | None = None
    topic: str = "transactions"
    partitions: int = topic_sink_ops.DEFAULT_PARTITIONS
    interval_seconds: float = generator.DEFAULT_INTERVAL_SECONDS
    rows_per_batch: int = 1
    acks: str = topic_sink_ops.ACKS
    retries: int = topic_sink_ops.RETRIES
    seed: int = SEED

    @classmethod
    def load(cls, path: str | None = None, environ=None, **overrides) -> ProducerSettings:
        return load_settings(cls, "producer", path, environ, **overrides)


def publish_batch(df: DataFrame, settings: ProducerSettings) -> None:
    """Stamp a generated batch with its send time and publish it."""
    sent = df.withColumn("timestamp", F.current_timestamp())
    records = topic_sink_ops.topic_records(sent, settings.topic, settings.partitions)
    if settings.bootstrap_servers:
        topic_sink_ops.publish_kafka(
            records, settings.bootstrap_servers, settings.topic, settings.acks, settings.retries
        )
    else:
        topic_sink_ops.append_envelopes(records, settings.output_path, _next_offsets(df.sparkSession, settings.output_path))


def _next_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    """Per partition, the offset after the last published record; None before the first."""
    try:
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        existing.inputFiles()
    except AnalysisException:  # nothing published yet
        return None
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def run_producer(
    spark: SparkSession, settings: ProducerSettings, dicts: generator.Dictionaries, checkpoint: str,
    available_now: bool = False,
):
    """Start the producer stream: ``rows_per_batch`` generated records per trigger, the
    trigger paced at one record per ``interval_seconds``. ``available_now`` publishes one
    batch and stops."""
    stream = generator.generate_stream(spark, settings.rows_per_batch, dicts, seed=settings.seed)
    writer = (
        stream.drop("batch_id", "id")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _bid: publish_batch(df, settings))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        seconds = settings.rows_per_batch * settings.interval_seconds
        writer = writer.trigger(processingTime=f"{seconds} seconds")
    return writer.start()


def transaction_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``10 x |users|`` generated transactions in one run-once trigger and return
    the published records as read back from the topic files."""
    d = dictionaries(spark, data_dir)
    root = new_run_dir(spark, "transaction_producer")
    settings = ProducerSettings.load(output_path=f"{root}/topic", rows_per_batch=10 * d.user_count)
    run_producer(spark, settings, d, f"{root}/_checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(settings.output_path).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def outbound_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbound_transactions")


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound transactions as topic key and JSON value."""
    return rec.encode_records(outbound_table(spark, data_dir))


def encode_decode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows encoded and parsed back, and how many of them changed on the way."""
    return outbound.roundtrip_mismatches(outbound_table(spark, data_dir))


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound transactions to fresh topic files and read the records back."""
    path = f"{new_run_dir(spark, 'topic_sink')}/topic"
    records = topic_sink_ops.topic_records(outbound_table(spark, data_dir))
    topic_sink_ops.append_envelopes(records, path)
    return spark.read.parquet(path).select("key", "value", "topic", "partition", "offset")


def outbound_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound rows failing the zero-amount, category and known-user checks."""
    return outbound.outbound_checks(
        outbound_table(spark, data_dir),
        read_table(spark, data_dir, "category_dictionary"),
        read_table(spark, data_dir, "user_dictionary"),
    )


def producer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "producer_log")


def producer_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends, failed attempts, exhausted sends and starts per hour of producer logs."""
    return producer_logs.delivery_report(producer_log(spark, data_dir))


def producer_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and exhausted sends per error class."""
    return producer_logs.failure_reasons(producer_log(spark, data_dir))


def producer_sent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successfully sent payloads summarised per day of logging."""
    return producer_logs.sent_revenue(producer_log(spark, data_dir))
