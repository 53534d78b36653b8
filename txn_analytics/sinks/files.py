"""File sinks of the consumer: audit log, quarantine and reports.

Two write modes:

* table mode (``batch_col=None``): plain append, for one-off runs over a table;
* batch mode: rows carry a batch id and land in ``<path>/batch_id=N``; each write replaces
  only the batch directories it contains. With ``batch_id`` the rows are those of one batch,
  and its directory is replaced even if it now gets no rows. A batch written again after a
  failure leaves no duplicates, and earlier batches are never touched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.functions.records import audit_line
from txn_analytics.functions.validation import filter_rejected
from txn_analytics.schema import TRANSACTION_FIELDS, TRANSACTION_SCHEMA, require_columns

# Quarantined event times: UTC with exactly three fraction digits (cut, not rounded).
QUARANTINE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _save(df: DataFrame, path: str, fmt: str, batch_col: str | None, batch_id: int | None = None, **options: str) -> None:
    if batch_id is not None:  # replaces the batch's output even if there are no rows now
        writer, path = df.drop(batch_col).write.mode("overwrite"), f"{path}/{batch_col}={batch_id}"
    elif batch_col is not None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_col)
    else:
        writer = df.write.mode("append")
    writer.options(**options).format(fmt).save(path)


def _keep(batch_col: str | None) -> list[str]:
    return [] if batch_col is None else [batch_col]


def audit_lines(typed: DataFrame, batch_col: str | None = None) -> DataFrame:
    """The audit log's rows: one text line per typed row, valid or not (column ``value``)."""
    require_columns(typed, *TRANSACTION_FIELDS, *_keep(batch_col))
    line = audit_line(*[F.col(f) for f in TRANSACTION_FIELDS])
    return typed.select(*_keep(batch_col), line.alias("value"))


def write_audit(typed: DataFrame, path: str, batch_col: str | None = None, batch_id: int | None = None) -> None:
    """Append one plain-text line per typed row to the audit directory."""
    _save(audit_lines(typed, batch_col), path, "text", batch_col, batch_id)


def quarantine_rows(typed: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Rejected rows (amount NULL, zero or negative), six fields only; the payload is not kept."""
    require_columns(typed, *TRANSACTION_FIELDS, *_keep(batch_col))
    return filter_rejected(typed).select(*_keep(batch_col), *TRANSACTION_FIELDS)


def write_quarantine(typed: DataFrame, path: str, batch_col: str | None = None, batch_id: int | None = None) -> None:
    """Write rejected rows as JSON lines: members in field order, NULL members left out,
    times in UTC to the millisecond."""
    _save(
        quarantine_rows(typed, batch_col),
        path,
        "json",
        batch_col,
        batch_id,
        timestampFormat=QUARANTINE_TIME_FORMAT,
        timeZone="UTC",
        ignoreNullFields="true",
    )


def write_parquet(
    df: DataFrame, path: str, batch_col: str | None = None, batch_id: int | None = None, cluster: bool = False
) -> None:
    """Store a report in full (no display cap), per batch when ``batch_col`` is given.

    ``cluster`` groups the rows of many batches by batch first, for few files per batch.
    """
    if cluster:
        df = df.repartitionByRange(batch_col, *[c for c in df.columns if c != batch_col])
    _save(df, path, "parquet", batch_col, batch_id)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a text sink: one row per line, column ``value`` (plus ``batch_id`` when the
    sink was written per batch)."""
    return spark.read.text(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read back the quarantine as typed rows."""
    schema = T.StructType(TRANSACTION_SCHEMA.fields)
    return (
        spark.read.schema(schema)
        .option("timestampFormat", QUARANTINE_TIME_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back an output with its known schema; empty when nothing was written yet.

    Per-batch outputs carry ``batch_id`` from their ``batch_id=N`` directories; give it in
    ``schema`` so that it is typed, and present even when no batch directory exists.
    """
    try:
        if fmt == "text":
            df = spark.read.text(path)
        else:
            df = spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException:  # no output at all; the limit tells the optimizer so, which then drops joins with it
        return spark.createDataFrame([], schema).limit(0)
    wanted = spark.createDataFrame([], schema).schema
    for field in wanted.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted.fields])
