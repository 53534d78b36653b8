"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txn_analytics.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This computes ``df`` once, cuts its lineage and survives the loss of executors. The
    files' size is known when later joins are planned, so Spark broadcasts such a table
    only if it is below the session's broadcast threshold.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
