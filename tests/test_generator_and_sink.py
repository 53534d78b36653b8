"""Generated transactions and the topic sink: domains, distribution, reproducibility
under any partitioning, and the publishing laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txn_analytics.functions import records as rec
from txn_analytics.schema import EVENT_TYPES, PRODUCT_TYPES
from txn_analytics.sinks import topic as topic_sink
from txn_analytics.sources import generator
from txn_analytics.sources.tables import read_table


@pytest.fixture(scope="module")
def dicts(spark, sf001):
    return generator.Dictionaries(
        read_table(spark, sf001, "user_dictionary"), read_table(spark, sf001, "category_dictionary")
    )


def test_distribution_and_domains(spark, sf001, dicts):
    n = 120_000
    df = generator.generate_transactions(spark, n, dicts, seed=7)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id").alias("ids"),
        F.avg("amount").alias("mean"),
        F.avg((F.col("amount") == 0).cast("double")).alias("zero"),
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    ).first()
    assert stats["n"] == n and stats["ids"] == n
    assert abs(stats["mean"] - 450.45) < 5
    assert abs(stats["zero"] - 0.1) < 0.01
    assert stats["lo"] == 0 and stats["hi"] <= 1000
    assert stats["t0"] == dt.datetime(2026, 3, 1)
    assert stats["t1"] == dt.datetime(2026, 3, 1) + dt.timedelta(seconds=10 * (n - 1))
    for col, values in (("productType", PRODUCT_TYPES), ("eventType", EVENT_TYPES)):
        shares = {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}
        assert set(shares) == set(values)
        assert all(abs(v - 0.25) < 0.01 for v in shares.values())
    cats = read_table(spark, sf001, "category_dictionary")
    outside = df.join(cats, (df.category == cats.category) & (df.productType == cats.product_type), "left_anti")
    assert outside.count() == 0
    users = read_table(spark, sf001, "user_dictionary").select("user")
    assert df.join(users, ["user"], "left_anti").count() == 0


def test_same_rows_however_partitioned(spark, dicts):
    a = generator.draw_transactions(spark.range(0, 3000, 1, 1), dicts, 3, dt.datetime(2026, 3, 1))
    b = generator.draw_transactions(spark.range(0, 3000, 1, 7).repartition(5), dicts, 3, dt.datetime(2026, 3, 1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generator.draw_transactions(spark.range(0, 3000, 1, 3), dicts, 4, dt.datetime(2026, 3, 1))
    assert a.exceptAll(c).count() > 0


def test_only_ids_move_to_the_users(spark, dicts):
    plan = generator.generate_transactions(spark, 1000, dicts)._jdf.queryExecution().optimizedPlan().toString()
    assert "amount" not in plan.split("Join Inner, (user_idx")[1]


def test_empty_dictionary_is_an_error(spark, sf001):
    users = read_table(spark, sf001, "user_dictionary").limit(0)
    with pytest.raises(ValueError):
        generator.Dictionaries(users, read_table(spark, sf001, "category_dictionary"))


def test_topic_records_laws(spark, scratch):
    # made-up transactions, including a dominant user and repeated identical rows
    rows = [("hot", "digital", "purchase", "app", i % 7, dt.datetime(2026, 3, 1, 0, 0, i % 60)) for i in range(300)]
    rows += [(f"user_{i}", "service", "refund", "tutoring", 5, dt.datetime(2026, 3, 2)) for i in range(50)]
    rows += [("twice", "physical", "inquiry", "audio", 9, dt.datetime(2026, 3, 3))] * 2
    df = spark.createDataFrame(rows, "user string, productType string, eventType string, category string, amount int, timestamp timestamp")
    path = f"{scratch}/topic"
    topic_sink.append_envelopes(topic_sink.topic_records(df), path)
    topic_sink.append_envelopes(
        topic_sink.topic_records(df.limit(10)), path,
        spark.read.parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")),
    )
    out = spark.read.parquet(path)
    assert out.count() == len(rows) + 10
    assert out.groupBy("key").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    dense = out.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.count_distinct("offset").alias("d"),
    ).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"] for r in dense)
    back = rec.typed_rows(out, keep=())
    assert back.exceptAll(df.unionAll(df.limit(0))).count() <= 10


def test_generator_stream_matches_the_table(spark, sf001):
    from txn_analytics.plans import producer_jobs

    out = producer_jobs.generate_stream(spark, sf001, batches=2)
    d = producer_jobs.dictionaries(spark, sf001)
    r = d.user_count
    assert out.count() == 2 * r
    assert out.where(F.col("batch_id") != F.floor(F.col("id") / r)).count() == 0
    table = generator.generate_transactions(spark, 2 * r, d, seed=producer_jobs.SEED, t0=producer_jobs.START)
    assert out.drop("batch_id").exceptAll(table).count() == 0


def test_producer_laws(spark, sf001):
    from txn_analytics.plans import producer_jobs

    out = producer_jobs.transaction_producer(spark, sf001)
    n = 10 * producer_jobs.dictionaries(spark, sf001).user_count
    assert out.count() == n
    typed = rec.typed_rows(out.withColumnRenamed("timestamp", "record_time"), keep=("key", "partition", "offset"))
    assert typed.where(F.col("key").cast("string") != F.col("user")).count() == 0
    assert out.groupBy("key").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    cats = read_table(spark, sf001, "category_dictionary")
    assert typed.join(cats, (typed.category == cats.category) & (typed.productType == cats.product_type), "left_anti").count() == 0
    assert out.select("topic").distinct().collect()[0][0] == "transactions"
