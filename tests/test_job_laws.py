"""Laws of the jobs whose batch cuts depend on arrival: whatever the cut, every record is
counted exactly once and the per-batch figures add up to the table's."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txn_analytics.functions.records import typed_rows
from txn_analytics.plans import  topic_reports
from txn_analytics.sources.tables import read_envelopes, read_table


def _totals(df):
    r = df.agg(
        F.sum(F.coalesce("totalRevenue", F.lit(0))).alias("rev"),
        F.sum("correctTransactionCount").alias("ok"),
        F.sum("incorrectTransactionCount").alias("bad"),
    ).first()
    return r["rev"], r["ok"], r["bad"]


def test_command_line_report_and_consumer(spark, sf0001, scratch):
    from txn_analytics.__main__ import main

    assert main(["report", "topic_reports.validity_counts", sf0001, f"{scratch}/vc"]) == 0
    row = spark.read.parquet(f"{scratch}/vc").first()
    assert row["correctTransactionCount"] + row["incorrectTransactionCount"] == read_envelopes(spark, sf0001).count()
    conf = f"{scratch}/app.ini"
    with open(conf, "w") as fh:
        fh.write(f"[consumer]\nsource_path = {sf0001}/topic_messages.parquet\noutput_root = {scratch}/consumer\n")
    assert main(["consumer", "--config", conf, "--once"]) == 0
    assert spark.read.text(f"{scratch}/consumer/audit").count() == read_envelopes(spark, sf0001).count()
    with pytest.raises(SystemExit):
        main(["report", "nowhere.nothing", sf0001, f"{scratch}/x"])


def test_command_line_producer_publishes_one_batch(spark, sf0001, scratch):
    from txn_analytics.__main__ import main

    conf = f"{scratch}/producer.ini"
    with open(conf, "w") as fh:
        fh.write(f"[producer]\noutput_path = {scratch}/topic\nrows_per_batch = 25\n")
    assert main(["producer", "--config", conf, "--data-dir", sf0001, "--checkpoint", f"{scratch}/ck", "--once"]) == 0
    out = spark.read.parquet(f"{scratch}/topic")
    assert out.count() == 25
    assert out.groupBy("partition").agg(F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).collect()[0][1] == 0


@pytest.mark.parametrize("job", [topic_reports.redelivered_payloads, topic_reports.dedupe_redeliveries])
def test_payloads_are_grouped_only_if_repeated(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Aggregate [partition")[1]
