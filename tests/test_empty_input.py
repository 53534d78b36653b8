"""Jobs over a topic with no records (the other tables as stored) return empty or
zero results instead of failing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from txn_analytics.plans import  topic_reports


@pytest.fixture(scope="module")
def empty_dir(sf0001, tmp_path_factory):
    d = tmp_path_factory.mktemp("empty-topic")
    for t in ("stream_batches", "outbound_transactions", "producer_log", "user_dictionary", "category_dictionary"):
        os.symlink(os.path.join(sf0001, f"{t}.parquet"), d / f"{t}.parquet")
    table = pq.read_table(os.path.join(sf0001, "topic_messages.parquet")).slice(0, 0)
    pq.write_table(table, d / "topic_messages.parquet")
    return str(d)


def test_batch_summary_of_nothing(spark, empty_dir):
    row = topic_reports.batch_summary(spark, empty_dir).first()
    assert (row["totalRevenue"], row["correctTransactionCount"], row["incorrectTransactionCount"]) == (None, 0, 0)
