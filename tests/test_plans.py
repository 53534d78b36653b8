"""Physical plans of the core reports: one JSON parse per record, no Python evaluation,
partial aggregation around a single hash exchange, and pruned scans."""

from __future__ import annotations

import pytest

from txn_analytics.plans import topic_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    topic_reports.group_summary,
    topic_reports.batch_summary,
    topic_reports.revenue_by_user,
    topic_reports.daily_batch_summary,
    topic_reports.summary_rollup,
    topic_reports.rejection_reasons,
    topic_reports.event_time_hourly_revenue,
    topic_reports.category_mismatches,
]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_one_parse_and_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_group_summary_shape(spark, sf001):
    plan = _plan(topic_reports.group_summary(spark, sf001))
    # one shuffle on the group keys (a small input is also spread by record id first)
    assert plan.count("hashpartitioning(user") == 1
    assert plan.count("hashpartitioning(") - plan.count("hashpartitioning(partition") == 1
    assert "partial_sum" in plan and "partial_max" in plan
    # only the payload (and the record id used to spread a small input) is read
    assert "ReadSchema: struct<value:binary" in plan
    for unused in ("key:", "topic:", "timestampType:"):
        assert unused not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_dictionary_scan(spark, sf001):
    plan = _plan(topic_reports.unknown_users(spark, sf001))
    assert "PushedFilters: [IsNotNull(user)]" in plan
