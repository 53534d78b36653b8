"""Reference SQL (DuckDB dialect) stating what the customer reports return."""

from __future__ import annotations

from txn_analytics.plans.topic_reports_sql import TYPED_CTES

RETENTION_COHORTS_SQL = f"""WITH {TYPED_CTES},
weeks AS (
    SELECT DISTINCT "user", CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
    FROM accepted WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL
),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY "user") AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT "user") AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""

REVENUE_RESTATEMENTS_SQL = f"""WITH {TYPED_CTES},
changes AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_day,
           CAST(timezone('UTC', record_time) AS DATE) AS reported_day,
           count(*) AS records, CAST(sum(amount) AS BIGINT) AS change
    FROM accepted WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(change) OVER (PARTITION BY event_day ORDER BY reported_day) AS BIGINT) AS totalRevenue
FROM changes"""
