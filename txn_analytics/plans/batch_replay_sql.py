"""Reference SQL (DuckDB dialect) for the jobs over recorded micro-batches.

Records belong to the batch whose ``[start_offset, end_offset)`` range of the progress log
(``stream_batches``) holds their offset in their partition; typed rows follow
``topic_reports_sql``. Results stamped with the processing time have no statement here.
"""

from __future__ import annotations

from txn_analytics.plans.topic_reports_sql import TYPED_CTES

_W = f"""WITH {TYPED_CTES},
ranges AS (SELECT DISTINCT batch_id, "partition", start_offset, end_offset FROM stream_batches),
listed AS (SELECT DISTINCT batch_id FROM stream_batches),
tagged AS (
    SELECT r.batch_id, t.* FROM typed t
    JOIN ranges r ON t."partition" = r."partition" AND t."offset" >= r.start_offset AND t."offset" < r.end_offset
)"""

BATCH_FAN_OUT_SQL = f"""{_W}
SELECT l.batch_id,
       CAST(coalesce(s.audit_lines, 0) AS BIGINT) AS audit_lines,
       CAST(coalesce(s.quarantined, 0) AS BIGINT) AS quarantined,
       CAST(coalesce(g.groups, 0) AS BIGINT) AS groups,
       s.totalRevenue
FROM listed l
LEFT JOIN (SELECT batch_id, count(*) AS audit_lines,
                  count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS quarantined,
                  CAST(sum(amount) FILTER (WHERE amount > 0) AS BIGINT) AS totalRevenue
           FROM tagged GROUP BY batch_id) s ON s.batch_id = l.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS groups FROM (
               SELECT DISTINCT batch_id, "user", productType, eventType, category FROM tagged WHERE amount > 0)
           GROUP BY batch_id) g ON g.batch_id = l.batch_id"""

BATCH_GROUP_SUMMARIES_SQL = f"""{_W}
SELECT batch_id, "user", productType, eventType, category,
       CAST(sum(amount) AS BIGINT) AS totalAmount, max("timestamp") AS transactionRegisteredAt
FROM tagged WHERE amount > 0 GROUP BY ALL"""

RUNNING_USER_TOTALS_SQL = f"""{_W}
SELECT batch_id, "user", batchAmount,
       CAST(sum(batchAmount) OVER (PARTITION BY "user" ORDER BY batch_id) AS BIGINT) AS cumulativeAmount
FROM (SELECT batch_id, "user", CAST(sum(amount) AS BIGINT) AS batchAmount
      FROM tagged WHERE amount > 0 AND "user" IS NOT NULL GROUP BY ALL)"""

CUMULATIVE_GROUP_TOTALS_SQL = f"""{_W}
SELECT "user", productType, eventType, category,
       CAST(sum(amount) AS BIGINT) AS totalAmount, max("timestamp") AS transactionRegisteredAt,
       max(batch_id) AS lastBatchId
FROM tagged WHERE amount > 0 GROUP BY ALL"""

BATCH_HEALTH_SQL = f"""{_W},
runs AS (
    SELECT batch_id, run_id, min(started_at) AS run_started, max(committed_at) AS run_committed
    FROM stream_batches GROUP BY ALL
),
per_batch AS (
    SELECT batch_id, CAST(count(DISTINCT run_id) AS BIGINT) AS attempts,
           bool_or(run_committed IS NOT NULL) AS committed,
           min(run_started) AS started_at, max(run_committed) AS committed_at,
           arg_max(run_started, run_committed) AS committing_started
    FROM runs GROUP BY batch_id
),
counts AS (SELECT batch_id, count(*) AS records FROM tagged GROUP BY batch_id)
SELECT p.batch_id, p.attempts, p.committed, p.started_at, p.committed_at,
       CASE WHEN p.committed_at IS NOT NULL
            THEN CAST(epoch_us(p.committed_at) - epoch_us(p.committing_started) AS DOUBLE) / 1e6 END AS duration_seconds,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM per_batch p LEFT JOIN counts c ON c.batch_id = p.batch_id"""

BATCH_LAG_SQL = f"""{_W},
commits AS (
    SELECT batch_id, max(committed_at) AS committed_at FROM stream_batches
    GROUP BY batch_id HAVING max(committed_at) IS NOT NULL
),
lags AS (
    SELECT t.batch_id, CAST(epoch_us(c.committed_at) - epoch_us(t.record_time) AS DOUBLE) / 1e6 AS lag
    FROM tagged t JOIN commits c ON c.batch_id = t.batch_id
)
SELECT c.batch_id, CAST(count(l.lag) AS BIGINT) AS records, min(l.lag) AS min_lag, max(l.lag) AS max_lag,
       avg(l.lag) AS avg_lag
FROM commits c LEFT JOIN lags l ON l.batch_id = c.batch_id GROUP BY c.batch_id"""

RESUMED_RECORDS_SQL = f"""{_W},
pending AS (
    SELECT r.* FROM ranges r
    WHERE r.batch_id IN (SELECT batch_id FROM stream_batches GROUP BY batch_id
                         HAVING count(committed_at) = 0)
),
frontier AS (SELECT "partition", max(end_offset) AS frontier FROM stream_batches GROUP BY ALL)
SELECT t."partition", t."offset", t."user", t.productType, t.eventType, t.category, t.amount, t."timestamp"
FROM typed t
LEFT JOIN frontier f ON f."partition" = t."partition"
WHERE f.frontier IS NULL OR t."offset" >= f.frontier
   OR EXISTS (SELECT 1 FROM pending p WHERE p."partition" = t."partition"
              AND t."offset" >= p.start_offset AND t."offset" < p.end_offset)"""

BATCH_OFFSET_GAPS_SQL = """
WITH ranges AS (SELECT DISTINCT batch_id, "partition", start_offset, end_offset FROM stream_batches)
SELECT r.batch_id, r."partition", r.start_offset, r.end_offset,
       CAST(count(t."offset") AS BIGINT) AS records,
       CAST(r.end_offset - r.start_offset - count(t."offset") AS BIGINT) AS missing_offsets
FROM ranges r
LEFT JOIN topic_messages t
  ON t."partition" = r."partition" AND t."offset" >= r.start_offset AND t."offset" < r.end_offset
GROUP BY r.batch_id, r."partition", r.start_offset, r.end_offset"""

LATE_ROWS_BY_BATCH_SQL = f"""{_W},
starts AS (SELECT batch_id, min(record_time) AS first_record, count(*) AS records FROM tagged GROUP BY batch_id),
late AS (
    SELECT t.batch_id, count(*) AS late_rows, CAST(sum(t.amount) AS BIGINT) AS late_revenue,
           min(t."timestamp") AS oldest_event_time
    FROM tagged t JOIN starts s ON s.batch_id = t.batch_id
    WHERE t.amount > 0 AND t."timestamp" IS NOT NULL
      AND epoch_us(t."timestamp") < epoch_us(s.first_record) - 3600000000
    GROUP BY t.batch_id
)
SELECT l.batch_id, CAST(coalesce(s.records, 0) AS BIGINT) AS records,
       CAST(coalesce(x.late_rows, 0) AS BIGINT) AS late_rows, x.late_revenue, x.oldest_event_time
FROM listed l LEFT JOIN starts s ON s.batch_id = l.batch_id LEFT JOIN late x ON x.batch_id = l.batch_id"""

# Per listed batch, the replayed summary without its processing time.
RECORDED_BATCH_FIGURES_SQL = f"""{_W}
SELECT l.batch_id, s.totalRevenue,
       CAST(coalesce(s.ok, 0) AS BIGINT) AS correctTransactionCount,
       CAST(coalesce(s.bad, 0) AS BIGINT) AS incorrectTransactionCount
FROM listed l
LEFT JOIN (SELECT batch_id, CAST(sum(amount) FILTER (WHERE amount > 0) AS BIGINT) AS totalRevenue,
                  count(*) FILTER (WHERE amount > 0) AS ok,
                  count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS bad
           FROM tagged GROUP BY batch_id) s ON s.batch_id = l.batch_id"""
