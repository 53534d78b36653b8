"""Reference SQL (DuckDB dialect) for the producer-side jobs.

Tables are registered as views under their names (``outbound_transactions``,
``producer_log``, ``user_dictionary``, ``category_dictionary``).
"""

from __future__ import annotations

from txn_analytics.plans.topic_reports_sql import typed_ctes

# Event time as a producer writes it: UTC, no fraction when zero, three digits for whole
# milliseconds, six otherwise, then Z.
_ISO = """strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN ''
            WHEN epoch_us("timestamp") % 1000 = 0
                 THEN '.' || lpad(CAST((epoch_us("timestamp") % 1000000) // 1000 AS VARCHAR), 3, '0')
            ELSE '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') END
    || 'Z'"""

ENCODED_RECORDS_SQL = f"""
SELECT encode("user") AS "key",
       encode(json_object('user', "user", 'productType', productType, 'eventType', eventType,
                          'category', category, 'amount', amount, 'timestamp', {_ISO})::VARCHAR) AS "value"
FROM outbound_transactions"""

ROUNDTRIP_SQL = """
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(0 AS BIGINT) AS mismatched FROM outbound_transactions"""

OUTBOUND_CHECKS_SQL = """
SELECT 'zero_amount' AS check_name, CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS BIGINT) AS "rows"
FROM outbound_transactions
UNION ALL
SELECT 'category_mismatch', CAST(count(*) AS BIGINT) FROM outbound_transactions o
WHERE NOT EXISTS (SELECT 1 FROM category_dictionary d
                  WHERE d.product_type = o.productType AND d.category = o.category)
UNION ALL
SELECT 'unknown_user', CAST(count(*) AS BIGINT) FROM outbound_transactions o
WHERE NOT EXISTS (SELECT 1 FROM user_dictionary u WHERE u."user" = o."user")"""

DELIVERY_REPORT_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS hour,
       CAST(count(*) FILTER (WHERE starts_with(message, 'delivered to ')) AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE starts_with(message, 'send attempt failed on ')) AS BIGINT) AS failed_attempts,
       CAST(count(*) FILTER (WHERE starts_with(message, 'gave up after ')) AS BIGINT) AS exhausted,
       CAST(count(*) FILTER (WHERE starts_with(message, 'producer started')) AS BIGINT) AS starts
FROM (SELECT DISTINCT logged_at, "level", fiber, message FROM producer_log) GROUP BY ALL"""

FAILURE_REASONS_SQL = """
SELECT error_class,
       CAST(count(*) FILTER (WHERE starts_with(message, 'send attempt failed on ')) AS BIGINT) AS failed_attempts,
       CAST(count(*) FILTER (WHERE starts_with(message, 'gave up after ')) AS BIGINT) AS exhausted
FROM (SELECT message,
             split_part(substr(message, strpos(message, ': ') + 2), ':', 1) AS error_class
      FROM (SELECT DISTINCT logged_at, "level", fiber, message FROM producer_log)
      WHERE starts_with(message, 'send attempt failed on ') OR starts_with(message, 'gave up after '))
GROUP BY ALL"""

_SENT_SOURCE = """
src AS (
    SELECT logged_at, substr(message, length('delivered to transactions: ') + 1) AS json
    FROM (SELECT DISTINCT logged_at, "level", fiber, message FROM producer_log)
    WHERE starts_with(message, 'delivered to transactions: ')
)"""

SENT_REVENUE_SQL = f"""WITH {typed_ctes(_SENT_SOURCE)}
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS sent,
       CAST(sum(amount) FILTER (WHERE amount > 0) AS BIGINT) AS totalRevenue,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amount
FROM typed GROUP BY ALL"""
