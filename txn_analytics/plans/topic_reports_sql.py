"""Reference SQL (DuckDB dialect) stating what the topic reports return.

Each constant is a complete statement over the stored tables, registered as views under
their names (``topic_messages``, ``user_dictionary``, ``category_dictionary``). They restate
the typed-row semantics independently of Spark: a payload is parsed only when it is one
JSON object; text fields take a string as is and any other JSON value as its text; the
amount takes JSON integers in the 32-bit range only; the event time must match the
accepted layouts and names a UTC instant cut to microseconds.

Approximate reports (sketches) and reports stamped with the processing time have no
statement here; their tests compare them with exact SQL within the stated error.
"""

from __future__ import annotations

# The envelope with its payload text; any source with a ``json`` column can stand in.
TOPIC_SOURCE_CTE = r"""
src AS (
    SELECT "partition", "offset", "key", "value", "timestamp" AS record_time,
           CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS json
    FROM topic_messages
)"""


def typed_ctes(source_cte: str = TOPIC_SOURCE_CTE) -> str:
    """``src`` (given), then ``obj``/``parsed`` (the six fields, time as text in
    ``ts_text``), ``typed`` (the event time as an instant) and ``accepted``."""
    return source_cte + r""",
obj AS (
    SELECT *, CASE WHEN json IS NOT NULL AND json_valid(json)
                   THEN json_type(json) = 'OBJECT' ELSE false END AS is_obj
    FROM src
),
parsed AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(json, '$.user') END AS "user",
           CASE WHEN is_obj THEN json_extract_string(json, '$.productType') END AS productType,
           CASE WHEN is_obj THEN json_extract_string(json, '$.eventType') END AS eventType,
           CASE WHEN is_obj THEN json_extract_string(json, '$.category') END AS category,
           CASE WHEN is_obj THEN
                CASE WHEN json_type(json, '$.amount') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(json, '$.amount') AS INTEGER) END
           END AS amount,
           CASE WHEN is_obj THEN json_extract_string(json, '$.timestamp') END AS ts_text
    FROM obj
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN timezone('UTC',
                    TRY_CAST(substr(ts_text, 1, 10) || ' ' || substr(ts_text, 12, 8) AS TIMESTAMP)
                    + to_microseconds(CAST(rpad(substr(regexp_extract(ts_text, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT))
                    - to_minutes(CASE WHEN regexp_extract(ts_text, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '' THEN 0
                                      ELSE (CASE WHEN regexp_extract(ts_text, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                                           * (CAST(regexp_extract(ts_text, '([0-9]{2}):([0-9]{2})$', 1) AS BIGINT) * 60
                                              + CAST(regexp_extract(ts_text, '([0-9]{2}):([0-9]{2})$', 2) AS BIGINT)) END))
           END AS "timestamp"
    FROM parsed
),
accepted AS (
    SELECT * FROM typed WHERE amount > 0
)
"""


TYPED_CTES = typed_ctes()

_W = f"WITH {TYPED_CTES}"

SIX = '"user", productType, eventType, category, amount, "timestamp"'

DECODED_PAYLOADS_SQL = f'{_W} SELECT "partition", "offset", json FROM src'

TOPIC_DUMP_SQL = f"""{_W}
SELECT "partition", "offset", record_time, json AS payload FROM src"""

PARSED_FIELDS_SQL = f"""{_W}
SELECT "partition", "offset", "user", productType, eventType, category, amount, ts_text AS "timestamp"
FROM parsed"""

TYPED_ROWS_SQL = f'{_W} SELECT "partition", "offset", {SIX} FROM typed'

ACCEPTED_ROWS_SQL = f'{_W} SELECT "partition", "offset", {SIX} FROM typed WHERE amount > 0'

REJECTED_ROWS_SQL = f"""{_W}
SELECT "partition", "offset", {SIX} FROM typed WHERE amount IS NULL OR amount <= 0"""

# Audit line: non-NULL fields joined by ' | '; UTC time without trailing fraction zeros.
AUDIT_LINES_SQL = f"""{_W}
SELECT "partition", "offset",
       concat_ws(' | ', "user", productType, eventType, category, CAST(amount AS VARCHAR),
                 strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S')
                 || CASE WHEN epoch_us("timestamp") % 1000000 <> 0
                         THEN '.' || rtrim(lpad(CAST(((epoch_us("timestamp") % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0')
                         ELSE '' END) AS line
FROM typed"""

GROUP_SUMMARY_SQL = f"""{_W}
SELECT "user", productType, eventType, category,
       CAST(sum(amount) AS BIGINT) AS totalAmount, max("timestamp") AS transactionRegisteredAt
FROM accepted GROUP BY ALL"""

TOTAL_REVENUE_SQL = f"""{_W}
SELECT CAST(sum(CASE WHEN amount > 0 THEN amount END) AS BIGINT) AS totalRevenue FROM typed"""

VALIDITY_COUNTS_SQL = f"""{_W}
SELECT CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS correctTransactionCount,
       CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS BIGINT) AS incorrectTransactionCount
FROM typed"""

DAILY_BATCH_SUMMARY_SQL = f"""{_W}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(sum(CASE WHEN amount > 0 THEN amount END) AS BIGINT) AS totalRevenue,
       CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS correctTransactionCount,
       CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS BIGINT) AS incorrectTransactionCount
FROM typed GROUP BY ALL"""


def _revenue_by(key: str) -> str:
    return f"""{_W}
SELECT {key}, CAST(sum(amount) AS BIGINT) AS totalAmount, CAST(count(*) AS BIGINT) AS transactions,
       max("timestamp") AS transactionRegisteredAt
FROM accepted GROUP BY ALL"""


REVENUE_BY_USER_SQL = _revenue_by('"user"')
REVENUE_BY_PRODUCT_TYPE_SQL = _revenue_by("productType")
REVENUE_BY_EVENT_TYPE_SQL = _revenue_by("eventType")
REVENUE_BY_CATEGORY_SQL = _revenue_by("category")

SUMMARY_ROLLUP_SQL = f"""{_W}
SELECT productType, category, eventType, 0 AS level, CAST(sum(amount) AS BIGINT) AS totalAmount, CAST(count(*) AS BIGINT) AS transactions
FROM accepted GROUP BY productType, category, eventType
UNION ALL
SELECT productType, category, NULL, 1, CAST(sum(amount) AS BIGINT), CAST(count(*) AS BIGINT)
FROM accepted GROUP BY productType, category
UNION ALL
SELECT productType, NULL, NULL, 2, CAST(sum(amount) AS BIGINT), CAST(count(*) AS BIGINT)
FROM accepted GROUP BY productType
UNION ALL
SELECT NULL, NULL, NULL, 3, CAST(sum(amount) AS BIGINT), CAST(count(*) AS BIGINT)
FROM accepted"""

PRODUCT_TYPE_DAILY_PIVOT_SQL = f"""{_W}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(sum(amount) FILTER (WHERE productType = 'physical') AS BIGINT) AS physical,
       CAST(sum(amount) FILTER (WHERE productType = 'digital') AS BIGINT) AS digital,
       CAST(sum(amount) FILTER (WHERE productType = 'service') AS BIGINT) AS service,
       CAST(sum(amount) FILTER (WHERE productType = 'subscription') AS BIGINT) AS subscription,
       CAST(sum(amount) FILTER (WHERE productType IS NULL
            OR productType NOT IN ('physical', 'digital', 'service', 'subscription')) AS BIGINT) AS other
FROM accepted WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

EVENT_TYPE_MIX_BY_USER_SQL = f"""{_W}
SELECT "user",
       CAST(count(*) FILTER (WHERE eventType = 'purchase') AS BIGINT) AS purchase,
       CAST(count(*) FILTER (WHERE eventType = 'refund') AS BIGINT) AS refund,
       CAST(count(*) FILTER (WHERE eventType = 'chargeback') AS BIGINT) AS chargeback,
       CAST(count(*) FILTER (WHERE eventType = 'inquiry') AS BIGINT) AS inquiry,
       CAST(count(*) FILTER (WHERE eventType IS NULL
            OR eventType NOT IN ('purchase', 'refund', 'chargeback', 'inquiry')) AS BIGINT) AS other
FROM accepted WHERE "user" IS NOT NULL GROUP BY ALL"""

TOP_USERS_BY_REVENUE_SQL = f"""{_W}
SELECT CAST(rank AS INTEGER) AS rank, "user", totalAmount FROM (
    SELECT "user", totalAmount,
           row_number() OVER (ORDER BY totalAmount DESC, encode("user")) AS rank
    FROM (SELECT "user", CAST(sum(amount) AS BIGINT) AS totalAmount
          FROM accepted WHERE "user" IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10"""

TOP_CATEGORIES_PER_PRODUCT_TYPE_SQL = f"""{_W}
SELECT productType, CAST(rank AS INTEGER) AS rank, category, totalAmount FROM (
    SELECT productType, category, totalAmount,
           row_number() OVER (PARTITION BY productType ORDER BY totalAmount DESC, encode(category)) AS rank
    FROM (SELECT productType, category, CAST(sum(amount) AS BIGINT) AS totalAmount
          FROM accepted
          WHERE productType IN ('physical', 'digital', 'service', 'subscription') AND category IS NOT NULL
          GROUP BY ALL)
) WHERE rank <= 3"""

DAILY_ACTIVE_USERS_SQL = f"""{_W}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(count(DISTINCT "user") AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS BIGINT) AS totalAmount
FROM accepted WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""

USER_FIRST_LAST_SEEN_SQL = f"""{_W}
SELECT "user", min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS BIGINT) AS active_days
FROM accepted WHERE "user" IS NOT NULL GROUP BY ALL"""

REJECTION_RATE_BY_USER_SQL = f"""{_W}
SELECT "user", CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS DOUBLE) / count(*) AS rejected_share
FROM typed WHERE "user" IS NOT NULL GROUP BY ALL"""

AMOUNT_HISTOGRAM_SQL = f"""{_W}
SELECT CAST(floor(amount / 100) * 100 AS INTEGER) AS bucket_start, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(amount) AS BIGINT) AS totalAmount
FROM accepted GROUP BY ALL"""

HOURLY_REVENUE_SQL = f"""{_W}
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS BIGINT) AS totalRevenue, CAST(count(*) AS BIGINT) AS transactions
FROM accepted WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

SLIDING_WINDOW_REVENUE_SQL = f"""{_W}
SELECT w.ws AS window_start, w.ws + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS BIGINT) AS totalRevenue, CAST(count(*) AS BIGINT) AS transactions
FROM accepted a,
     (SELECT unnest([0, 1, 2, 3]) AS k) s,
     LATERAL (SELECT time_bucket(INTERVAL 15 MINUTE, a."timestamp") - to_minutes(15 * s.k) AS ws) w
WHERE a."timestamp" IS NOT NULL GROUP BY ALL"""

USER_SESSIONS_SQL = f"""{_W}
SELECT "user", min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS BIGINT) AS totalAmount
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session
    FROM (
        SELECT "user", "timestamp", amount,
               CASE WHEN lag("timestamp") OVER w IS NULL
                      OR "timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
        FROM accepted
        WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL
        WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp")
    )
) GROUP BY "user", session"""

EVENT_TIME_SKEW_SQL = f"""{_W}
SELECT "partition", "offset", "user", amount, event_time, record_time, skew_seconds,
       CASE WHEN skew_seconds < 0 THEN 'late' ELSE 'future' END AS direction
FROM (SELECT *, "timestamp" AS event_time,
             CAST(epoch_us("timestamp") - epoch_us(record_time) AS DOUBLE) / 1e6 AS skew_seconds
      FROM typed WHERE "timestamp" IS NOT NULL)
WHERE skew_seconds < -3600 OR skew_seconds > 300"""

REJECTION_REASONS_SQL = f"""{_W}
SELECT reason, CAST(count(*) AS BIGINT) AS records FROM (
    SELECT CASE WHEN "user" IS NULL AND productType IS NULL AND eventType IS NULL AND category IS NULL
                     AND amount IS NULL AND "timestamp" IS NULL THEN 'unparseable'
                WHEN amount IS NULL THEN 'amount_missing'
                WHEN amount = 0 THEN 'amount_zero'
                ELSE 'amount_negative' END AS reason
    FROM typed WHERE amount IS NULL OR amount <= 0
) GROUP BY ALL"""

UNPARSEABLE_PAYLOADS_SQL = f"""{_W}
SELECT "partition", "offset", CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS key_text,
       json AS payload, CAST(octet_length("value") AS INTEGER) AS payload_bytes
FROM typed
WHERE "user" IS NULL AND productType IS NULL AND eventType IS NULL AND category IS NULL
  AND amount IS NULL AND "timestamp" IS NULL"""

BAD_EVENT_TIMES_SQL = f"""{_W}
SELECT "partition", "offset", "user", amount, ts_text AS timestamp_text
FROM typed WHERE ts_text IS NOT NULL AND "timestamp" IS NULL"""

CATEGORY_MISMATCHES_SQL = f"""{_W}
SELECT a.productType, a.category, CAST(count(*) AS BIGINT) AS records, CAST(sum(a.amount) AS BIGINT) AS totalAmount
FROM accepted a
WHERE a.productType IS NOT NULL AND a.category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_dictionary d
                  WHERE d.product_type = a.productType AND d.category = a.category)
GROUP BY ALL"""

UNKNOWN_USERS_SQL = f"""{_W}
SELECT a."user", CAST(count(*) AS BIGINT) AS records, CAST(sum(a.amount) AS BIGINT) AS totalAmount,
       min(a."timestamp") AS first_seen, max(a."timestamp") AS last_seen
FROM accepted a
WHERE a."user" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_dictionary u WHERE u."user" = a."user")
GROUP BY ALL"""

TRANSACTIONS_BEFORE_REGISTRATION_SQL = f"""{_W}
SELECT a."partition", a."offset", a."user", a.amount, a."timestamp" AS event_time, u.added_at
FROM accepted a JOIN user_dictionary u ON u."user" = a."user"
WHERE u.added_at IS NOT NULL AND a."timestamp" IS NOT NULL AND a."timestamp" < u.added_at"""

KEY_PAYLOAD_MISMATCH_SQL = f"""{_W}
SELECT "partition", "offset", key_text, "user" FROM (
    SELECT *, CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS key_text FROM parsed
) WHERE key_text IS DISTINCT FROM "user"
"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""{_W}
SELECT field, CAST(count(*) AS BIGINT) AS records FROM (
    SELECT DISTINCT "partition", "offset", unnest(json_keys(json)) AS field FROM obj WHERE is_obj
) WHERE field NOT IN ('user', 'productType', 'eventType', 'category', 'amount', 'timestamp')
GROUP BY ALL"""

REDELIVERED_PAYLOADS_SQL = f"""{_W}
SELECT "partition", CASE WHEN "key" IS NULL THEN NULL ELSE decode("key") END AS key_text,
       decode("value") AS payload, CAST(count(*) AS BIGINT) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM src WHERE "value" IS NOT NULL
GROUP BY "partition", "key", "value" HAVING count(*) > 1"""

DEDUPE_REDELIVERIES_SQL = f"""{_W}
SELECT "partition", "offset", {SIX} FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "key", "value" ORDER BY "offset") AS copy_no
    FROM typed
) WHERE "value" IS NULL OR copy_no = 1"""

HOURLY_RECORD_VOLUME_SQL = f"""{_W}
SELECT time_bucket(INTERVAL 1 HOUR, record_time) AS hour, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS payload_bytes,
       CAST(count(*) FILTER (WHERE "key" IS NULL) AS BIGINT) AS keyless,
       CAST(count(*) FILTER (WHERE "user" IS NULL AND productType IS NULL AND eventType IS NULL
             AND category IS NULL AND amount IS NULL AND "timestamp" IS NULL) AS BIGINT) AS unparseable
FROM typed GROUP BY ALL"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT "partition", CAST(count(*) AS BIGINT) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_record_time, max("timestamp") AS last_record_time,
       CAST(count(*) FILTER (WHERE "key" IS NULL) AS BIGINT) AS keyless,
       CAST(count(DISTINCT "key") AS BIGINT) AS distinct_keys
FROM topic_messages GROUP BY ALL"""

# The audit log read back: one line per record, as a multiset.
AUDIT_LOG_LINES_SQL = f"""{_W}
SELECT line AS "value" FROM ({AUDIT_LINES_SQL[len(_W):]})"""

TOPIC_RECORDS_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType FROM topic_messages"""

NET_REVENUE_BY_USER_SQL = f"""{_W}
SELECT "user", CAST(sum(amount) AS BIGINT) AS gross,
       CAST(coalesce(sum(amount) FILTER (WHERE eventType = 'purchase'), 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE eventType = 'refund'), 0) AS BIGINT) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE eventType = 'chargeback'), 0) AS BIGINT) AS chargebacks,
       CAST(coalesce(sum(amount) FILTER (WHERE eventType = 'purchase'), 0)
            - coalesce(sum(amount) FILTER (WHERE eventType = 'refund'), 0)
            - coalesce(sum(amount) FILTER (WHERE eventType = 'chargeback'), 0) AS BIGINT) AS net
FROM accepted WHERE "user" IS NOT NULL GROUP BY ALL"""

PARTITION_KEY_SKEW_SQL = """
WITH per_key AS (
    SELECT "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day, "key", count(*) AS n
    FROM topic_messages GROUP BY ALL
)
SELECT "partition", day, CAST(sum(n) AS BIGINT) AS records,
       CAST(coalesce(sum(n) FILTER (WHERE "key" IS NULL), 0) AS BIGINT) AS keyless,
       CAST(count(*) FILTER (WHERE "key" IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(max(n) FILTER (WHERE "key" IS NOT NULL) AS BIGINT) AS top_key_records,
       max(n) FILTER (WHERE "key" IS NOT NULL) / sum(n) AS top_key_share
FROM per_key GROUP BY ALL"""

AMOUNT_OUTLIER_SCORES_SQL = f"""{_W},
stats AS (
    SELECT category, avg(amount) AS mean, stddev_pop(amount) AS sd
    FROM accepted WHERE category IS NOT NULL GROUP BY category
)
SELECT a."partition", a."offset", a.category, a.amount, (a.amount - s.mean) / s.sd AS z
FROM accepted a JOIN stats s ON s.category = a.category
WHERE s.sd > 0 AND abs((a.amount - s.mean) / s.sd) > 3"""

# Least-squares line through 30 daily totals per product type, days without rows as 0.
DAILY_REVENUE_TREND_SQL = f"""{_W},
days AS (SELECT unnest(range(30)) AS x),
types AS (SELECT unnest(['physical', 'digital', 'service', 'subscription']) AS productType),
daily AS (
    SELECT productType, date_diff('day', DATE '2026-03-01', CAST(timezone('UTC', "timestamp") AS DATE)) AS x,
           sum(amount) AS y
    FROM accepted WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT t.productType, d.x, CAST(coalesce(daily.y, 0) AS DOUBLE) AS y
    FROM types t CROSS JOIN days d
    LEFT JOIN daily ON daily.productType = t.productType AND daily.x = d.x
)
SELECT productType, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CAST(count(*) AS INTEGER) AS days
FROM grid GROUP BY productType"""

# The one-row batch summary without its processing time.
BATCH_SUMMARY_FIGURES_SQL = f"""{_W}
SELECT CAST(sum(amount) FILTER (WHERE amount > 0) AS BIGINT) AS totalRevenue,
       CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS correctTransactionCount,
       CAST(count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS BIGINT) AS incorrectTransactionCount
FROM typed"""

# Quarantine lines: rejected rows as JSON objects, members in field order, NULL members
# left out, the time in UTC with exactly three fraction digits.
QUARANTINE_LINES_SQL = f"""{_W}
SELECT '{{' || concat_ws(',',
    CASE WHEN "user" IS NOT NULL THEN '"user":' || to_json("user") END,
    CASE WHEN productType IS NOT NULL THEN '"productType":' || to_json(productType) END,
    CASE WHEN eventType IS NOT NULL THEN '"eventType":' || to_json(eventType) END,
    CASE WHEN category IS NOT NULL THEN '"category":' || to_json(category) END,
    CASE WHEN amount IS NOT NULL THEN '"amount":' || CAST(amount AS VARCHAR) END,
    CASE WHEN "timestamp" IS NOT NULL
         THEN '"timestamp":"' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%gZ') || '"' END
) || '}}' AS "value"
FROM typed WHERE amount IS NULL OR amount <= 0"""
