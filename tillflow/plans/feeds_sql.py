"""DuckDB SQL equivalents of the queries in ``feeds``."""

from tillflow.plans.common_sql import (
    ON_TIME,
    REQUESTS,
    amount,
    arrival_ms_sql,
    parse_timestamp_sql,
)

_SHARED_FIELDS = """doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'appid' AS appid, doc ->> 'area' AS area,
    doc ->> 'os' AS os, doc ->> 'ch' AS ch, doc ->> 'type' AS log_type"""

STARTUP_DECODE = f"""
WITH {REQUESTS}
SELECT request_id, {_SHARED_FIELDS}, doc ->> 'vs' AS vs, log_date, log_hour, ts FROM requests WHERE topic = 'startup'
"""

EVENT_DECODE = f"""
WITH {REQUESTS}
SELECT request_id, {_SHARED_FIELDS}, doc ->> 'evid' AS evid, doc ->> 'pgid' AS pgid, doc ->> 'npgid' AS npgid,
    doc ->> 'itemid' AS itemid, log_date, log_hour, ts
FROM requests WHERE topic = 'event'
"""

ARCHIVE_REPLAY = f"""
WITH {REQUESTS}
SELECT log_date, topic, count(*) AS line_count, count(DISTINCT doc ->> 'mid') AS devices,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM requests GROUP BY ALL
"""

LOG_FIELD_PROFILE = f"""
WITH {REQUESTS},
members AS (
    SELECT topic, log_date, total, member.key AS field,
        CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS total FROM requests), json_each(doc) AS member)
SELECT topic, field, json_type, count(*) AS requests, count(*) / max(total) AS share,
    min(log_date) AS first_date, max(log_date) AS last_date
FROM members GROUP BY ALL
"""

CHANGE_AUDIT = """
WITH entries AS (SELECT *, count(*) AS copies FROM change_log GROUP BY ALL)
SELECT db_name, table_name, entry_type, op,
    coalesce(db_name = 'shop' AND entry_type = 'ROWDATA' AND (
        (op = 'INSERT' AND table_name IN ('order_info', 'order_detail', 'user_info'))
        OR (op = 'UPDATE' AND table_name = 'user_info')), false) AS forwarded,
    sum(copies)::BIGINT AS deliveries, count(*) AS entries,
    sum(coalesce(list_count(row_images), 0))::BIGINT AS images, min(ts) AS first_ts, max(ts) AS last_ts
FROM entries GROUP BY db_name, table_name, entry_type, op
"""

REJECT_REPORT = f"""
WITH judged AS (
    SELECT 'startup_log' AS source, msg_id, CASE WHEN mid IS NULL THEN 'no_mid' END AS reason FROM startup_log
    UNION ALL SELECT 'event_log', msg_id, CASE WHEN mid IS NULL THEN 'no_mid' END FROM event_log
    UNION ALL SELECT 'user_info', msg_id, CASE WHEN id IS NULL THEN 'no_id' END FROM user_info
    UNION ALL SELECT 'order_info', msg_id, CASE WHEN id IS NULL THEN 'no_id'
        WHEN {parse_timestamp_sql('create_time')} IS NULL THEN 'bad_time'
        WHEN {amount('total_amount')} IS NULL THEN 'bad_amount' END FROM order_info
    UNION ALL SELECT 'order_detail', msg_id, CASE WHEN id IS NULL THEN 'no_id'
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN {amount('order_price')} IS NULL THEN 'bad_amount' END FROM order_detail)
SELECT *, count(*) OVER (PARTITION BY source) AS source_total, count(reason) OVER (PARTITION BY source) AS source_failed
FROM judged QUALIFY reason IS NOT NULL
"""

ARRIVAL_LAG_REPORT = f"""
WITH lags AS (
    SELECT 'startup_log' AS source, ts, {arrival_ms_sql()} - ts AS delay FROM startup_log
    UNION ALL SELECT 'event_log', ts, {arrival_ms_sql()} - ts FROM event_log)
SELECT source, epoch_ms(ts)::DATE AS log_date, count(*) AS messages,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 600000) AS late,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms, max(delay) AS max_ms
FROM lags GROUP BY source, log_date
"""

EVENT_DEDUP_STREAM = f"SELECT DISTINCT mid, uid, evid, pgid, npgid, itemid, ts FROM event_log WHERE {ON_TIME}"
