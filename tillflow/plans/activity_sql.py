"""DuckDB reference SQL for the queries in ``activity``."""

from tillflow.plans.common_sql import HOURS, ON_TIME, REQUESTS, STARTUPS, arrival_ms_sql

DAU_HOURLY = f"""
WITH {STARTUPS}
SELECT log_date, log_hour, count(*) AS devices,
    (SELECT count(DISTINCT mid) FROM startups s WHERE s.log_date = a.log_date) AS day_devices
FROM active a GROUP BY log_date, log_hour
"""

DAU_TABLE_STREAM = f"""
WITH {STARTUPS} SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts FROM active
"""

RAW_LOGS_TO_DAU_STREAM = f"""
WITH {REQUESTS},
firsts AS (
    SELECT log_date, min(log_hour) AS log_hour FROM requests
    WHERE topic = 'startup' AND (doc ->> 'mid') IS NOT NULL GROUP BY log_date, doc ->> 'mid')
SELECT log_date, log_hour, count(*) AS devices, (sum(count(*)) OVER (PARTITION BY log_date))::BIGINT AS day_devices
FROM firsts GROUP BY log_date, log_hour
"""

NEW_DEVICES_STREAM = f"""
WITH {STARTUPS} SELECT mid, first_date, ts AS first_ts, uid, area, os, ch, vs FROM active WHERE log_date = first_date
"""

DEVICE_SESSIONS_STREAM = f"""
WITH moments AS (
    SELECT mid, ts, count(*) FILTER (launch) AS launches, count(*) FILTER (NOT launch) AS actions,
        count(*) FILTER (evid = 'coupon') AS coupons
    FROM (SELECT mid, ts, arrival_ts, true AS launch, NULL AS evid FROM startup_log
          UNION ALL SELECT mid, ts, arrival_ts, false, evid FROM event_log)
    WHERE mid IS NOT NULL AND {ON_TIME} GROUP BY mid, ts),
pauses AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM moments),
numbered AS (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session FROM pauses)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, sum(launches)::BIGINT AS launches,
    sum(actions)::BIGINT AS actions, sum(coupons)::BIGINT AS coupons
FROM numbered GROUP BY mid, session
"""

DAU_LATE_MERGE = f"""
WITH {STARTUPS},
punctual AS (SELECT log_date, mid, min(ts) AS old_ts FROM startups WHERE {ON_TIME} GROUP BY ALL)
SELECT log_date, mid, msg_id, ts, log_hour,
    CASE WHEN {ON_TIME} THEN 'kept' WHEN old_ts IS NULL THEN 'inserted' ELSE 'replaced' END AS action, old_ts
FROM active LEFT JOIN punctual USING (log_date, mid)
"""

DAU_EXCLUDE_SEEN = f"""
WITH {STARTUPS}
SELECT msg_id, {arrival_ms_sql()} // 5000 AS batch_no, log_date, mid, ts FROM startups
QUALIFY rank() OVER (PARTITION BY log_date, mid ORDER BY batch_no) = 1
"""

DAU_STAGE_COUNTS = f"""
SELECT {arrival_ms_sql('s')} // 5000 AS batch_no, count(*) AS received, count(u.msg_id) AS unseen,
    count(DISTINCT (u.mid, u.log_date)) FILTER (u.msg_id IS NOT NULL) AS stored
FROM startup_log s LEFT JOIN ({DAU_EXCLUDE_SEEN}) u ON u.msg_id = s.msg_id GROUP BY 1
"""

DAU_CUMULATIVE = f"""
WITH {STARTUPS}, {HOURS}
SELECT log_date, hour AS log_hour, count(*) FILTER (a.log_hour = hour) AS devices,
    count(*) FILTER (a.log_hour <= hour) AS cumulative
FROM active a, hours GROUP BY log_date, hour
"""

HOURLY_ACTIVITY = f"""
WITH {STARTUPS}
SELECT log_date, log_hour, count(*) AS launches, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
FROM startups GROUP BY ALL
"""

DAU_BY_SEGMENT = f"""
WITH {STARTUPS},
segments AS (
    SELECT log_date, first_date, total, unnest(['area', 'os', 'ch', 'vs']) AS dimension,
        unnest([area, os, ch, vs]) AS segment
    FROM (SELECT *, count(*) OVER (PARTITION BY log_date) AS total FROM active))
SELECT log_date, dimension, segment, count(*) AS devices, count(*) FILTER (first_date = log_date) AS new_devices,
    count(*) / max(total) AS share
FROM segments GROUP BY log_date, dimension, segment
"""

DAU_BY_TIME_ZONE = """
WITH moments AS (
    SELECT mid, timezone('Asia/Shanghai', timezone('UTC', epoch_ms(ts))) AS moment
    FROM startup_log WHERE mid IS NOT NULL),
firsts AS (SELECT moment::DATE AS local_date, strftime(min(moment), '%H') AS local_hour FROM moments GROUP BY mid, 1)
SELECT local_date, local_hour, count(*) AS devices,
    (sum(count(*)) OVER (PARTITION BY local_date))::BIGINT AS day_devices
FROM firsts GROUP BY local_date, local_hour
"""

DEVICE_RETENTION = f"""
WITH {STARTUPS},
cohorts AS (SELECT first_date, count(DISTINCT mid) AS cohort_size FROM active GROUP BY first_date)
SELECT first_date AS cohort_date, (log_date - first_date)::INTEGER AS day_offset, count(*) AS devices, cohort_size,
    count(*) / cohort_size AS rate
FROM active JOIN cohorts USING (first_date) GROUP BY first_date, log_date, cohort_size
"""

ROLLING_ACTIVE_DEVICES = f"""
WITH {STARTUPS}
SELECT d.log_date, count(DISTINCT mid) FILTER (a.log_date = d.log_date) AS dau,
    count(DISTINCT mid) FILTER (a.log_date > d.log_date - 7) AS active_7d, count(DISTINCT mid) AS active_30d,
    dau / active_30d AS stickiness
FROM (SELECT DISTINCT log_date FROM active) d JOIN active a ON a.log_date BETWEEN d.log_date - 29 AND d.log_date
GROUP BY d.log_date
"""
