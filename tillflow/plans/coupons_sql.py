"""DuckDB reference SQL for the queries in ``coupons``. Each event is exploded into every window that contains it."""

from tillflow.plans.common_sql import ON_TIME, ORDERS, REQUESTS, arrival_ms_sql


def _sorted_claims_sql(column: str) -> str:
    return (
        f"list_sort(list_distinct(list(CASE WHEN evid = 'coupon' THEN {column} END)))"
    )


def _windows_sql(events: str, window_seconds: int = 300, min_accounts: int = 3) -> str:
    """Return SQL for sliding windows with at least ``min_accounts`` claiming accounts, regardless of item views."""
    return f"""(
    WITH copies AS NOT MATERIALIZED (
        SELECT mid, uid, evid, itemid, ts, (ts // 5000 + unnest(range(1, {window_seconds // 5 + 1}))) * 5000 AS window_end
        FROM {events} WHERE mid IS NOT NULL),
    crowded AS (
        SELECT mid, window_end FROM copies WHERE evid = 'coupon'
        GROUP BY ALL HAVING count(DISTINCT uid) >= {min_accounts})
    SELECT mid, window_end, {_sorted_claims_sql('uid')} AS uids, {_sorted_claims_sql('itemid')} AS itemids,
        list(evid ORDER BY ts, evid) FILTER (evid IS NOT NULL) AS events, count(*) AS event_count,
        count(*) FILTER (evid = 'coupon') AS coupon_count, count(*) FILTER (evid = 'clickItem') AS click_count
    FROM copies JOIN crowded USING (mid, window_end) GROUP BY mid, window_end)"""


def _alerts_sql(events: str) -> str:
    return f"""(
    SELECT mid || '_' || (window_end // 60000) AS alert_id, mid, uids, itemids, events, window_end AS ts,
        epoch_ms(window_end)::DATE AS dt, event_count
    FROM {_windows_sql(events)} WHERE click_count = 0
    QUALIFY row_number() OVER (PARTITION BY mid, window_end // 60000 ORDER BY window_end DESC) = 1)"""


_LIVE_ALERTS = _alerts_sql(f"(SELECT * FROM event_log WHERE {ON_TIME})")
_QUALIFYING = (
    f"qualifying AS (SELECT * FROM {_windows_sql('event_log')} WHERE click_count = 0)"
)

COUPON_ALERTS_STREAM = f"SELECT * EXCLUDE (event_count) FROM {_LIVE_ALERTS}"

_EVENTS_BY_ARRIVAL = f"(SELECT * REPLACE ({arrival_ms_sql()} AS ts) FROM event_log)"

PROVISIONAL_ALERTS_STREAM = f"""
SELECT mid || '_' || (window_end // 60000) AS alert_id, mid, min(window_end) OVER same_minute AS raised_ts,
    window_end AS ts, uids, itemids, events
FROM {_windows_sql(_EVENTS_BY_ARRIVAL)} WHERE click_count = 0
WINDOW same_minute AS (PARTITION BY mid, window_end // 60000) QUALIFY window_end = max(window_end) OVER same_minute
"""

RAW_LOGS_TO_ALERTS_STREAM = f"""
WITH {REQUESTS},
decoded AS (
    SELECT doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'evid' AS evid, doc ->> 'itemid' AS itemid, ts
    FROM requests WHERE topic = 'event')
SELECT * EXCLUDE (event_count) FROM {_alerts_sql('decoded')}
"""

COUPON_ALERTS_REPAIR = f"""
SELECT alert_id, mid,
    CASE WHEN live.ts IS NULL THEN 'added' WHEN whole.ts IS NULL THEN 'withdrawn'
        WHEN live.ts = whole.ts AND live.event_count = whole.event_count THEN 'kept' ELSE 'changed' END AS action,
    live.ts AS live_ts, whole.ts AS full_ts, live.event_count AS live_events, whole.event_count AS full_events
FROM {_LIVE_ALERTS} live FULL JOIN {_alerts_sql('event_log')} whole USING (alert_id, mid)
"""

COUPON_WINDOW_EVIDENCE = f"SELECT * EXCLUDE (events), click_count = 0 AS qualifies FROM {_windows_sql('event_log')}"

COUPON_ALERT_EPISODES = f"""
WITH {_QUALIFYING},
gaps AS (SELECT *, window_end - lag(window_end) OVER (PARTITION BY mid ORDER BY window_end) AS gap FROM qualifying),
runs AS (SELECT *, count(*) FILTER (gap > 5000) OVER (PARTITION BY mid ORDER BY window_end) AS run FROM gaps)
SELECT mid, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS window_count,
    count(DISTINCT window_end // 60000) AS alert_minutes, list_sort(list_distinct(flatten(list(uids)))) AS uids,
    max(len(uids))::INTEGER AS peak_accounts
FROM runs GROUP BY mid, run
"""

_SWEPT_WINDOWS = " UNION ALL ".join(
    f"SELECT {seconds} AS seconds, mid, window_end, len(uids) AS accounts "
    f"FROM {_windows_sql('event_log', seconds, 2)} WHERE click_count = 0"
    for seconds in (60, 300, 900)
)

COUPON_RULE_SWEEP = f"""
SELECT window_seconds, min_accounts, count(mid) AS window_count,
    count(DISTINCT mid || '_' || (window_end // 60000)) AS alerts, count(DISTINCT mid) AS devices
FROM (VALUES (60), (300), (900)) lengths(window_seconds) CROSS JOIN (VALUES (2), (3), (4), (5)) limits(min_accounts)
LEFT JOIN ({_SWEPT_WINDOWS}) ON seconds = window_seconds AND accounts >= min_accounts
GROUP BY window_seconds, min_accounts
"""

ACCOUNT_DEVICE_HOPPING = """
SELECT uid, epoch_ms(ts)::DATE AS log_date, count(DISTINCT mid)::INTEGER AS device_count,
    list_sort(list(DISTINCT mid)) AS mids, count(*) AS claims, min(ts) AS first_ts, max(ts) AS last_ts
FROM event_log WHERE evid = 'coupon' AND uid IS NOT NULL AND mid IS NOT NULL
GROUP BY uid, log_date HAVING device_count >= 3
"""

ALERTED_ACCOUNT_ORDERS = f"""
WITH {_QUALIFYING}, {ORDERS},
flagged AS (
    SELECT uid, min(window_end) AS flagged_ts, count(DISTINCT mid) AS devices
    FROM (SELECT mid, window_end, unnest(uids) AS uid FROM qualifying) GROUP BY uid)
SELECT uid, flagged_ts, devices, count(id) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS order_amount,
    count(id) FILTER (create_ms >= flagged_ts) AS later_count,
    coalesce(sum(total_amount) FILTER (create_ms >= flagged_ts), 0)::DECIMAL(28,2) AS later_amount
FROM flagged LEFT JOIN placed ON user_id = uid GROUP BY uid, flagged_ts, devices
"""

DEVICE_ACCOUNT_RINGS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT 'd' || mid AS device, 'a' || uid AS account FROM event_log
    WHERE evid = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL),
edges AS (SELECT device AS here, account AS there FROM links UNION ALL SELECT account, device FROM links),
named(node, ring_id) USING KEY (node) AS (
    SELECT DISTINCT device, substr(device, 2) FROM links
    UNION ALL (
        SELECT there, min(news.ring_id) FROM named news JOIN edges ON here = news.node
        LEFT JOIN recurring.named known ON known.node = there
        WHERE known.node IS NULL OR news.ring_id < known.ring_id GROUP BY there))
SELECT if(node LIKE 'd%', 'device', 'account') AS node_type, substr(node, 2) AS node_id, ring_id,
    count(*) FILTER (node LIKE 'd%') OVER (PARTITION BY ring_id) AS ring_devices,
    count(*) FILTER (node LIKE 'a%') OVER (PARTITION BY ring_id) AS ring_accounts
FROM named
"""

ALERT_NEIGHBOURHOOD = f"""
WITH RECURSIVE {_QUALIFYING},
links AS (SELECT DISTINCT mid, uid FROM event_log WHERE mid IS NOT NULL AND uid IS NOT NULL),
reached(mid, hops, source_mid) USING KEY (mid) AS (
    SELECT DISTINCT mid, 0, mid FROM qualifying
    UNION ALL (
        SELECT far.mid, min(news.hops) + 1, min(news.source_mid)
        FROM reached news JOIN links near ON near.mid = news.mid JOIN links far ON far.uid = near.uid
        WHERE far.mid NOT IN (SELECT mid FROM recurring.reached) GROUP BY far.mid))
SELECT * FROM reached
"""
