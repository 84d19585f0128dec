"""DuckDB SQL equivalents of the queries in ``shoppers``."""

from tillflow.plans.common_sql import LINES, ON_TIME, ORDERS, USERS, arrival_ms_sql

USER_TABLE_STREAM = f"WITH {USERS} SELECT id, login_name, user_level, birthday, gender, msg_id FROM users"

USER_HISTORY = f"""
WITH starts AS (
    SELECT *, to_json([login_name, user_level, birthday, gender])::VARCHAR AS state FROM user_info WHERE id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY msg_id))
SELECT id, (row_number() OVER account)::INTEGER AS version, login_name, user_level, birthday, gender,
    msg_id AS from_msg_id, lead(msg_id) OVER account AS to_msg_id, {arrival_ms_sql()} AS from_ms,
    lead(msg_id) OVER account IS NULL AS is_current
FROM starts WINDOW account AS (PARTITION BY id ORDER BY msg_id)
"""

ORDERS_WITH_USER_AT_PURCHASE = f"""
WITH {ORDERS}, {USERS}
SELECT h.id AS order_id, h.user_id, h.create_time, known.msg_id AS user_msg_id, known.user_level AS level_then,
    known.gender AS gender_then, u.user_level AS level_now
FROM placed h LEFT JOIN users u ON u.id = h.user_id
LEFT JOIN user_info known ON known.id = h.user_id AND {arrival_ms_sql('known')} <= h.create_ms
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY known.msg_id DESC) = 1
"""

BUYER_RFM = f"""
WITH {ORDERS},
buyers AS (
    SELECT user_id, (max(max(dt)) OVER () - max(dt))::INTEGER AS recency_days, count(*) AS order_count,
        sum(total_amount)::DECIMAL(28,2) AS order_amount
    FROM placed WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY order_amount) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
"""


def _funnel_step_cte(cte_name: str, previous_cte: str, events_sql: str) -> str:
    return f"""{cte_name} AS (
    SELECT p.uid, p.dt, min(r.ts) AS ts FROM {previous_cte} p JOIN ({events_sql}) r
        ON r.uid = p.uid AND epoch_ms(r.ts)::DATE = p.dt AND r.ts >= p.ts GROUP BY ALL)"""


_FUNNEL_STEPS = ", ".join(
    [
        _funnel_step_cte(
            "views", "starts", "SELECT uid, ts FROM event_log WHERE evid = 'clickItem'"
        ),
        _funnel_step_cte(
            "carts", "views", "SELECT uid, ts FROM event_log WHERE evid = 'addCart'"
        ),
        _funnel_step_cte(
            "buys", "carts", "SELECT user_id AS uid, create_ms AS ts FROM placed"
        ),
    ]
)

PURCHASE_FUNNEL = f"""
WITH {ORDERS},
starts AS (SELECT uid, epoch_ms(ts)::DATE AS dt, min(ts) AS ts FROM startup_log WHERE uid IS NOT NULL GROUP BY 1, 2),
{_FUNNEL_STEPS}
SELECT dt, count(*) AS started, count(views.ts) AS viewed, count(carts.ts) AS carted, count(buys.ts) AS ordered
FROM starts LEFT JOIN views USING (uid, dt) LEFT JOIN carts USING (uid, dt) LEFT JOIN buys USING (uid, dt) GROUP BY dt
"""

COUPON_CONVERSION = f"""
WITH {ORDERS}, {LINES},
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lines l JOIN placed h ON h.id = l.order_id
        WHERE h.user_id = c.uid AND l.sku_id = c.itemid AND h.create_ms BETWEEN c.ts AND c.ts + 86400000) AS converts
    FROM (SELECT DISTINCT uid, itemid, ts FROM event_log
          WHERE evid = 'coupon' AND uid IS NOT NULL AND itemid IS NOT NULL) c)
SELECT itemid, count(*) AS claims, count(DISTINCT uid) AS accounts, count(*) FILTER (converts) AS converted,
    converted / claims AS rate
FROM judged GROUP BY itemid
"""

CHANNEL_REVENUE = f"""
WITH {ORDERS},
credited AS (
    SELECT dt, s.msg_id IS NOT NULL AS attributed, ch, total_amount
    FROM placed h LEFT JOIN startup_log s ON s.uid = h.user_id AND s.ts <= h.create_ms
    QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY s.ts DESC, s.msg_id DESC) = 1)
SELECT dt, attributed, ch, count(*) AS order_count, sum(total_amount)::DECIMAL(28,2) AS order_amount
FROM credited GROUP BY ALL
"""

PAGE_TRANSITIONS = """
SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share,
    (row_number() OVER (PARTITION BY pgid ORDER BY count(*) DESC, npgid))::INTEGER AS pos
FROM event_log WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid
"""

TRENDING_ITEMS_STREAM = f"""
SELECT window_end, itemid, count(*) AS views,
    (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, itemid))::INTEGER AS pos
FROM (SELECT itemid, (ts // 900000 + unnest([1, 2, 3, 4])) * 900000 AS window_end FROM event_log
      WHERE evid = 'clickItem' AND itemid IS NOT NULL AND {ON_TIME})
GROUP BY window_end, itemid QUALIFY pos <= 10
"""
