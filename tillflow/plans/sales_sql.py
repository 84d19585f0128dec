"""DuckDB SQL equivalents of the queries in ``sales``."""

from tillflow.plans.common_sql import (
    IMAGES,
    LINES,
    ORDERS,
    SALE_COLUMNS,
    SALES,
    USERS,
    arrival_ms_sql,
    forwarded,
    newest,
    valid_details_cte,
    valid_headers_cte,
)

_ARRIVAL_GAP_MS = f"abs({arrival_ms_sql('l')} - {arrival_ms_sql('h')})"
_JOIN_CONDITION = f"h.id = l.order_id AND {_ARRIVAL_GAP_MS} <= 300000"
_DEDUPLICATED_MATCHES = f"""
SELECT {SALE_COLUMNS} FROM details l JOIN headers h ON {_JOIN_CONDITION} LEFT JOIN users u ON u.id = h.user_id
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.msg_id DESC, h.msg_id DESC) = 1
"""
_TOPIC_CTES = ", ".join(
    [
        forwarded(
            "header_topic",
            "order_info",
            "'INSERT'",
            "id order_status user_id total_amount create_time",
        ),
        forwarded(
            "line_topic",
            "order_detail",
            "'INSERT'",
            "id order_id sku_id sku_name order_price sku_num",
        ),
        forwarded(
            "user_topic",
            "user_info",
            "'INSERT', 'UPDATE'",
            "id user_level birthday gender",
        ),
    ]
)

SALE_DETAIL_STREAM = f"WITH {ORDERS}, {LINES}, {USERS} {_DEDUPLICATED_MATCHES}"

CHANGES_TO_SALE_DETAIL_STREAM = f"""
WITH {IMAGES}, {_TOPIC_CTES}, {valid_headers_cte('header_topic')}, {valid_details_cte('line_topic')},
{newest('users', 'user_topic')} {_DEDUPLICATED_MATCHES}
"""

SALE_DETAIL_BACKFILL = f"WITH {SALES} SELECT * FROM sales"

SALE_DETAIL_REPAIR = f"""
WITH {SALES}, live AS ({_DEDUPLICATED_MATCHES})
SELECT s.*, if(live.order_detail_id IS NULL, 'added', 'updated') AS action
FROM sales s JOIN lines l ON l.id = s.order_detail_id JOIN placed h ON h.id = s.order_id
LEFT JOIN live ON live.order_detail_id = s.order_detail_id
WHERE NOT ({_JOIN_CONDITION})
"""

EXPIRED_ORDERS_STREAM = f"""
WITH {ORDERS}, {LINES}
SELECT 'header' AS side, msg_id, id AS order_id, NULL AS order_detail_id, {arrival_ms_sql()} + 300000 AS expired_ms
FROM headers h WHERE NOT EXISTS (SELECT 1 FROM details l WHERE {_JOIN_CONDITION})
UNION ALL SELECT 'line', msg_id, order_id, id, {arrival_ms_sql()} + 300000
FROM details l WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE {_JOIN_CONDITION})
"""

JOIN_WAIT_SWEEP = f"""
WITH {ORDERS}, {LINES},
gaps AS (SELECT min({_ARRIVAL_GAP_MS}) AS gap FROM details l LEFT JOIN headers h ON h.id = l.order_id GROUP BY l.id)
SELECT wait_seconds, (SELECT count(*) FROM gaps WHERE gap <= wait_seconds * 1000) AS matched,
    (SELECT count(*) FROM gaps WHERE gap > wait_seconds * 1000) AS expired,
    (SELECT count(*) FROM gaps WHERE gap IS NULL) AS orphaned
FROM (VALUES (5), (60), (300), (900), (3600)) waits(wait_seconds)
"""

BUYER_MIX_CUBE = f"""
WITH {SALES}
SELECT dt, grouping(user_gender, age_band, user_level)::INTEGER AS rolled_up, user_gender, age_band, user_level,
    count(*) AS sale_count, count(DISTINCT user_id) AS buyers, sum(sku_price)::DECIMAL(28,2) AS price_sum
FROM (SELECT *, CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_to_29'
        WHEN user_age >= 30 THEN '30_and_over' END AS age_band FROM sales)
GROUP BY dt, CUBE (user_gender, age_band, user_level)
"""

TOP_SKUS_DAILY = f"""
WITH {ORDERS}, {LINES},
totals AS (
    SELECT dt, sku_id, first(sku_name ORDER BY l.msg_id DESC) AS sku_name, sum(sku_num)::BIGINT AS units,
        sum(order_price::DECIMAL(28,2) * sku_num)::DECIMAL(28,2) AS amount, count(DISTINCT user_id) AS buyers
    FROM lines l JOIN placed h ON h.id = l.order_id
    WHERE sku_id IS NOT NULL AND sku_num IS NOT NULL GROUP BY dt, sku_id)
SELECT dt, sku_id, (row_number() OVER (PARTITION BY dt ORDER BY amount DESC, sku_id))::INTEGER AS pos,
    sku_name, units, amount, buyers
FROM totals QUALIFY pos <= 10
"""

SKU_CO_PURCHASE = f"""
WITH {LINES},
items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT order_id, sku_id FROM lines WHERE sku_id IS NOT NULL))
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets HAVING count(*) >= 2
"""

SEARCH_TERMS_STREAM = rf"""
WITH sold AS (
    SELECT dt, order_detail_id, regexp_extract_all(lower(coalesce(sku_name, '')), '\p{{Han}}|[a-z0-9]+') AS tokens
    FROM ({SALE_DETAIL_STREAM}))
SELECT dt, token, count(DISTINCT order_detail_id) AS sales, count(*) AS occurrences
FROM (SELECT dt, order_detail_id, unnest(tokens) AS token FROM sold) GROUP BY ALL
UNION ALL SELECT dt, NULL, count(*), sum(len(tokens))::BIGINT FROM sold GROUP BY dt
"""

BUYER_SKU_DAILY = f"""
WITH {SALES}
SELECT dt, user_id, s.sku_id, user_gender, user_age, user_level, arg_max_null(s.sku_name, msg_id) AS sku_name,
    arg_max(order_price, msg_id) AS order_price, coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
    count(DISTINCT s.order_id) AS order_count,
    coalesce(sum(order_price::DECIMAL(28,2) * sku_num), 0)::DECIMAL(28,2) AS order_amount
FROM sales s JOIN lines ON id = order_detail_id GROUP BY ALL
"""

SKU_ACTIVITY_DAILY = f"""
WITH {SALES},
acted AS (
    SELECT epoch_ms(ts)::DATE AS dt, itemid AS sku_id, evid, CASE WHEN evid = 'clickItem' THEN uid END AS viewer
    FROM event_log
    UNION ALL BY NAME SELECT dt, sku_id, order_id, user_id FROM sales)
SELECT dt, sku_id, count(*) FILTER (evid = 'clickItem') AS views, count(*) FILTER (evid = 'addFavor') AS favors,
    count(*) FILTER (evid = 'addCart') AS carts, count(*) FILTER (evid = 'coupon') AS coupons,
    count(*) FILTER (evid = 'addComment') AS comments, count(DISTINCT viewer) AS viewers,
    count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
    viewers + buyers - count(DISTINCT coalesce(viewer, user_id)) AS viewing_buyers
FROM acted WHERE sku_id IS NOT NULL GROUP BY dt, sku_id
"""


def _count_non_null(columns: str) -> str:
    return " + ".join(f"({column} IS NOT NULL)::INTEGER" for column in columns.split())


_ORDER_PII_COLUMNS = "user_id consignee consignee_tel delivery_address order_comment"
_USER_PII_COLUMNS = "login_name user_level birthday gender"
_ACCOUNT_CHANGES = forwarded(
    "account_changes",
    "user_info",
    "'INSERT', 'UPDATE', 'DELETE'",
    f"id {_USER_PII_COLUMNS}",
)
_ORDER_INSERTS = forwarded(
    "inserts",
    "order_info",
    "'INSERT'",
    f"id total_amount create_time {_ORDER_PII_COLUMNS}",
)

ACCOUNT_ERASURE = f"""
WITH {IMAGES}, {_ACCOUNT_CHANGES}, {newest('accounts', 'account_changes')},
{_ORDER_INSERTS}, {valid_headers_cte('inserts')}, {newest('placed', 'headers')},
records AS (
    SELECT 'orders' AS store, id, user_id, {_count_non_null(_ORDER_PII_COLUMNS)} AS filled, total_amount AS amount FROM placed
    UNION ALL SELECT 'sales', order_detail_id, user_id, {_count_non_null('user_id user_gender user_age user_level')}, sku_price
    FROM ({CHANGES_TO_SALE_DETAIL_STREAM})
    UNION ALL SELECT 'users', id, NULL, {_count_non_null(_USER_PII_COLUMNS)}, NULL FROM accounts WHERE op <> 'DELETE')
SELECT store, id AS record_id, coalesce(user_id IN (SELECT id FROM accounts WHERE op = 'DELETE'), false) AS erased,
    CASE WHEN user_id IN (SELECT id FROM accounts WHERE op = 'DELETE') THEN 0 ELSE filled END AS personal_values, amount
FROM records
"""
