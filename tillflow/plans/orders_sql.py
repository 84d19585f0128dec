"""DuckDB SQL equivalents of the queries in ``orders``."""

from tillflow.plans.common_sql import (
    IMAGES,
    LINES,
    ORDERS,
    amount,
    arrival_ms_sql,
    forwarded,
    newest,
    parse_quantity_sql,
    valid_headers_cte,
    parse_timestamp_sql,
)


def _order_changes_ctes(operations: str) -> str:
    fields = "id user_id order_status total_amount create_time operate_time tracking_no expire_time"
    return f"{IMAGES}, {forwarded('changes', 'order_info', operations, fields)}"


_INSERTS = _order_changes_ctes("'INSERT'")
_ALL_CHANGES = _order_changes_ctes("'INSERT', 'UPDATE', 'DELETE'")

_HOURLY_REVENUE_SELECT = """
SELECT dt AS create_date, create_hour, count(*) AS order_count, sum(total_amount)::DECIMAL(28,2) AS order_amount,
    (sum(sum(total_amount)) OVER (PARTITION BY dt))::DECIMAL(28,2) AS day_amount
FROM placed GROUP BY dt, create_hour
"""

REVENUE_HOURLY = f"WITH {ORDERS} {_HOURLY_REVENUE_SELECT}"

ORDER_TABLE_STREAM = f"""
WITH {ORDERS}
SELECT id, province_id, consignee, order_comment,
    substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) AS consignee_tel, order_status, payment_way,
    user_id, img_url, total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no,
    parent_order_id, out_trade_no, trade_body, dt AS create_date, create_hour
FROM placed
"""

CHANGES_TO_REVENUE_STREAM = f"""
WITH {_INSERTS}, {valid_headers_cte('changes')}, {newest('placed', 'headers')} {_HOURLY_REVENUE_SELECT}
"""

LIVE_REVENUE_STREAM = f"""
WITH {ORDERS}
SELECT dt AS create_date, create_hour, payment_way, count(*) AS order_count,
    sum(total_amount)::DECIMAL(28,2) AS order_amount
FROM placed GROUP BY ALL
"""

FIRST_ORDERS_STREAM = f"""
WITH {ORDERS}
SELECT user_id, id AS order_id, create_time, dt, total_amount, province_id FROM headers WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created, id, msg_id DESC) = 1
"""

ORDER_LINE_DOCUMENTS = f"""
SELECT msg_id, id, order_id, sku_id, sku_name, {amount('order_price')} AS order_price,
    {parse_quantity_sql('sku_num')} AS sku_num, img_url
FROM order_detail QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY msg_id DESC) = 1
"""

ORDER_SNAPSHOT_MERGE = f"""
WITH {_ALL_CHANGES}, {newest('last_changes', 'changes')}
SELECT id, user_id, order_status, {amount('total_amount')} AS total_amount, create_time, operate_time, tracking_no,
    seq AS last_seq
FROM last_changes WHERE op <> 'DELETE'
"""

ORDER_STORE_COMPACTION = f"""
WITH {ORDERS},
increments AS (
    SELECT *, msg_id = max(msg_id) OVER (PARTITION BY id) AS kept FROM headers
    QUALIFY row_number() OVER (PARTITION BY id, {arrival_ms_sql()} // 86400000 ORDER BY msg_id DESC) = 1)
SELECT dt AS create_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    coalesce(sum(total_amount) FILTER (kept), 0)::DECIMAL(28,2) AS order_amount
FROM increments GROUP BY dt
"""

ORDER_RECONCILE = f"""
WITH {ORDERS}, {LINES}
SELECT coalesce(h.id, l.order_id) AS order_id, l.id AS order_detail_id,
    CASE WHEN l.id IS NULL THEN 'header_only' WHEN h.id IS NULL THEN 'line_only' ELSE 'matched' END AS match_status,
    dt, total_amount, order_price AS sku_price, {arrival_ms_sql('l')} - {arrival_ms_sql('h')} AS gap_ms
FROM placed h FULL JOIN lines l ON l.order_id = h.id
"""

ORDER_TOTAL_CHECK = f"""
WITH {ORDERS}, {LINES}
SELECT h.id AS order_id, total_amount, count(l.id) AS line_count,
    coalesce(sum(order_price::DECIMAL(28,2) * sku_num), 0)::DECIMAL(28,2) AS line_amount,
    (total_amount - line_amount)::DECIMAL(28,2) AS difference,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN count(sku_num) < line_count THEN 'bad_quantity'
        WHEN difference = 0 THEN 'equal' WHEN difference > 0 THEN 'header_higher' ELSE 'header_lower' END AS verdict
FROM placed h LEFT JOIN lines l ON l.order_id = h.id GROUP BY h.id, total_amount
"""

FIRST_ORDER_FLAGS = f"""
WITH {ORDERS}
SELECT id, user_id, create_time, row_number() OVER buyer AS order_no, row_number() OVER buyer = 1 AS is_first,
    (create_ms - lag(create_ms) OVER buyer) // 1000 AS seconds_since_previous
FROM placed WHERE user_id IS NOT NULL WINDOW buyer AS (PARTITION BY user_id ORDER BY created, id)
UNION ALL SELECT id, user_id, create_time, NULL, false, NULL FROM placed WHERE user_id IS NULL
"""

SALES_BY_PROVINCE = f"""
WITH {ORDERS}
SELECT dt, province_id, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
    sum(total_amount)::DECIMAL(28,2) AS order_amount,
    (rank() OVER (PARTITION BY dt ORDER BY sum(total_amount) DESC))::INTEGER AS amount_rank
FROM placed GROUP BY dt, province_id
"""

ORDER_FAMILY_ROOTS = f"""
WITH RECURSIVE {ORDERS},
tree AS (
    SELECT id, id AS root_id, 0 AS depth, total_amount FROM placed
    WHERE coalesce(parent_order_id, '') = '' OR parent_order_id NOT IN (SELECT id FROM placed)
    UNION ALL SELECT child.id, root_id, depth + 1, child.total_amount
    FROM tree JOIN placed child ON child.parent_order_id = tree.id AND tree.id <> ''),
families AS (
    SELECT id, root_id, depth, count(*) OVER family AS family_orders,
        (sum(total_amount) OVER family)::DECIMAL(28,2) AS family_amount
    FROM tree WINDOW family AS (PARTITION BY root_id))
SELECT id, root_id, depth, family_orders, family_amount, root_id IS NULL AS looped
FROM placed LEFT JOIN families USING (id)
"""

NET_REVENUE_DAILY = f"""
WITH {_ALL_CHANGES}, inserts AS (SELECT * FROM changes WHERE op = 'INSERT'), {valid_headers_cte('inserts')},
{newest('placed', 'headers')}, {newest('last_changes', 'changes')}
SELECT dt, count(*) AS order_count, sum(h.total_amount)::DECIMAL(28,2) AS gross_amount,
    coalesce(sum(h.total_amount) FILTER (c.op <> 'DELETE' AND c.order_status = '5'), 0)::DECIMAL(28,2)
        AS cancelled_amount,
    coalesce(sum(h.total_amount) FILTER (c.op = 'DELETE'), 0)::DECIMAL(28,2) AS deleted_amount,
    (gross_amount - cancelled_amount - deleted_amount)::DECIMAL(28,2) AS net_amount
FROM placed h JOIN last_changes c USING (id) GROUP BY dt
"""

ORDER_STATUS_DURATIONS = f"""
WITH {_ALL_CHANGES},
entered AS (
    SELECT * FROM changes WHERE op <> 'DELETE' AND id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY id ORDER BY msg_id)),
steps AS (
    SELECT id, lag(order_status) OVER life AS from_status, order_status AS to_status, ts - lag(ts) OVER life AS took
    FROM entered WINDOW life AS (PARTITION BY id ORDER BY msg_id))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS order_count,
    sum(took)::DOUBLE / count(*) AS mean_ms, max(took) AS max_ms
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
"""

PAYMENT_TIMEOUTS_STREAM = f"""
WITH {_ALL_CHANGES},
inserts AS (
    SELECT *, epoch_ms({parse_timestamp_sql('expire_time')}) AS expire_ms FROM changes
    WHERE op = 'INSERT' AND expire_ms IS NOT NULL),
{newest('due', 'inserts')}, {newest('latest', 'changes')},
in_time AS (SELECT changes.* FROM changes JOIN due USING (id) WHERE changes.ts <= expire_ms),
{newest('deciding', 'in_time')}
SELECT id, due.user_id, expire_ms,
    CASE WHEN latest.op = 'DELETE' THEN 'deleted' ELSE latest.order_status END AS last_status
FROM due JOIN deciding USING (id) JOIN latest USING (id)
WHERE expire_ms < (SELECT max(ts) FROM change_log) AND deciding.op <> 'DELETE' AND deciding.order_status = '1'
"""
