"""DuckDB SQL fragments shared by the ``*_sql`` modules. Most constants are CTEs for use in a ``WITH`` clause.

The SQL prioritizes being easy to verify over performance, and shares no code with the Spark jobs.
"""


def amount(column: str) -> str:
    """Return SQL that parses an amount as a decimal, or null if invalid."""
    pattern = "-?[0-9]{1,12}([.][0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {column}::DECIMAL(18,2) END"


def parse_quantity_sql(column: str) -> str:
    """Return SQL that parses a quantity as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,6}}') THEN {column}::INTEGER END"


def _parse_datetime_sql(column: str, pattern: str) -> str:
    parsed = f"try_strptime({column}, '{pattern}')"
    round_trips = f"strftime({parsed}, '{pattern}') = {column}"
    return f"CASE WHEN {round_trips} AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a date string, or null if invalid."""
    return f"({_parse_datetime_sql(column, '%Y-%m-%d')})::DATE"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a timestamp string, or null if invalid."""
    return _parse_datetime_sql(column, "%Y-%m-%d %H:%M:%S")


def percent_sql(part: str, total: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place."""
    return f"CASE WHEN {total} > 0 THEN floor(({part})::DOUBLE * 1000 / {total} + 0.5) / 10 ELSE 0.0 END"


def valid_headers_cte(table: str = "order_info") -> str:
    """Build the ``headers`` CTE of valid order header messages."""
    return f"""headers AS (
    SELECT *, created::DATE AS dt, strftime(created, '%H') AS create_hour, epoch_ms(created) AS create_ms
    FROM (SELECT * REPLACE ({amount('total_amount')} AS total_amount), {parse_timestamp_sql('create_time')} AS created
          FROM {table})
    WHERE id IS NOT NULL AND total_amount IS NOT NULL AND created IS NOT NULL)"""


def valid_details_cte(table: str = "order_detail") -> str:
    """Build the ``details`` CTE of valid order line messages."""
    return f"""details AS (
    SELECT * FROM (
        SELECT * REPLACE ({amount('order_price')} AS order_price, {parse_quantity_sql('sku_num')} AS sku_num) FROM {table})
    WHERE id IS NOT NULL AND order_id IS NOT NULL AND order_price IS NOT NULL)"""


def newest(cte_name: str, table: str) -> str:
    """Build a CTE that deduplicates ``table`` by ``id``, keeping the highest ``msg_id``."""
    return f"""{cte_name} AS (
    SELECT * FROM {table} WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id DESC) = 1)"""


def forwarded(cte_name: str, table: str, operations: str, fields: str) -> str:
    """Build a CTE that projects a table's CDC rows from ``images`` onto its topic's message schema."""
    columns = ", ".join(f"{field(column)} AS {column}" for column in fields.split())
    return f"""{cte_name} AS (
    SELECT [seq, row_pos] AS msg_id, epoch_ms(ts) AS arrival_ts, seq, ts, op, {columns}
    FROM images WHERE table_name = '{table}' AND op IN ({operations}))"""


def field(name: str) -> str:
    """Return SQL that extracts a field from a CDC row image, using the last value if the name is repeated."""
    return f"list_filter(image, lambda pair: pair.name = '{name}')[-1].value"


HOURS = "hours AS (SELECT printf('%02d', n) AS hour FROM range(24) AS numbers(n))"

STARTUPS = """startups AS (
    SELECT *, epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
    FROM startup_log WHERE mid IS NOT NULL),
active AS (
    SELECT *, min(log_date) OVER (PARTITION BY mid) AS first_date FROM startups
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_id) = 1)"""

ORDERS = f"{valid_headers_cte()}, {newest('placed', 'headers')}"
LINES = f"{valid_details_cte()}, {newest('lines', 'details')}"
USERS = newest("users", "user_info")

# Select list for a sale. Expects the aliases ``l`` (order line), ``h`` (order header) and ``u`` (user).
SALE_COLUMNS = f"""l.id AS order_detail_id, l.order_id, h.order_status, h.create_time, h.user_id, l.sku_id,
    u.gender AS user_gender,
    CASE WHEN u.id IS NULL THEN 0 ELSE trunc((DATE '2024-02-01' - {parse_date_sql('u.birthday')}) / 365)::INTEGER END
        AS user_age,
    u.user_level, l.order_price AS sku_price, l.sku_name, h.dt"""

SALES = f"""{ORDERS}, {LINES}, {USERS},
sales AS (
    SELECT {SALE_COLUMNS} FROM lines l JOIN placed h ON h.id = l.order_id LEFT JOIN users u ON u.id = h.user_id)"""

REQUESTS = """requests AS (
    SELECT request_id, doc, ts, epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour,
        CASE WHEN (doc ->> 'type') = 'startup' THEN 'startup' ELSE 'event' END AS topic
    FROM (SELECT request_id, TRY_CAST(body AS JSON) AS doc, epoch_us(arrival_ts) // 1000 AS ts FROM collector_log)
    WHERE json_type(doc) = 'OBJECT')"""

IMAGES = """images AS (
    SELECT * FROM (
        SELECT seq, ts, table_name, op, (generate_subscripts(row_images, 1) - 1)::INTEGER AS row_pos,
            unnest(row_images) AS image
        FROM (SELECT DISTINCT * FROM change_log WHERE db_name = 'shop' AND entry_type = 'ROWDATA'))
    WHERE image IS NOT NULL)"""


def arrival_ms_sql(table: str | None = None) -> str:
    """Return SQL for the arrival time in epoch milliseconds, rounded down."""
    column = f"{table}.arrival_ts" if table else "arrival_ts"
    return f"(epoch_us({column}) // 1000)"


ON_TIME = f"{arrival_ms_sql()} - ts <= 600000"
