"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from tillflow.plans.common_sql import HOURS, ORDERS, STARTUPS

_METRICS = f"""{STARTUPS}, {ORDERS},
figures AS (
    SELECT 'dau' AS metric, log_date AS dt, log_hour AS hour, count(*)::DECIMAL(28,2) AS value FROM active GROUP BY ALL
    UNION ALL SELECT 'new_add', log_date, log_hour, count(*) FROM active WHERE log_date = first_date GROUP BY ALL
    UNION ALL SELECT 'launches', log_date, log_hour, count(*) FROM startups GROUP BY ALL
    UNION ALL SELECT 'orders', dt, create_hour, count(*) FROM placed GROUP BY ALL
    UNION ALL SELECT 'order_amount', dt, create_hour, sum(total_amount)::DECIMAL(28,2) FROM placed GROUP BY ALL),
days AS (SELECT DISTINCT dt FROM figures)"""


def _total_sql(condition: str) -> str:
    return f"(SELECT coalesce(sum(value), 0)::DECIMAL(28,2) FROM figures f WHERE f.metric = m.metric AND {condition})"


def _series_sql(condition: str) -> str:
    points = "list({'hour': hour, 'value': value} ORDER BY hour)"
    return f"coalesce((SELECT {points} FROM figures f WHERE f.metric = m.metric AND {condition}), [])"


REALTIME_TOTAL = f"""
WITH {_METRICS}
SELECT dt, metric AS id, pos, name, {_total_sql('f.dt = d.dt')} AS value
FROM days d,
    (VALUES ('dau', 1, '新增日活'), ('new_add', 2, '新增设备数'), ('order_amount', 3, '新增交易额')) m(metric, pos, name)
"""

REALTIME_HOUR = f"""
WITH {_METRICS}
SELECT metric, dt, {_series_sql('f.dt = d.dt')} AS today, {_series_sql('f.dt = d.dt - 1')} AS yesterday
FROM days d, (VALUES ('dau'), ('order_amount')) m(metric)
"""

HOURLY_CHART_SERIES = f"""
WITH {_METRICS}, {HOURS}
SELECT metric, dt, hour, {_total_sql('f.dt = d.dt AND f.hour = h.hour')} AS today,
    {_total_sql('f.dt = d.dt - 1 AND f.hour = h.hour')} AS yesterday
FROM days d, hours h, (VALUES ('dau'), ('order_amount')) m(metric)
"""

DAY_OVER_DAY = f"""
WITH {_METRICS},
pairs AS (
    SELECT dt, metric, {_total_sql('f.dt = d.dt')} AS today, {_total_sql('f.dt = d.dt - 1')} AS yesterday
    FROM days d, (VALUES ('dau'), ('new_add'), ('launches'), ('order_amount')) m(metric)),
cents AS (SELECT *, ((today - yesterday) * 100)::HUGEINT AS gain, (yesterday * 100)::HUGEINT AS base FROM pairs)
SELECT dt, metric, today, yesterday,
    sign(gain) * sign(base) * ((abs(gain) * 20000 + abs(base)) // nullif(abs(base) * 2, 0)) / 100 AS change_pct
FROM cents
"""

TRAFFIC_ANOMALIES = f"""
WITH {_METRICS}, {HOURS},
judged AS (
    SELECT DISTINCT metric, dt FROM figures WHERE metric IN ('launches', 'orders')
    QUALIFY dt >= min(dt) OVER (PARTITION BY metric) + 7),
counts AS (
    SELECT j.metric, j.dt, h.hour, ago, coalesce(value, 0)::BIGINT AS n
    FROM judged j CROSS JOIN hours h CROSS JOIN range(8) AS back(ago)
    LEFT JOIN figures f ON f.metric = j.metric AND f.hour = h.hour AND f.dt = j.dt - ago::INTEGER)
SELECT metric, dt, hour, max(n) FILTER (ago = 0) AS actual, (median(n) FILTER (ago > 0))::BIGINT AS baseline,
    (mad(n) FILTER (ago > 0))::BIGINT AS spread, abs(actual - baseline) > 5 * greatest(spread, 1) AS is_anomaly
FROM counts GROUP BY metric, dt, hour
"""
