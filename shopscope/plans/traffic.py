"""Traffic jobs over the raw behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import traffic as ops
from shopscope.operators.cleaning import clean_behaviors
from shopscope.plans import cleaning
from shopscope.plans import sqlparts as q
from shopscope.sources.tables import ShopTables


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct viewers per day with views."""
    return ops.daily_pv_uv(ShopTables(spark, data_dir).behaviors)


def daily_pv_uv_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV and UV over known users, with 0, 0 on active days without views."""
    return ops.daily_pv_uv_filled(ShopTables(spark, data_dir).behaviors)


def daily_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV with approximately counted viewers, for very large logs."""
    return ops.daily_uv_approx(ShopTables(spark, data_dir).behaviors)


def hourly_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour of the day."""
    return ops.hourly_pv(ShopTables(spark, data_dir).behaviors)


def weekday_hour_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per weekday and hour."""
    return ops.weekday_hour_pv(ShopTables(spark, data_dir).behaviors)


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 7 x 24 heat-map grid with its peak."""
    return ops.weekday_hour_grid(ops.weekday_hour_pv(ShopTables(spark, data_dir).behaviors))


def traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views and the highest daily viewer count."""
    return ops.traffic_kpis(ops.daily_pv_uv(ShopTables(spark, data_dir).behaviors))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with far more actions than others, which distort averages and funnels."""
    return ops.unusual_accounts(clean_behaviors(ShopTables(spark, data_dir).behaviors))


_VIEWS_CTE = f"""
views AS (
  SELECT {q.event_time()} AS t, nullif({q.strip('user_id')}, '') AS u
  FROM user_behaviors
  WHERE {q.action()} = 'pv' AND {q.event_time()} IS NOT NULL
)
"""

DAILY_PV_UV_SQL = f"""
WITH {_VIEWS_CTE}
SELECT strftime(t, '%Y-%m-%d') AS d, count(*) AS pv, count(DISTINCT u) AS uv FROM views GROUP BY 1
"""

DAILY_PV_UV_FILLED_SQL = f"""
WITH ev AS (
  SELECT {q.event_time()} AS t, {q.strip('user_id')} AS u, {q.action()} = 'pv' AS is_view
  FROM user_behaviors
  WHERE {q.strip('user_id')} <> '' AND {q.event_time()} IS NOT NULL
)
SELECT strftime(t, '%Y-%m-%d') AS d, count(*) FILTER (WHERE is_view) AS pv,
       count(DISTINCT CASE WHEN is_view THEN u END) AS uv
FROM ev GROUP BY 1
"""

HOURLY_PV_SQL = f"WITH {_VIEWS_CTE} SELECT CAST(hour(t) AS INTEGER) AS hr, count(*) AS pv FROM views GROUP BY 1"

WEEKDAY_HOUR_PV_SQL = f"""
WITH {_VIEWS_CTE}
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hr, count(*) AS cnt FROM views GROUP BY 1, 2
"""

WEEKDAY_HOUR_GRID_SQL = f"""
WITH {_VIEWS_CTE},
cells AS (SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hr, count(*) AS cnt FROM views GROUP BY 1, 2),
grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hr FROM range(1, 8) a(w), range(0, 24) b(h)),
filled AS (SELECT g.weekday, g.hr, coalesce(c.cnt, 0) AS cnt FROM grid g LEFT JOIN cells c USING (weekday, hr))
SELECT weekday, hr, CAST(cnt AS BIGINT) AS cnt, CAST(greatest(max(cnt) OVER (), 1) AS BIGINT) AS peak FROM filled
"""

TRAFFIC_KPIS_SQL = f"""
WITH {_VIEWS_CTE},
daily AS (SELECT strftime(t, '%Y-%m-%d') AS d, count(*) AS pv, count(DISTINCT u) AS uv FROM views GROUP BY 1)
SELECT CAST(coalesce(sum(pv), 0) AS BIGINT) AS total_pv, CAST(coalesce(max(uv), 0) AS BIGINT) AS max_uv_day FROM daily
"""

UNUSUAL_ACCOUNTS_SQL = f"""
WITH {cleaning.CLEAN_BEHAVIORS_CTE},
h AS (
  SELECT user_id, date_trunc('hour', behavior_time) AS h, count(*) AS n, count(*) FILTER (WHERE behavior_type = 'buy') AS buys
  FROM clean WHERE behavior_time IS NOT NULL GROUP BY 1, 2
),
a AS (
  SELECT user_id, sum(n) AS actions, count(DISTINCT CAST(h AS DATE)) AS active_days, count(DISTINCT hour(h)) AS clock_hours,
         max(n) AS busiest_hour, sum(buys) AS purchases
  FROM h GROUP BY 1
),
z AS (SELECT *, (ln(actions) - avg(ln(actions)) OVER ()) / stddev(ln(actions)) OVER () AS deviations, actions / sum(actions) OVER () AS share FROM a)
SELECT * FROM z WHERE deviations >= 3
"""


def category_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and approximate distinct viewers per category of the flat log."""
    return ops.category_uv_approx(ShopTables(spark, data_dir).behavior_log)
