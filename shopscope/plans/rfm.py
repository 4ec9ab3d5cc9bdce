"""RFM segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import rfm as ops
from shopscope.plans import sqlparts as q
from shopscope.sources.tables import ShopTables


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: last order, days since it, order rows and spend."""
    return ops.rfm_base(ShopTables(spark, data_dir).orders)


def rfm_scores_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored 1-5 on each measure by exact quintile edges."""
    return ops.rfm_scores_quantile(ops.rfm_base(ShopTables(spark, data_dir).orders))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored by approximate quintile edges, for very large order tables."""
    return ops.rfm_scores_approx(ops.rfm_base(ShopTables(spark, data_dir).orders))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers labelled high value, potential, churn risk or general."""
    return ops.rfm_segments(ops.rfm_scores_quantile(ops.rfm_base(ShopTables(spark, data_dir).orders)))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per segment."""
    return ops.rfm_segment_counts(rfm_segments(spark, data_dir))


def rfm_ntile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments from equal-count tiles with calendar-day recency to 2025-07-01."""
    return ops.rfm_ntile_segments(ShopTables(spark, data_dir).orders)


def rfm_threshold_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments from fixed thresholds, recency to 2025-07-01."""
    return ops.rfm_threshold_segments(ShopTables(spark, data_dir).orders)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who change their threshold segment, or keep it, from month to month."""
    return ops.segment_migration(ShopTables(spark, data_dir).orders)


def rfm_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and label for every registered user."""
    t = ShopTables(spark, data_dir)
    return ops.rfm_all_users(t.users, t.orders)


def _edges(src: str, col: str, alias: str) -> str:
    inner = ", ".join(f"round(quantile_cont(CAST({col} AS DOUBLE), {p}), 6)" for p in ("0.2", "0.4", "0.6", "0.8"))
    return (
        f"{alias} AS (SELECT [round(CAST(min({col}) AS DOUBLE), 6), {inner}, round(CAST(max({col}) AS DOUBLE), 6)] AS e FROM {src})"
    )


def _score(col: str, alias: str, descending: bool = False) -> str:
    b = f"(1 + " + " + ".join(f"CAST(CAST({col} AS DOUBLE) > {alias}.e[{i}] AS INTEGER)" for i in (2, 3, 4, 5)) + ")"
    s = f"(6 - {b})" if descending else b
    return f"CAST(CASE WHEN len(list_distinct({alias}.e)) < 6 THEN 3 ELSE {s} END AS INTEGER)"


_SEGMENT = """CASE WHEN r_score IS NULL OR f_score IS NULL OR m_score IS NULL THEN '一般用户'
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN '高价值用户'
  WHEN r_score >= 3 AND f_score >= 3 THEN '潜力用户'
  WHEN r_score <= 2 AND f_score <= 2 THEN '流失风险用户' ELSE '一般用户' END"""

_BASE = f"""
rows AS (
  SELECT {q.strip('user_id')} AS user_id, order_date, {q.payment()} AS pay FROM shop_orders
  WHERE order_date IS NOT NULL AND {q.strip('user_id')} <> '' AND {q.payment()} IS NOT NULL
),
agg AS (
  SELECT user_id, max(order_date) AS last_order_date, count(*) AS frequency, CAST(sum(pay) AS DECIMAL(22,2)) AS monetary
  FROM rows GROUP BY user_id
),
base AS (
  SELECT user_id, last_order_date, {q.elapsed_days('(SELECT max(last_order_date) FROM agg)', 'last_order_date')} AS recency,
         frequency, monetary FROM agg
)
"""

_SCORES = f"""
{_BASE},
{_edges('base', 'recency', 'er')}, {_edges('base', 'frequency', 'ef')}, {_edges('base', 'monetary', 'em')},
scores AS (
  SELECT base.*, {_score('recency', 'er', True)} AS r_score, {_score('frequency', 'ef')} AS f_score,
         {_score('monetary', 'em')} AS m_score
  FROM base, er, ef, em
)
"""

RFM_BASE_SQL = f"WITH {_BASE} SELECT * FROM base"

RFM_SCORES_QUANTILE_SQL = f"WITH {_SCORES} SELECT * FROM scores"

RFM_SEGMENTS_SQL = f"""
WITH {_SCORES}
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, {_SEGMENT} AS user_segment FROM scores
"""

RFM_SEGMENT_COUNTS_SQL = f"""
WITH {_SCORES}
SELECT user_segment, count(*) AS user_count FROM (SELECT {_SEGMENT} AS user_segment FROM scores) GROUP BY 1
"""

RFM_NTILE_SEGMENTS_SQL = f"""
WITH rows AS (
  SELECT {q.strip('user_id')} AS user_id, order_date, {q.payment()} AS pay FROM shop_orders
  WHERE order_date IS NOT NULL AND {q.strip('user_id')} <> ''
),
agg AS (
  SELECT user_id, CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-07-01') AS BIGINT) AS recency,
         count(*) AS frequency, CAST(coalesce(sum(pay), 0) AS DECIMAL(22,2)) AS monetary
  FROM rows GROUP BY user_id
),
scores AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, user_id ASC) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency ASC, user_id ASC) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary ASC, user_id ASC) AS INTEGER) AS m_score
  FROM agg
)
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, {_SEGMENT} AS user_segment FROM scores
"""

_PAID = f"order_date IS NOT NULL AND {q.strip('user_id')} <> '' AND {q.strip('actual_payment')} <> ''"
_THRESHOLD_SEGMENT = """CASE WHEN recency_days <= 120 AND frequency >= 3 AND monetary >= 1500 THEN '高价值用户'
               WHEN recency_days <= 200 AND frequency >= 2 THEN '潜力用户'
               WHEN recency_days > 300 OR frequency <= 1 THEN '流失风险用户' ELSE '一般用户' END"""

RFM_THRESHOLD_SEGMENTS_SQL = f"""
WITH agg AS (
  SELECT {q.strip('user_id')} AS user_id,
         CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-07-01') AS BIGINT) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum({q.payment()}), 0) AS DECIMAL(22,2)) AS monetary
  FROM shop_orders WHERE {_PAID} GROUP BY 1
)
SELECT *, {_THRESHOLD_SEGMENT} AS user_segment FROM agg
"""

# Adds up each user's orders anew for every month end.
SEGMENT_MIGRATION_SQL = f"""
WITH o AS (
  SELECT {q.strip('user_id')} AS u, CAST(date_trunc('month', order_date) AS DATE) AS m, order_date, {q.payment()} AS pay
  FROM shop_orders WHERE {_PAID}
),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
agg AS (
  SELECT u, month, date_diff('day', CAST(max(order_date) AS DATE), CAST(month + INTERVAL 1 MONTH AS DATE)) AS recency_days,
         count(*) AS frequency, coalesce(sum(pay), 0) AS monetary
  FROM months JOIN o ON o.m <= month GROUP BY u, month
),
s AS (SELECT u, month, {_THRESHOLD_SEGMENT} AS segment FROM agg),
moves AS (
  SELECT s.month, p.segment AS from_segment, s.segment AS to_segment, count(*) AS users
  FROM s LEFT JOIN s p ON p.u = s.u AND p.month = s.month - INTERVAL 1 MONTH GROUP BY 1, 2, 3
)
SELECT strftime(month, '%Y-%m') AS month, from_segment, to_segment, users,
       users / sum(users) OVER (PARTITION BY month, from_segment) AS share
FROM moves
"""

ALL_USERS_CTE = f"""
per AS (
  SELECT user_id, count(*) AS n, sum(coalesce({q.payment()}, 0)) AS spent, max(order_date) AS last FROM shop_orders GROUP BY user_id
),
j AS (
  SELECT u.user_id, coalesce(per.n, 0) AS order_count, CAST(coalesce(per.spent, 0) AS DECIMAL(22,2)) AS total_spent,
         {q.elapsed_days('(SELECT max(order_date) FROM shop_orders)', 'per.last')} AS r
  FROM shop_users u LEFT JOIN per ON per.user_id = u.user_id
),
allu AS (
  SELECT user_id, CAST(coalesce(r, (SELECT max(r) FROM j), 999) AS BIGINT) AS recency_days, order_count, total_spent FROM j
),
{_edges('allu', 'recency_days', 'er')}, {_edges('allu', 'order_count', 'ef')}, {_edges('allu', 'total_spent', 'em')},
rfm_all AS (
  SELECT user_id, recency_days, order_count, total_spent,
         {_score('recency_days', 'er', True)} AS r_score, {_score('order_count', 'ef')} AS f_score,
         {_score('total_spent', 'em')} AS m_score
  FROM allu, er, ef, em
),
rfm_labels AS (SELECT *, {_SEGMENT} AS rfm_label FROM rfm_all)
"""

RFM_ALL_USERS_SQL = f"WITH {ALL_USERS_CTE} SELECT * FROM rfm_labels"
