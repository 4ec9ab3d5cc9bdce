"""Per-user feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import features as ops
from shopscope.plans import rfm
from shopscope.plans import sqlparts as q
from shopscope.sources.tables import ShopTables
from shopscope.session import write_once


def impute_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with missing balance, credit score and age filled."""
    return ops.impute_users(ShopTables(spark, data_dir).users)


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user order measures."""
    return ops.order_features(ShopTables(spark, data_dir).orders)


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user action counts and mean time on page."""
    return ops.behavior_features(ShopTables(spark, data_dir).behaviors)


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ops.user_feature_base(t.users, t.orders, t.behaviors)


def user_feature_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with profile, order and action measures."""
    return _base(spark, data_dir)


def user_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user order-quality and engagement ratios."""
    return ops.user_ratio_features(_base(spark, data_dir))


def log_clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled money measures and clipped profile values per user."""
    return ops.log_clip_features(_base(spark, data_dir))


def recency_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last order and since registration, per user."""
    t = ShopTables(spark, data_dir)
    return ops.recency_tenure(t.users, t.orders)


def user_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier score, engagement score, tenure and log-scaled money per user.

    The columns are those of :func:`shopscope.operators.features.user_score_features`
    over the base and tenure jobs; they are taken from the one-pass feature
    table, which groups the orders once instead of once for each.
    """
    table = user_feature_table(spark, data_dir)
    return table.select("user_id", "member_level_score", "engagement_score", "registration_days", *ops.log_columns())


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete per-user feature table with RFM label and exact decimal spend."""
    t = ShopTables(spark, data_dir)
    return ops.user_feature_table(t.users, t.orders, t.behaviors)


def feature_profile(spark: SparkSession, data_dir: str, profile: str = ops.DEFAULT_PROFILE) -> DataFrame:
    """The default clustering feature set of every user."""
    return ops.feature_profile(user_feature_table(spark, data_dir), profile)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default order and action measures centred and scaled, in long form.

    The per-user base is kept: the column statistics and the scaled rows both
    read it, and the fact tables are grouped once.
    """
    return ops.standardize_long(_base(spark, data_dir).transform(write_once))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user feature table that the shop's schema declares."""
    return ops.declared_user_features(user_feature_table(spark, data_dir), ShopTables(spark, data_dir).orders)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product feature table that the shop's schema declares."""
    t = ShopTables(spark, data_dir)
    return ops.product_features(t.products, t.orders, t.behaviors)


IMPUTE_CTE = """
imputed AS (
  SELECT user_id, coalesce(CAST(age AS DOUBLE), (SELECT median(age) FROM shop_users)) AS age, gender, province, city,
         registration_date, member_level, CAST(coalesce(account_balance, 0) AS DECIMAL(12,2)) AS account_balance,
         coalesce(CAST(credit_score AS DOUBLE), (SELECT median(credit_score) FROM shop_users)) AS credit_score
  FROM shop_users
)
"""

ORDER_FEATURES_CTE = f"""
of AS (
  SELECT user_id, CAST(sum(coalesce(pay, 0)) AS DOUBLE) AS total_spent, count(*) AS order_count,
         CAST(sum(coalesce(pay, 0)) AS DOUBLE) / count(*) AS avg_order_amount,
         CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, max(order_date) AS last_order_date,
         avg(CAST(review_score AS DOUBLE)) AS avg_review_score, count(review_score) AS reviewed_orders,
         count(*) FILTER (WHERE order_status IN ('已完成', '已收货')) AS completed_orders,
         count(*) FILTER (WHERE order_status = '已退款') AS refunded_orders,
         count(*) FILTER (WHERE order_status = '已取消') AS cancelled_orders
  FROM (SELECT *, {q.payment()} AS pay FROM shop_orders WHERE user_id IS NOT NULL)
  GROUP BY user_id
)
"""

BEHAVIOR_FEATURES_CTE = f"""
bf AS (
  SELECT user_id, count(*) FILTER (WHERE a = 'pv') AS browse, count(*) FILTER (WHERE a = 'click') AS click,
         count(*) FILTER (WHERE a = 'fav') AS favorite, count(*) FILTER (WHERE a = 'cart') AS cart,
         count(*) FILTER (WHERE a = 'buy') AS buy, avg(CAST(coalesce(duration_seconds, 0) AS DOUBLE)) AS avg_duration_seconds
  FROM (SELECT user_id, {q.action()} AS a, duration_seconds FROM user_behaviors WHERE user_id IS NOT NULL)
  GROUP BY user_id
)
"""

BASE_CTE = f"""
{IMPUTE_CTE}, {ORDER_FEATURES_CTE}, {BEHAVIOR_FEATURES_CTE},
base AS (
  SELECT i.*, coalesce(of.total_spent, 0.0) AS total_spent, coalesce(of.order_count, 0) AS order_count,
         coalesce(of.avg_order_amount, 0.0) AS avg_order_amount, coalesce(of.total_quantity, 0) AS total_quantity,
         of.last_order_date, coalesce(of.avg_review_score, 3.0) AS avg_review_score,
         coalesce(of.reviewed_orders, 0) AS reviewed_orders, coalesce(of.completed_orders, 0) AS completed_orders,
         coalesce(of.refunded_orders, 0) AS refunded_orders, coalesce(of.cancelled_orders, 0) AS cancelled_orders,
         coalesce(bf.browse, 0) AS browse, coalesce(bf.click, 0) AS click, coalesce(bf.favorite, 0) AS favorite,
         coalesce(bf.cart, 0) AS cart, coalesce(bf.buy, 0) AS buy, coalesce(bf.avg_duration_seconds, 0.0) AS avg_duration_seconds
  FROM imputed i LEFT JOIN of ON of.user_id = i.user_id LEFT JOIN bf ON bf.user_id = i.user_id
)
"""

TENURE_CTE = f"""
tl AS (SELECT user_id, max(order_date) AS last FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id),
traw AS (
  SELECT u.user_id, {q.elapsed_days('(SELECT max(order_date) FROM shop_orders)', 'tl.last')} AS r,
         {q.elapsed_days('(SELECT max(order_date) FROM shop_orders)', 'u.registration_date')} AS g
  FROM shop_users u LEFT JOIN tl ON tl.user_id = u.user_id
),
tenure AS (
  SELECT user_id, CAST(coalesce(r, (SELECT max(r) FROM traw), 999) AS BIGINT) AS recency_days,
         CAST(coalesce(g, (SELECT max(g) FROM traw), 365) AS BIGINT) AS registration_days
  FROM traw
)
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} ELSE 0.0 END"


def _log(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN ln(1 + greatest(CAST({c} AS DOUBLE), 0.0)) END"


MEMBER_SCORE_SQL = (
    "CAST(CASE member_level WHEN '普通会员' THEN 1 WHEN '铜牌会员' THEN 2 WHEN '银牌会员' THEN 3 "
    "WHEN '金牌会员' THEN 4 WHEN '钻石会员' THEN 5 ELSE 1 END AS INTEGER)"
)

RATIO_SELECT = f"""
{_ratio('completed_orders', 'order_count')} AS completion_rate, {_ratio('refunded_orders', 'order_count')} AS refund_rate,
{_ratio('cancelled_orders', 'order_count')} AS cancel_rate, {_ratio('reviewed_orders', 'order_count')} AS review_rate,
{_ratio('click', 'browse')} AS click_through_rate, {_ratio('favorite', 'browse')} AS favorite_rate,
{_ratio('cart', 'browse')} AS cart_rate, CAST(cart AS DOUBLE) / greatest(favorite, 1) AS cart_to_favorite_ratio
"""

LOG_SELECT = (
    f"{_log('total_spent')} AS log_total_spent, {_log('avg_order_amount')} AS log_avg_order_amount, "
    f"{_log('account_balance')} AS log_account_balance, {_log('total_quantity')} AS log_total_quantity"
)

IMPUTE_USERS_SQL = f"WITH {IMPUTE_CTE} SELECT * FROM imputed"

ORDER_FEATURES_SQL = f"WITH {ORDER_FEATURES_CTE} SELECT * FROM of"

BEHAVIOR_FEATURES_SQL = f"WITH {BEHAVIOR_FEATURES_CTE} SELECT * FROM bf"

USER_FEATURE_BASE_SQL = f"WITH {BASE_CTE} SELECT * FROM base"

USER_RATIO_FEATURES_SQL = f"WITH {BASE_CTE} SELECT user_id, {RATIO_SELECT} FROM base"

LOG_CLIP_FEATURES_SQL = f"""
WITH {BASE_CTE}
SELECT user_id, {LOG_SELECT},
       CASE WHEN avg_review_score IS NOT NULL THEN least(greatest(avg_review_score, 0.0), 5.0) END AS avg_review_score,
       CASE WHEN credit_score IS NOT NULL THEN greatest(credit_score, 0.0) END AS credit_score,
       CASE WHEN age IS NOT NULL THEN greatest(age, 0.0) END AS age
FROM base
"""

RECENCY_TENURE_SQL = f"WITH {TENURE_CTE} SELECT * FROM tenure"

USER_SCORE_FEATURES_SQL = f"""
WITH {BASE_CTE}, {TENURE_CTE}
SELECT base.user_id, {MEMBER_SCORE_SQL} AS member_level_score,
       0.10 * browse + 0.35 * click + 0.75 * favorite + 1.00 * cart AS engagement_score,
       tenure.registration_days, {LOG_SELECT}
FROM base LEFT JOIN tenure ON tenure.user_id = base.user_id
"""

_STD_COLS = ["order_count", "total_spent", "avg_order_amount", "total_quantity", "browse", "click", "favorite", "cart", "avg_duration_seconds"]


def _std(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    s = f"stddev_samp({x}) OVER ()"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {s} IS NULL OR {s} = 0 THEN 0.0 ELSE ({x} - avg({x}) OVER ()) / {s} END AS {c}"


STANDARDIZE_FEATURES_SQL = f"""
WITH {BASE_CTE},
wide AS (SELECT user_id, {', '.join(_std(c) for c in _STD_COLS)} FROM base)
SELECT user_id, feature, value FROM (UNPIVOT wide ON {', '.join(_STD_COLS)} INTO NAME feature VALUE value)
"""

USER_FEATURES_SQL = f"""
WITH {BASE_CTE}, {TENURE_CTE}, {rfm.ALL_USERS_CTE},
ids AS (SELECT user_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY user_id),
b AS (SELECT *, browse + click + favorite + cart AS actions, 0.10 * browse + 0.35 * click + 0.75 * favorite + 1.00 * cart AS engagement FROM base)
SELECT b.user_id, b.total_spent, b.order_count, b.completed_orders, b.avg_order_amount, b.browse AS browse_count,
       b.click AS click_count, b.favorite AS favorite_count, b.cart AS cart_count, t.recency_days AS days_since_last_order,
       30.0 * b.order_count / greatest(t.registration_days, 30) AS order_frequency,
       CASE WHEN ids.n >= 2 THEN 1 ELSE 0 END AS repurchase_indicator,
       CASE WHEN b.actions > 0 THEN CAST(engagement AS DOUBLE) / b.actions ELSE 0 END AS purchase_intent,
       CASE WHEN r.m_score <= 2 THEN 'low' WHEN r.m_score = 3 THEN 'medium' ELSE 'high' END AS consumption_level,
       {MEMBER_SCORE_SQL} AS member_level_score
FROM b JOIN tenure t ON t.user_id = b.user_id JOIN rfm_labels r ON r.user_id = b.user_id LEFT JOIN ids ON ids.user_id = b.user_id
"""

PRODUCT_FEATURES_SQL = f"""
WITH o AS (
  SELECT product_id, CAST(sum(coalesce({q.payment()}, 0)) AS DOUBLE) AS revenue, sum(coalesce(quantity, 0)) AS units,
         count(*) FILTER (WHERE order_status IN ('已完成', '已收货')) AS completed,
         count(*) FILTER (WHERE order_status = '已取消') AS cancelled, avg(CAST(review_score AS DOUBLE)) AS review
  FROM shop_orders GROUP BY product_id
),
e AS (SELECT product_id, nullif({q.strip('user_id')}, '') AS u, {q.action()} AS a FROM user_behaviors),
c AS (
  SELECT product_id, count(*) FILTER (WHERE a = 'cart') AS cart, count(*) FILTER (WHERE a = 'fav') AS fav,
         count(*) FILTER (WHERE a = 'pv') AS pv, count(*) FILTER (WHERE a = 'click') AS click,
         count(DISTINCT CASE WHEN a = 'pv' THEN u END) AS viewers
  FROM e GROUP BY product_id
),
v AS (
  SELECT product_id, count(*) AS converted FROM (
    SELECT product_id, u FROM e WHERE a = 'pv' AND u IS NOT NULL INTERSECT SELECT product_id, u FROM e WHERE a = 'buy' AND u IS NOT NULL
  ) GROUP BY product_id
)
SELECT p.product_id, coalesce(revenue, 0) AS total_revenue, coalesce(units, 0) AS total_sales, coalesce(completed, 0) AS completed_count,
       coalesce(cancelled, 0) AS cancel_count, coalesce(cart, 0) AS cart_count, coalesce(fav, 0) AS favorite_count,
       coalesce(pv, 0) AS browse_count, coalesce(click, 0) AS click_count,
       CASE WHEN viewers > 0 THEN coalesce(converted, 0) / viewers ELSE 0 END AS conversion_rate, review AS avg_review_score,
       0.10 * coalesce(pv, 0) + 0.35 * coalesce(click, 0) + 0.75 * coalesce(fav, 0) + 1.00 * coalesce(cart, 0) AS popularity_score
FROM shop_products p LEFT JOIN o ON o.product_id = p.product_id LEFT JOIN c ON c.product_id = p.product_id
LEFT JOIN v ON v.product_id = p.product_id
"""
