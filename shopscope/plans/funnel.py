"""Funnel and conversion jobs over the flat behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import funnel as ops
from shopscope.operators.dashboard import as_log
from shopscope.plans import sqlparts as q
from shopscope.sources.tables import ShopTables


def funnel_viewers(spark: SparkSession, data_dir: str, fallback: bool = False) -> DataFrame:
    """Viewers, and viewers who also clicked, favourited, carted and bought.

    With ``fallback``, a log without viewers gives way to the behaviour table.
    """
    tables = ShopTables(spark, data_dir)
    funnel = ops.funnel_viewers(tables.behavior_log)
    if fallback and funnel.first()["pv_users"] == 0:
        return ops.funnel_viewers(as_log(tables.behaviors))
    return funnel


def funnel_stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per action with step-to-step rates."""
    return ops.funnel_stage_reach(ShopTables(spark, data_dir).behavior_log)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer funnel as one row per stage."""
    return ops.funnel_stages(ops.funnel_viewers(ShopTables(spark, data_dir).behavior_log))


def product_conversion_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: viewers, viewers who bought, ratio."""
    return ops.product_conversion_users(ShopTables(spark, data_dir).behavior_log)


def product_conversion_top(spark: SparkSession, data_dir: str, fallback: bool = False) -> DataFrame:
    """The 15 best-converting products, strict tier or else loose tier.

    With ``fallback``, a log without such products gives way to the behaviour table.
    """
    tables = ShopTables(spark, data_dir)
    top = ops.product_conversion_top(ops.product_conversion_users(tables.behavior_log))
    if fallback and top.isEmpty():
        return ops.product_conversion_top(ops.product_conversion_users(as_log(tables.behaviors)))
    return top


def product_conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 products by buy events per view event."""
    return ops.product_conversion_events(ShopTables(spark, data_dir).behavior_log)


_FLAGS = f"""
flags AS (
  SELECT user_id, bool_or(coalesce(a = 'pv', false)) AS pv, bool_or(coalesce(a = 'click', false)) AS click,
         bool_or(coalesce(a = 'fav', false)) AS fav, bool_or(coalesce(a = 'cart', false)) AS cart,
         bool_or(coalesce(a = 'buy', false)) AS buy
  FROM (SELECT user_id, {q.log_action()} AS a FROM behavior_log WHERE user_id IS NOT NULL)
  GROUP BY user_id
)
"""

_FUNNEL = f"""
WITH {_FLAGS},
c AS (
  SELECT count(*) FILTER (WHERE pv) AS pv_users, count(*) FILTER (WHERE pv AND click) AS click_users,
         count(*) FILTER (WHERE pv AND fav) AS fav_users, count(*) FILTER (WHERE pv AND cart) AS cart_users,
         count(*) FILTER (WHERE pv AND buy) AS buy_users
  FROM flags
)
SELECT pv_users, click_users, fav_users, cart_users, buy_users,
       CASE WHEN pv_users > 0 THEN click_users / pv_users ELSE 0.0 END AS pv_to_click_rate,
       CASE WHEN pv_users > 0 THEN buy_users / pv_users ELSE 0.0 END AS overall_conversion_rate
FROM c
"""

FUNNEL_VIEWERS_SQL = _FUNNEL

FUNNEL_STAGE_REACH_SQL = f"""
WITH {_FLAGS},
c AS (
  SELECT count(*) FILTER (WHERE pv) AS pv_users, count(*) FILTER (WHERE click) AS click_users,
         count(*) FILTER (WHERE fav) AS fav_users, count(*) FILTER (WHERE cart) AS cart_users,
         count(*) FILTER (WHERE buy) AS buy_users
  FROM flags
)
SELECT *, click_users / nullif(pv_users, 0) AS pv_to_click_rate, fav_users / nullif(click_users, 0) AS click_to_fav_rate,
       cart_users / nullif(fav_users, 0) AS fav_to_cart_rate, buy_users / nullif(cart_users, 0) AS cart_to_buy_rate,
       buy_users / nullif(pv_users, 0) AS overall_conversion_rate
FROM c
"""

FUNNEL_STAGES_SQL = f"""
WITH f AS ({_FUNNEL})
SELECT * FROM (
  SELECT 1 AS stage_no, 'pv' AS stage, pv_users AS users FROM f
  UNION ALL SELECT 2, 'click', click_users FROM f
  UNION ALL SELECT 3, 'fav', fav_users FROM f
  UNION ALL SELECT 4, 'cart', cart_users FROM f
  UNION ALL SELECT 5, 'buy', buy_users FROM f
) WHERE users > 0
"""

_CONVERSION = f"""
conv AS (
  SELECT product_id, count(*) FILTER (WHERE viewed) AS pv_count, count(*) FILTER (WHERE viewed AND bought) AS buy_count,
         (count(*) FILTER (WHERE viewed AND bought)) / nullif(count(*) FILTER (WHERE viewed), 0) AS conversion_rate
  FROM (
    SELECT product_id, user_id, bool_or(coalesce(a = 'pv', false)) AS viewed, bool_or(coalesce(a = 'buy', false)) AS bought
    FROM (SELECT product_id, user_id, {q.log_action()} AS a FROM behavior_log WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
    GROUP BY product_id, user_id
  )
  GROUP BY product_id
)
"""

PRODUCT_CONVERSION_USERS_SQL = f"WITH {_CONVERSION} SELECT * FROM conv"

PRODUCT_CONVERSION_TOP_SQL = f"""
WITH {_CONVERSION},
strict AS (
  SELECT *, 'strict' AS tier FROM conv WHERE pv_count >= 3 AND buy_count >= 1
  ORDER BY conversion_rate DESC, buy_count DESC, pv_count DESC, product_id ASC LIMIT 15
),
loose AS (
  SELECT *, 'loose' AS tier FROM conv WHERE pv_count >= 5
  ORDER BY conversion_rate DESC, buy_count DESC, pv_count DESC, product_id ASC LIMIT 15
)
SELECT * FROM strict UNION ALL SELECT * FROM loose WHERE NOT EXISTS (SELECT 1 FROM strict)
"""

PRODUCT_CONVERSION_EVENTS_SQL = f"""
SELECT product_id, pv_count, buy_count, buy_count / pv_count AS conversion_rate FROM (
  SELECT product_id, count(*) FILTER (WHERE a = 'pv') AS pv_count, count(*) FILTER (WHERE a = 'buy') AS buy_count
  FROM (SELECT product_id, {q.log_action()} AS a FROM behavior_log WHERE product_id IS NOT NULL) GROUP BY product_id
) WHERE pv_count >= 1
ORDER BY conversion_rate DESC, product_id ASC LIMIT 20
"""
