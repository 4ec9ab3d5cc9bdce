"""Cleaning and validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import cleaning as ops
from shopscope.plans import sqlparts as q
from shopscope.sources.catalog import replace_table
from shopscope.sources.tables import ShopTables

CLEAN_BEHAVIORS_TABLE = "clean_user_behaviors"
CLEAN_ORDERS_TABLE = "clean_shop_orders"


def behavior_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw action spelling with its action code and row count."""
    return ops.behavior_code_map(ShopTables(spark, data_dir).behaviors)


def clean_behaviors_job(spark: SparkSession, data_dir: str, table: str = CLEAN_BEHAVIORS_TABLE) -> DataFrame:
    """Clean the raw behaviours into one typed row per event id and save them
    as ``table``, replacing an earlier version; returns the saved table."""
    clean = ops.clean_behaviors(ShopTables(spark, data_dir).behaviors)
    return replace_table(clean, table, comment="clean shopper actions, one row per behavior_id")


def clean_orders_job(spark: SparkSession, data_dir: str, table: str = CLEAN_ORDERS_TABLE) -> DataFrame:
    """Clean the raw orders (repeats kept) and save them as ``table``."""
    clean = ops.clean_orders(ShopTables(spark, data_dir).orders)
    return replace_table(clean, table, comment="typed shop orders, repeated rows kept")


def coerce_order_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with the payment text typed; unreadable values become null."""
    return ops.coerce_order_types(ShopTables(spark, data_dir).orders)


def behavior_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per action in the clean behaviour table."""
    return ops.behavior_type_counts(ops.clean_behaviors(ShopTables(spark, data_dir).behaviors))


def behavior_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat behaviour log with positional names, text user ids and normalised actions."""
    return ops.ingest_behavior_log(ShopTables(spark, data_dir).behavior_log)


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and reference violations of the four core tables."""
    t = ShopTables(spark, data_dir)
    return ops.star_key_audit(t.users, t.products, t.orders, t.behaviors)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four core tables."""
    t = ShopTables(spark, data_dir)
    return ops.table_row_counts(
        {"shop_users": t.users, "shop_products": t.products, "shop_orders": t.orders, "user_behaviors": t.behaviors}
    )


BEHAVIOR_CODE_MAP_SQL = f"""
SELECT behavior_type AS raw_value, {q.action('behavior_type')} AS action, count(*) AS rows
FROM user_behaviors GROUP BY behavior_type
"""

CLEAN_BEHAVIORS_CTE = f"""
typed AS (
  SELECT behavior_id, {q.strip('user_id')} AS user_id, {q.strip('product_id')} AS product_id,
         {q.action()} AS behavior_type, {q.event_time()} AS behavior_time, duration_seconds
  FROM user_behaviors
  WHERE {q.strip('user_id')} <> '' AND {q.strip('product_id')} <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY behavior_id ORDER BY behavior_time DESC NULLS LAST,
         user_id ASC NULLS FIRST, product_id ASC NULLS FIRST, behavior_type ASC NULLS FIRST,
         duration_seconds ASC NULLS FIRST) AS rn
  FROM typed
),
clean AS (
  SELECT behavior_id, user_id, product_id, behavior_type, behavior_time, duration_seconds FROM ranked WHERE rn = 1
)
"""

CLEAN_BEHAVIORS_JOB_SQL = f"WITH {CLEAN_BEHAVIORS_CTE} SELECT * FROM clean"

CLEAN_ORDERS_JOB_SQL = f"""
SELECT {q.strip('order_id')} AS order_id, {q.strip('user_id')} AS user_id, {q.strip('product_id')} AS product_id,
       quantity, order_date, order_status, payment_method, unit_price, total_amount, discount,
       {q.payment('actual_payment', 12)} AS actual_payment, delivery_date, receive_date, review_score, review_content
FROM shop_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND actual_payment IS NOT NULL
"""

COERCE_ORDER_TYPES_SQL = f"""
SELECT order_id, user_id, product_id, quantity, order_date, order_status, payment_method, unit_price,
       total_amount, discount, {q.payment('actual_payment', 14)} AS actual_payment, delivery_date,
       receive_date, review_score, review_content
FROM shop_orders
"""

BEHAVIOR_TYPE_COUNTS_SQL = f"WITH {CLEAN_BEHAVIORS_CTE} SELECT behavior_type, count(*) AS cnt FROM clean GROUP BY behavior_type"

BEHAVIOR_LOG_INGEST_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS user_id, product_id, brand, brand_id, product_name, category, category_id,
       {q.log_action()} AS behavior_type, ts, price
FROM behavior_log
"""

STAR_KEY_AUDIT_SQL = """
WITH pk AS (
  SELECT 'shop_users' AS table_name, 'primary_key' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT user_id AS k, count(*) AS n FROM shop_users GROUP BY 1) WHERE k IS NULL OR n > 1) AS violations
  UNION ALL SELECT 'shop_products', 'primary_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT product_id AS k, count(*) AS n FROM shop_products GROUP BY 1) WHERE k IS NULL OR n > 1)
  UNION ALL SELECT 'shop_orders', 'primary_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT order_id AS k, count(*) AS n FROM shop_orders GROUP BY 1) WHERE k IS NULL OR n > 1)
  UNION ALL SELECT 'user_behaviors', 'primary_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT behavior_id AS k, count(*) AS n FROM user_behaviors GROUP BY 1) WHERE k IS NULL OR n > 1)
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM pk
UNION ALL SELECT 'shop_orders', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'foreign_key:user_id', count(*) FROM shop_orders o
  WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
UNION ALL SELECT 'shop_orders', 'foreign_key:product_id', count(*) FROM shop_orders o
  WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)
UNION ALL SELECT 'user_behaviors', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM user_behaviors
UNION ALL SELECT 'user_behaviors', 'not_null:product_id', count(*) FILTER (WHERE product_id IS NULL) FROM user_behaviors
UNION ALL SELECT 'user_behaviors', 'foreign_key:user_id', count(*) FROM user_behaviors b
  WHERE b.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = b.user_id)
UNION ALL SELECT 'user_behaviors', 'foreign_key:product_id', count(*) FROM user_behaviors b
  WHERE b.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = b.product_id)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'user_behaviors', count(*) FROM user_behaviors
"""
