"""Jobs that publish the shop's tables for others: as CSV tables and in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.sources.catalog import publish_csv
from shopscope.sources.store import CatalogStore, Store, load_store
from shopscope.sources.tables import SHOP_TABLES, ShopTables


def csv_catalog_tables(spark: SparkSession, data_dir: str, database: str = "default") -> DataFrame:
    """Publish the five tables as catalog tables over CSV files and return the orders
    as read back by name. Jobs read them as ``catalog:<database>``."""
    shop = ShopTables(spark, data_dir)
    for name in SHOP_TABLES:
        publish_csv(shop.table(name), f"{database}.{name}")
    return ShopTables(spark, f"catalog:{database}").orders


def relational_store_load(spark: SparkSession, data_dir: str, store: Store | None = None, schema_only: bool = False) -> DataFrame:
    """Recreate users, products, orders and behaviours in ``store``, by default a
    database of the session's catalog, and count what was loaded and rejected."""
    return load_store(store or CatalogStore(spark), ShopTables(spark, data_dir), schema_only)


CSV_CATALOG_TABLES_SQL = "SELECT * FROM shop_orders"

_KNOWN = "user_id IN (SELECT user_id FROM shop_users) AND product_id IN (SELECT product_id FROM shop_products)"

RELATIONAL_STORE_LOAD_SQL = f"""
WITH c AS (
  SELECT 1 AS load_order, 'users' AS table_name, count(*) AS rows_read, count(DISTINCT user_id) AS rows_loaded FROM shop_users
  UNION ALL SELECT 2, 'products', count(*), count(DISTINCT product_id) FROM shop_products
  UNION ALL SELECT 3, 'orders', count(*), count(DISTINCT order_id) FILTER (WHERE {_KNOWN}) FROM shop_orders
  UNION ALL SELECT 4, 'user_behaviors', count(*), count(DISTINCT behavior_id) FILTER (WHERE {_KNOWN}) FROM user_behaviors
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM c
"""
