"""Readers and writers: Parquet tables, CSV files, the catalog and JDBC stores."""

from shopscope.sources.tables import SHOP_TABLES, ShopTables, read_table

__all__ = ["SHOP_TABLES", "ShopTables", "read_table"]
