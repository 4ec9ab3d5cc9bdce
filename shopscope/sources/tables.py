"""The five raw shop tables, read from Parquet, CSV files or the catalog.

A source names where they are: a folder of ``<table>.parquet``, ``csv:<folder>``
for ``<table>.csv``, or ``catalog:<database>``. Readers return lazy DataFrames,
so Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shopscope.sources.catalog import catalog_scan
from shopscope.sources.files import csv_read

# Columns of each table, in their order in CSV files.
SHOP_TABLES = {
    "shop_users": "user_id string, age int, gender string, province string, city string, registration_date timestamp_ntz, "
    "member_level string, account_balance decimal(12,2), credit_score int",
    "shop_products": "product_id string, product_name string, category string, brand string, price decimal(12,2), sales_count int",
    "shop_orders": "order_id string, user_id string, product_id string, quantity int, order_date timestamp_ntz, "
    "order_status string, payment_method string, unit_price decimal(12,2), total_amount decimal(12,2), discount decimal(12,2), "
    "actual_payment string, delivery_date timestamp_ntz, receive_date timestamp_ntz, review_score decimal(4,2), review_content string",
    "user_behaviors": "behavior_id string, user_id string, product_id string, behavior_type string, behavior_time string, "
    "duration_seconds bigint",
    "behavior_log": "user_id bigint, product_id string, brand string, brand_id int, product_name string, category string, "
    "category_id bigint, behavior_type string, ts bigint, price double",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table of ``source``."""
    kind, _, place = source.rstrip("/").partition(":")
    if kind == "catalog":
        return catalog_scan(spark, f"{place}.{name}")[0]
    if kind == "csv":
        return csv_read(spark, f"{place}/{name}.csv", SHOP_TABLES[name])
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def first_complete(spark: SparkSession, sources: list[str], names: list[str] = tuple(SHOP_TABLES)) -> str:
    """The first of ``sources`` that has all tables ``names`` with their columns.

    A source that lacks one of them supplies none, so a run never mixes sources.
    """
    missing = []
    for source in sources:
        for name in names:
            try:
                columns = {c.lower() for c in read_table(spark, source, name).columns}
            except AnalysisException:
                columns = set()
            if not columns.issuperset(StructType.fromDDL(SHOP_TABLES[name]).names):
                missing.append(f"{name} in {source}")
                break
        else:
            return source
    raise ValueError(f"no source has all tables; missing are {', '.join(missing)}")


class ShopTables:
    """Lazy handles on the raw shop tables of one source."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def behaviors(self) -> DataFrame:
        return self.table("user_behaviors")

    @property
    def behavior_log(self) -> DataFrame:
        return self.table("behavior_log")
