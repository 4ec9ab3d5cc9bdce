"""Loads the shop's tables into a store that keeps keys and references.

The store is a database of the session's catalog or a relational one (see
:mod:`shopscope.sources.jdbc`). Tables are dropped and created anew, then filled so
that each comes after those it refers to.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopscope.functions.columns import event_time, payment
from shopscope.sources.catalog import new_location
from shopscope.sources.tables import SHOP_TABLES, ShopTables


@dataclass(frozen=True)
class StoreTable:
    """A table of the store. Its first column is the primary key."""

    name: str
    source: str
    references: dict[str, str] = field(default_factory=dict)
    texts_read_as: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        raw = StructType.fromDDL(SHOP_TABLES[self.source])
        return StructType.fromDDL(", ".join(f"{f.name} {self.texts_read_as.get(f.name, f.dataType.simpleString())}" for f in raw))

    @property
    def key(self) -> str:
        return self.schema[0].name


_PARENTS = {"user_id": "users", "product_id": "products"}

# In an order in which every table comes after those it refers to.
STORE_TABLES = (
    StoreTable("users", "shop_users"),
    StoreTable("products", "shop_products"),
    StoreTable("orders", "shop_orders", _PARENTS, {"actual_payment": "decimal(12,2)"}),
    StoreTable("user_behaviors", "user_behaviors", _PARENTS, {"behavior_time": "timestamp_ntz"}),
)


class Store(Protocol):
    """Where the tables go."""

    def recreate(self, tables: tuple[StoreTable, ...]) -> None:
        """Drop the tables and create them without rows."""

    def append(self, table: StoreTable, rows: DataFrame) -> DataFrame:
        """Store ``rows`` and return them as stored."""


class CatalogStore:
    """Named Parquet tables in a database of the session's catalog. Each load has
    fresh folders of its own; files of earlier loads stay."""

    def __init__(self, spark: SparkSession, database: str = "shop_store"):
        self.spark = spark
        self.database = database

    def recreate(self, tables: tuple[StoreTable, ...]) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        names = [f"{self.database}.{table.name}" for table in tables]
        places = [new_location(self.spark, name) for name in names]
        for name in reversed(names):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        for table, name, place in zip(tables, names, places):
            self.spark.catalog.createTable(name, place, source="parquet", schema=table.schema)

    def append(self, table: StoreTable, rows: DataFrame) -> DataFrame:
        rows.write.insertInto(f"{self.database}.{table.name}")
        return self.spark.table(f"{self.database}.{table.name}")


def _typed(raw: DataFrame, table: StoreTable) -> DataFrame:
    """Rows with the store's types; payments and times that can't be read are null."""
    readers = {"actual_payment": payment("actual_payment", 12), "behavior_time": event_time("behavior_time")}
    return raw.select(*[readers[f.name].alias(f.name) if f.name in table.texts_read_as else F.col(f.name) for f in table.schema])


def acceptable(rows: DataFrame, table: StoreTable, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per key, of those whose references are all stored. Ids compare exactly.

    Of rows with equal keys, the one whose other columns sort first stays.
    """
    for column, parent in table.references.items():
        keys = parents[parent]
        rows = rows.join(keys.select(F.col(keys.columns[0]).alias(column)), column, "left_semi")
    others = [F.col(c) for c in table.schema.names if c != table.key]
    first = Window.partitionBy(table.key).orderBy(*others)
    rows = rows.where(F.col(table.key).isNotNull()).withColumn("_place", F.row_number().over(first)).where("_place = 1")
    return rows.select(*table.schema.names)


def load_store(store: Store, shop: ShopTables, schema_only: bool = False) -> DataFrame:
    """Recreate the four tables and fill them from ``shop``.

    A row is rejected if it refers to a user or product that isn't stored, or if
    another row with its key is. Returns for each table the rows read, loaded and
    rejected. ``schema_only`` stops after creating the tables, so all three are 0.
    """
    store.recreate(STORE_TABLES)
    stored: dict[str, DataFrame] = {}
    counts = []
    for place, table in enumerate(STORE_TABLES, 1):
        read = loaded = 0
        if not schema_only:
            raw = shop.table(table.source)
            stored[table.name] = store.append(table, acceptable(_typed(raw, table), table, stored))
            read, loaded = raw.count(), stored[table.name].count()
        counts.append((place, table.name, read, loaded, read - loaded))
    columns = "load_order int, table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
    return shop.spark.createDataFrame(counts, columns)
