"""Relational stores over JDBC: create and fill the shop's tables, read query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StringType, TimestampNTZType

from shopscope.session import write_once
from shopscope.sources.store import StoreTable


def _sql_type(kind: DataType, is_key: bool) -> str:
    if isinstance(kind, StringType):
        return "VARCHAR(64)" if is_key else "TEXT"
    if isinstance(kind, DecimalType):
        return f"DECIMAL({kind.precision},{kind.scale})"
    return {IntegerType: "INTEGER", LongType: "BIGINT", TimestampNTZType: "TIMESTAMP(6)"}[type(kind)]


def create_statement(table: StoreTable) -> str:
    """SQL that creates ``table`` with its primary key, required columns and references."""
    required = {table.key, *table.references}
    parts = [f"{f.name} {_sql_type(f.dataType, f.name in required)} {'NOT NULL' if f.name in required else 'NULL'}" for f in table.schema]
    parts.append(f"PRIMARY KEY ({table.key})")
    parts += [f"FOREIGN KEY ({column}) REFERENCES {parent} ({column})" for column, parent in table.references.items()]
    return f"CREATE TABLE {table.name} ({', '.join(parts)})"


class JdbcStore:
    """A relational database behind a JDBC address, as target of
    :func:`shopscope.sources.store.load_store`.

    ``driver`` is the driver's class; ``properties`` hold user, password and the
    like. Rows are sent in batches of ``batch_size`` over ``connections`` connections.
    """

    def __init__(
        self, spark: SparkSession, url: str, driver: str, properties: dict[str, str] | None = None, batch_size: int = 1000, connections: int = 8
    ):
        self.spark = spark
        self.url = url
        self.driver = driver
        self.properties = properties or {}
        self.batch_size = batch_size
        self.connections = connections

    def execute(self, statements: list[str]) -> None:
        """Run SQL statements one after the other over one connection."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        connection = java.lang.Class.forName(self.driver, True, loader).getDeclaredConstructor().newInstance().connect(self.url, properties)
        try:
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)
        finally:
            connection.close()

    def recreate(self, tables: tuple[StoreTable, ...]) -> None:
        drops = [f"DROP TABLE IF EXISTS {table.name}" for table in reversed(tables)]
        self.execute(drops + [create_statement(table) for table in tables])

    def append(self, table: StoreTable, rows: DataFrame) -> DataFrame:
        # Written first, so that the rows sent are those that later tables refer to.
        rows = write_once(rows, f"load-{table.name}")
        writer = rows.coalesce(self.connections).write.format("jdbc").mode("append")
        writer.options(url=self.url, driver=self.driver, dbtable=table.name, batchsize=self.batch_size, **self.properties).save()
        return rows


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of one query from a relational store."""
    return spark.read.format("jdbc").options(url=url, query=sql, **(properties or {})).load()


def jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel range queries on a numeric column."""
    return (
        spark.read.format("jdbc")
        .options(
            url=url, dbtable=table, partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
            numPartitions=str(partitions), **(properties or {}),
        )
        .load()
    )
