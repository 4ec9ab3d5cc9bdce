"""Catalog tables: replace a named table, publish one over CSV files, read one
with a CSV fallback, and declare external CSV tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shopscope.sources.files import CSV_OPTIONS, csv_export, csv_read


def replace_table(df: DataFrame, name: str, comment: str | None = None) -> DataFrame:
    """Save ``df`` as the named catalog table, replacing any earlier version,
    and return the table as stored.

    Each version is written to a fresh folder of the warehouse first; only then
    does the name point to it. A failed write leaves the old version in place,
    and files of earlier versions stay for those who still read them. A managed
    table of the same name is refused rather than dropped with its data.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return _point(df, name, path, "parquet", description=comment)


def publish_csv(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`replace_table`, but over comma-separated text files with a
    header line, which other tools can read too. Rows come back unchanged."""
    path = new_location(df.sparkSession, name)
    csv_export(df, path)
    return _point(df, name, path, "csv", **CSV_OPTIONS)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder of the warehouse for the next version of the table ``name``."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; drop it or choose another name")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _point(df: DataFrame, name: str, path: str, source: str, **options) -> DataFrame:
    """Let ``name`` stand for the files at ``path``; those it stood for before stay."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, source=source, schema=df.schema, **options)
    return spark.table(name)


def catalog_scan(spark: SparkSession, name: str, csv_fallback: str | None = None, schema=None) -> tuple[DataFrame, str]:
    """Read a catalog table with lower-case column names, dropping ``table.``
    prefixes; when the table is missing, read ``csv_fallback`` instead.

    Returns the frame and the source used (``catalog`` or ``csv``).
    """
    try:
        df = spark.table(name)
        source = "catalog"
    except AnalysisException:
        if csv_fallback is None:
            raise
        df = csv_read(spark, csv_fallback, schema)
        source = "csv"
    names = [c.split(".")[-1].lower() for c in df.columns]
    return df.toDF(*names), source


def external_csv_table(spark: SparkSession, name: str, location: str, columns: list[tuple[str, str]], quoted: bool = False) -> DataFrame:
    """Declare (drop and recreate) an external comma-separated table over a
    folder, skipping one header line.

    Unquoted mode splits on every comma, as plain delimited text tables do;
    ``quoted=True`` honours double quotes.
    """
    schema = ", ".join(f"`{c}` {t}" for c, t in columns)
    options = CSV_OPTIONS if quoted else {"header": "true", "sep": ",", "quote": ""}
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, location, source="csv", schema=StructType.fromDDL(schema), **options)
    return spark.table(name)
