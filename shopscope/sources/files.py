"""Delimited text files: read with a header, read by position, write results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# An unquoted empty field is null and a quoted one is empty text. Spark only tells
# them apart if null has a text of its own, which no real text may equal.
NULL_TEXT = "null:5b0f6a0e-6d1c-4d0f-9a55-0c6b3f7c2f11"

# How quoted comma-separated files are read, by path or as a catalog table.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true", "nullValue": NULL_TEXT,
}


def csv_read(spark: SparkSession, path: str, schema: StructType | str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read comma-separated files with one header line.

    Double quotes enclose fields and escape themselves; a byte-order mark before
    the header is ignored. Empty fields are null, quoted empty ones (``""``) are
    empty text. Since fields may hold line breaks, a file is read by one task;
    for large files without such fields, ``line_breaks=False`` lets tasks share
    them. Without a schema, types are inferred (one extra pass over the data, so
    give a schema for large inputs).
    """
    reader = spark.read.options(**CSV_OPTIONS | {"multiLine": str(line_breaks).lower()})
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def csv_read_positional(spark: SparkSession, path: str, names: list[str], text_columns: list[str] = ()) -> DataFrame:
    """Read a headed CSV and rename its columns by position; ``text_columns``
    are cast to strings (numeric ids become their digits)."""
    df = csv_read(spark, path)
    if len(df.columns) != len(names):
        raise ValueError(f"{path} has {len(df.columns)} columns, expected {len(names)}")
    df = df.toDF(*names)
    return df.select(*[F.col(c).cast("string").alias(c) if c in text_columns else F.col(c) for c in names])


def csv_export(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Write a result as UTF-8 CSV files with a header to the new folder ``path``.

    :func:`csv_read` with the schema of ``df`` gives the same rows back: text with
    its surrounding spaces and line breaks, empty text apart from null, and times
    with their microseconds. Files hold at most ``rows_per_file`` rows, so that
    many tasks can read them.
    """
    is_null_text = "a text equals the one that stands for null in CSV files"
    texts = {
        field.name: F.when(F.col(f"`{field.name}`") == NULL_TEXT, F.raise_error(F.lit(is_null_text))).otherwise(F.col(f"`{field.name}`"))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    options = {
        "header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": rows_per_file,
        # A line with nothing but an empty field would be skipped.
        "nullValue": NULL_TEXT if len(df.columns) == 1 else "",
    }
    df.withColumns(texts).write.options(**options).csv(path)
    return path


def csv_export_file(df: DataFrame, path: str) -> str:
    """Write a result of bounded size, such as a top-k list or a per-cluster
    summary, as the one CSV file ``path``, which must not exist yet."""
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    folder = csv_export(df.coalesce(1), f"{path}-{uuid.uuid4().hex[:12]}", rows_per_file=0)
    part = files.globStatus(hadoop_path(f"{folder}/part-*.csv"))[0].getPath()
    moved = files.rename(part, target)
    files.delete(hadoop_path(folder), True)
    if not moved:
        raise OSError(f"could not write {path}")
    return path
