"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lowered_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8, separated by ASCII white space, with only A-Z
    lower-cased; a null has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def row_key(id_col: str, text_col: str) -> Column:
    """Tells apart rows that share an id but not a text. Rows that are equal in
    both get the same key, and any per-row result of theirs is equal too."""
    return F.struct(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
        F.col(id_col).isNull().alias("no_id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        F.coalesce(F.length(text_col), F.lit(-1)).alias("text_length"),
    )
