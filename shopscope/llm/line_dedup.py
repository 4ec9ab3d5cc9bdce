"""Removal of lines that many documents share.

Lines are exploded into normalised keys and hashed; Spark counts the distinct
documents of each hash, and lines over the threshold go from every document but
the one with the largest id. What stays is joined again in its old order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.text import read_table
from shopscope.session import write_once

_SPACE = b" \t\n\x0b\x0c\r"


def _line_hashes(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line the 128-bit hash of its key, or null where the key is short."""
    hashes: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"):
        key = line.strip(_SPACE)
        long_enough = len(key) >= min_chars and (
            len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars
        )
        hashes.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return hashes


def _line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(id, key): the hashes of the long lines of every row that has an id."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["text"].map(lambda text: list(set(_line_hashes(text, min_chars)) - {None}))
            yield pd.DataFrame({"id": batch["id"], "key": found}).explode("key").dropna(subset="key")

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(explode, f"id {id_type}, key binary")


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    output: str = "line_dedup",
) -> DataFrame:
    """``docs`` with its texts freed of shared lines and a struct column
    ``output`` (n_lines before dropping, n_dropped).

    A line is shared if its key, stripped of white space and with A-Z lowered,
    has ``min_chars`` or more code points and stands in ``min_docs`` or more
    documents; it stays only in the document with the largest id.

    A null or empty text is one empty line and comes back as an empty text. Rows
    with the same id are one document. A row without an id keeps all its lines
    and isn't counted. Other columns pass through; a column already named
    ``output`` is replaced.
    """
    keys = _line_keys(docs, id_col, text_col, min_chars)
    # Written first, so that the join below can split the rows of a very common line.
    shared = write_once(
        keys.groupBy("key")
        .agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("key", "keeper"),
        "shared-lines",
    )
    gone = "__lines_to_drop"
    owner = "__line_owner"
    drops = (
        keys.join(shared, "key")
        .where(F.col("id") != F.col("keeper"))
        .groupBy(F.col("id").alias(owner))
        .agg(F.collect_list("key").alias(gone))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuild(texts: pd.Series, to_drop: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, to_drop):
            lines = (text or "").split("\n")
            kept = lines
            if drop is not None:
                drop = set(drop)
                kept = [line for line, key in zip(lines, _line_hashes(text, min_chars)) if key not in drop]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    rebuilt = "__rebuilt"
    return (
        docs.join(drops, docs[id_col] == drops[owner], "left")
        .withColumn(rebuilt, rebuild.asNondeterministic()(F.col(text_col), F.col(gone)))
        .withColumn(text_col, F.col(f"{rebuilt}.text"))
        .withColumn(output, F.struct(f"{rebuilt}.n_lines", f"{rebuilt}.n_dropped"))
        .drop(rebuilt, gone, owner)
    )


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its texts freed of shared lines and no further column.

    Every row stays, repeated ones too, and no rows give none. A null text becomes an
    empty one.
    """
    counts = "__line_counts"
    return drop_shared_lines(docs, id_col, text_col, output=counts).drop(counts)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "line_dedup.*", F.sha2("text", 256).alias("kept_sha256"))
