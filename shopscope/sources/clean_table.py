"""A clean behaviour table that accepts merges of new raw batches by event id.

A merge cleans its batch and adds the rows to the table's Parquet files; it
never reads or rewrites what is stored. Readers pick the winning row of each
id. Since a row that is stored twice can't win over itself, batches may come in
any order and more than once, and a merge that was cut short is just merged
again. ``compact_to`` writes the winners alone to a new folder when old
versions have added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators.cleaning import clean_behaviors, latest_per_event


class CleanBehaviorTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """One row per event id, the best of all merged batches."""
        return latest_per_event(self.spark.read.parquet(self.path))

    def merge(self, raw_batch: DataFrame) -> None:
        """Clean ``raw_batch`` and upsert it by ``behavior_id``."""
        clean_behaviors(raw_batch).write.mode("append").parquet(self.path)

    def compact_to(self, path: str) -> CleanBehaviorTable:
        """A table in the new folder ``path`` with one stored row per event id.

        This table stays as it is, so its readers aren't disturbed. Merge into
        the new one from then on.
        """
        self.read().write.parquet(path)
        return CleanBehaviorTable(self.spark, path)
