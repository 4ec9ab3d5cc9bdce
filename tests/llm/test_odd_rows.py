"""Repeated rows, columns with the names of outputs and empty tables, for operators on files, pages and benchmarks."""

import pytest
from pyspark.sql import functions as F

from shopscope.llm.decontamination import contamination_report
from shopscope.llm.licenses import file_licenses
from shopscope.llm.warc import read_records, write_bundles
from shopscope.session import new_work_dir

ITEM = " ".join(f"item{i}" for i in range(14))
FILES = [("a/LICENSE", "Released under the MIT License"), ("a/x.py", None), ("a/x.py", None), (None, ""), ("b/y.py", ITEM), ("b/y.py", ITEM)]


@pytest.fixture(scope="module")
def files(spark):
    frame = spark.createDataFrame(FILES, "path string, text string").withColumn("doc_id", F.lit(1).cast("long"))
    return frame.withColumns({name: F.lit("x") for name in ("license", "contamination", "key", "word", "line", "items", "start", "directory", "above")})


def test_licences(files):
    rows = file_licenses(files).collect()
    assert sorted((row["path"] or "", row["license"]["license"] or "") for row in rows) == [
        ("", ""), ("a/LICENSE", "MIT"), ("a/x.py", "MIT"), ("a/x.py", "MIT"), ("b/y.py", ""), ("b/y.py", ""),
    ]
    assert set(rows[0].asDict()) == set(files.columns) and rows[0]["key"] == "x"
    assert file_licenses(files.limit(0)).count() == 0


def test_benchmark_passages(spark, files):
    items = spark.createDataFrame([("b", ITEM), ("b", ITEM), (None, ITEM), ("c", None)], "item_id string, text string").withColumn("key", F.lit("x"))
    rows = contamination_report(files, items).collect()
    assert len(rows) == len(FILES) and set(rows[0].asDict()) == set(files.columns)
    assert sorted((row["contamination"]["n_hit"], row["contamination"]["items"]) for row in rows)[-3:] == [(0, []), (14, ["b"]), (14, ["b"])]
    assert contamination_report(files, items.limit(0)).where("contamination.contaminated").count() == 0
    assert contamination_report(files.limit(0), items).count() == 0


def test_archive(spark, files):
    pages = files.select(F.length("path").cast("long").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "key", "items")
    records = read_records(write_bundles(pages, new_work_dir(spark, "archive"))).collect()
    assert sorted(row["payload_bytes"] for row in records) == sorted(len(text or "") for _, text in FILES)
    assert read_records(write_bundles(pages.limit(0), new_work_dir(spark, "archive"))).count() == 0
