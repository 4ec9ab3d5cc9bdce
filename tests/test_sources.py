import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopscope.functions.columns import action_code, blank_to_null
from shopscope.plans import cleaning, dashboard, funnel, publishing, rfm, sales
from shopscope.session import checkpoint_root, remove_work_dirs, write_once
from shopscope.sources.catalog import catalog_scan, external_csv_table, replace_table
from shopscope.sources.files import NULL_TEXT, csv_export, csv_export_file, csv_read, csv_read_positional
from shopscope.sources.jdbc import create_statement
from shopscope.sources.store import STORE_TABLES
from shopscope.sources.tables import SHOP_TABLES, first_complete, read_table


def _write(path: str, text: str, bom: bool = False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8") as fh:
        fh.write(text)


def test_csv_quoted_comma_and_bom(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    _write(f"{d}/t.csv", 'id,name,amount\n1,"Smith, Jane",12.5\n2,Lee,3\n', bom=True)
    rows = csv_read(spark, f"{d}/t.csv").collect()
    assert rows[0]["name"] == "Smith, Jane" and rows[0]["amount"] == 12.5 and rows[1]["id"] == 2
    ext = external_csv_table(spark, "quoted_split_check", d, [("id", "string"), ("name", "string"), ("amount", "string")])
    first = ext.where(F.col("id") == "1").first()
    assert first["name"] == '"Smith' and first["amount"] == ' Jane"'
    quoted = external_csv_table(spark, "quoted_keep_check", d, [("id", "string"), ("name", "string"), ("amount", "string")], quoted=True)
    assert quoted.where(F.col("id") == "1").first()["name"] == "Smith, Jane"


def test_positional_read_makes_text_ids(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    _write(f"{d}/log.csv", "a,b,c\n100000042,P1,PV\n7,P2,buy\n")
    df = csv_read_positional(spark, f"{d}/log.csv", ["user_id", "product_id", "behavior_type"], text_columns=["user_id"])
    assert df.schema["user_id"].dataType.simpleString() == "string"
    assert [r["user_id"] for r in df.collect()] == ["100000042", "7"]


def test_csv_export_round_trip(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([("城市, 一", 1, 2.5), ("b", None, None), ("  padded ", 2, 0.0), ('two\n"lines"', 3, 1.0)], "city string, n int, x double")
    for path in (csv_export(df, f"{d}/folder"), csv_export_file(df, f"{d}/cities.csv")):
        back = csv_read(spark, path, schema=df.schema)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert os.path.isfile(f"{d}/cities.csv") and sorted(f for f in os.listdir(d) if f[0] != ".") == ["cities.csv", "folder"]
    with pytest.raises(FileExistsError):
        csv_export_file(df, f"{d}/cities.csv")


def test_failed_write_keeps_the_old_table(spark):
    replace_table(spark.range(3), "kept_table")
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(5).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "kept_table")
    assert spark.table("kept_table").count() == 3


def test_replace_table_and_catalog_scan_fallback(spark):
    df = spark.createDataFrame([(1, "a")], "Id int, Name string")
    replace_table(df, "scan_check")
    replace_table(df.union(df), "scan_check")
    got, source = catalog_scan(spark, "scan_check")
    assert source == "catalog" and got.columns == ["id", "name"] and got.count() == 2
    d = tempfile.mkdtemp(prefix="csv-")
    _write(f"{d}/f.csv", "t.Id,t.Name\n5,x\n")
    got, source = catalog_scan(spark, "no_such_table_here", csv_fallback=f"{d}/f.csv")
    assert source == "csv" and got.columns == ["id", "name"] and got.first()["id"] == 5


def test_jobs_read_parquet_csv_and_catalog_alike(spark, odd):
    folder = tempfile.mkdtemp(prefix="csv-tables-")
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_check")
    for name in SHOP_TABLES:
        rows = read_table(spark, odd, name)
        assert rows.schema.simpleString() == spark.createDataFrame([], SHOP_TABLES[name]).schema.simpleString()
        csv_export(rows, f"{folder}/{name}.csv")
        replace_table(rows, f"shop_check.{name}")
    for job in (sales.category_revenue, rfm.rfm_base, cleaning.behavior_code_map, cleaning.clean_orders_job, funnel.funnel_viewers, dashboard.dashboard_refresh):
        expected = sorted(map(str, job(spark, odd).collect()))
        assert sorted(map(str, job(spark, f"csv:{folder}").collect())) == expected
        assert sorted(map(str, job(spark, "catalog:shop_check").collect())) == expected


def test_behaviour_table_stands_in_for_a_log_without_views(spark, odd, tmp_path):
    os.symlink(f"{odd}/user_behaviors.parquet", tmp_path / "user_behaviors.parquet")
    read_table(spark, odd, "behavior_log").limit(0).write.parquet(str(tmp_path / "behavior_log.parquet"))
    assert funnel.funnel_viewers(spark, str(tmp_path)).first()["pv_users"] == 0
    views = read_table(spark, odd, "user_behaviors").where(action_code("behavior_type") == "pv")
    viewers = views.select(blank_to_null("user_id").alias("user")).where("user IS NOT NULL").distinct().count()
    assert funnel.funnel_viewers(spark, str(tmp_path), fallback=True).first()["pv_users"] == viewers
    assert funnel.product_conversion_top(spark, str(tmp_path)).isEmpty()
    assert funnel.product_conversion_top(spark, str(tmp_path), fallback=True).columns[-1] == "tier"
    for name in ("shop_orders", "shop_products"):
        os.symlink(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    facts = dashboard.dashboard_refresh(spark, str(tmp_path)).where("measure IN ('pv_users', 'conversion_rate')").collect()
    assert [r["value"] for r in facts if r["dataset"] == "funnel"] == [viewers] and len(facts) > 1


TEXTS = [
    "", None, " ", "a\rb", "\r\n", "x\ny", '"', "\\", '\\"', "a,b", "\\N", '"quoted"', " lead", "trail ", "\ufeffmark", "\u3000wide\u3000",
    "\U0001f600", "#c", "\t", '""', "null", "NaN",
]


@pytest.mark.parametrize("columns", ["text", "id, text, at, amount"])
def test_csv_files_keep_every_value(spark, columns):
    rows = [(i, text, dt.datetime(2024, 1, 2, 3, 4, 5, 100 * i + 1), None if i % 2 else i / 4) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id int, text string, at timestamp_ntz, amount double").select(*columns.split(", "))
    back = csv_read(spark, csv_export(df, tempfile.mkdtemp(prefix="csv-") + "/rows"), df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_a_text_that_stands_for_null_is_refused(spark):
    df = spark.createDataFrame([(1, NULL_TEXT)], "id int, text string")
    with pytest.raises(Exception, match="stands for null"):
        csv_export(df, tempfile.mkdtemp(prefix="csv-") + "/rows")


def same_rows(one, other):
    return one.schema.simpleString() == other.schema.simpleString() and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_catalog_tables_hold_the_same_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    spark.sql("CREATE DATABASE IF NOT EXISTS csv_shop")
    assert same_rows(publishing.csv_catalog_tables(spark, folder, "csv_shop"), read_table(spark, folder, "shop_orders"))
    publishing.csv_catalog_tables(spark, "catalog:csv_shop", "csv_shop")
    for name in SHOP_TABLES:
        assert same_rows(read_table(spark, "catalog:csv_shop", name), read_table(spark, folder, name))
    files = read_table(spark, "catalog:csv_shop", "shop_users").inputFiles()
    spark.sql("DROP TABLE csv_shop.shop_users")
    assert all(os.path.exists(file.removeprefix("file://")) for file in files)
    # One missing table moves the whole run to the next source.
    assert first_complete(spark, ["catalog:csv_shop", "csv:/nowhere", folder]) == folder
    assert first_complete(spark, ["catalog:csv_shop", folder], ["shop_orders"]) == "catalog:csv_shop"
    with pytest.raises(ValueError, match="shop_users in catalog:csv_shop"):
        first_complete(spark, ["catalog:csv_shop"])


def test_a_second_load_leaves_the_same_rows(spark, odd):
    first = publishing.relational_store_load(spark, odd).collect()
    tables = [f"shop_store.{row['table_name']}" for row in first]
    assert [spark.table(name).count() for name in tables] == [row["rows_loaded"] for row in first]
    assert publishing.relational_store_load(spark, odd).collect() == first
    assert [spark.table(name).count() for name in tables] == [row["rows_loaded"] for row in first]
    orders = spark.table("shop_store.orders")
    assert orders.join(spark.table("shop_store.users"), "user_id", "left_anti").isEmpty()
    assert orders.select("order_id").distinct().count() == orders.count()
    empty = publishing.relational_store_load(spark, odd, schema_only=True)
    assert empty.agg(F.sum("rows_read")).first()[0] == 0 and all(spark.table(name).isEmpty() for name in tables)


def test_store_tables_declare_keys_and_references():
    statements = [create_statement(table) for table in STORE_TABLES]
    assert statements[1].startswith("CREATE TABLE products (product_id VARCHAR(64) NOT NULL, product_name TEXT NULL")
    assert statements[2].endswith(
        "PRIMARY KEY (order_id), FOREIGN KEY (user_id) REFERENCES users (user_id), FOREIGN KEY (product_id) REFERENCES products (product_id))"
    )


def test_only_own_work_folders_are_removed(spark):
    root = checkpoint_root(spark)
    other = f"{root}/of-another-job"
    spark.range(1).write.parquet(other)
    kept = write_once(spark.range(3), "own").inputFiles()[0].removeprefix("file://")
    assert os.path.exists(kept)
    remove_work_dirs(spark)
    assert not os.path.exists(kept) and os.path.exists(other)
