"""The acceptance report: four ranking queries saved as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.plans import sales
from shopscope.session import new_work_dir
from shopscope.sources.files import csv_export_file, csv_read

ACCEPTANCE_QUERIES = {
    "top_spenders": sales.top_spenders,
    "product_sales_exposure": sales.product_sales_exposure,
    "city_revenue": sales.city_revenue,
    "user_behavior_to_order": sales.user_behavior_to_order,
}


def acceptance_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the four acceptance queries, save each as a headed UTF-8 CSV under
    file ``out_dir/<query>.csv``, and return (query_name, row_count) counted from
    the saved files; the summary is saved too, as ``out_dir/summary.csv``."""
    out = out_dir or new_work_dir(spark, "acceptance")
    parts = []
    for name, job in ACCEPTANCE_QUERIES.items():
        path = csv_export_file(job(spark, data_dir), f"{out}/{name}.csv")
        saved = csv_read(spark, path, schema=None)
        parts.append(saved.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("query_name"), "row_count"))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    path = csv_export_file(summary, f"{out}/summary.csv")
    return csv_read(spark, path, schema="query_name string, row_count bigint")


ACCEPTANCE_REPORT_SQL = f"""
SELECT 'top_spenders' AS query_name, count(*) AS row_count FROM ({sales.TOP_SPENDERS_SQL})
UNION ALL SELECT 'product_sales_exposure', count(*) FROM ({sales.PRODUCT_SALES_EXPOSURE_SQL})
UNION ALL SELECT 'city_revenue', count(*) FROM ({sales.CITY_REVENUE_SQL})
UNION ALL SELECT 'user_behavior_to_order', count(*) FROM ({sales.USER_BEHAVIOR_TO_ORDER_SQL})
"""
