"""The dashboard's refresh: all its datasets in one run, from whatever source is complete."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators.dashboard import dashboard_datasets
from shopscope.plans import funnel, rfm, sales, traffic
from shopscope.sources.tables import ShopTables, first_complete

log = logging.getLogger(__name__)

DASHBOARD_TABLES = ["user_behaviors", "shop_orders", "shop_products", "behavior_log"]


def dashboard_refresh(spark: SparkSession, *sources: str) -> DataFrame:
    """Rebuild all seven dashboard datasets, in long form.

    ``sources`` are tried in turn, for example ``catalog:shop`` and then
    ``csv:/exports/shop``. The first one with all tables is used for the whole run and
    named in the log.
    """
    source = first_complete(spark, sources, DASHBOARD_TABLES)
    log.info("dashboard refreshed from %s", source)
    shop = ShopTables(spark, source)
    return dashboard_datasets(shop.behaviors, shop.orders, shop.products, shop.behavior_log)


def _facts(sql: str, dataset: str, item: str, *measures: str) -> str:
    values = " UNION ALL ".join(f"SELECT {item} AS item, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM t" for m in measures)
    return f"SELECT '{dataset}' AS dataset, * FROM (WITH t AS ({sql}) {values})"


# For tables whose log has viewers and a conversion ranking.
DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    [
        _facts(traffic.DAILY_PV_UV_SQL, "daily", "d", "pv", "uv"),
        _facts(traffic.HOURLY_PV_SQL, "hourly", "CAST(hr AS VARCHAR)", "pv"),
        _facts(traffic.WEEKDAY_HOUR_PV_SQL, "heatmap", "weekday || '-' || hr", "cnt"),
        _facts(sales.CATEGORY_REVENUE_SQL, "category", "category", "order_cnt", "revenue"),
        _facts(
            funnel.FUNNEL_VIEWERS_SQL, "funnel", "''", "pv_users", "click_users", "fav_users", "cart_users", "buy_users",
            "pv_to_click_rate", "overall_conversion_rate",
        ),
        _facts(funnel.PRODUCT_CONVERSION_TOP_SQL, "conversion", "product_id", "pv_count", "buy_count", "conversion_rate"),
        _facts(rfm.RFM_SEGMENT_COUNTS_SQL, "rfm", "user_segment", "user_count"),
    ]
)
