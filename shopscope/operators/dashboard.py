"""The seven datasets behind the dashboard, as one long table.

Each fact table is read and grouped once: views by day, hour and user give all three
traffic datasets, and log rows by product and user give both the funnel and the
conversion ranking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import action_code, blank_to_null
from shopscope.operators import funnel, rfm, sales, traffic
from shopscope.session import write_once


def as_log(behaviors: DataFrame) -> DataFrame:
    """The behaviour table in the shape of the log, to stand in for it: coded actions,
    stripped ids, blank ones as null."""
    return behaviors.select(
        blank_to_null("user_id").alias("user_id"), blank_to_null("product_id").alias("product_id"), action_code("behavior_type").alias("behavior_type")
    )


def _facts(df: DataFrame, dataset: str, *key: str) -> DataFrame:
    """(dataset, item, measure, value) for each numeric column of ``df`` outside its key."""
    measures = [c for c, kind in df.dtypes if c not in key and kind != "string"]
    item = F.concat_ws("-", *key) if key else F.lit("")
    wide = df.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in measures])
    return wide.unpivot("item", measures, "measure", "value").select(F.lit(dataset).alias("dataset"), "item", "measure", "value")


def dashboard_datasets(behaviors: DataFrame, orders: DataFrame, products: DataFrame, log: DataFrame) -> DataFrame:
    """One row per dataset, row of it and measure. Where the log has no viewers, the
    behaviour table takes its place in the funnel, and likewise in the conversion
    ranking where that would be empty."""
    visits = write_once(traffic.views_by_hour(behaviors), "dashboard-views")
    flags = write_once(funnel.pair_stage_flags(log), "dashboard-flags")
    viewers = funnel.funnel_from_flags(funnel.user_flags_of_pairs(flags))
    conversion = funnel.product_conversion_top(funnel.conversion_of_pairs(flags))
    no_viewers, no_conversion = viewers.first()["pv_users"] == 0, conversion.isEmpty()
    if no_viewers or no_conversion:
        flags = write_once(funnel.pair_stage_flags(as_log(behaviors)), "dashboard-flags")
    if no_viewers:
        viewers = funnel.funnel_from_flags(funnel.user_flags_of_pairs(flags))
    if no_conversion:
        conversion = funnel.product_conversion_top(funnel.conversion_of_pairs(flags))
    segments = rfm.rfm_segments(rfm.rfm_scores_quantile(rfm.rfm_base(orders)))
    datasets = [
        _facts(traffic.daily_of_hours(visits), "daily", "d"),
        _facts(traffic.hourly_of_hours(visits), "hourly", "hr"),
        _facts(visits.groupBy("weekday", "hr").agg(F.sum("pv").alias("cnt")), "heatmap", "weekday", "hr"),
        _facts(sales.category_revenue(orders, products), "category", "category"),
        _facts(viewers, "funnel"),
        _facts(conversion, "conversion", "product_id"),
        _facts(rfm.rfm_segment_counts(segments), "rfm", "user_segment"),
    ]
    return reduce(DataFrame.unionByName, datasets)
