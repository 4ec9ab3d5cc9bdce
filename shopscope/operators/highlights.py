"""Headline facts as (topic, label, value) rows.

Each fact is the first row of a small, already aggregated result under a
stated order; a fact whose source has no rows is left out.  Numbers are
written in plain decimal form and rates rounded half up to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("double"), 4).cast("decimal(20,4)").cast("string")


def fact_rows(first: DataFrame, topic: str, items: list[tuple[str, Column]]) -> DataFrame:
    """Rows (topic, label, value) from the single row of ``first``; null values drop."""
    rows = first.select(
        F.inline(F.array(*[F.struct(F.lit(topic).alias("topic"), F.lit(label).alias("label"), v.cast("string").alias("value")) for label, v in items]))
    )
    return rows.where(F.col("value").isNotNull())


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_by(df: DataFrame, *order) -> DataFrame:
    return df.orderBy(*order).limit(1)


def dashboard_highlights(daily, hourly, categories, funnel, conversion_top, segment_counts, stage_reach) -> DataFrame:
    """Peak day and hour, top category, conversion, best product, largest
    segment, buyer total and a check that buyers never outnumber viewers."""
    totals = segment_counts.agg(F.sum("user_count").alias("total"))
    return union_all(
        [
            fact_rows(first_by(daily, F.desc("pv"), F.asc("d")), "traffic", [("peak_day", F.col("d")), ("peak_day_pv", F.col("pv")), ("peak_day_uv", F.col("uv"))]),
            fact_rows(first_by(hourly, F.desc("pv"), F.asc("hr")), "traffic", [("peak_hour", F.col("hr"))]),
            fact_rows(first_by(categories, F.desc("revenue"), F.asc("category")), "sales", [("top_category", F.col("category"))]),
            fact_rows(funnel, "funnel", [("overall_conversion_rate", rate_text("overall_conversion_rate"))]),
            fact_rows(
                first_by(conversion_top, F.desc("conversion_rate"), F.desc("buy_count"), F.desc("pv_count"), F.asc("product_id")),
                "funnel",
                [("best_product", F.col("product_id")), ("best_product_rate", rate_text("conversion_rate"))],
            ),
            fact_rows(first_by(segment_counts, F.desc("user_count"), F.asc("user_segment")), "rfm", [("largest_segment", F.col("user_segment"))]),
            fact_rows(totals, "rfm", [("buyer_total", F.col("total"))]),
            fact_rows(
                stage_reach,
                "check",
                [("buyers_exceed_viewers", F.when(F.col("buy_users") > F.col("pv_users"), "true").otherwise("false"))],
            ),
        ]
    )


def _band_order() -> Column:
    from shopscope.functions.labels import age_band_order

    return age_band_order("age_group")


def portrait_highlights(age, gender, city, member) -> DataFrame:
    """Largest and top-spending age band and tier, largest gender and city."""
    return union_all(
        [
            fact_rows(first_by(age, F.desc("user_count"), _band_order()), "age", [("largest_group", F.col("age_group"))]),
            fact_rows(
                first_by(age.where(F.col("avg_spent").isNotNull()), F.desc("avg_spent"), _band_order()),
                "age",
                [("top_spending_group", F.col("age_group"))],
            ),
            fact_rows(first_by(gender.where(F.col("gender").isNotNull()), F.desc("user_count"), F.asc("gender")), "gender", [("largest_group", F.col("gender"))]),
            fact_rows(
                first_by(city, F.desc("user_count"), F.desc("avg_spent"), F.col("city").asc_nulls_first()),
                "city",
                [("largest_group", F.col("city"))],
            ),
            fact_rows(
                first_by(member.where(F.col("member_level").isNotNull()), F.desc("user_count"), F.desc("avg_spent"), F.asc("member_level")),
                "member",
                [("largest_group", F.col("member_level"))],
            ),
            fact_rows(
                first_by(member.where(F.col("member_level").isNotNull() & F.col("avg_spent").isNotNull()), F.desc("avg_spent"), F.asc("member_level")),
                "member",
                [("top_spending_group", F.col("member_level"))],
            ),
        ]
    )


def segment_highlights(hv_age, hv_member, member_rate, age_churn, female_share, city_matrix) -> DataFrame:
    """Leading high-value band and tier, highest high-value rate, churn rate
    and female share, and the largest cluster x city cell."""
    return union_all(
        [
            fact_rows(
                first_by(hv_age.where(F.col("user_count") > 0), F.desc("user_count"), _band_order()),
                "high_value",
                [("top_age_group", F.col("age_group"))],
            ),
            fact_rows(
                first_by(hv_member.where(F.col("member_level").isNotNull()), F.desc("user_count"), F.asc("member_level")),
                "high_value",
                [("top_member_level", F.col("member_level"))],
            ),
            fact_rows(
                first_by(member_rate.where(F.col("member_level").isNotNull()), F.desc("high_value_rate"), F.asc("member_level")),
                "high_value",
                [("top_rate_member_level", F.col("member_level")), ("top_rate", rate_text("high_value_rate"))],
            ),
            fact_rows(
                first_by(age_churn, F.desc("churn_rate"), _band_order()),
                "churn",
                [("top_age_group", F.col("age_group")), ("top_rate", rate_text("churn_rate"))],
            ),
            fact_rows(
                first_by(female_share, F.desc("female_share"), F.asc("cluster_name")),
                "cluster",
                [("top_female_share_name", F.col("cluster_name")), ("top_female_share", rate_text("female_share"))],
            ),
            fact_rows(
                first_by(city_matrix, F.desc("user_count"), F.asc("cluster_name"), F.asc("city")),
                "cluster",
                [("top_city_cell", F.concat_ws("|", "cluster_name", "city"))],
            ),
        ]
    )
