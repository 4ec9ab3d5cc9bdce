"""Demographic portraits of users and of their RFM and cluster segments.

The per-user base is one aggregate of orders joined 1:1 to users; every
portrait is a grouped aggregate of it.  Fixed domains (the five age bands)
are tiny literal frames left-joined to the aggregate so empty bands show up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.columns import payment
from shopscope.functions.labels import (
    AGE_BAND_LABELS,
    CHURN_RISK,
    CLUSTER_NAMES_EN,
    FEMALE,
    GENDER_EN,
    HIGH_VALUE,
    MEMBER_TIERS,
    MEMBER_TIERS_EN,
    RFM_LABELS_EN,
    age_group,
    translate,
)

USER_COLUMNS = ["user_id", "age", "gender", "province", "city", "registration_date", "member_level", "account_balance", "credit_score"]
SEGMENTED_COLUMNS = ["user_id", "age", "gender", "city", "member_level", "total_spent", "age_group", "cluster", "rfm_label", "cluster_name"]


def portrait_base(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users with their summed payments (0 without any) and age band."""
    pay = payment()
    spent = orders.where(pay.isNotNull()).groupBy("user_id").agg(F.sum(pay).alias("total_spent"))
    return with_spend(users, spent)


def with_spend(users: DataFrame, spent: DataFrame, *extra: str) -> DataFrame:
    """Users with a per-user ``total_spent`` (0 when absent) and age band;
    ``extra`` columns of ``spent`` are kept after them."""
    return users.join(spent, "user_id", "left").select(
        *USER_COLUMNS,
        F.coalesce("total_spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        age_group("age").alias("age_group"),
        *extra,
    )


def _bands(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(b).alias("age_group"), F.lit(i).alias("band_no")) for i, b in enumerate(AGE_BAND_LABELS)]))
    )


def _spend_k(c: str = "avg_spent") -> F.Column:
    return F.bround(F.col(c) / 1000.0, 2)


def _count_and_mean(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("user_count"), F.avg(F.col("total_spent").cast("double")).alias("avg_spent"))


def _by_band(df: DataFrame) -> DataFrame:
    grouped = _count_and_mean(df.where(F.col("age_group").isNotNull()), "age_group")
    return (
        _bands(df)
        .join(grouped, "age_group", "left")
        .select("age_group", "band_no", F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"), "avg_spent")
    )


def portrait_age(base: DataFrame) -> DataFrame:
    """Users and mean spend per age band, all five bands shown."""
    return _by_band(base).orderBy("band_no").select("age_group", "user_count", "avg_spent", _spend_k().alias("avg_spent_k"))


def portrait_gender(base: DataFrame) -> DataFrame:
    """Users and mean spend per stored gender value (null is a group)."""
    return _count_and_mean(base, "gender")


def portrait_city(base: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with most users (null is a group), then highest mean spend."""
    return (
        _count_and_mean(base, "city")
        .orderBy(F.desc("user_count"), F.desc("avg_spent"), F.col("city").asc_nulls_first())
        .limit(n)
        .withColumn("avg_spent_k", _spend_k())
    )


def portrait_member(base: DataFrame) -> DataFrame:
    """Users and mean spend per stored membership tier, unknown tiers included."""
    return (
        _count_and_mean(base, "member_level")
        .withColumn("avg_spent_k", _spend_k())
        .orderBy(F.desc("user_count"), F.desc("avg_spent"), F.col("member_level").asc_nulls_first())
    )


def portrait_segmented(base: DataFrame, labels: DataFrame, clusters: DataFrame, names: DataFrame) -> DataFrame:
    """Portrait base with each user's RFM label, cluster and cluster name;
    users missing from a source keep nulls there."""
    return (
        base.join(labels.select("user_id", "rfm_label"), "user_id", "left")
        .join(clusters.select("user_id", "cluster"), "user_id", "left")
        .join(F.broadcast(names.select("cluster", "cluster_name")), "cluster", "left")
        .select(*SEGMENTED_COLUMNS)
    )


def _high_value(seg: DataFrame) -> DataFrame:
    return seg.where(F.col("rfm_label") == HIGH_VALUE)


def high_value_age(seg: DataFrame) -> DataFrame:
    """High-value users and their mean spend per age band, all five bands."""
    return _by_band(_high_value(seg)).orderBy("band_no").select("age_group", "user_count", "avg_spent")


def high_value_gender(seg: DataFrame) -> DataFrame:
    return _high_value(seg).groupBy("gender").agg(F.count(F.lit(1)).alias("user_count"))


def high_value_city(seg: DataFrame, n: int = 10) -> DataFrame:
    return (
        _high_value(seg)
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy(F.desc("user_count"), F.asc("city"))
        .limit(n)
    )


def high_value_member(seg: DataFrame) -> DataFrame:
    return _count_and_mean(_high_value(seg), "member_level")


def member_high_value_rate(seg: DataFrame) -> DataFrame:
    """High-value share of each stored tier; unlabelled users count in the total."""
    out = seg.groupBy("member_level").agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("rfm_label") == HIGH_VALUE).alias("high_value_users")
    )
    return out.withColumn("high_value_rate", F.col("high_value_users") / F.greatest(F.col("total_users"), F.lit(1)))


def age_churn_rate(seg: DataFrame) -> DataFrame:
    """Churn-risk share of each age band; 0.0 for an empty band."""
    grouped = (
        seg.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("rfm_label") == CHURN_RISK).alias("churn_users"))
    )
    return (
        _bands(seg)
        .join(grouped, "age_group", "left")
        .orderBy("band_no")
        .select(
            "age_group",
            F.coalesce("total_users", F.lit(0)).cast("bigint").alias("total_users"),
            F.coalesce("churn_users", F.lit(0)).cast("bigint").alias("churn_users"),
            F.coalesce(F.col("churn_users") / F.col("total_users"), F.lit(0.0)).alias("churn_rate"),
        )
    )


def cluster_female_share(seg: DataFrame) -> DataFrame:
    """Share of users with gender 女 per cluster name (clusters sharing a name merge)."""
    out = (
        seg.where(F.col("cluster_name").isNotNull())
        .groupBy("cluster_name")
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("gender") == FEMALE).alias("female_users"))
    )
    return out.withColumn("female_share", F.col("female_users") / F.greatest(F.col("total_users"), F.lit(1)))


def cluster_city_matrix(seg: DataFrame, n: int = 8) -> DataFrame:
    """Users per cluster name in the n largest cities (over all users), zero-filled."""
    top = (
        seg.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("city"))
        .limit(n)
        .agg(F.collect_list("city"))
        .scalar()
    )
    named = seg.where(F.col("cluster_name").isNotNull())
    grid = named.select("cluster_name").distinct().select("cluster_name", F.explode(top).alias("city"))
    counts = named.where(F.array_contains(top, F.col("city"))).groupBy("cluster_name", "city").agg(F.count(F.lit(1)).alias("user_count"))
    return grid.join(counts, ["cluster_name", "city"], "left").select(
        "cluster_name", "city", F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count")
    )


def translate_labels(seg: DataFrame) -> DataFrame:
    """English labels of tier, gender, RFM label and cluster name per user."""
    return seg.select(
        "user_id",
        translate("member_level", dict(zip(MEMBER_TIERS, MEMBER_TIERS_EN)), "Other").alias("member_level_en"),
        translate("gender", GENDER_EN, "Unknown").alias("gender_en"),
        translate("rfm_label", RFM_LABELS_EN).alias("rfm_label_en"),
        translate("cluster_name", CLUSTER_NAMES_EN).alias("cluster_name_en"),
    )


def rank_aliases(ranked: DataFrame, column: str, prefix: str, order: list) -> DataFrame:
    """Aliases ``<prefix> 1``, ``<prefix> 2``, ... in the order of a short,
    already limited ranking."""
    w = Window.orderBy(*order)
    return ranked.select(column, F.concat(F.lit(prefix + " "), F.row_number().over(w).cast("string")).alias("alias"))
