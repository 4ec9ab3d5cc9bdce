"""Conversion funnels over the flat behaviour log.

Distinct-user counts go through one row of boolean flags per user (or per
product and user), so no query needs several distinct aggregates at once,
which Spark would expand into one copy of the input per aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import log_action
from shopscope.session import write_once

STAGES = ["pv", "click", "fav", "cart", "buy"]


def user_stage_flags(log: DataFrame) -> DataFrame:
    """One row per non-null user with a flag per action reached."""
    a = log_action("behavior_type")
    return (
        log.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*[F.bool_or(F.coalesce(a == s, F.lit(False))).alias(s) for s in STAGES])
    )


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """Viewer funnel from per-user flags: viewers, and viewers who reached each
    later action on any product; rates over viewers, 0.0 without viewers."""
    pv = F.col("pv")
    out = flags.agg(
        F.count_if(pv).alias("pv_users"),
        F.count_if(pv & F.col("click")).alias("click_users"),
        F.count_if(pv & F.col("fav")).alias("fav_users"),
        F.count_if(pv & F.col("cart")).alias("cart_users"),
        F.count_if(pv & F.col("buy")).alias("buy_users"),
    )

    def rate(num: str):
        return F.when(F.col("pv_users") > 0, F.col(num) / F.col("pv_users")).otherwise(F.lit(0.0))

    return out.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("pv_users", "click_users", "fav_users", "cart_users", "buy_users")],
        rate("click_users").alias("pv_to_click_rate"),
        rate("buy_users").alias("overall_conversion_rate"),
    )


def funnel_viewers(log: DataFrame) -> DataFrame:
    """Shopping funnel among viewers (one row)."""
    return funnel_from_flags(user_stage_flags(log))


def funnel_stage_reach(log: DataFrame) -> DataFrame:
    """Distinct users per action with no view condition, and step-to-step
    rates (null on a zero denominator, possibly above 1)."""
    return stage_reach_from_flags(user_stage_flags(log))


def stage_reach_from_flags(flags: DataFrame) -> DataFrame:
    """:func:`funnel_stage_reach` from per-user flags."""
    counts = flags.agg(*[F.count_if(s).cast("bigint").alias(f"{s}_users") for s in STAGES])

    def r(a: str, b: str):
        return F.try_divide(F.col(f"{a}_users").cast("double"), F.col(f"{b}_users").cast("double"))

    return counts.select(
        *[f"{s}_users" for s in STAGES],
        r("click", "pv").alias("pv_to_click_rate"),
        r("fav", "click").alias("click_to_fav_rate"),
        r("cart", "fav").alias("fav_to_cart_rate"),
        r("buy", "cart").alias("cart_to_buy_rate"),
        r("buy", "pv").alias("overall_conversion_rate"),
    )


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """The viewer funnel as one row per non-empty stage, in stage order."""
    long = funnel.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).cast("int").alias("stage_no"), F.lit(s).alias("stage"), F.col(f"{s}_users").alias("users"))
                    for i, s in enumerate(STAGES, start=1)
                ]
            )
        )
    )
    return long.where(F.col("users") > 0)


def pair_stage_flags(log: DataFrame) -> DataFrame:
    """One row per known user and product, an unknown product included, with a flag
    per action reached. Gives both funnel and conversion from one pass over the log."""
    a = log_action("behavior_type")
    flags = [F.bool_or(F.coalesce(a == s, F.lit(False))).alias(s) for s in STAGES]
    return log.where(F.col("user_id").isNotNull()).groupBy("product_id", "user_id").agg(*flags)


def user_flags_of_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`user_stage_flags` from :func:`pair_stage_flags`."""
    return pairs.groupBy("user_id").agg(*[F.bool_or(s).alias(s) for s in STAGES])


def conversion_of_pairs(pairs: DataFrame) -> DataFrame:
    """Per product, from flags per product and user: viewers, viewers who bought, ratio."""
    per_product = pairs.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if("pv").cast("bigint").alias("pv_count"),
        F.count_if(F.col("pv") & F.col("buy")).cast("bigint").alias("buy_count"),
    )
    return per_product.withColumn(
        "conversion_rate", F.try_divide(F.col("buy_count").cast("double"), F.col("pv_count").cast("double"))
    )


def product_conversion_users(log: DataFrame) -> DataFrame:
    """Per product: distinct viewers, viewers who bought it, and their ratio."""
    # Unused flags are pruned from the plan.
    return conversion_of_pairs(pair_stage_flags(log))


def product_conversion_top(conversion: DataFrame, n: int = 15) -> DataFrame:
    """Best-converting products: the strict tier (viewers >= 3, buyers >= 1),
    or when it is empty the loose tier (viewers >= 5); at most n rows."""
    order = [F.desc("conversion_rate"), F.desc("buy_count"), F.desc("pv_count"), F.asc("product_id")]
    # Both tiers and the emptiness check read the per-product table; keep it
    # so the log is grouped once.
    conversion = conversion.transform(write_once)
    strict = conversion.where((F.col("pv_count") >= 3) & (F.col("buy_count") >= 1)).orderBy(*order).limit(n)
    loose = conversion.where(F.col("pv_count") >= 5).orderBy(*order).limit(n)
    both = strict.withColumn("tier", F.lit("strict")).unionByName(loose.withColumn("tier", F.lit("loose")))
    has_strict = both.agg(F.bool_or(F.col("tier") == "strict")).scalar()
    chosen = both.where((F.col("tier") == "strict") | ~F.coalesce(has_strict, F.lit(False)))
    return chosen.orderBy(*order)


def product_conversion_events(log: DataFrame, n: int = 20) -> DataFrame:
    """Top n viewed products by buy events per view event (may exceed 1)."""
    a = log_action("behavior_type")
    per_product = (
        log.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_if(a == "pv").cast("bigint").alias("pv_count"), F.count_if(a == "buy").cast("bigint").alias("buy_count"))
        .where(F.col("pv_count") >= 1)
    )
    out = per_product.withColumn("conversion_rate", F.col("buy_count") / F.col("pv_count"))
    return out.orderBy(F.desc("conversion_rate"), F.asc("product_id")).limit(n)
