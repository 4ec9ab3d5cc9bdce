"""Behaviour over time: visits to the shop, what leads to a purchase, carts left behind
and buyers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.columns import blank_to_null
from shopscope.session import write_once


def user_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: events of which none comes more than ``gap_minutes``
    after the one before.

    ``clean`` holds one row per event. Two events within the same stretch of
    ``gap_minutes`` always belong together, so events are first summed by stretch. Only
    the stretches of a user are then put in order, and their number depends on the time
    covered, not on how active the user is.
    """
    gap = gap_minutes * 60_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("behavior_time"))
    events = clean.where(F.col("user_id").isNotNull() & F.col("behavior_time").isNotNull()).select(
        "user_id", (micros - F.pmod(micros, F.lit(gap))).alias("stretch"), "product_id", "behavior_time", "behavior_type"
    )
    events = write_once(events, "timed-events")
    # One sort of a stretch's events counts its products too: the last one's number.
    by_product = Window.partitionBy("user_id", "stretch").orderBy(F.col("product_id").asc_nulls_last())
    all_events = by_product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = events.select(
        "user_id", "stretch",
        F.min("behavior_time").over(all_events).alias("first"),
        F.max("behavior_time").over(all_events).alias("last"),
        F.count("*").over(all_events).alias("events"),
        (F.dense_rank().over(by_product) - F.col("product_id").isNull().cast("int")).cast("bigint").alias("products"),
        F.count_if(F.col("behavior_type") == "pv").over(all_events).alias("views"),
        F.bool_or(F.coalesce(F.col("behavior_type") == "buy", F.lit(False))).over(all_events).alias("bought"),
        F.row_number().over(by_product).alias("number"),
    ).where("number = events").drop("number")
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    goes_on = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first")) <= gap
    stretches = stretches.withColumn("opens", ~F.coalesce(goes_on, F.lit(False))).withColumns({
        "visit": F.last(F.when(F.col("opens"), F.col("stretch")), ignorenulls=True).over(in_order),
        "whole": F.col("opens") & F.lead("opens", 1, True).over(in_order),
    })
    stretches = write_once(stretches, "visit-stretches")
    longer = stretches.where(~F.col("whole"))
    sums = longer.groupBy("user_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("views").alias("views"), F.bool_or("bought").alias("bought")
    )
    # Products that come up in several stretches of a visit count once.
    products = events.join(longer.select("user_id", "stretch", "visit"), ["user_id", "stretch"]).groupBy("user_id", "visit").agg(
        F.count_distinct("product_id").alias("products")
    )
    columns = ["user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "events", "products", "views", "bought"]
    return stretches.where("whole").select(*columns).unionByName(sums.join(products, ["user_id", "visit"]).select(*columns))


def repurchase_cohorts(orders: DataFrame) -> DataFrame:
    """Of the users who first bought in a month, how many buy in each month from then
    to the shop's latest; 0 in months without any. Months are calendar months."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    buys = orders.select(blank_to_null("user_id").alias("user"), month.alias("month")).where("user IS NOT NULL AND month IS NOT NULL")
    # A set holds no more than the months that the shop exists.
    months = buys.groupBy("user").agg(F.collect_set("month").alias("months"))
    cells = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_buyers"))
    )
    cells = write_once(cells, "cohort-months")
    latest = cells.agg(F.max("month")).scalar()
    grid = cells.where("month = cohort").select(
        "cohort", F.col("active_buyers").alias("cohort_size"), F.explode(F.sequence(F.col("cohort"), latest)).alias("month")
    )
    active = F.coalesce("active_buyers", F.lit(0)).cast("bigint")
    return grid.join(cells, ["cohort", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        active.alias("active_buyers"),
        (active / F.col("cohort_size")).alias("retention"),
    )


CONTACTS = ("pv", "click", "fav", "cart")


def purchase_paths(clean: DataFrame, lookback_days: int = 30) -> DataFrame:
    """For every purchase, the user's contacts with the product since their last
    purchase of it, at most ``lookback_days`` back: how many, the first and the last.

    Contacts at the very time of a purchase don't count. Of several at the same time,
    the action that sorts first is named.
    """
    pair = ["user_id", "product_id"]
    timed = clean.where(F.col("behavior_time").isNotNull())
    contact = F.when(F.col("behavior_type").isin(*CONTACTS), F.col("behavior_type"))
    moments = timed.groupBy(*pair, "behavior_time").agg(
        F.bool_or(F.coalesce(F.col("behavior_type") == "buy", F.lit(False))).alias("buys"),
        F.count(contact).alias("contacts"),
        F.min(contact).alias("action"),
    )
    # Backwards in time, the last purchase seen is the next one to come.
    backwards = Window.partitionBy(*pair).orderBy(F.desc("behavior_time")).rowsBetween(Window.unboundedPreceding, 0)
    bought_at = F.last(F.when(F.col("buys"), F.col("behavior_time")), ignorenulls=True).over(backwards)
    recent = F.col("behavior_time") >= F.col("bought_at") - F.make_dt_interval(F.lit(lookback_days))
    paths = (
        moments.withColumn("bought_at", bought_at)
        .where(~F.col("buys") & (F.col("contacts") > 0) & recent)
        .groupBy(*pair, "bought_at")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.min("behavior_time").alias("first_contact"),
            F.min_by("action", "behavior_time").alias("first_action"),
            F.max_by("action", "behavior_time").alias("last_action"),
        )
    )
    purchases = timed.where("behavior_type = 'buy'").select("behavior_id", *pair, F.col("behavior_time").alias("bought_at"))
    return purchases.join(paths, [*pair, "bought_at"], "left").select(
        "behavior_id", *pair, "bought_at", F.coalesce("contacts", F.lit(0)).alias("contacts"), "first_contact", "first_action", "last_action"
    )


def abandoned_carts(clean: DataFrame, purchases: DataFrame, wait_hours: int = 24) -> DataFrame:
    """Products that users put into the cart and haven't bought since.

    ``purchases`` (user_id, product_id, order_date) are orders; the action ``buy``
    counts too. A cart younger than ``wait_hours`` at the latest action of all is left out.
    """
    pair = ["user_id", "product_id"]
    timed = clean.where(F.col("behavior_time").isNotNull())
    latest = timed.agg(F.max("behavior_time")).scalar()
    action = F.col("behavior_type")
    ordered = purchases.select(*pair, F.lit("buy").alias("behavior_type"), F.col("order_date").alias("behavior_time"))
    carts = timed.where(action.isin("cart", "buy")).select(*ordered.columns).unionByName(ordered).groupBy(*pair).agg(
        F.max(F.when(action == "cart", F.col("behavior_time"))).alias("carted_at"),
        F.count_if(action == "cart").alias("cart_events"),
        F.max(F.when(action == "buy", F.col("behavior_time"))).alias("bought_at"),
    )
    waiting = F.col("carted_at") <= latest - F.make_dt_interval(F.lit(0), F.lit(wait_hours))
    left = F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))
    return carts.where(F.col("carted_at").isNotNull() & waiting & left).drop("bought_at")
