"""Traffic: page views (PV) and distinct viewers (UV) over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import action_code, event_time, log_action, strip_ws
from shopscope.session import write_once


def behavior_events(raw: DataFrame) -> DataFrame:
    """Raw behaviour rows reduced to (t, user, is_view).

    ``t`` is the parsed time, null when unreadable; ``user`` the stripped user
    id with blank as null; ``is_view`` whether the action code is ``pv``.
    """
    user = strip_ws("user_id")
    return raw.select(
        event_time("behavior_time").alias("t"),
        F.when(user != "", user).alias("user"),
        (action_code("behavior_type") == "pv").alias("is_view"),
    )


def _views(raw: DataFrame) -> DataFrame:
    ev = behavior_events(raw)
    return ev.where(F.col("t").isNotNull() & F.col("is_view"))


def daily_pv_uv(raw: DataFrame) -> DataFrame:
    """Views and distinct viewers per day that has views.

    Views by null or blank users count toward PV but not UV; repeated rows
    count each time.
    """
    return (
        _views(raw)
        .groupBy(F.date_format("t", "yyyy-MM-dd").alias("d"))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user").alias("uv"))
    )


def daily_pv_uv_filled(raw: DataFrame) -> DataFrame:
    """Daily PV and UV over rows with a known user; active days without views show 0, 0."""
    ev = behavior_events(raw).where(F.col("user").isNotNull() & F.col("t").isNotNull())
    return ev.groupBy(F.date_format("t", "yyyy-MM-dd").alias("d")).agg(
        F.count_if("is_view").cast("bigint").alias("pv"),
        F.count_distinct(F.when(F.col("is_view"), F.col("user"))).alias("uv"),
    )


def daily_uv_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily PV with viewers counted by HyperLogLog++ (relative error ``rsd``)."""
    return (
        _views(raw)
        .groupBy(F.date_format("t", "yyyy-MM-dd").alias("d"))
        .agg(F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user", rsd).alias("uv_approx"))
    )


def views_by_hour(raw: DataFrame) -> DataFrame:
    """Views by day, weekday, hour and user, from which all traffic reports add up."""
    day = F.date_format("t", "yyyy-MM-dd").alias("d")
    weekday, hour = (F.weekday("t") + 1).cast("int").alias("weekday"), F.hour("t").cast("int").alias("hr")
    return _views(raw).groupBy(day, weekday, hour, "user").agg(F.count(F.lit(1)).alias("pv"))


def daily_of_hours(hours: DataFrame) -> DataFrame:
    """:func:`daily_pv_uv` from :func:`views_by_hour`."""
    per_user = hours.groupBy("d", "user").agg(F.sum("pv").alias("pv"))
    return per_user.groupBy("d").agg(F.sum("pv").alias("pv"), F.count("user").alias("uv"))


def hourly_of_hours(hours: DataFrame) -> DataFrame:
    """:func:`hourly_pv` from :func:`views_by_hour`."""
    return hours.groupBy("hr").agg(F.sum("pv").alias("pv"))


def hourly_pv(raw: DataFrame) -> DataFrame:
    """Views per hour of the day, observed hours only."""
    return _views(raw).groupBy(F.hour("t").cast("int").alias("hr")).agg(F.count(F.lit(1)).alias("pv"))


def weekday_hour_pv(raw: DataFrame) -> DataFrame:
    """Views per weekday (1 Monday to 7 Sunday) and hour."""
    return (
        _views(raw)
        .groupBy((F.weekday("t") + 1).cast("int").alias("weekday"), F.hour("t").cast("int").alias("hr"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def weekday_hour_grid(cells: DataFrame) -> DataFrame:
    """All 7 x 24 cells with zero fill, and the grid's peak (at least 1) on every row."""
    spark = cells.sparkSession
    # At most 169 cells (168 and an unreadable-time cell); kept so the peak
    # and the fill share one grouping of the events.
    cells = cells.transform(write_once)
    grid = spark.range(168).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hr")
    )
    filled = grid.join(cells, ["weekday", "hr"], "left").select(
        "weekday", "hr", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt")
    )
    peak = cells.agg(F.max("cnt").alias("peak")).scalar()
    return filled.withColumn("peak", F.greatest(F.coalesce(peak, F.lit(0)), F.lit(1)).cast("bigint"))


def traffic_kpis(daily: DataFrame) -> DataFrame:
    """Total PV and the highest daily UV; both 0 without days."""
    return daily.agg(
        F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("total_pv"),
        F.coalesce(F.max("uv"), F.lit(0)).cast("bigint").alias("max_uv_day"),
    )


def category_uv_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Views per category of the flat behaviour log, exact, with distinct
    viewers estimated by HyperLogLog++ (relative error ``rsd``); a null
    category is its own row."""
    views = log.where(log_action("behavior_type") == "pv")
    return views.groupBy("category").agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user_id", rsd).alias("uv_approx")
    )


def unusual_accounts(clean: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Accounts with far more actions than others: resellers, shared accounts or
    programs, which distort averages and funnels.

    An account is listed if the logarithm of its actions lies at least ``deviations``
    standard deviations above the mean of all accounts. ``share`` is its part of all
    actions, ``clock_hours`` the hours of the day in which it has been active (people
    sleep), ``busiest_hour`` its most actions within one hour. ``clean`` holds one row
    per event; events without a time are left out.
    """
    hour = F.date_trunc("HOUR", "behavior_time").alias("hour")
    # By hour first, which spreads a busy account over tasks.
    hours = clean.where(F.col("behavior_time").isNotNull()).groupBy("user_id", hour).agg(
        F.count("*").alias("actions"), F.count_if(F.col("behavior_type") == "buy").alias("purchases")
    )
    accounts = write_once(
        hours.groupBy("user_id").agg(
            F.sum("actions").alias("actions"),
            F.count_distinct(F.to_date("hour")).alias("active_days"),
            F.size(F.collect_set(F.hour("hour"))).alias("clock_hours"),
            F.max("actions").alias("busiest_hour"),
            F.sum("purchases").alias("purchases"),
        ),
        "account-activity",
    )
    size = F.ln("actions")
    mean, spread, total = [accounts.agg(measure).scalar() for measure in (F.avg(size), F.stddev(size), F.sum("actions"))]
    above = F.try_divide(size - mean, spread)
    listed = accounts.withColumn("deviations", above).where(F.col("deviations") >= deviations)
    return listed.withColumn("share", F.col("actions") / total)
