"""Which customers will order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import blank_to_null
from shopscope.functions.labels import member_level_score
from shopscope.operators.cleaning import typed_behaviors
from shopscope.session import write_once

_STRETCHES = (30, 90, 365)


def _facts_at(orders: DataFrame, actions: DataFrame, users: DataFrame, at: dt.datetime, action_days: list[int]) -> DataFrame:
    """What is known at ``at`` about each user with an order by then: orders_before, and
    the model's inputs, with counts and days as logarithms. Actions are counted over
    the last ``action_days``."""
    log = lambda column: F.log1p(F.coalesce(column, F.lit(0)).cast("double"))
    counts = lambda time, stretches: [F.count_if(F.col(time) > at - dt.timedelta(days)).alias(f"{time}_{days}") for days in stretches]
    bought = orders.where(F.col("order_date") <= at).groupBy("user_id").agg(
        F.count("*").alias("orders_before"), F.max("order_date").alias("last"), F.min("order_date").alias("first"), *counts("order_date", _STRETCHES)
    )
    acted = actions.where(F.col("behavior_time") <= at).groupBy("user_id").agg(F.count("*").alias("actions"), *counts("behavior_time", action_days))
    days = lambda since: F.greatest(F.date_diff(F.lit(at.date()), F.to_date(since)), F.lit(0))
    inputs = {
        "all_orders": log(F.col("orders_before")),
        "days_since_last": log(days("last")),
        "days_since_first": log(days("first")),
        "days_registered": log(days("registration_date")),
        "tier": member_level_score("member_level").cast("double"),
        **{f"recent_{c}": log(F.col(c)) for c in [*(f"order_date_{n}" for n in _STRETCHES), *(f"behavior_time_{n}" for n in action_days)]},
    }
    known = bought.join(acted, "user_id", "left").join(users.select("user_id", "registration_date", "member_level"), "user_id", "left")
    rows = known.select("user_id", "orders_before", *[column.alias(name) for name, column in inputs.items()])
    return VectorAssembler(inputCols=[*inputs], outputCol="features").transform(rows).select("user_id", "orders_before", "features")


def _buys_after(facts: DataFrame, orders: DataFrame, at: dt.datetime, horizon: int) -> DataFrame:
    """``facts`` with ``bought_again``: an order after ``at`` and at most ``horizon`` days later."""
    later = orders.where((F.col("order_date") > at) & (F.col("order_date") <= at + dt.timedelta(horizon)))
    later = later.select("user_id").distinct().withColumn("bought_again", F.lit(True))
    return facts.join(later, "user_id", "left").fillna(False, ["bought_again"])


def purchase_forecast(
    users: DataFrame, orders: DataFrame, behaviors: DataFrame, cutoff: dt.datetime | None = None, horizon: int = 90
) -> DataFrame:
    """For each user with an order by ``cutoff``: the probability of another one within
    ``horizon`` days, and whether it came (null where the orders don't reach that far).

    The model learns from the ``horizon`` days before ``cutoff`` what follows from the
    time before them. Actions are an input as far back as they had been recorded by
    then, since a log that begins later would make everyone look more active than the
    users learned from. Nothing after ``cutoff`` influences the forecast. Without an earlier order
    there is nothing to learn from, and every probability is one half.
    """
    single = orders.select("order_id", blank_to_null("user_id").alias("user_id"), "order_date").dropna().dropDuplicates(["order_id"])
    single = write_once(single, "dated-orders")
    latest = single.agg(F.max("order_date")).first()[0]
    if latest is None:
        return single.select("user_id", F.lit(0).cast("long").alias("orders_before"), F.lit(None).cast("boolean").alias("bought_again"), F.lit(0.5).alias("probability"))
    cutoff = cutoff or latest - dt.timedelta(horizon)
    actions = write_once(typed_behaviors(behaviors).select("user_id", "behavior_time").dropna(), "dated-actions")

    before = cutoff - dt.timedelta(horizon)
    # All but a few actions with wrong times come after the log's beginning.
    begin = actions.where(F.col("behavior_time") <= cutoff).agg(F.percentile_approx("behavior_time", 0.01)).first()[0]
    action_days = [days for days in _STRETCHES if begin and begin <= before - dt.timedelta(days)]
    lessons = write_once(_buys_after(_facts_at(single, actions, users, before, action_days), single, before, horizon), "forecast-lessons")
    found = _buys_after(_facts_at(single, actions, users, cutoff, action_days), single, cutoff, horizon)
    if lessons.isEmpty():
        scored = found.withColumn("probability", F.lit(0.5))
    else:
        lessons = lessons.select("features", F.col("bought_again").cast("double").alias("label"))
        scored = LogisticRegression(regParam=0.01).fit(lessons).transform(found).withColumn("probability", vector_to_array("probability")[1])
    is_over = latest >= cutoff + dt.timedelta(horizon)
    outcome = F.col("bought_again") if is_over else F.lit(None).cast("boolean")
    return scored.select("user_id", "orders_before", outcome.alias("bought_again"), "probability")
