"""RFM (recency, frequency, monetary) scores and segments.

Recency is measured to the latest order in the data (elapsed whole days) or,
for the calendar variants, to a given ``as_of`` date; the clock is never read.
Quintile scores use exact interpolated quantiles; equal-count tiles use the
distributed rank selection of :mod:`shopscope.operators.ranking`.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopscope.functions.columns import elapsed_days, payment, strip_ws
from shopscope.functions.labels import CHURN_RISK, GENERAL, HIGH_VALUE, POTENTIAL, rfm_segment
from shopscope.operators.ranking import QUINTILE_PROBS, bucket_score, quintile_edges, tile_number
from shopscope.session import write_once

DEFAULT_AS_OF = "2025-07-01"
MONEY = DecimalType(22, 2)


def rfm_base(orders: DataFrame) -> DataFrame:
    """Per buyer: last order, elapsed days from it to the latest order of all
    buyers, order rows and spend.

    Only rows with an order date, a non-blank (stripped) user and a numeric
    payment take part.
    """
    user, pay = strip_ws("user_id"), payment()
    rows = orders.select(user.alias("user_id"), "order_date", pay.alias("pay")).where(
        F.col("order_date").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("pay").isNotNull()
    )
    per_user = rows.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("pay").cast(MONEY).alias("monetary"),
    ).transform(write_once)
    anchor = per_user.agg(F.max("last_order_date")).scalar()
    return per_user.select(
        "user_id", "last_order_date", elapsed_days(anchor, "last_order_date").alias("recency"), "frequency", "monetary"
    )


def with_quintile_scores(df: DataFrame, recency: str, frequency: str, monetary: str, key: str = "user_id", written: bool = False) -> DataFrame:
    """Add r_score, f_score and m_score from exact quintile edges of each measure.

    Recency scores 5 (most recent) down to 1.  When two of a measure's six
    edges coincide, everybody scores 3 on it.

    The rows are read several times, so they are written first, unless ``written``
    tells that they come from files with little left to compute.
    """
    base = df if written else df.transform(write_once)
    n = base.count()
    edges = quintile_edges(base, [recency, frequency, monetary], key, n=n)
    return base.withColumns(
        {
            "r_score": bucket_score(recency, edges[recency], descending=True),
            "f_score": bucket_score(frequency, edges[frequency]),
            "m_score": bucket_score(monetary, edges[monetary]),
        }
    )


def rfm_scores_quantile(base: DataFrame) -> DataFrame:
    """Buyers of :func:`rfm_base` with exact quintile scores."""
    return with_quintile_scores(base, "recency", "frequency", "monetary")


def _approx_edges(kept: DataFrame, measures: tuple[str, ...], accuracy: int) -> dict[str, list]:
    """For each measure six edges near the quintiles, or none where two of the
    exact edges coincide.

    Two neighbouring exact edges coincide when one value fills all ranks from
    the lower edge to the upper one. Such a value fills the rank in the middle
    too, so the sketch finds it, and counting settles whether it reaches both.
    """
    n = kept.count()
    if n == 0:
        return {m: [] for m in measures}
    positions = [(n - 1) * p for p in QUINTILE_PROBS]
    spans = [(math.floor(a), math.ceil(b)) for a, b in zip(positions, positions[1:])]
    ranks = [math.floor(x) for x in positions] + [(low + high) // 2 for low, high in spans]
    probs = [(rank + 0.5) / n for rank in ranks]
    near = kept.agg(
        *[F.percentile_approx(m, probs, accuracy).alias(m) for m in measures],
        *[F.array(F.min(m), F.max(m)).alias(f"{m}_ends") for m in measures],
    ).first()
    edges = {m: [near[f"{m}_ends"][0], *near[m][1:5], near[f"{m}_ends"][1]] for m in measures}
    middles = {m: near[m][6:] for m in measures}
    counts = kept.agg(
        *[
            F.array(*[F.array(F.count_if(F.col(m) < v), F.count_if(F.col(m) <= v)) for v in middles[m]]).alias(m)
            for m in measures
        ]
    ).first()
    for m in measures:
        if any(below <= low and high < up_to for (low, high), (below, up_to) in zip(spans, counts[m])):
            edges[m] = []
    return edges


def rfm_scores_approx(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quintile scores from approximate quantiles (rank error at most n / accuracy),
    for order tables too large for exact ones.

    A score differs from the exact one, by 1, only for values between an
    approximate edge and the exact edge. Everybody scores 3 on exactly those
    measures where they do with exact edges. The edges come from one aggregate
    pass over the kept buyers (a fixed-size sketch per measure and task, no
    sort) and one that counts; Spark's driver receives edges and counts only.
    """
    kept = base.transform(write_once)
    measures = ("recency", "frequency", "monetary")
    edges = _approx_edges(kept, measures, accuracy)
    return kept.withColumns(
        {
            "r_score": bucket_score("recency", edges["recency"], descending=True),
            "f_score": bucket_score("frequency", edges["frequency"]),
            "m_score": bucket_score("monetary", edges["monetary"]),
        }
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scored buyers with their segment label."""
    return scores.select(
        "user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", rfm_segment().alias("user_segment")
    )


def rfm_segment_counts(segments: DataFrame, column: str = "user_segment") -> DataFrame:
    """Users per observed segment."""
    return segments.groupBy(column).agg(F.count(F.lit(1)).alias("user_count"))


def _as_of_lit(as_of: str | dt.date) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def rfm_ntile_segments(orders: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Segments from equal-count quintile tiles, recency in calendar days to ``as_of``.

    Users are cut into 5 consecutive tiles (the first n mod 5 one user larger)
    by recency descending, frequency ascending and spend ascending, ties by
    user id.  Tiles come from a few exact rank selections, not a global sort.
    """
    user, pay = strip_ws("user_id"), payment()
    rows = orders.select(user.alias("user_id"), "order_date", pay.alias("pay")).where(
        F.col("order_date").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    )
    per_user = (
        rows.groupBy("user_id")
        .agg(
            F.max("order_date").alias("last"),
            F.count(F.lit(1)).cast("bigint").alias("frequency"),
            F.coalesce(F.sum("pay"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
        .select(
            "user_id",
            F.datediff(_as_of_lit(as_of), F.to_date("last")).cast("bigint").alias("recency"),
            "frequency",
            "monetary",
        )
        .withColumn("neg_recency", -F.col("recency"))
        .transform(write_once)
    )
    n = per_user.count()
    scored = per_user.withColumns(
        {
            "r_score": tile_number(per_user, ["neg_recency", "user_id"], n=n),
            "f_score": tile_number(per_user, ["frequency", "user_id"], n=n),
            "m_score": tile_number(per_user, ["monetary", "user_id"], n=n),
        }
    )
    return rfm_segments(scored)


def threshold_segment(
    days: Column,
    orders: Column,
    spend: Column,
    high_days: int = 120,
    high_orders: int = 3,
    high_spend: float = 1500,
    potential_days: int = 200,
    potential_orders: int = 2,
    churn_days: int = 300,
    churn_orders: int = 1,
) -> Column:
    """Segment by fixed business thresholds on days since the last order, orders and spend."""
    return (
        F.when((days <= high_days) & (orders >= high_orders) & (spend >= high_spend), HIGH_VALUE)
        .when((days <= potential_days) & (orders >= potential_orders), POTENTIAL)
        .when((days > churn_days) | (orders <= churn_orders), CHURN_RISK)
        .otherwise(GENERAL)
    )


def _paid_orders(orders: DataFrame) -> DataFrame:
    """Order rows with a date, a non-blank user and non-blank payment text, read as ``pay``."""
    user, pay_text = strip_ws("user_id"), strip_ws("actual_payment")
    return orders.where(F.col("order_date").isNotNull() & (user != "") & (pay_text != "")).select(
        user.alias("user_id"), "order_date", payment().alias("pay")
    )


def rfm_threshold_segments(orders: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, **thresholds: float) -> DataFrame:
    """Segments from fixed business thresholds (see :func:`threshold_segment`).

    Rows need an order date, a non-blank user and non-blank payment text;
    junk payment text adds nothing to spend.
    """
    per_user = _paid_orders(orders).groupBy("user_id").agg(
        F.datediff(_as_of_lit(as_of), F.to_date(F.max("order_date"))).cast("bigint").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("pay"), F.lit(0)).cast(MONEY).alias("monetary"),
    )
    segment = threshold_segment(F.col("recency_days"), F.col("frequency"), F.col("monetary"), **thresholds)
    return per_user.withColumn("user_segment", segment)


def segment_migration(orders: DataFrame, **thresholds: float) -> DataFrame:
    """Buyers who go from one segment to another, or stay, from month to month.

    Segments are those of :func:`rfm_threshold_segments` at the end of each month, from
    a user's first order to the shop's latest month. ``from_segment`` is null in the
    month of the first order. ``share`` is the part of the buyers of ``from_segment``.

    Orders are first summed by user and month, so no user has more rows than the shop
    has months.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    sums = _paid_orders(orders).groupBy("user_id", month.alias("month")).agg(
        F.max("order_date").alias("last"), F.count("*").alias("orders"), F.coalesce(F.sum("pay"), F.lit(0)).alias("spend")
    ).transform(write_once)
    in_order = Window.partitionBy("user_id").orderBy("month")
    latest = sums.agg(F.max("month")).scalar()
    # What is known at the end of a month holds until the month of the next order.
    known = sums.select(
        "user_id", "last",
        F.sum("orders").over(in_order).alias("orders"),
        F.sum("spend").over(in_order).alias("spend"),
        F.sequence("month", F.coalesce(F.lead("month").over(in_order) - 1, latest)).alias("months"),
    ).withColumn("month", F.explode("months"))
    next_month = F.col("month") + 1
    month_end = F.make_date(F.floor(next_month / 12).cast("int"), next_month % 12 + 1, F.lit(1))
    segment = threshold_segment(F.datediff(month_end, F.to_date("last")), F.col("orders"), F.col("spend"), **thresholds)
    states = known.select("user_id", "month", segment.alias("to_segment"))
    moves = states.withColumn("from_segment", F.lag("to_segment").over(in_order)).groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("users"))
    return moves.select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        "from_segment", "to_segment", "users",
        (F.col("users") / F.sum("users").over(Window.partitionBy("month", "from_segment"))).alias("share"),
    )


def rfm_all_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """RFM scores and label for every registered user, non-buyers included.

    Orders match users exactly; a null or junk payment counts 0.  Recency is
    elapsed days from the user's latest dated order to the latest order date of
    the whole table; users without one take the largest recency of any user
    (999 when nobody has one).  Quintile scores and labels as for buyers.
    """
    # The null id is its own group, so the latest order date of the whole
    # table is the maximum over the kept groups: orders are read once.
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce(payment(), F.lit(0))).alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    ).transform(write_once)
    anchor = per_user.agg(F.max("last_order_date")).scalar()
    joined = users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_spent", F.lit(0)).cast(MONEY).alias("total_spent"),
        elapsed_days(anchor, "last_order_date").alias("recency_raw"),
    )
    fill = joined.agg(F.max("recency_raw")).scalar()
    filled = joined.select(
        "user_id",
        F.coalesce(F.col("recency_raw"), fill, F.lit(999)).cast("bigint").alias("recency_days"),
        "order_count",
        "total_spent",
    )
    scored = with_quintile_scores(filled, "recency_days", "order_count", "total_spent")
    return scored.select(
        "user_id", "recency_days", "order_count", "total_spent", "r_score", "f_score", "m_score", rfm_segment().alias("rfm_label")
    )
