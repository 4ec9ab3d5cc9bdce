"""Per-user features for segmentation: imputed profile, order and action
measures, ratios, scores, log-scaled money and RFM label.

Every measure is one grouped aggregate over a fact table keyed by user, so a
heavy account is combined map-side; the per-user results are joined 1:1.
Scalars that feed back into every row (medians, the latest order date,
fill values) are scalar subqueries, evaluated once and inlined by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import action_code, blank_to_null, elapsed_days, payment, safe_ratio
from shopscope.functions.labels import CANCELLED_STATUS, COMPLETED_STATUSES, REFUNDED_STATUS, member_level_score, rfm_segment
from shopscope.operators.rfm import MONEY, with_quintile_scores
from shopscope.operators.scaling import standardize
from shopscope.session import write_once

USER_COLUMNS = ["user_id", "age", "gender", "province", "city", "registration_date", "member_level", "account_balance", "credit_score"]

ORDER_MEASURES = {
    "total_spent": 0.0, "order_count": 0, "avg_order_amount": 0.0, "total_quantity": 0, "avg_review_score": 3.0,
    "reviewed_orders": 0, "completed_orders": 0, "refunded_orders": 0, "cancelled_orders": 0,
}
BEHAVIOR_MEASURES = {"browse": 0, "click": 0, "favorite": 0, "cart": 0, "buy": 0, "avg_duration_seconds": 0.0}

# Action weights of the engagement score.
ENGAGEMENT_WEIGHTS = {"browse": 0.10, "click": 0.35, "favorite": 0.75, "cart": 1.00}

LOG_COLUMNS = ["total_spent", "avg_order_amount", "account_balance", "total_quantity"]

# Default recency and tenure when no user has a value.
DEFAULT_RECENCY_DAYS = 999
DEFAULT_REGISTRATION_DAYS = 365


def impute_users(users: DataFrame) -> DataFrame:
    """Users with a null balance as 0 and null credit score and age as the
    column's exact median (bounded value domains keep that aggregate small)."""
    med = users.agg(F.struct(F.median("age").alias("age"), F.median("credit_score").alias("credit_score"))).scalar()
    return users.select(
        "user_id",
        F.coalesce(F.col("age").cast("double"), med.getField("age")).alias("age"),
        "gender", "province", "city", "registration_date", "member_level",
        F.coalesce("account_balance", F.lit(0)).cast("decimal(12,2)").alias("account_balance"),
        F.coalesce(F.col("credit_score").cast("double"), med.getField("credit_score")).alias("credit_score"),
    )


def _order_aggregates() -> list:
    """Per-user order aggregates; ``spent`` is the exact decimal spend with
    unreadable payments as 0."""
    st = F.col("order_status")
    return [
        F.sum(F.coalesce(payment(), F.lit(0))).alias("spent"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("total_quantity"),
        F.max("order_date").alias("last_order_date"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.count("review_score").alias("reviewed_orders"),
        F.count_if(st.isin(*COMPLETED_STATUSES)).alias("completed_orders"),
        F.count_if(st == REFUNDED_STATUS).alias("refunded_orders"),
        F.count_if(st == CANCELLED_STATUS).alias("cancelled_orders"),
    ]


def _order_measures(per_user: DataFrame, *extra: str) -> DataFrame:
    total = F.col("spent").cast("double")
    return per_user.select(
        "user_id", total.alias("total_spent"), "order_count", (total / F.col("order_count")).alias("avg_order_amount"),
        "total_quantity", "last_order_date", "avg_review_score", "reviewed_orders", "completed_orders",
        "refunded_orders", "cancelled_orders", *extra,
    )


def order_features(orders: DataFrame) -> DataFrame:
    """Per user (exact id): spend with unreadable payments as 0, order rows,
    mean order amount, quantity, last order, review mean and count, status counts."""
    return _order_measures(orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*_order_aggregates()))


def behavior_features(behaviors: DataFrame) -> DataFrame:
    """Per user (exact id): rows per action and mean time on page (null as 0)."""
    a = action_code("behavior_type")
    return behaviors.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(a == "pv").alias("browse"),
        F.count_if(a == "click").alias("click"),
        F.count_if(a == "fav").alias("favorite"),
        F.count_if(a == "cart").alias("cart"),
        F.count_if(a == "buy").alias("buy"),
        F.avg(F.coalesce("duration_seconds", F.lit(0)).cast("double")).alias("avg_duration_seconds"),
    )


def user_feature_base(users: DataFrame, orders: DataFrame, behaviors: DataFrame) -> DataFrame:
    """One row per user: imputed profile, order and action measures; absent
    measures are 0 except a review mean of 3.0."""
    return _joined_base(users, order_features(orders), behavior_features(behaviors))


BASE_COLUMNS = [
    *USER_COLUMNS, "total_spent", "order_count", "avg_order_amount", "total_quantity", "last_order_date",
    "avg_review_score", "reviewed_orders", "completed_orders", "refunded_orders", "cancelled_orders",
    "browse", "click", "favorite", "cart", "buy", "avg_duration_seconds",
]


def _joined_base(users: DataFrame, order_measures: DataFrame, behavior_measures: DataFrame, *extra: str) -> DataFrame:
    joined = impute_users(users).join(order_measures, "user_id", "left").join(behavior_measures, "user_id", "left")
    return joined.fillna({**ORDER_MEASURES, **BEHAVIOR_MEASURES}).select(*BASE_COLUMNS, *extra)


def ratio_columns() -> dict:
    """Order-quality and engagement ratios; a zero denominator gives 0.0."""
    return {
        "completion_rate": safe_ratio("completed_orders", "order_count", 0.0),
        "refund_rate": safe_ratio("refunded_orders", "order_count", 0.0),
        "cancel_rate": safe_ratio("cancelled_orders", "order_count", 0.0),
        "review_rate": safe_ratio("reviewed_orders", "order_count", 0.0),
        "click_through_rate": safe_ratio("click", "browse", 0.0),
        "favorite_rate": safe_ratio("favorite", "browse", 0.0),
        "cart_rate": safe_ratio("cart", "browse", 0.0),
        "cart_to_favorite_ratio": F.col("cart").cast("double") / F.greatest(F.col("favorite"), F.lit(1)).cast("double"),
    }


def user_ratio_features(base: DataFrame) -> DataFrame:
    cols = ratio_columns()
    return base.select("user_id", *[c.alias(n) for n, c in cols.items()])


def _log1p_pos(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return F.when(x.isNotNull(), F.log1p(F.greatest(x, F.lit(0.0))))


def log_columns() -> dict:
    return {f"log_{c}": _log1p_pos(c) for c in LOG_COLUMNS}


def clip_columns() -> dict:
    """Review mean clipped to [0, 5]; credit score and age raised to 0 when negative."""
    def up0(c):
        x = F.col(c).cast("double")
        return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)))

    r = F.col("avg_review_score").cast("double")
    return {
        "avg_review_score": F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(0.0)), F.lit(5.0))),
        "credit_score": up0("credit_score"),
        "age": up0("age"),
    }


def log_clip_features(base: DataFrame) -> DataFrame:
    cols = {**log_columns(), **clip_columns()}
    return base.select("user_id", *[c.alias(n) for n, c in cols.items()])


def engagement_score() -> F.Column:
    out = None
    for c, w in ENGAGEMENT_WEIGHTS.items():
        term = F.lit(w) * F.col(c).cast("double")
        out = term if out is None else out + term
    return out


def recency_tenure(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Whole days from each user's last order and from registration to the
    latest order date of the shop; gaps take the column's largest value, or
    999 and 365 when nobody has one."""
    # Grouping keeps the null id, so the shop's latest order date comes from the
    # kept per-user maxima and the orders are read once.
    last = orders.groupBy("user_id").agg(F.max("order_date").alias("last_order_date")).transform(write_once)
    anchor = last.agg(F.max("last_order_date")).scalar()
    raw = users.select("user_id", "registration_date").join(last, "user_id", "left").select(
        "user_id",
        elapsed_days(anchor, "last_order_date").alias("r"),
        elapsed_days(anchor, "registration_date").alias("g"),
    )
    fill = raw.agg(F.struct(F.max("r").alias("r"), F.max("g").alias("g"))).scalar()
    return raw.select(
        "user_id",
        F.coalesce("r", fill.getField("r"), F.lit(DEFAULT_RECENCY_DAYS)).cast("bigint").alias("recency_days"),
        F.coalesce("g", fill.getField("g"), F.lit(DEFAULT_REGISTRATION_DAYS)).cast("bigint").alias("registration_days"),
    )


def user_score_features(base: DataFrame, tenure: DataFrame) -> DataFrame:
    """Tier score, engagement score, tenure and log-scaled money per user."""
    return base.join(tenure.select("user_id", "registration_days"), "user_id", "left").select(
        "user_id",
        member_level_score("member_level").alias("member_level_score"),
        engagement_score().alias("engagement_score"),
        "registration_days",
        *[c.alias(n) for n, c in log_columns().items()],
    )


def user_feature_table(users: DataFrame, orders: DataFrame, behaviors: DataFrame) -> DataFrame:
    """The complete per-user feature table with RFM scores and label.

    Equal to :func:`user_feature_base` with ratios, scores, log and clipped
    columns, joined with :func:`recency_tenure` and the scores of
    :func:`rfm_all_users`, but each fact table is read and shuffled once:
    one grouped aggregate of the orders (kept, per user) feeds the order
    measures, the latest order date of the shop (the null id is its own group,
    so every order counts), recency and the RFM spend.  The exact spend
    (``DECIMAL(22,2)``, 0 without orders) is kept as ``total_spent_decimal``
    so portraits need not group the orders again.
    """
    stats = orders.groupBy("user_id").agg(*_order_aggregates()).transform(write_once)
    anchor = stats.agg(F.max("last_order_date")).scalar()
    base = _joined_base(users, _order_measures(stats, "spent"), behavior_features(behaviors), "spent")
    # Written before the gaps are filled, so that the largest values need no join of their own.
    spans = {"since_order": elapsed_days(anchor, "last_order_date"), "since_registration": elapsed_days(anchor, "registration_date")}
    base = base.withColumns(spans).transform(write_once)
    fill = base.agg(F.struct(*[F.max(c).alias(c) for c in spans])).scalar()
    wide = base.withColumns(ratio_columns()).withColumns(
        {"member_level_score": member_level_score("member_level"), "engagement_score": engagement_score()}
    )
    wide = wide.withColumns(log_columns()).withColumns(clip_columns())
    out_columns = [c for c in wide.columns if c not in ("spent", *spans)]
    wide = wide.withColumns(
        {
            "recency_days": F.coalesce("since_order", fill.getField("since_order"), F.lit(DEFAULT_RECENCY_DAYS)).cast("bigint"),
            "registration_days": F.coalesce(
                "since_registration", fill.getField("since_registration"), F.lit(DEFAULT_REGISTRATION_DAYS)
            ).cast("bigint"),
            "_monetary": F.coalesce("spent", F.lit(0)).cast(MONEY),
        }
    )
    scored = with_quintile_scores(wide, "recency_days", "order_count", "_monetary", written=True)
    return scored.select(
        *out_columns, "recency_days", "registration_days", "r_score", "f_score", "m_score", rfm_segment().alias("rfm_label"),
        F.col("_monetary").alias("total_spent_decimal"),
    )


def declared_user_features(table: DataFrame, orders: DataFrame) -> DataFrame:
    """The shop schema's own feature table, from :func:`user_feature_table`.

    ``order_frequency`` is orders per 30 days of membership. ``repurchase_indicator``
    tells whether the user has two different orders. ``purchase_intent`` is the mean
    weight of the user's actions. ``consumption_level`` follows the spend score.
    """
    ids = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg((F.min("order_id") != F.max("order_id")).alias("again"))
    actions = F.col("browse") + F.col("click") + F.col("favorite") + F.col("cart")
    level = F.when(F.col("m_score") <= 2, "low").when(F.col("m_score") == 3, "medium").otherwise("high")
    numbers = {
        "total_spent": "total_spent", "order_count": "order_count", "completed_orders": "completed_orders",
        "avg_order_amount": "avg_order_amount", "browse_count": "browse", "click_count": "click",
        "favorite_count": "favorite", "cart_count": "cart",
    }
    return table.join(ids, "user_id", "left").select(
        "user_id",
        *[F.col(source).cast("double").alias(name) for name, source in numbers.items()],
        F.col("recency_days").cast("int").alias("days_since_last_order"),
        (30.0 * F.col("order_count") / F.greatest("registration_days", F.lit(30))).alias("order_frequency"),
        F.coalesce(F.col("again"), F.lit(False)).cast("int").alias("repurchase_indicator"),
        safe_ratio("engagement_score", actions, 0.0).alias("purchase_intent"),
        level.alias("consumption_level"),
        "member_level_score",
    )


def product_features(products: DataFrame, orders: DataFrame, behaviors: DataFrame) -> DataFrame:
    """One row per product: revenue, units, order states, actions, share of viewers who
    bought, mean review and popularity. Products without orders or actions have zeros.

    Each fact table is read once. Actions are counted by product and user first, which
    gives the distinct viewers and spreads popular products over tasks.
    """
    state = F.col("order_status")
    sales = orders.groupBy("product_id").agg(
        F.sum(F.coalesce(payment(), F.lit(0))).cast("double").alias("total_revenue"),
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("total_sales"),
        F.count_if(state.isin(*COMPLETED_STATUSES)).alias("completed_count"),
        F.count_if(state == CANCELLED_STATUS).alias("cancel_count"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )
    counted = {"cart_count": "cart", "favorite_count": "fav", "browse_count": "pv", "click_count": "click", "buys": "buy"}
    action = action_code("behavior_type")
    by_user = behaviors.groupBy("product_id", blank_to_null("user_id").alias("user")).agg(
        *[F.count_if(action == code).alias(name) for name, code in counted.items()]
    )
    viewed = F.col("user").isNotNull() & (F.col("browse_count") > 0)
    actions = by_user.groupBy("product_id").agg(
        # Taken before the sums, which bear the same names.
        F.count_if(viewed).alias("viewers"),
        F.count_if(viewed & (F.col("buys") > 0)).alias("viewers_who_bought"),
        *[F.sum(name).alias(name) for name in counted if name != "buys"],
    )
    sums = ["total_revenue", "total_sales", "completed_count", "cancel_count", "cart_count", "favorite_count", "browse_count", "click_count"]
    joined = products.select("product_id").join(sales, "product_id", "left").join(actions, "product_id", "left").fillna(0, sums)
    weights = {f"{name}_count": weight for name, weight in ENGAGEMENT_WEIGHTS.items()}
    return joined.select(
        "product_id", *sums,
        safe_ratio("viewers_who_bought", "viewers", 0.0).alias("conversion_rate"),
        "avg_review_score",
        sum(F.lit(weight) * F.col(name) for name, weight in weights.items()).alias("popularity_score"),
    )


# The default clustering features.
CORE_FEATURES = [
    "recency_days", "order_count", "log_total_spent", "completion_rate", "refund_rate", "avg_review_score",
    "click_through_rate", "favorite_rate", "cart_rate", "credit_score", "log_account_balance",
]

# Named feature sets for clustering and their columns.
FEATURE_PROFILES = {
    "compact_no_engagement_no_member": CORE_FEATURES,
    "compact_no_engagement": CORE_FEATURES + ["member_level_score"],
    "compact_no_member": CORE_FEATURES + ["engagement_score"],
    "compact_ratio": CORE_FEATURES + ["member_level_score", "engagement_score"],
    "compact_plus_cancel": CORE_FEATURES + ["cancel_rate"],
    "compact_plus_review_rate": CORE_FEATURES + ["review_rate"],
    "compact_plus_registration": CORE_FEATURES + ["registration_days"],
    "compact_plus_all_quality": CORE_FEATURES + ["cancel_rate", "review_rate", "registration_days"],
    "quality_no_browse": CORE_FEATURES + [
        "log_avg_order_amount", "total_quantity", "click", "favorite", "cart", "avg_duration_seconds", "member_level_score",
    ],
    "quality_enhanced": CORE_FEATURES + [
        "log_avg_order_amount", "total_quantity", "click", "favorite", "cart", "avg_duration_seconds", "member_level_score",
        "browse",
    ],
    "baseline": [
        "recency_days", "order_count", "total_spent", "avg_order_amount", "total_quantity", "browse", "click", "favorite",
        "cart", "avg_duration_seconds", "member_level_score", "click_through_rate", "favorite_rate", "cart_rate",
        "log_account_balance",
    ],
}

DEFAULT_PROFILE = "compact_no_engagement_no_member"


def profile_columns(name: str = DEFAULT_PROFILE) -> list[str]:
    if name not in FEATURE_PROFILES:
        raise ValueError(f"unknown feature profile {name!r}; choose one of {sorted(FEATURE_PROFILES)}")
    return list(FEATURE_PROFILES[name])


def feature_profile(table: DataFrame, name: str = DEFAULT_PROFILE) -> DataFrame:
    """``user_id`` and the columns of one named feature set, as doubles."""
    return table.select("user_id", *[F.col(c).cast("double").alias(c) for c in profile_columns(name)])


STANDARDIZE_DEFAULT = [
    "order_count", "total_spent", "avg_order_amount", "total_quantity", "browse", "click", "favorite", "cart",
    "avg_duration_seconds",
]


def standardize_long(df: DataFrame, cols: list[str] = STANDARDIZE_DEFAULT) -> DataFrame:
    """(user_id, feature, value) with each column centred and divided by its
    sample standard deviation; 0.0 when that deviation is 0 or undefined."""
    wide = standardize(df, cols, ["user_id"])
    return wide.unpivot("user_id", cols, "feature", "value")
