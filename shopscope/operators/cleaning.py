"""Cleaning, typing and validation of the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.columns import action_code, event_time, log_action, payment, strip_ws
from shopscope.session import write_once

CLEAN_BEHAVIOR_COLUMNS = ["behavior_id", "user_id", "product_id", "behavior_type", "behavior_time", "duration_seconds"]

ORDER_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "order_date", "order_status", "payment_method",
    "unit_price", "total_amount", "discount", "actual_payment", "delivery_date", "receive_date",
    "review_score", "review_content",
]

BEHAVIOR_LOG_COLUMNS = [
    "user_id", "product_id", "brand", "brand_id", "product_name", "category", "category_id",
    "behavior_type", "ts", "price",
]


def behavior_code_map(raw: DataFrame) -> DataFrame:
    """How each raw action spelling maps to its action code, with its row count."""
    return (
        raw.groupBy(F.col("behavior_type").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_value", action_code("raw_value").alias("action"), "rows")
    )


def typed_behaviors(raw: DataFrame) -> DataFrame:
    """Raw behaviour rows with usable ids, typed and normalised but not deduplicated.

    Rows whose user or product id is null or blank are dropped; ids are
    stripped, the action coded, the time parsed (null when unreadable).
    """
    user, product = strip_ws("user_id"), strip_ws("product_id")
    return raw.where(user.isNotNull() & (user != "") & product.isNotNull() & (product != "")).select(
        F.col("behavior_id"),
        user.alias("user_id"),
        product.alias("product_id"),
        action_code("behavior_type").alias("behavior_type"),
        event_time("behavior_time").alias("behavior_time"),
        F.col("duration_seconds"),
    )


def winner_order() -> list:
    """Preference among rows of one event id: latest readable time first,
    unreadable last, then the least (user, product, action, duration), nulls first."""
    return [
        F.col("behavior_time").desc_nulls_last(),
        F.col("user_id").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("behavior_type").asc_nulls_first(),
        F.col("duration_seconds").asc_nulls_first(),
    ]


def latest_per_event(typed: DataFrame) -> DataFrame:
    """Keep the winning row of each ``behavior_id`` (see :func:`winner_order`).

    A row_number = 1 filter lets Spark insert a partial group limit before
    the shuffle, so repeated ids are cut down map-side.
    """
    w = Window.partitionBy("behavior_id").orderBy(*winner_order())
    return typed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*CLEAN_BEHAVIOR_COLUMNS)


def clean_behaviors(raw: DataFrame) -> DataFrame:
    """Typed behaviour table with one row per event id.

    Idempotent: cleaning the output again returns the same rows.
    """
    return latest_per_event(typed_behaviors(raw))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Typed order table; repeated rows are kept.

    Rows with a null order, user or product id or a null payment are dropped;
    blank or junk payment text is kept and read as a null decimal.
    """
    kept = raw.where(
        F.col("order_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("actual_payment").isNotNull()
    )
    cols = []
    for c in ORDER_COLUMNS:
        if c in ("order_id", "user_id", "product_id"):
            cols.append(strip_ws(c).alias(c))
        elif c == "actual_payment":
            cols.append(payment(c, 12).alias(c))
        else:
            cols.append(F.col(c))
    return kept.select(*cols)


def coerce_order_types(raw: DataFrame) -> DataFrame:
    """Raw orders with the payment text read as ``DECIMAL(14,2)``; nothing dropped.

    Unreadable payments (empty, words, NaN, Infinity) become null.
    """
    return raw.select(*[payment(c, 14).alias(c) if c == "actual_payment" else F.col(c) for c in ORDER_COLUMNS])


def behavior_type_counts(clean: DataFrame) -> DataFrame:
    """Events per action code in a clean behaviour table."""
    return clean.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("cnt"))


def ingest_behavior_log(raw: DataFrame) -> DataFrame:
    """Name the flat behaviour log's columns by position and normalise it.

    The numeric user id becomes text (its digits, no leading zeros); the
    action is stripped and lower-cased with empty text as null.
    """
    named = raw.toDF(*BEHAVIOR_LOG_COLUMNS)
    return named.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("product_id").cast("string"),
        F.col("brand").cast("string"),
        F.col("brand_id").cast("int"),
        F.col("product_name").cast("string"),
        F.col("category").cast("string"),
        F.col("category_id").cast("bigint"),
        log_action("behavior_type").alias("behavior_type"),
        F.col("ts").cast("bigint"),
        F.col("price").cast("double"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _primary_key_violations(df: DataFrame, key: str, counted: list[str] = ()) -> DataFrame:
    """Rows whose key is null or repeated; with ``counted``, also the rows where
    each of those columns is null (``null_<column>``), from the same pass."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in counted]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *nulls)
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    totals = [F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in counted]
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"), *totals)


def _reference_violations(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    # Count per value first: a hot key shrinks to one row before the anti join.
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    missing = per_value.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def star_key_audit(users: DataFrame, products: DataFrame, orders: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Key, not-null and reference checks of the four core tables (12 rows).

    Values compare exactly: a blank id is not null but fails its reference.
    """
    checks = [
        ("shop_users", "primary_key", _primary_key_violations(users, "user_id")),
        ("shop_products", "primary_key", _primary_key_violations(products, "product_id")),
    ]
    for name, fact, key in (("shop_orders", orders, "order_id"), ("user_behaviors", behaviors, "behavior_id")):
        # One grouping pass by the fact's own key gives its key and not-null checks.
        pk = _primary_key_violations(fact, key, counted=["user_id", "product_id"]).transform(write_once)
        checks.append((name, "primary_key", pk.select("violations")))
        checks.append((name, "not_null:user_id", pk.select(F.col("null_user_id").alias("violations"))))
        checks.append((name, "not_null:product_id", pk.select(F.col("null_product_id").alias("violations"))))
        checks.append((name, "foreign_key:user_id", _reference_violations(fact, "user_id", users, "user_id")))
        checks.append((name, "foreign_key:product_id", _reference_violations(fact, "product_id", products, "product_id")))
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"), "violations") for t, rule, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
