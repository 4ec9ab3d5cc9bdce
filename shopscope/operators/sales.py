"""Sales rankings: categories, products, spenders and cities.

Every ranking aggregates the large fact tables by their join key first and
joins the small per-key results afterwards, so a hot product or a heavy
account is reduced map-side before anything is shuffled or joined.  Top-k
sorts always end with the group key, so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopscope.functions.columns import action_code, log_action, payment, safe_ratio, strip_ws
from shopscope.functions.labels import REFUNDED_STATUS, UNMATCHED_CATEGORY, UNNAMED_CATEGORY


def _dec(p: int, s: int = 2) -> DecimalType:
    return DecimalType(p, s)


def category_revenue_groups(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with a numeric payment joined exactly to products with a category,
    grouped by category: rows and summed payments."""
    per_product = (
        orders.select("product_id", payment().alias("pay"))
        .where(F.col("pay").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("pay").alias("rev"))
    )
    cats = products.where(F.col("category").isNotNull()).select("product_id", "category")
    return (
        per_product.join(cats, "product_id")
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("order_cnt"), F.sum("rev").cast(_dec(22)).alias("revenue"))
    )


def category_revenue(orders: DataFrame, products: DataFrame, n: int = 12) -> DataFrame:
    """The n categories with most revenue, with their order rows."""
    return category_revenue_groups(orders, products).orderBy(F.desc("revenue"), F.asc("category")).limit(n)


def category_revenue_all(orders: DataFrame, products: DataFrame, n: int = 12) -> DataFrame:
    """Top n categories by revenue, keeping orders of unknown products.

    Orders with a null or blank payment text drop; the rest match products on
    stripped ids, and unmatched or uncategorised ones fall under one
    placeholder category.  Junk payment text adds nothing but its row counts.
    """
    key = strip_ws("product_id")
    pay_text = strip_ws("actual_payment")
    per_key = (
        orders.where(pay_text.isNotNull() & (pay_text != ""))
        .select(key.alias("pkey"), payment().alias("pay"))
        .groupBy("pkey")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("pay").alias("rev"))
    )
    cats = products.select(strip_ws("product_id").alias("pkey"), "category")
    return (
        per_key.join(cats, "pkey", "left")
        .groupBy(F.coalesce(F.col("category"), F.lit(UNMATCHED_CATEGORY)).alias("category"))
        .agg(
            F.sum("n").cast("bigint").alias("order_cnt"),
            F.coalesce(F.sum("rev"), F.lit(0)).cast(_dec(22)).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), F.asc("category"))
        .limit(n)
    )


def category_revenue_tidy(groups: DataFrame) -> DataFrame:
    """Category revenue tidied for charts: stripped names, placeholders for
    empty ones, negative or missing revenue as 0, positive totals only."""
    name = strip_ws("category")
    tidy = F.when(name.isNull() | name.isin("", "nan", "none", "<na>"), F.lit(UNNAMED_CATEGORY)).otherwise(name)
    rev = F.when(F.col("revenue").isNull() | (F.col("revenue") < 0), F.lit(0)).otherwise(F.col("revenue"))
    return (
        groups.select(tidy.alias("category"), rev.alias("revenue"))
        .groupBy("category")
        .agg(F.sum("revenue").cast(_dec(22)).alias("revenue"))
        .where(F.col("revenue") > 0)
    )


def _order_stats_by_product(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("o"),
        F.sum(payment()).alias("pay_sum"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def _behavior_stats_by_product(behaviors: DataFrame) -> DataFrame:
    a = action_code("behavior_type")
    return behaviors.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("b"),
        F.count_if(a == "pv").alias("pv"),
        F.count_if(a == "click").alias("click"),
        F.count_if(a == "fav").alias("fav"),
        F.count_if(a == "cart").alias("cart"),
        F.count_if(a == "buy").alias("buy"),
    )


def _product_stats(products: DataFrame, orders: DataFrame, behaviors: DataFrame, cols: list[str]) -> DataFrame:
    return (
        products.select(*cols)
        .join(_order_stats_by_product(orders), "product_id", "left")
        .join(_behavior_stats_by_product(behaviors), "product_id", "left")
        .select(
            *cols,
            F.coalesce("o", F.lit(0)).alias("o"),
            F.coalesce("b", F.lit(0)).alias("b"),
            "pay_sum",
            F.coalesce("distinct_orders", F.lit(0)).alias("distinct_orders"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("pv", "click", "fav", "cart", "buy")],
        )
    )


def _top_by_revenue(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("total_revenue").desc_nulls_last(), F.asc("product_id")).limit(n)


def product_popularity(products: DataFrame, orders: DataFrame, behaviors: DataFrame, n: int = 20, fanout: bool = True) -> DataFrame:
    """Top n products by revenue with order and action counts.

    With ``fanout=True`` the measures carry the inflation of joining both fact
    tables on the product at once: order measures times max(b, 1) and action
    counts times max(o, 1), for o order rows and b behaviour rows.  The
    many-to-many join itself is never built.  ``fanout=False`` gives true totals.
    """
    s = _product_stats(products, orders, behaviors, ["product_id", "product_name"])
    mb = F.greatest(F.col("b"), F.lit(1)) if fanout else F.lit(1)
    mo = F.greatest(F.col("o"), F.lit(1)) if fanout else F.lit(1)
    rev_type = _dec(38) if fanout else _dec(22)
    out = s.select(
        "product_id",
        "product_name",
        (F.col("o") * mb).cast("bigint").alias("order_count"),
        (F.col("pay_sum") * mb).cast(rev_type).alias("total_revenue"),
        (F.col("pv") * mo).cast("bigint").alias("pv_count"),
        (F.col("cart") * mo).cast("bigint").alias("cart_count"),
        (F.col("buy") * mo).cast("bigint").alias("buy_count"),
    )
    return _top_by_revenue(out, n)


def product_sales_exposure(products: DataFrame, orders: DataFrame, behaviors: DataFrame, n: int = 20) -> DataFrame:
    """Top n products by revenue with distinct orders and four action counts,
    with the same join inflation as :func:`product_popularity`; revenue is
    rounded half up to 2 places."""
    s = _product_stats(products, orders, behaviors, ["product_id", "product_name", "category"])
    mb = F.greatest(F.col("b"), F.lit(1))
    mo = F.greatest(F.col("o"), F.lit(1))
    out = s.select(
        "product_id",
        "product_name",
        "category",
        F.col("distinct_orders").cast("bigint").alias("order_count"),
        F.round(F.col("pay_sum") * mb, 2).cast(_dec(38)).alias("total_revenue"),
        (F.col("pv") * mo).cast("bigint").alias("browse_count"),
        (F.col("click") * mo).cast("bigint").alias("click_count"),
        (F.col("fav") * mo).cast("bigint").alias("favorite_count"),
        (F.col("cart") * mo).cast("bigint").alias("cart_count"),
    )
    return _top_by_revenue(out, n)


def _orders_by_user(orders: DataFrame) -> DataFrame:
    pay = payment()
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(pay).alias("pay_sum"), F.count(pay).alias("pay_n")
    )


def _mean_money(total: str, count: str) -> F.Column:
    return F.round(F.try_divide(F.col(total), F.col(count).cast(_dec(20, 0))), 2).cast(_dec(16))


def top_spenders(users: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """The n users with most spend, with profile fields and order statistics."""
    per_user = _orders_by_user(orders).join(users.select("user_id", "gender", "city", "member_level"), "user_id")
    out = per_user.select(
        "user_id",
        "gender",
        "city",
        "member_level",
        F.col("n").cast("bigint").alias("order_count"),
        F.round("pay_sum", 2).cast(_dec(22)).alias("total_spent"),
        _mean_money("pay_sum", "pay_n").alias("avg_order_value"),
    )
    return out.orderBy(F.col("total_spent").desc_nulls_last(), F.asc("user_id")).limit(n)


def city_revenue(users: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """Top n cities by revenue with distinct buyers, order rows and mean order value.

    Orders are summed per user before the join, so each joined row is one
    buyer and the buyer count needs no distinct aggregate.
    """
    per_user = _orders_by_user(orders).join(users.select("user_id", "city"), "user_id")
    out = per_user.groupBy("city").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("n").cast("bigint").alias("order_count"),
        F.sum("pay_sum").alias("pay_sum"),
        F.sum("pay_n").alias("pay_n"),
    )
    out = out.select(
        "city",
        F.col("user_count").cast("bigint"),
        "order_count",
        F.round("pay_sum", 2).cast(_dec(22)).alias("total_revenue"),
        _mean_money("pay_sum", "pay_n").alias("avg_order_value"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_first()).limit(n)


def user_behavior_to_order(behaviors: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """Top n users by spend with actions and purchases, relating behaviour to
    orders on (user, product) with the inflation of a direct join.

    For a pair with b behaviour rows and o order rows, action counts are
    multiplied by max(o, 1) and spend by b.
    """
    a = action_code("behavior_type")
    pairs_b = (
        behaviors.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("b"),
            F.count_if(a == "pv").alias("pv"),
            F.count_if(a == "click").alias("click"),
            F.count_if(a == "fav").alias("fav"),
            F.count_if(a == "cart").alias("cart"),
        )
    )
    pairs_o = orders.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("o"), F.count_distinct("order_id").alias("d"), F.sum(payment()).alias("pay_sum")
    )
    j = pairs_b.join(pairs_o, ["user_id", "product_id"], "left")
    mo = F.greatest(F.coalesce(F.col("o"), F.lit(0)), F.lit(1))
    per_user = j.groupBy("user_id").agg(
        F.sum(F.col("pv") * mo).cast("bigint").alias("browse_count"),
        F.sum(F.col("click") * mo).cast("bigint").alias("click_count"),
        F.sum(F.col("fav") * mo).cast("bigint").alias("favorite_count"),
        F.sum(F.col("cart") * mo).cast("bigint").alias("cart_count"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("purchase_count"),
        F.round(F.sum(F.col("pay_sum") * F.col("b")), 2).cast(_dec(38)).alias("total_spent"),
    )
    return per_user.orderBy(
        F.col("total_spent").desc_nulls_last(), F.desc("purchase_count"), F.asc("user_id")
    ).limit(n)


def behavior_volume_vs_spend(behaviors: DataFrame, orders: DataFrame, n: int = 12) -> DataFrame:
    """The first n users of :func:`user_behavior_to_order` with their total action volume."""
    top = user_behavior_to_order(behaviors, orders, n)
    return top.withColumn(
        "behavior_total",
        (F.col("browse_count") + F.col("click_count") + F.col("favorite_count") + F.col("cart_count")).cast("bigint"),
    )


def sales_rollup(orders: DataFrame, users: DataFrame, products: DataFrame, part_rows: int = 100_000) -> DataFrame:
    """Orders, buyers, units, revenue and refunds by month, province and category, with
    all subtotals and the grand total.

    ``by_month``, ``by_province`` and ``by_category`` tell a subtotal, whose column is
    null, from the group of orders where it is unknown. Copies of an order count once.
    """
    paid = F.coalesce(payment(), F.lit(0))
    # So many that the groups and sorts of a task don't grow with the orders.
    parts = orders.count() // part_rows + 1
    single = orders.repartition(parts, "order_id").dropDuplicates(["order_id"]).select(
        F.date_format("order_date", "yyyy-MM").alias("month"),
        strip_ws("user_id").alias("user_id"),
        strip_ws("product_id").alias("product_id"),
        F.coalesce("quantity", F.lit(0)).alias("units"),
        paid.alias("revenue"),
        F.when(F.col("order_status") == REFUNDED_STATUS, paid).otherwise(F.lit(0)).alias("refunded"),
    )
    measures = ["orders", "units", "revenue", "refunded"]
    sums = [F.sum(c).alias(c) for c in measures]
    # Frequent buyers and products shrink to a few rows before they meet their tables.
    keys = ["month", "user_id", "product_id"]
    bought = single.repartition(parts, *keys).groupBy(*keys).agg(F.count("*").alias("orders"), *sums[1:])
    placed = bought.join(users.select("user_id", "province"), "user_id", "left").join(products.select("product_id", "category"), "product_id", "left")
    buyer = F.when(F.col("user_id") != "", F.col("user_id")).alias("buyer")
    cells = placed.groupBy("month", "province", "category", buyer).agg(*sums)
    cells = cells.repartition(parts, "buyer")
    columns = ["month", "province", "category"]
    # A subtotal has as many buyers as rows that are a buyer's first there, so none needs
    # a row for each buyer. Columns are turned round so that subtotals share a sort.
    firsts = {0: F.col("buyer").isNotNull()}
    for turn, split in [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 2)]:
        turned = columns[turn:] + columns[:turn]
        row = F.row_number().over(Window.partitionBy("buyer", *turned[:split]).orderBy(*turned[split:]))
        merged = sum(4 >> columns.index(c) for c in turned[split:])  # the subtotal's grouping_id
        cells = cells.withColumn(f"first_{merged}", row == 1)
        firsts[merged] = F.col("buyer").isNotNull() & F.col(f"first_{merged}")
    counts = [F.count_if(firsts[merged]).alias(f"buyers_{merged}") for merged in range(8)]
    small = cells.groupBy(*columns).agg(*sums, *counts)
    by = [f"by_{c}" for c in columns]
    buyers = F.element_at(F.array(*[F.sum(f"buyers_{merged}") for merged in range(8)]), F.grouping_id().cast("int") + 1)
    whole = small.cube(*columns).agg(*[(F.grouping(c) == 0).alias(f"by_{c}") for c in columns], buyers.alias("buyers"), *sums)
    return whole.select(
        *by, *columns, "orders", "buyers", "units", *[F.col(c).cast("decimal(22,2)").alias(c) for c in ("revenue", "refunded")]
    )


def delivery_times(orders: DataFrame, users: DataFrame) -> DataFrame:
    """By month of order and province: orders, those shipped and received, the median
    hours until shipping and on the way, and the hours within which nine of ten orders
    arrive.

    Copies of an order count once. A time before the one that it should follow is left
    out. Unknown users' orders have no province, undated ones no month.
    """
    hours = lambda earlier, later: F.when(F.col(later) >= F.col(earlier), F.timestamp_diff("HOUR", F.col(earlier), F.col(later)))
    spans = {
        "to_ship": hours("order_date", "delivery_date"), "on_the_way": hours("delivery_date", "receive_date"), "in_all": hours("order_date", "receive_date"),
    }
    single = orders.dropDuplicates(["order_id"]).select(
        F.date_format("order_date", "yyyy-MM").alias("month"), strip_ws("user_id").alias("user_id"), "delivery_date", "receive_date",
        *[span.alias(name) for name, span in spans.items()],
    )
    placed = single.join(users.select("user_id", "province"), "user_id", "left")
    # Percentiles keep a count for each different number of hours, not each order.
    return placed.groupBy("month", "province").agg(
        F.count("*").alias("orders"),
        F.count("delivery_date").alias("shipped"),
        F.count("receive_date").alias("received"),
        F.percentile("to_ship", 0.5).alias("hours_to_ship"),
        F.percentile("on_the_way", 0.5).alias("hours_on_the_way"),
        F.percentile("in_all", 0.9).alias("nine_of_ten_within"),
    )


def discount_response(log: DataFrame) -> DataFrame:
    """Views, purchases and purchases per view of each category by how far the price
    shown lay below the product's highest: 0 for the full price, 10 for up to ten per
    cent less and so on.

    Rows without a product or a positive price are left out. A category that is
    unknown is a group of its own.
    """
    action = log_action("behavior_type")
    # A product has few prices, so the most viewed one is small before it is compared.
    shown = log.where(F.col("product_id").isNotNull() & (F.col("price") > 0)).groupBy("product_id", "category", "price").agg(
        F.count_if(action == "pv").alias("views"), F.count_if(action == "buy").alias("purchases")
    )
    highest = F.max("price").over(Window.partitionBy("product_id"))
    below = (F.ceil((highest - F.col("price")) / highest * 10) * 10).cast("int")
    sums = shown.withColumn("discount", below).groupBy("category", "discount").agg(F.sum("views").alias("views"), F.sum("purchases").alias("purchases"))
    return sums.withColumn("purchases_per_view", safe_ratio("purchases", "views"))
