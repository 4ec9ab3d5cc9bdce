"""Small hand-built inputs for the dirty-data rules (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopscope.functions.columns import action_code, elapsed_days, payment
from shopscope.operators import cleaning, features, funnel, portraits, rfm, sales, traffic

BEHAVIOR_SCHEMA = "behavior_id string, user_id string, product_id string, behavior_type string, behavior_time string, duration_seconds bigint"
LOG_SCHEMA = "user_id bigint, product_id string, brand string, brand_id int, product_name string, category string, category_id bigint, behavior_type string, ts bigint, price double"


def test_action_codes(spark):
    df = spark.createDataFrame([(" PV ",), ("浏览",), ("Share",), (None,), (" 购买",)], "t string")
    assert [r[0] for r in df.select(action_code("t")).collect()] == ["pv", "pv", "share", None, "buy"]


def test_payment_parsing(spark):
    df = spark.createDataFrame([(None,), ("",), ("abc",), (" 12.50 ",), ("NaN",), ("1e3",), ("-3.005",), ("N/A",)], "p string")
    got = [r[0] for r in df.select(payment("p")).collect()]
    assert got == [None, None, None, Decimal("12.50"), None, None, Decimal("-3.01"), None]


def test_clean_behaviors_keeps_latest_readable_row_and_is_idempotent(spark):
    rows = [
        ("B1", "U1", "P1", "pv", "2025-01-01 09:00:00", 5),
        ("B1", "U1", "P1", "pv", "2025-01-01 10:00:00", 6),
        ("B1", "  ", "P1", "pv", "2025-01-01 11:00:00", 7),
        ("B2", "U2", "P2", "点击", "2025/01/01 10:00:00", 1),
        ("B2", " U2 ", "P2", "CLICK", "bad", None),
        ("B3", None, "P3", "pv", "2025-01-01 10:00:00", 1),
    ]
    raw = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    clean = cleaning.clean_behaviors(raw)
    got = {r["behavior_id"]: r for r in clean.collect()}
    assert set(got) == {"B1", "B2"}
    assert got["B1"]["duration_seconds"] == 6
    assert got["B2"]["behavior_time"] is None and got["B2"]["duration_seconds"] is None and got["B2"]["behavior_type"] == "click"
    again = cleaning.clean_behaviors(clean.withColumn("behavior_time", F.date_format("behavior_time", "yyyy-MM-dd HH:mm:ss")))
    assert sorted(again.collect()) == sorted(clean.collect())


def test_clean_orders_keeps_junk_payment_rows(spark):
    rows = [("O1", "U1", "P1", None), ("O2", "U1", "P1", ""), ("O3", " U1 ", "P1", "abc"), ("O4", "U1", "P1", "12.50")]
    raw = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, actual_payment string")
    for c in cleaning.ORDER_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    out = {r["order_id"]: r for r in cleaning.clean_orders(raw.select(*cleaning.ORDER_COLUMNS)).collect()}
    assert set(out) == {"O2", "O3", "O4"}
    assert out["O3"]["user_id"] == "U1" and out["O2"]["actual_payment"] is None and out["O4"]["actual_payment"] == Decimal("12.50")


def test_daily_views_and_zero_days(spark):
    rows = [("B1", "U1", "P1", "click", "2025-01-02 10:00:00", 1), ("B2", "U1", "P1", "pv", "2025-01-03 10:00:00", 1), ("B3", None, "P1", "pv", "2025-01-03 11:00:00", 1)]
    raw = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    assert [tuple(r) for r in traffic.daily_pv_uv(raw).collect()] == [("2025-01-03", 2, 1)]
    assert sorted(tuple(r) for r in traffic.daily_pv_uv_filled(raw).collect()) == [("2025-01-02", 0, 0), ("2025-01-03", 1, 1)]


def test_weekday_grid_sunday_late_evening(spark):
    raw = spark.createDataFrame([("B1", "U1", "P1", "pv", "2024-01-07 23:30:00", 1)], BEHAVIOR_SCHEMA)
    cells = traffic.weekday_hour_pv(raw)
    assert [tuple(r) for r in cells.collect()] == [(7, 23, 1)]
    grid = traffic.weekday_hour_grid(cells).collect()
    assert len(grid) == 168 and sum(r["cnt"] for r in grid) == 1 and {r["peak"] for r in grid} == {1}
    empty = traffic.weekday_hour_grid(cells.where(F.lit(False))).collect()
    assert {r["peak"] for r in empty} == {1} and sum(r["cnt"] for r in empty) == 0


def _orders(spark, rows):
    schema = "order_id string, user_id string, product_id string, actual_payment string, order_date timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_unknown_product_dropped_or_placeholder(spark):
    t = dt.datetime(2025, 1, 1)
    orders = _orders(spark, [("O1", "U1", "P1", "10.00", t), ("O2", "U1", "PX", "5.00", t)])
    products = spark.createDataFrame([("P1", "n", "cat", "b")], "product_id string, product_name string, category string, brand string")
    assert [tuple(r) for r in sales.category_revenue(orders, products).collect()] == [("cat", 1, Decimal("10.00"))]
    got = {r["category"]: r["revenue"] for r in sales.category_revenue_all(orders, products).collect()}
    assert got == {"cat": Decimal("10.00"), "未关联商品表": Decimal("5.00")}


def test_popularity_fanout_and_true_totals(spark):
    t = dt.datetime(2025, 1, 1)
    orders = _orders(spark, [("O1", "U1", "P1", "10", t), ("O2", "U2", "P1", "20", t)])
    products = spark.createDataFrame([("P1", "name")], "product_id string, product_name string")
    beh = spark.createDataFrame([(f"B{i}", "U1", "P1", "pv", "2025-01-01 00:00:00", 1) for i in range(3)], BEHAVIOR_SCHEMA)
    inflated = sales.product_popularity(products, orders, beh).first()
    assert (inflated["order_count"], inflated["total_revenue"], inflated["pv_count"]) == (6, Decimal("90.00"), 6)
    true = sales.product_popularity(products, orders, beh, fanout=False).first()
    assert (true["order_count"], true["total_revenue"], true["pv_count"]) == (2, Decimal("30.00"), 3)


def _log(spark, rows):
    return spark.createDataFrame([(u, p, None, None, None, None, None, a, 0, None) for u, p, a in rows], LOG_SCHEMA)


def test_funnel_rates_viewers_vs_reach(spark):
    log = _log(spark, [(1, "P1", "pv"), (1, "P1", "buy"), (2, "P1", "buy"), (None, "P1", "pv")])
    f1 = funnel.funnel_viewers(log).first()
    f2 = funnel.funnel_stage_reach(log).first()
    assert (f1["pv_users"], f1["buy_users"], f1["overall_conversion_rate"]) == (1, 1, 1.0)
    assert (f2["pv_users"], f2["buy_users"], f2["overall_conversion_rate"], f2["cart_to_buy_rate"]) == (1, 2, 2.0, None)


def test_product_conversion_users_vs_events(spark):
    log = _log(spark, [(1, "P1", "pv")] * 4 + [(1, "P1", "buy")])
    assert funnel.product_conversion_users(log).first()["conversion_rate"] == 1.0
    assert funnel.product_conversion_events(log).first()["conversion_rate"] == 0.25


def test_conversion_top_falls_back_to_loose_tier(spark):
    rows = [(u, "P5", "pv") for u in range(5)] + [(u, "P4", "pv") for u in range(4)]
    top = funnel.product_conversion_top(funnel.product_conversion_users(_log(spark, rows))).collect()
    assert [(r["product_id"], r["conversion_rate"], r["tier"]) for r in top] == [("P5", 0.0, "loose")]


def test_elapsed_versus_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(elapsed_days("b", "a").alias("e"), F.datediff(F.to_date("b"), F.to_date("a")).alias("c")).first()
    assert (r["e"], r["c"]) == (0, 1)
    neg = df.select(elapsed_days("a", "b")).first()[0]
    assert neg == -1


def test_ntile_sizes_for_seven_users(spark):
    t = dt.datetime(2025, 1, 1)
    orders = _orders(spark, [(f"O{i}", f"U{i}", "P", "1", t + dt.timedelta(days=i)) for i in range(7)])
    seg = rfm.rfm_ntile_segments(orders, as_of="2025-02-01")
    sizes = [r["n"] for r in seg.groupBy("r_score").agg(F.count("*").alias("n")).orderBy("r_score").collect()]
    assert sizes == [2, 2, 1, 1, 1]
    ref = seg.withColumn("t", F.ntile(5).over(Window.orderBy(F.desc("recency"), "user_id")))
    assert all(r["t"] == r["r_score"] for r in ref.collect())


def test_order_features_null_payment_counts_zero(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("O1", "U1", "P", "10", t), ("O2", "U1", "P", None, t)]
    o = _orders(spark, rows).withColumn("quantity", F.lit(None).cast("int")).withColumn("review_score", F.lit(None).cast("decimal(4,2)")).withColumn("order_status", F.lit("已完成"))
    r = features.order_features(o).first()
    assert (r["order_count"], r["avg_order_amount"], r["total_quantity"], r["avg_review_score"], r["completed_orders"]) == (2, 5.0, 0, None, 2)


def test_ratio_defaults(spark):
    df = spark.createDataFrame([("U1", 0, 0, 0, 0, 0, 0, 0, 3)], "user_id string, order_count bigint, completed_orders bigint, refunded_orders bigint, cancelled_orders bigint, reviewed_orders bigint, browse bigint, favorite bigint, cart bigint").withColumn("click", F.lit(0))
    r = features.user_ratio_features(df).first()
    assert r["cart_to_favorite_ratio"] == 3.0 and r["cart_rate"] == 0.0 and r["completion_rate"] == 0.0


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in (0, 25, 26, 60, 61, 121, None, -1)], "age int")
    from shopscope.functions.labels import age_group

    assert [r[0] for r in df.select(age_group("age")).collect()] == ["<=25", "<=25", "26-35", "46-60", "60+", None, None, None]


def test_portrait_age_shows_empty_bands(spark):
    base = spark.createDataFrame([("U1", "26-35", Decimal("10.00"))], "user_id string, age_group string, total_spent decimal(22,2)")
    rows = portraits.portrait_age(base).collect()
    assert [r["age_group"] for r in rows] == ["<=25", "26-35", "36-45", "46-60", "60+"]
    assert [r["user_count"] for r in rows] == [0, 1, 0, 0, 0] and rows[0]["avg_spent"] is None and rows[1]["avg_spent_k"] == 0.01


def test_event_times_ignore_the_session_zone(spark):
    """02:30 on this day does not exist in New York."""
    from shopscope.functions.columns import event_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2025-03-09 02:30:00", "2025-02-30 00:00:00", "2025-03-09", "0000-00-00 00:00:00", " 2025-03-09 02:30:00", "", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(event_time("t").cast("string"))
        assert [r[0] for r in df.collect()] == ["2025-03-09 02:30:00"] + [None] * 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_full_width_space_is_stripped(spark):
    from shopscope.functions.columns import action_code

    df = spark.createDataFrame([("浏览\u3000",), ("\u00a0PV",)], "a string")
    assert [r[0] for r in df.select(action_code("a")).collect()] == ["pv", "pv"]
