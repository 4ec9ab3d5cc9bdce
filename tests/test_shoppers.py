"""Visits, cohorts, product pairs and recommendations."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shopscope.operators import visits
from shopscope.operators.sales import sales_rollup


def test_visits_cross_midnight_and_end_after_more_than_the_gap(spark):
    at = lambda day, hour, minute, second=0: dt.datetime(2025, 3, day, hour, minute, second)
    times = {
        "night": [at(1, 23, 50), at(2, 0, 20), at(2, 0, 50)],  # exactly 30 minutes apart
        "twice": [at(1, 10, 0), at(1, 10, 30, 1)],
        "early": [dt.datetime(1969, 12, 31, 23, 45), dt.datetime(1970, 1, 1, 0, 10)],
    }
    rows = [(user, time, f"P{i % 2}", "buy" if i == 2 else None) for user, own in times.items() for i, time in enumerate(own)]
    clean = spark.createDataFrame(rows + [("none", None, "P", "pv")], "user_id string, behavior_time timestamp_ntz, product_id string, behavior_type string")
    found = {(r["user_id"], r["session_start"]): (r["session_end"], r["events"], r["products"], r["views"], r["bought"]) for r in visits.user_sessions(clean).collect()}
    assert found == {
        ("night", at(1, 23, 50)): (at(2, 0, 50), 3, 2, 0, True),
        ("twice", at(1, 10, 0)): (at(1, 10, 0), 1, 1, 0, False),
        ("twice", at(1, 10, 30, 1)): (at(1, 10, 30, 1), 1, 1, 0, False),
        ("early", times["early"][0]): (times["early"][1], 2, 2, 0, False),
    }
    assert visits.user_sessions(clean.limit(0)).count() == 0


VISIT_ROWS = "user_id string, minute int, product_id string, behavior_type string"


def _timed(spark, rows):
    return spark.createDataFrame(rows, VISIT_ROWS).selectExpr("*", "timestamp_ntz'2025-03-01' + make_dt_interval(0, 0, minute) AS behavior_time")


def test_long_visits_count_a_product_once(spark):
    rows = [
        *[("long", minute, product, "pv") for minute, product in ((0, "A"), (25, "B"), (50, "A"), (75, None), (100, "B"), (101, "C"))],
        *[("copies", 5, "A", "buy")] * 3,
        ("nothing known", 5, None, None), ("nothing known", 300, None, "pv"), ("nothing known", 329, None, "pv"), ("nothing known", 331, None, "pv"),
        (None, 5, "A", "pv"), ("no time", None, "A", "pv"),
    ]
    start = dt.datetime(2025, 3, 1)
    found = sorted(
        (r["user_id"], *[(r[c] - start).seconds // 60 for c in ("session_start", "session_end")], r["events"], r["products"], r["views"], r["bought"])
        for r in visits.user_sessions(_timed(spark, rows)).collect()
    )
    assert found == [
        ("copies", 5, 5, 3, 1, 0, True),
        ("long", 0, 101, 6, 3, 6, False),
        ("nothing known", 5, 5, 1, 0, 0, False),
        ("nothing known", 300, 331, 3, 0, 3, False),
    ]


def test_short_visits_are_summed_once(spark):
    # Only visits that cover several stretches need their products counted anew.
    report = visits.user_sessions(_timed(spark, [("u", 5, "A", "pv"), ("u", 29, "A", "pv"), ("u", 31, "A", "pv")]))
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    short = [line for line in plan if line.startswith(":")]
    assert short and not [line for line in short if "Join" in line or "Aggregate" in line]


def test_months_without_buyers_show_zero(spark):
    orders = [(" u1", "2024-11-30"), ("u1", "2025-02-01"), ("u2", "2024-11-02"), ("u2", "2024-11-02"), ("u3", "2025-01-05"), (" ", "2025-03-01"), (None, "2025-03-01"), ("u4", None)]
    rows = spark.createDataFrame(orders, "user_id string, day string").withColumn("order_date", F.col("day").cast("timestamp_ntz"))
    found = {(r["cohort_month"], r["months_since"]): (r["cohort_size"], r["active_buyers"]) for r in visits.repurchase_cohorts(rows).collect()}
    assert found == {
        ("2024-11", 0): (2, 2), ("2024-11", 1): (2, 0), ("2024-11", 2): (2, 0), ("2024-11", 3): (2, 1), ("2025-01", 0): (1, 1), ("2025-01", 1): (1, 0),
    }
    assert visits.repurchase_cohorts(rows.limit(0)).count() == 0


def test_subtotals_count_each_buyer_once_without_a_row_for_each(spark):
    rng = random.Random(3)
    rows = [(f"o{i}", rng.choice(["u1", "u2", "u3", "u4", " ", None]), f"p{rng.randrange(4)}", 1, dt.datetime(2025, rng.randrange(1, 4), 5), "x", "2.50") for i in range(80)]
    orders = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, quantity int, order_date timestamp_ntz, order_status string, actual_payment string")
    provinces, categories = {"u1": "A", "u2": "A", "u3": "B"}, {"p0": "c", "p1": "c", "p2": "d"}
    users = spark.createDataFrame(list(provinces.items()), "user_id string, province string")
    products = spark.createDataFrame(list(categories.items()), "product_id string, category string")
    report = sales_rollup(orders, users, products, part_rows=10)
    wanted = {}
    for _, user, product, _, day, *_ in rows:
        cell = (f"{day:%Y-%m}", provinces.get(user), categories.get(product))
        for by in itertools.product([True, False], repeat=3):
            wanted.setdefault((*by, *[value if split else None for split, value in zip(by, cell)]), []).append(user)
    found = {tuple(row)[:6]: (row["orders"], row["buyers"]) for row in report.collect()}
    assert found == {key: (len(own), len({user for user in own if user and user.strip()})) for key, own in wanted.items()}
    expanded = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expanded and not [line for line in expanded if "buyer#" in line]
