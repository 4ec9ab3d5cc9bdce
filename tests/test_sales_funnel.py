import datetime as dt

import pytest

from shopscope.operators import sales as ops
from shopscope.plans import funnel, sales
from tests.oracle import assert_same

CASES = [
    (sales.category_revenue, sales.CATEGORY_REVENUE_SQL),
    (sales.category_revenue_all, sales.CATEGORY_REVENUE_ALL_SQL),
    (sales.category_revenue_tidy, sales.CATEGORY_REVENUE_TIDY_SQL),
    (sales.product_popularity, sales.PRODUCT_POPULARITY_SQL),
    (sales.product_popularity_dedup, sales.PRODUCT_POPULARITY_DEDUP_SQL),
    (sales.product_sales_exposure, sales.PRODUCT_SALES_EXPOSURE_SQL),
    (sales.top_spenders, sales.TOP_SPENDERS_SQL),
    (sales.city_revenue, sales.CITY_REVENUE_SQL),
    (sales.user_behavior_to_order, sales.USER_BEHAVIOR_TO_ORDER_SQL),
    (sales.behavior_volume_vs_spend, sales.BEHAVIOR_VOLUME_VS_SPEND_SQL),
    (sales.delivery_times, sales.DELIVERY_TIMES_SQL),
    (sales.discount_response, sales.DISCOUNT_RESPONSE_SQL),
    (funnel.funnel_viewers, funnel.FUNNEL_VIEWERS_SQL),
    (funnel.funnel_stage_reach, funnel.FUNNEL_STAGE_REACH_SQL),
    (funnel.funnel_stages, funnel.FUNNEL_STAGES_SQL),
    (funnel.product_conversion_users, funnel.PRODUCT_CONVERSION_USERS_SQL),
    (funnel.product_conversion_top, funnel.PRODUCT_CONVERSION_TOP_SQL),
    (funnel.product_conversion_events, funnel.PRODUCT_CONVERSION_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_deliveries_count_once_and_impossible_times_are_left_out(spark):
    at = lambda day, hour=0: dt.datetime(2025, 3, day, hour)
    rows = [
        ("o1", " u1", at(1), at(1, 10), at(3)),
        ("o1", " u1", at(1), at(1, 10), at(3)),  # a copy
        ("o2", "u1", at(2), at(2, 20), None),
        ("o3", "u1", at(4), at(3), at(5, 6)),  # shipped before it was ordered
        ("o4", "nobody", None, at(5), at(6)),
    ]
    orders = spark.createDataFrame(rows, "order_id string, user_id string, order_date timestamp_ntz, delivery_date timestamp_ntz, receive_date timestamp_ntz")
    users = spark.createDataFrame([("u1", "North")], "user_id string, province string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in ops.delivery_times(orders, users).collect()}
    assert found == {("2025-03", "North"): (3, 3, 2, 15.0, 46.0, pytest.approx(46.2)), (None, None): (1, 1, 1, None, 24.0, None)}
    assert ops.delivery_times(orders.limit(0), users).count() == 0


def test_discounts_are_measured_from_the_highest_price(spark):
    rows = [("p", "c", 10.0, "pv"), ("p", "c", 9.5, "pv"), ("p", "c", 9.5, " BUY"), ("p", "c", 5.0, "buy"), ("p", "c", None, "pv"), (None, "c", 1.0, "pv"), ("q", None, 3.0, "pv")]
    log = spark.createDataFrame(rows, "product_id string, category string, price double, behavior_type string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in ops.discount_response(log).collect()}
    assert found == {("c", 0): (1, 0, 0.0), ("c", 10): (1, 1, 1.0), ("c", 50): (0, 1, None), (None, 0): (1, 0, 0.0)}
