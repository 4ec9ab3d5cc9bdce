"""The forecast against what came, and what may not influence it."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.operators.forecast import purchase_forecast
from shopscope.sources.tables import ShopTables


def auc(scores, truth):
    ranks = np.unique(scores, return_inverse=True)[1]
    order = np.cumsum(np.bincount(ranks)) - (np.bincount(ranks) - 1) / 2
    positive = truth.sum()
    return (order[ranks][truth].sum() - positive * (positive + 1) / 2) / (positive * (~truth).sum())


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return ShopTables(spark, sf001)


def test_forecast_is_calibrated_and_ranks_well(shop):
    rows = purchase_forecast(shop.users, shop.orders, shop.behaviors).toPandas()
    truth = rows["bought_again"].to_numpy(bool)
    assert rows["user_id"].is_unique and rows["probability"].between(0, 1).all()
    assert abs(rows["probability"].mean() - truth.mean()) < 0.1
    assert auc(rows["probability"].to_numpy(), truth) >= auc(rows["orders_before"].to_numpy(), truth) - 0.03


def test_later_orders_and_actions_change_nothing(shop):
    cutoff = dt.datetime(2025, 1, 31)
    whole = purchase_forecast(shop.users, shop.orders, shop.behaviors, cutoff).toPandas().sort_values("user_id")
    known = purchase_forecast(
        shop.users, shop.orders.where(F.col("order_date") <= cutoff), shop.behaviors.where("behavior_time <= '2025-01-31 00:00:00'"), cutoff
    ).toPandas().sort_values("user_id")
    assert known["bought_again"].isna().all() and not whole["bought_again"].isna().any()
    assert known["orders_before"].tolist() == whole["orders_before"].tolist()
    assert np.allclose(known["probability"], whole["probability"])


def test_actions_tell_who_buys_again(spark):
    """Made-up shoppers with one order each. Those who look around before a quarter buy in it."""
    start, users = dt.datetime(2024, 1, 1), [f"u{i:03}" for i in range(200)]
    orders, actions = [], []
    for i, user in enumerate(users):
        orders.append((f"{user}-0", user, start))
        for quarter in (2, 3, 4):
            looks = (i * 7 + quarter * 3) % 5 < 2
            actions += [(f"{user}-{quarter}-{k}", user, "p", "pv" , str(start + dt.timedelta(90 * quarter - k - (5 if looks else 60))), 1) for k in range(8 if looks else 1)]
            if looks:
                orders.append((f"{user}-{quarter}", user, start + dt.timedelta(90 * quarter + 30)))
    orders.append(("last", "nobody", start + dt.timedelta(450)))
    found = purchase_forecast(
        spark.createDataFrame([(user, start, None) for user in users], "user_id string, registration_date timestamp_ntz, member_level string"),
        spark.createDataFrame(orders, "order_id string, user_id string, order_date timestamp_ntz"),
        spark.createDataFrame(actions, "behavior_id string, user_id string, product_id string, behavior_type string, behavior_time string, duration_seconds long"),
    ).toPandas()
    assert auc(found["probability"].to_numpy(), found["bought_again"].to_numpy(bool)) > 0.95


def test_without_orders_there_is_no_one(shop):
    assert purchase_forecast(shop.users, shop.orders.limit(0), shop.behaviors).count() == 0
    first = shop.orders.where("order_date is not null and user_id like 'U%'").limit(1)
    assert [row["probability"] for row in purchase_forecast(shop.users, first, shop.behaviors, dt.datetime(2026, 1, 1)).collect()] == pytest.approx([0.0], abs=0.5)
