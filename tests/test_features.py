import pytest
from pyspark.sql import functions as F

from shopscope.operators import features as fops
from shopscope.plans import features
from tests.oracle import assert_same

CASES = [
    (features.impute_users, features.IMPUTE_USERS_SQL),
    (features.order_features, features.ORDER_FEATURES_SQL),
    (features.behavior_features, features.BEHAVIOR_FEATURES_SQL),
    (features.user_feature_base, features.USER_FEATURE_BASE_SQL),
    (features.user_ratio_features, features.USER_RATIO_FEATURES_SQL),
    (features.log_clip_features, features.LOG_CLIP_FEATURES_SQL),
    (features.recency_tenure, features.RECENCY_TENURE_SQL),
    (features.user_score_features, features.USER_SCORE_FEATURES_SQL),
    (features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_feature_table_one_row_per_user_and_profiles_complete(spark, sf001):
    table = features.user_feature_table(spark, sf001)
    users = spark.read.parquet(f"{sf001}/shop_users.parquet")
    assert table.count() == users.count() == table.select("user_id").distinct().count()
    for name in fops.FEATURE_PROFILES:
        prof = fops.feature_profile(table, name)
        nulls = prof.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in prof.columns[1:]]).first()
        assert all(v == 0 for v in nulls), (name, nulls)
    with pytest.raises(ValueError):
        fops.profile_columns("no_such_profile")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_table_equals_composition_of_checked_jobs(spark, request, folder):
    # The one-pass table must hold exactly the rows of the base, tenure and
    # RFM jobs joined per user, each of which is checked against SQL.
    from shopscope.operators.rfm import rfm_all_users
    from shopscope.sources.tables import ShopTables

    t = ShopTables(spark, request.getfixturevalue(folder))
    fast = fops.user_feature_table(t.users, t.orders, t.behaviors)
    wide = fops.user_feature_base(t.users, t.orders, t.behaviors).withColumns(fops.ratio_columns()).withColumns(
        {"member_level_score": fops.member_level_score("member_level"), "engagement_score": fops.engagement_score()}
    )
    wide = wide.withColumns(fops.log_columns()).withColumns(fops.clip_columns())
    scores = rfm_all_users(t.users, t.orders).select("user_id", "r_score", "f_score", "m_score", "rfm_label")
    composed = wide.join(fops.recency_tenure(t.users, t.orders), "user_id", "left").join(scores, "user_id", "left")
    spend = rfm_all_users(t.users, t.orders).select("user_id", F.col("total_spent").alias("total_spent_decimal"))
    composed = composed.join(spend, "user_id", "left")
    assert fast.columns == composed.columns
    assert [f.dataType for f in fast.schema] == [f.dataType for f in composed.schema]
    assert fast.exceptAll(composed).count() == 0 and composed.exceptAll(fast).count() == 0
    scores = fops.user_score_features(fops.user_feature_base(t.users, t.orders, t.behaviors), fops.recency_tenure(t.users, t.orders))
    picked = fast.select(*scores.columns)
    assert picked.exceptAll(scores).count() == 0 and scores.exceptAll(picked).count() == 0


def test_feature_table_fills_gaps_without_another_join(spark, monkeypatch):
    from shopscope.operators import rfm

    users = spark.createDataFrame(
        [("a", "2025-01-01"), ("b", None), ("c", "2025-03-01")], "user_id string, day string"
    ).selectExpr(
        "user_id", "30 AS age", "'x' AS gender", "'p' AS province", "'c' AS city", "CAST(day AS timestamp_ntz) AS registration_date",
        "'m' AS member_level", "CAST(1 AS decimal(12,2)) AS account_balance", "600 AS credit_score",
    )
    # The shop's latest order has no user; the oldest is of somebody who isn't registered.
    orders = spark.createDataFrame(
        [("a", "2025-03-02"), ("c", "2025-03-21"), (None, "2025-03-31"), ("gone", "2024-01-01")], "user_id string, day string"
    ).selectExpr(
        "user_id", "CAST(day AS timestamp_ntz) AS order_date", "'5' AS actual_payment", "1 AS quantity",
        "CAST(4 AS decimal(4,2)) AS review_score", "'new' AS order_status",
    )
    actions = spark.createDataFrame([], "user_id string, behavior_type string, duration_seconds bigint")
    plans = []
    for module in (fops, rfm):
        write = module.write_once
        monkeypatch.setattr(module, "write_once", lambda df, write=write: plans.append(df._jdf.queryExecution().toString()) or write(df))
    table = fops.user_feature_table(users, orders, actions)
    found = {r["user_id"]: (r["recency_days"], r["registration_days"]) for r in table.collect()}
    assert found == {"a": (29, 89), "b": (29, 89), "c": (10, 30)}
    analyzed = [plan.split("== Optimized Logical Plan ==")[0].split("== Analyzed Logical Plan ==")[1] for plan in plans]
    assert sum(plan.count("Join LeftOuter") for plan in analyzed) == 2


def test_standardize_laws(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 6.0, 5.0), ("d", None, 5.0)], "user_id string, x double, y double")
    out = fops.standardize_long(df, ["x", "y"])
    shifted = fops.standardize_long(df.withColumn("x", F.col("x") + 100), ["x", "y"])
    stats = out.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"), F.count_if(F.col("value").isNull()).alias("nulls"))
    got = {r["feature"]: r for r in stats.collect()}
    assert abs(got["x"]["m"]) < 1e-12 and abs(got["x"]["s"] - 1) < 1e-12 and got["x"]["nulls"] == 1
    assert got["y"]["m"] == 0.0 and got["y"]["s"] == 0.0
    a = sorted((r["user_id"], r["feature"], r["value"]) for r in out.collect() if r["value"] is not None)
    b = sorted((r["user_id"], r["feature"], r["value"]) for r in shifted.collect() if r["value"] is not None)
    assert all(x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-9 for x, y in zip(a, b))
