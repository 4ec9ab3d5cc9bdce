from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.functions.labels import CHURN_RISK, GENERAL, HIGH_VALUE, POTENTIAL
from shopscope.operators import ranking
from shopscope.operators import rfm as operators
from shopscope.plans import rfm
from tests.oracle import assert_same

CASES = [
    (rfm.rfm_base, rfm.RFM_BASE_SQL),
    (rfm.rfm_scores_quantile, rfm.RFM_SCORES_QUANTILE_SQL),
    (rfm.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    (rfm.rfm_segment_counts, rfm.RFM_SEGMENT_COUNTS_SQL),
    (rfm.rfm_ntile_segments, rfm.RFM_NTILE_SEGMENTS_SQL),
    (rfm.rfm_threshold_segments, rfm.RFM_THRESHOLD_SEGMENTS_SQL),
    (rfm.rfm_all_users, rfm.RFM_ALL_USERS_SQL),
    (rfm.segment_migration, rfm.SEGMENT_MIGRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_select_ranks_narrowing_matches_sort(spark):
    # Small ranges, so that the wanted ranks lie in several.
    df = spark.range(20000).select(((F.col("id") * 7919) % 20000).alias("v"), F.col("id").cast("string").alias("k"))
    ranks = [0, 1, 4321, 9999, 10000, 19999]
    got = ranking.select_ranks(df, ["v", "k"], ranks, range_rows=500)
    ordered = sorted((r["v"], r["k"]) for r in df.collect())
    assert got == {r: ordered[r] for r in ranks}


def test_select_ranks_of_counted_rows(spark):
    df = spark.createDataFrame([(3, 2), (1, 5), (2, 1), (7, 4)], "v int, copies bigint")
    ordered = [1] * 5 + [2] + [3] * 2 + [7] * 4
    for range_rows in (3, 1000):
        got = ranking.select_ranks(df, ["v"], list(range(-1, 14)), range_rows=range_rows, copies="copies")
        assert got == {r: (v,) for r, v in enumerate(ordered)}


def test_quintile_edges_rank_equal_values_once(spark, monkeypatch):
    ranked = []
    write = ranking.write_once
    monkeypatch.setattr(ranking, "write_once", lambda df, purpose: ranked.append(write(df, purpose)) or ranked[-1])
    df = spark.range(1200).select((F.col("id") % 6).alias("v"), F.lit(1).alias("same"), F.lit(None).cast("string").alias("user_id"))
    assert ranking.quintile_edges(df, ["v", "same"], "user_id") == {"v": [0, 1, 2, 3, 4, 5], "same": []}
    assert ranked[0].count() == 7


@pytest.mark.parametrize("n", [3, 7, 12, 23, 101])
def test_tile_number_matches_ntile(spark, n):
    df = spark.range(n).select((F.col("id") % 4).alias("v"), F.format_string("u%04d", "id").alias("u"))
    tiles = df.withColumn("t", ranking.tile_number(df, ["v", "u"], n=n))
    from pyspark.sql import Window

    ref = df.withColumn("t", F.ntile(5).over(Window.orderBy("v", "u")))
    assert sorted(tiles.collect()) == sorted(ref.collect())


def test_quantile_scores_ties_and_collapse(spark):
    from shopscope.operators.rfm import with_quintile_scores

    # spend 0..5 scores 1,1,2,3,4,5; frequency with a repeated low value collapses to 3
    rows = [(f"u{i}", 10 - i, f, s) for i, (f, s) in enumerate(zip([1, 1, 1, 1, 2, 3], [0, 1, 2, 3, 4, 5]))]
    df = spark.createDataFrame(rows, "user_id string, r bigint, f bigint, m bigint")
    out = {r["user_id"]: r for r in with_quintile_scores(df, "r", "f", "m").collect()}
    assert [out[f"u{i}"]["m_score"] for i in range(6)] == [1, 1, 2, 3, 4, 5]
    assert {out[f"u{i}"]["f_score"] for i in range(6)} == {3}


def test_approx_scores_stay_within_one_of_exact(spark, sf001):
    exact = {r["user_id"]: r for r in rfm.rfm_scores_quantile(spark, sf001).collect()}
    approx = rfm.rfm_scores_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["user_id"]]
        assert r["recency"] == e["recency"] and r["monetary"] == e["monetary"]
        for s in ("r_score", "f_score", "m_score"):
            assert abs(r[s] - e[s]) <= 1
    # So few buyers fit the sketch whole, which leaves no error.
    assert all(r == exact[r["user_id"]] for r in approx)


def test_quintile_edges_equal_percentile_aggregate(spark, sf001):
    base = rfm.rfm_base(spark, sf001)
    measures = ["recency", "frequency", "monetary"]
    probs = [float(p) for p in ranking.QUINTILE_PROBS]
    exact = base.agg(*[F.percentile(F.col(m).cast("double"), probs).alias(m) for m in measures]).first()
    for range_rows in (100, 1_000_000):
        edges = ranking.quintile_edges(base, measures, "user_id", range_rows=range_rows)
        for m in measures:
            assert [float(e) for e in edges[m]] == ([] if len(set(exact[m])) < 6 else pytest.approx(exact[m], abs=1e-6))


@pytest.mark.parametrize("values", [
    [1, 1, 2, 3, 4, 5, 6, 7],
    [1, 1, 1, 2, 3, 4, 5, 6],
    [1, 1, 1, 1, 2, 3],
    [5],
    [1, 2],
    [1, 2, 3, 3, 3, 3, 4, 5, 6],
    [1, 2, 3, 4, 5, 6, 7, 7, 7, 7],
    list(range(101)),
])
def test_approx_scores_equal_exact_ones_on_small_inputs(spark, values):
    from shopscope.operators.rfm import rfm_scores_approx, rfm_scores_quantile

    rows = [(f"u{i:03d}", v, v, Decimal(v)) for i, v in enumerate(values)]
    base = spark.createDataFrame(rows, "user_id string, recency bigint, frequency bigint, monetary decimal(22,2)")
    assert sorted(rfm_scores_approx(base).collect()) == sorted(rfm_scores_quantile(base).collect())


def test_large_payment_counts(spark):
    from shopscope.operators.rfm import rfm_base

    orders = spark.sql("select 'u' as user_id, timestamp_ntz'2025-01-01 00:00:00' as order_date, '12345678901.00' as actual_payment")
    assert rfm_base(orders).first()["monetary"] == Decimal("12345678901.00")


def test_buyers_move_between_segments(spark):
    days = {"often": ["2024-01-05", "2024-01-09", "2024-02-01"], "once": ["2024-02-10"], " ": ["2024-01-01"], "last": ["2025-01-01"]}
    rows = spark.createDataFrame([(user, day, "900") for user, own in days.items() for day in own], "user_id string, day string, actual_payment string")
    orders = rows.withColumn("order_date", F.col("day").cast("timestamp_ntz"))
    moves = {tuple(row)[:3]: row["users"] for row in operators.segment_migration(orders).collect()}
    own = {month: (before, after) for (month, before, after), _ in moves.items() if after != CHURN_RISK or before not in (None, CHURN_RISK)}
    # Two orders, then three; 121 days after the last one, 201 and 301.
    assert own == {
        "2024-01": (None, POTENTIAL), "2024-02": (POTENTIAL, HIGH_VALUE), "2024-03": (HIGH_VALUE, HIGH_VALUE), "2024-04": (HIGH_VALUE, HIGH_VALUE),
        "2024-05": (HIGH_VALUE, POTENTIAL), "2024-06": (POTENTIAL, POTENTIAL), "2024-07": (POTENTIAL, POTENTIAL), "2024-08": (POTENTIAL, GENERAL),
        "2024-09": (GENERAL, GENERAL), "2024-10": (GENERAL, GENERAL), "2024-11": (GENERAL, CHURN_RISK),
    }
    assert moves["2025-01", None, CHURN_RISK] == 1 and moves["2025-01", CHURN_RISK, CHURN_RISK] == 2
    assert operators.segment_migration(orders.limit(0)).count() == 0
