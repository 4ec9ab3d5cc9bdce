import os

import numpy as np
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from shopscope.operators import clustering as cl
from shopscope.operators import features as fe


def _blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [10, 10, 0], [0, 10, 10]], dtype=float)
    rows = []
    for c, centre in enumerate(centres):
        for i in range(60):
            x = centre + rng.normal(scale=0.5, size=3)
            rows.append((f"u{c}_{i:03d}", c, *map(float, x)))
    return spark.createDataFrame(rows, "user_id string, truth int, a double, b double, c double")


def test_planted_blobs_are_recovered_and_points_go_to_nearest_centre(spark):
    df = _blobs(spark)
    scaled = cl.scaled_features(df.withColumn("rfm_label", F.lit("x")), ["a", "b", "c"], 4, extra=["truth"])
    model = cl.fit_kmeans(scaled, 3)
    assigned = model.transform(scaled)
    pairs = assigned.groupBy("truth").agg(F.countDistinct("cluster").alias("k"), F.first("cluster").alias("c")).collect()
    assert all(p["k"] == 1 for p in pairs) and len({p["c"] for p in pairs}) == 3
    centres = np.array(model.clusterCenters())
    for r in assigned.select("features", "cluster").collect():
        d = ((centres - r["features"].toArray()) ** 2).sum(axis=1)
        assert int(d.argmin()) == r["cluster"]


def test_closed_form_silhouette_matches_evaluator_and_brute_force(spark):
    df = _blobs(spark).withColumn("cluster", F.col("truth") % 2)
    got = cl.silhouette(df, ["a", "b", "c"], [0, 1]).first()[0]
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="raw").transform(df)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    want = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(scaled)
    assert abs(got - want) < 1e-9
    x = np.array([r["features"].toArray() for r in scaled.select("features").collect()])
    lab = np.array([r["cluster"] for r in scaled.select("cluster").collect()])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    assert abs(got - float(np.mean(s))) < 1e-9


def test_singleton_cluster_scores_zero(spark):
    rows = [("u0", 0, 0.0), ("u1", 1, 5.0), ("u2", 1, 6.0)]
    df = spark.createDataFrame(rows, "user_id string, cluster int, a double")
    got = cl.silhouette(df, ["a"], [0, 1]).first()[0]
    x = np.array([0.0, 5.0, 6.0])
    z = (x - x.mean()) / x.std(ddof=1)
    d = (z[:, None] - z[None, :]) ** 2
    s1 = (d[1, 0] - d[1, 2]) / max(d[1, 0], d[1, 2])
    s2 = (d[2, 0] - d[2, 1]) / max(d[2, 0], d[2, 1])
    assert abs(got - (0 + s1 + s2) / 3) < 1e-9


def test_pca_matches_numpy_up_to_sign(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 4)) @ np.array([[3, 1, 0, 0], [0, 1, 0, 0], [0, 0, 0.5, 0], [0, 0, 0, 0.1]])
    rows = [(f"u{i:03d}", "n", *map(float, v)) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "user_id string, cluster_name string, a double, b double, c double, d double")
    out = cl.pca_projection(table.drop("cluster_name"), table.select("user_id", "cluster_name"), ["a", "b", "c", "d"]).orderBy("user_id").collect()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    _, s, vt = np.linalg.svd(z, full_matrices=False)
    proj = z @ vt[:2].T
    got = np.array([[r["pca1"], r["pca2"]] for r in out])
    for j in range(2):
        assert np.allclose(np.abs(got[:, j]), np.abs(proj[:, j]), atol=1e-6)
        # The largest loading counts as positive.
        assert np.allclose(got[:, j], proj[:, j] * np.sign(vt[j][np.argmax(abs(vt[j]))]), atol=1e-6)
    ratios = s ** 2 / (s ** 2).sum()
    assert abs(out[0]["explained_variance_1"] - ratios[0]) < 1e-6


def test_cluster_names_rules(spark):
    # cluster 0 leads on both spend and recency: churn risk overwrites high value
    rows = [(0, 9.0, 300.0, 0.1, 0.1), (1, 5.0, 100.0, 0.9, 0.2), (2, 4.0, 50.0, 0.2, 0.8)]
    summary = spark.createDataFrame(rows, "cluster int, avg_log_total_spent double, avg_recency_days double, avg_click_through_rate double, avg_completion_rate double")
    names = {r["cluster"]: r["cluster_name"] for r in cl.cluster_names(summary).collect()}
    assert names == {0: "流失风险群体", 1: "潜力成长群体", 2: "中等价值稳定群体"}


def _planted_users(spark):
    """Three groups of users that differ in every default feature; made up for the test."""
    rng = np.random.default_rng(11)
    rows = []
    for group, level in enumerate((1.0, 9.0, 5.0)):
        for i in range(40):
            rows.append((f"u{group}_{i:02d}", "重要价值客户", *map(float, level + rng.normal(scale=0.2, size=len(fe.CORE_FEATURES)))))
    return spark.createDataFrame(rows, "user_id string, rfm_label string, " + ", ".join(f"{c} double" for c in fe.CORE_FEATURES))


def test_clusters_are_numbered_by_spend(spark):
    assigned = cl.kmeans_assign(cl.segment_features(_planted_users(spark), partitions=4), 3)
    groups = {(r["user_id"][:2], r["cluster"]) for r in assigned.collect()}
    assert groups == {("u1", 0), ("u2", 1), ("u0", 2)}


def test_sweep_and_ablation_prefer_what_was_planted(spark):
    users = _planted_users(spark)
    sweep = cl.kmeans_k_sweep(users, [2, 3, 4], partitions=4).collect()
    assert sweep[0]["k"] == 3 and [r[1] for r in sweep] == sorted((r[1] for r in sweep), reverse=True)
    noisy = users.withColumn("cancel_rate", F.rand(seed=1))
    profiles = ["compact_plus_cancel", "compact_no_engagement_no_member"]
    assert [r["feature_profile"] for r in cl.kmeans_ablation(noisy, profiles, partitions=4).collect()] == profiles[::-1]
