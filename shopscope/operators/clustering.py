"""Clustering: summaries, business names, RFM crosstabs, silhouette, k-means and PCA.

Cluster-level results are tiny (one row per cluster), but every per-user step
stays distributed: summaries and crosstabs are grouped aggregates, and the
silhouette uses per-cluster sums in closed form instead of comparing every
pair of users.  Model fitting uses MLlib on a hash-partitioned, sorted frame
so that a fixed seed gives the same clusters on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.labels import (
    CHURN_RISK,
    CLUSTER_ACTIVE,
    CLUSTER_CHURN,
    CLUSTER_GROWTH,
    CLUSTER_HIGH_VALUE,
    CLUSTER_STABLE,
    GENERAL,
    HIGH_VALUE,
    POTENTIAL,
    member_level_score,
)
from shopscope.operators.features import CORE_FEATURES, profile_columns
from shopscope.operators.scaling import standardize
from shopscope.session import write_once

# Columns tried, in order, for each naming step.
SPEND_MEASURES = ["avg_log_total_spent", "avg_total_spent", "avg_log_avg_order_amount", "avg_avg_order_amount"]
GROWTH_MEASURES = ["avg_engagement_score", "avg_click_through_rate", "avg_favorite_rate", "avg_cart_rate"]
STABLE_MEASURES = ["avg_completion_rate", "avg_avg_review_score", "avg_refund_rate"]

CROSSTAB_COLUMNS = {"high_value": HIGH_VALUE, "potential": POTENTIAL, "churn_risk": CHURN_RISK, "general": GENERAL}


def tier_clusters(table: DataFrame) -> DataFrame:
    """A fixed clustering by membership tier: cluster = tier score - 1 (0 to 4).

    Deterministic and expressible in SQL, it lets the cluster reports be
    checked exactly, apart from any model fit.
    """
    return table.select("user_id", (member_level_score("member_level") - 1).cast("int").alias("cluster"))


def cluster_summary(assigned: DataFrame, cols: list[str] = CORE_FEATURES) -> DataFrame:
    """Mean of each unscaled feature per cluster, as ``avg_<feature>``."""
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in cols]
    )


def _first_present(summary: DataFrame, names: list[str]) -> str | None:
    return next((c for c in names if c in summary.columns), None)


def _argmax(clusters: F.Column, measure: str, exclude: list[F.Column]) -> F.Column:
    """Cluster id with the highest ``measure`` in an array of cluster structs,
    skipping ids in ``exclude``; ties go to the lowest id; null if none."""
    def allowed(x):
        cond = x[measure].isNotNull()
        for e in exclude:
            cond = cond & (x["cluster"] != F.coalesce(e, F.lit(-1)))
        return cond

    cand = F.filter(clusters, allowed)
    best = F.array_max(F.transform(cand, lambda x: F.struct(x[measure].alias("v"), (-x["cluster"]).alias("neg"))))
    return -best["neg"]


def cluster_names(summary: DataFrame) -> DataFrame:
    """Name clusters from their feature means.

    All start as active general; the highest spend becomes high-value core;
    the highest recency becomes churn risk (overwriting); of the rest, the
    highest engagement becomes growth potential; of the rest, the highest
    completion becomes stable mid-value.  Ties go to the lowest cluster.
    The k summary rows are gathered into one array (k is small and fixed), so
    the naming is a single aggregate.
    """
    spend = _first_present(summary, SPEND_MEASURES)
    growth_m = _first_present(summary, GROWTH_MEASURES)
    stable_m = _first_present(summary, STABLE_MEASURES)
    keep = [x for x in (spend, "avg_recency_days", growth_m, stable_m) if x]
    arr = summary.agg(F.collect_list(F.struct("cluster", *keep)).alias("cs"))
    cs = F.col("cs")
    hv = _argmax(cs, spend, []) if spend else F.lit(None).cast("int")
    arr = arr.withColumn("hv", hv).withColumn("churn", _argmax(cs, "avg_recency_days", []))
    growth = _argmax(cs, growth_m, [F.col("hv"), F.col("churn")]) if growth_m else F.lit(None).cast("int")
    arr = arr.withColumn("growth", growth)
    stable = _argmax(cs, stable_m, [F.col("hv"), F.col("churn"), F.col("growth")]) if stable_m else F.lit(None).cast("int")
    arr = arr.withColumn("stable", stable)
    rows = arr.select("hv", "churn", "growth", "stable", F.explode("cs").alias("c")).select("hv", "churn", "growth", "stable", "c.*")
    c = F.col("cluster")
    name = (
        F.when(c == F.col("churn"), CLUSTER_CHURN)
        .when(c == F.col("hv"), CLUSTER_HIGH_VALUE)
        .when(c == F.col("growth"), CLUSTER_GROWTH)
        .when(c == F.col("stable"), CLUSTER_STABLE)
        .otherwise(CLUSTER_ACTIVE)
    )
    return rows.select("cluster", *keep, name.alias("cluster_name"))


def cluster_rfm_crosstab(assigned: DataFrame) -> DataFrame:
    """Users per cluster and RFM label, zero-filled (one row per cluster with users)."""
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        *[F.count_if(F.col("rfm_label") == label).cast("bigint").alias(col) for col, label in CROSSTAB_COLUMNS.items()]
    )


def crosstab_long(crosstab: DataFrame) -> DataFrame:
    """The crosstab as (cluster, rfm_label, users)."""
    return crosstab.select(
        "cluster",
        F.inline(F.array(*[F.struct(F.lit(label).alias("rfm_label"), F.col(col).alias("users")) for col, label in CROSSTAB_COLUMNS.items()])),
    )


def cluster_segment_peaks(crosstab: DataFrame, names: DataFrame) -> DataFrame:
    """The cluster with most high-value users and the one with most churn-risk
    users (ties to the lowest cluster); a label without users gets no row."""
    parts = []
    for col, label in (("high_value", HIGH_VALUE), ("churn_risk", CHURN_RISK)):
        top = crosstab.where(F.col(col) > 0).orderBy(F.desc(col), F.asc("cluster")).limit(1)
        parts.append(top.select(F.lit(label).alias("rfm_label"), "cluster", F.col(col).alias("users")))
    peaks = parts[0].unionByName(parts[1])
    return peaks.join(names.select("cluster", "cluster_name"), "cluster", "left").select("rfm_label", "cluster", "cluster_name", "users")


def cluster_metrics_long(summary: DataFrame, names: DataFrame) -> DataFrame:
    """Mean orders, spend and click-through per cluster in long form; spend is
    the raw mean when the profile has it, else the log mean."""
    spend = "avg_total_spent" if "avg_total_spent" in summary.columns else "avg_log_total_spent"
    metrics = [("order_count", "avg_order_count"), ("spend", spend), ("click_through_rate", "avg_click_through_rate")]
    joined = summary.join(names.select("cluster", "cluster_name"), "cluster")
    return joined.select(
        "cluster",
        "cluster_name",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics])),
    )


def silhouette(assigned: DataFrame, cols: list[str], clusters: list[int]) -> DataFrame:
    """Mean silhouette under squared Euclidean distance over standardised features.

    The mean squared distance from x to cluster C is |x|^2 + mean_C |y|^2 -
    2 x . mean_C y, so one pass of per-cluster sums replaces the pairwise
    join.  For the point's own cluster the mean excludes the point itself
    (factor n / (n - 1)); a one-member cluster scores 0.
    """
    z = standardize(assigned, cols, ["cluster"])
    z = z.withColumn("_sq", sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0)))
    sums = []
    for j in clusters:
        inj = F.col("cluster") == j
        sums.append(
            F.struct(
                F.count_if(inj).cast("double").alias("n"),
                F.sum(F.when(inj, F.col("_sq"))).alias("q"),
                *[F.sum(F.when(inj, F.col(c))).alias(c) for c in cols],
            ).alias(f"c{j}")
        )
    stats = z.agg(F.struct(*sums)).scalar()
    z = z.withColumn("_cs", stats)
    dists, sizes = [], []
    for j in clusters:
        st = F.col("_cs").getField(f"c{j}")
        n = st.getField("n")
        dot = sum((F.col(c) * st.getField(c) for c in cols), F.lit(0.0))
        dists.append(F.when(n > 0, F.col("_sq") + F.try_divide(st.getField("q") - F.lit(2.0) * dot, n)))
        sizes.append(n)
    pos = F.array_position(F.array(*[F.lit(j) for j in clusters]), F.col("cluster")).cast("int")
    d = z.select(
        F.element_at(F.array(*sizes), pos).alias("own_n"),
        F.element_at(F.array(*dists), pos).alias("own_d"),
        F.array_min(F.array(*[F.when(F.col("cluster") != j, dj) for j, dj in zip(clusters, dists)])).alias("b"),
    )
    d = d.withColumn("a", F.try_divide(F.col("own_d") * F.col("own_n"), F.col("own_n") - 1))
    a, b = F.col("a"), F.col("b")
    s = F.when(F.col("own_n") <= 1, F.lit(0.0)).otherwise(
        F.when(a < b, F.lit(1.0) - F.try_divide(a, b)).when(a > b, F.try_divide(b, a) - F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return d.select(s.alias("s")).agg(F.avg("s").alias("silhouette_score"))


def _prepared(table: DataFrame, cols: list[str], partitions: int | None, extra: list[str]) -> DataFrame:
    """Feature columns as doubles (nulls as 0), hash-partitioned and sorted by
    user so that a seeded fit sees the same layout every run."""
    return (
        table.select("user_id", *extra, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
        .repartition(partitions or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")
        .sortWithinPartitions("user_id")
    )


def scaled_features(table: DataFrame, cols: list[str], partitions: int | None = None, extra: list[str] | None = None) -> DataFrame:
    """Rows with ``features``: the columns centred and divided by their sample deviation."""
    prepared = _prepared(table, cols, partitions, extra or []).transform(write_once)
    assembler = VectorAssembler(inputCols=cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler]).fit(prepared)
    return model.transform(prepared).drop("raw_features")


def fit_kmeans(scaled: DataFrame, k: int, seed: int = 42, max_iter: int = 40, features: str = "features"):
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol="cluster").fit(scaled)


def silhouette_score(assigned: DataFrame, features: str = "features") -> float:
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol="cluster", metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assigned))


def segment_features(table: DataFrame, profile: str = "compact_no_engagement_no_member", partitions: int | None = None) -> DataFrame:
    """The scaled profile of every user, ready for :func:`kmeans_assign` at any
    k, with the RFM label, the spend and the raw profile columns."""
    labelled = table.withColumn("spend", F.col("log_total_spent"))
    return scaled_features(labelled, profile_columns(profile), partitions, extra=["rfm_label", "spend"])


def kmeans_assign(scaled: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 40) -> DataFrame:
    """The users of :func:`segment_features` with their k-means cluster."""
    model = fit_kmeans(scaled, k, seed, max_iter)
    return renumber_by_spend(model.transform(scaled).withColumn("cluster", F.col("cluster").cast("int")).transform(write_once))


def renumber_by_spend(assigned: DataFrame) -> DataFrame:
    """Renumber clusters 0..k-1 by descending mean ``spend`` (ties by the fitted
    id), so ids do not depend on how the fit was initialised.  Only the k
    cluster means reach the driver."""
    means = assigned.groupBy("cluster").agg(F.avg("spend").alias("m"))
    order = [r["cluster"] for r in means.orderBy(F.desc("m"), F.asc("cluster")).collect()]
    mapping = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return assigned.withColumn("cluster", F.element_at(mapping, F.col("cluster")).cast("int"))


def kmeans_k_sweep(table: DataFrame, ks: list[int] = (3, 4, 5, 6), profile: str = "compact_no_engagement_no_member", seed: int = 42, max_iter: int = 40, partitions: int | None = None) -> DataFrame:
    """Silhouette of a k-means fit for each k over one scaled frame; best first."""
    scaled = scaled_features(table, profile_columns(profile), partitions)
    rows = []
    for k in ks:
        assigned = fit_kmeans(scaled, k, seed, max_iter).transform(scaled)
        rows.append((int(k), silhouette_score(assigned)))
    out = table.sparkSession.createDataFrame(rows, "k int, silhouette_score double")
    return out.orderBy(F.desc("silhouette_score"), F.asc("k"))


def kmeans_ablation(table: DataFrame, profiles: list[str], k: int = 3, seed: int = 42, max_iter: int = 40, partitions: int | None = None) -> DataFrame:
    """Silhouette of a k-means fit per feature profile; best first.

    All columns are scaled once; each profile slices its columns from the
    scaled vector, which equals scaling that profile alone.
    """
    union = []
    for p in profiles:
        for c in profile_columns(p):
            if c not in union:
                union.append(c)
    scaled = scaled_features(table, union, partitions)
    rows = []
    for p in profiles:
        cols = profile_columns(p)
        sliced = VectorSlicer(inputCol="features", outputCol="profile_features", indices=[union.index(c) for c in cols]).transform(scaled)
        assigned = fit_kmeans(sliced, k, seed, max_iter, features="profile_features").transform(sliced)
        rows.append((p, int(k), silhouette_score(assigned, "profile_features"), len(cols)))
    out = table.sparkSession.createDataFrame(rows, "feature_profile string, k int, silhouette_score double, feature_count int")
    return out.orderBy(F.desc("silhouette_score"), F.asc("feature_profile"))


def pca_projection(table: DataFrame, labels: DataFrame, cols: list[str], k: int = 2) -> DataFrame:
    """Labelled users projected on the first k principal components.

    Nulls become 0; columns are centred and divided by their population
    deviation (0 taken as 1).  Each component's sign makes its largest loading
    positive.  Explained variance ratios ride along on every row.
    """
    joined = table.join(labels.select("user_id", "cluster_name"), "user_id").select(
        "user_id", "cluster_name", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    )
    z = standardize(joined, cols, ["user_id", "cluster_name"], sample=False, zero_std=1.0)
    vec = VectorAssembler(inputCols=cols, outputCol="z").transform(z)
    model = PCA(k=k, inputCol="z", outputCol="pc").fit(vec)
    pcs = model.pc.toArray()
    signs = [1.0 if pcs[abs(pcs[:, j]).argmax(), j] >= 0 else -1.0 for j in range(k)]
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    pc = vector_to_array(F.col("pc"))
    return model.transform(vec).select(
        "user_id",
        "cluster_name",
        *[(F.lit(signs[j]) * pc[j]).alias(f"pca{j + 1}") for j in range(k)],
        *[F.lit(ratios[j]).alias(f"explained_variance_{j + 1}") for j in range(k)],
    )
