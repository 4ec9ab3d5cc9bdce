"""Cluster reports and demographic portraits.

The cluster reports here run on a fixed clustering by membership tier
(cluster = tier score - 1), which is deterministic and exactly checkable;
the k-means jobs in :mod:`shopscope.plans.models` feed the same operators
with fitted clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import clustering as cl
from shopscope.operators import features as fe
from shopscope.operators import portraits as po
from shopscope.operators.rfm import rfm_all_users as rfm_all_users_op
from shopscope.plans import features as fsql
from shopscope.plans import rfm as rsql
from shopscope.plans import sqlparts as q
from shopscope.session import write_once
from shopscope.sources.tables import ShopTables

TIER_CLUSTERS = [0, 1, 2, 3, 4]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user feature table, written once to the shared checkpoint folder.

    Reports and models read it many times, each only the columns it needs.
    """
    t = ShopTables(spark, data_dir)
    return write_once(fe.user_feature_table(t.users, t.orders, t.behaviors), "features")


def tier_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user feature table with the membership-tier clustering attached."""
    return feature_table(spark, data_dir).withColumn("cluster", (F.col("member_level_score") - 1).cast("int"))


def _summary_and_names(spark: SparkSession, data_dir: str):
    summary = cl.cluster_summary(tier_assigned(spark, data_dir))
    return summary, cl.cluster_names(summary)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each default-profile feature per tier cluster."""
    return cl.cluster_summary(tier_assigned(spark, data_dir)).orderBy("cluster")


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names of the tier clusters."""
    return _summary_and_names(spark, data_dir)[1]


def cluster_rfm_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per tier cluster and RFM label."""
    return cl.cluster_rfm_crosstab(tier_assigned(spark, data_dir))


def cluster_segment_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier clusters holding the most high-value and churn-risk users."""
    assigned = tier_assigned(spark, data_dir)
    names = cl.cluster_names(cl.cluster_summary(assigned))
    return cl.cluster_segment_peaks(cl.cluster_rfm_crosstab(assigned), names)


def cluster_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and click-through per tier cluster, long form."""
    summary, names = _summary_and_names(spark, data_dir)
    return cl.cluster_metrics_long(summary, names)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the tier clustering over the standardised default features."""
    return cl.silhouette(tier_assigned(spark, data_dir), fe.CORE_FEATURES, TIER_CLUSTERS)


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return po.portrait_base(t.users, t.orders)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portrait base with RFM labels only (no clustering needed)."""
    t = ShopTables(spark, data_dir)
    # RFM's spend per user is the portrait's summed payment, so the orders
    # are grouped once for both.
    scored = rfm_all_users_op(t.users, t.orders).select("user_id", "total_spent", "rfm_label")
    return po.with_spend(t.users, scored, "rfm_label")


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    assigned = tier_assigned(spark, data_dir)
    names = cl.cluster_names(cl.cluster_summary(assigned))
    # The checkpointed feature table already holds each user's exact spend, so
    # the orders are not grouped again; only the raw profile columns are joined.
    base = po.with_spend(t.users, assigned.select("user_id", F.col("total_spent_decimal").alias("total_spent")))
    # One row per user, read by several reports of a job: kept once.
    return po.portrait_segmented(base, assigned, assigned, names).transform(write_once)


def portrait_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with total spend and age band."""
    return _base(spark, data_dir)


def portrait_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean spend per age band."""
    return po.portrait_age(_base(spark, data_dir))


def portrait_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean spend per gender."""
    return po.portrait_gender(_base(spark, data_dir))


def portrait_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 cities with most users."""
    return po.portrait_city(_base(spark, data_dir))


def portrait_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean spend per membership tier."""
    return po.portrait_member(_base(spark, data_dir))


def portrait_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portrait base with RFM label, tier cluster and cluster name."""
    return _segmented(spark, data_dir)


def high_value_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value users and their mean spend per age band, all five bands."""
    return po.high_value_age(_labelled(spark, data_dir))


def high_value_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value users per gender value."""
    return po.high_value_gender(_labelled(spark, data_dir))


def high_value_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 cities with most high-value users."""
    return po.high_value_city(_labelled(spark, data_dir))


def high_value_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value users and their mean spend per membership tier."""
    return po.high_value_member(_labelled(spark, data_dir))


def member_high_value_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of high-value users in each membership tier."""
    return po.member_high_value_rate(_labelled(spark, data_dir))


def age_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churn-risk users in each age band."""
    return po.age_churn_rate(_labelled(spark, data_dir))


def cluster_female_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of female users per named tier cluster."""
    return po.cluster_female_share(_segmented(spark, data_dir))


def cluster_city_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per named tier cluster in the 8 largest cities, zero-filled."""
    return po.cluster_city_matrix(_segmented(spark, data_dir))


def translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """English labels of tier, gender, RFM label and cluster name per user."""
    return po.translate_labels(_segmented(spark, data_dir))


def rank_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """City 1, City 2, ... for the cities of the city portrait."""
    ranked = po.portrait_city(_base(spark, data_dir))
    return po.rank_aliases(ranked, "city", "City", [F.desc("user_count"), F.desc("avg_spent"), F.col("city").asc_nulls_first()])


def _clip(c: str, lo: str, hi: str | None = None) -> str:
    inner = f"greatest({c}, {lo})" if hi is None else f"least(greatest({c}, {lo}), {hi})"
    return f"CASE WHEN {c} IS NOT NULL THEN {inner} END"


FT_CTE = f"""
{fsql.BASE_CTE}, {rsql.ALL_USERS_CTE},
ft AS (
  SELECT base.user_id, base.gender, base.city, base.member_level, rfm_labels.recency_days, base.order_count,
         {fsql._log('base.total_spent')} AS log_total_spent,
         {fsql._ratio('completed_orders', 'base.order_count')} AS completion_rate,
         {fsql._ratio('refunded_orders', 'base.order_count')} AS refund_rate,
         {_clip('avg_review_score', '0.0', '5.0')} AS avg_review_score,
         {fsql._ratio('click', 'browse')} AS click_through_rate, {fsql._ratio('favorite', 'browse')} AS favorite_rate,
         {fsql._ratio('cart', 'browse')} AS cart_rate, {_clip('credit_score', '0.0')} AS credit_score,
         {fsql._log('account_balance')} AS log_account_balance,
         {fsql.MEMBER_SCORE_SQL} - 1 AS cluster, rfm_labels.rfm_label
  FROM base JOIN rfm_labels ON rfm_labels.user_id = base.user_id
)
"""

_CORE = fe.CORE_FEATURES

SUMMARY_CTE = f"""
{FT_CTE},
summary AS (SELECT CAST(cluster AS INTEGER) AS cluster, {', '.join(f'avg({c}) AS avg_{c}' for c in _CORE)} FROM ft GROUP BY cluster)
"""


def _argmax_cte(name: str, measure: str, exclude: list[str]) -> str:
    cond = "".join(f" AND cluster NOT IN (SELECT c FROM {e})" for e in exclude)
    return f"{name} AS (SELECT cluster AS c FROM summary WHERE {measure} IS NOT NULL{cond} ORDER BY {measure} DESC, cluster ASC LIMIT 1)"


NAMES_CTE = f"""
{SUMMARY_CTE},
{_argmax_cte('hv', 'avg_log_total_spent', [])},
{_argmax_cte('ch', 'avg_recency_days', [])},
{_argmax_cte('gr', 'avg_click_through_rate', ['hv', 'ch'])},
{_argmax_cte('sm', 'avg_completion_rate', ['hv', 'ch', 'gr'])},
names AS (
  SELECT cluster, avg_log_total_spent, avg_recency_days, avg_click_through_rate, avg_completion_rate,
         CASE WHEN cluster IN (SELECT c FROM ch) THEN '流失风险群体' WHEN cluster IN (SELECT c FROM hv) THEN '高价值核心群体'
              WHEN cluster IN (SELECT c FROM gr) THEN '潜力成长群体' WHEN cluster IN (SELECT c FROM sm) THEN '中等价值稳定群体'
              ELSE '一般活跃群体' END AS cluster_name
  FROM summary
)
"""

CROSSTAB_CTE = """
crosstab AS (
  SELECT CAST(cluster AS INTEGER) AS cluster, count(*) FILTER (WHERE rfm_label = '高价值用户') AS high_value,
         count(*) FILTER (WHERE rfm_label = '潜力用户') AS potential, count(*) FILTER (WHERE rfm_label = '流失风险用户') AS churn_risk,
         count(*) FILTER (WHERE rfm_label = '一般用户') AS general
  FROM ft GROUP BY cluster
)
"""

CLUSTER_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

CLUSTER_NAMES_SQL = f"WITH {NAMES_CTE} SELECT * FROM names"

CLUSTER_RFM_CROSSTAB_SQL = f"WITH {FT_CTE}, {CROSSTAB_CTE} SELECT * FROM crosstab"

CLUSTER_SEGMENT_PEAKS_SQL = f"""
WITH {NAMES_CTE}, {CROSSTAB_CTE},
peaks AS (
  (SELECT '高价值用户' AS rfm_label, cluster, high_value AS users FROM crosstab WHERE high_value > 0 ORDER BY high_value DESC, cluster LIMIT 1)
  UNION ALL
  (SELECT '流失风险用户', cluster, churn_risk FROM crosstab WHERE churn_risk > 0 ORDER BY churn_risk DESC, cluster LIMIT 1)
)
SELECT p.rfm_label, p.cluster, n.cluster_name, p.users FROM peaks p LEFT JOIN names n ON n.cluster = p.cluster
"""

CLUSTER_METRICS_LONG_SQL = f"""
WITH {NAMES_CTE}
SELECT s.cluster, n.cluster_name, 'order_count' AS metric, s.avg_order_count AS value FROM summary s JOIN names n USING (cluster)
UNION ALL SELECT s.cluster, n.cluster_name, 'spend', s.avg_log_total_spent FROM summary s JOIN names n USING (cluster)
UNION ALL SELECT s.cluster, n.cluster_name, 'click_through_rate', s.avg_click_through_rate FROM summary s JOIN names n USING (cluster)
"""


def _z(c: str) -> str:
    s = f"stddev_samp({c}) OVER ()"
    return f"CASE WHEN {s} IS NULL OR {s} = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / {s} END AS {c}"


# Brute force over every pair of users: an independent check of the closed form.
CLUSTER_SILHOUETTE_SQL = f"""
WITH {FT_CTE},
z AS (SELECT user_id, cluster, {', '.join(_z(c) for c in _CORE)} FROM ft),
pairs AS (
  SELECT a.user_id, a.cluster AS own, b.cluster AS other, {' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in _CORE)} AS d
  FROM z a JOIN z b ON a.user_id <> b.user_id
),
md AS (SELECT user_id, own, other, avg(d) AS m FROM pairs GROUP BY user_id, own, other),
ab AS (
  SELECT user_id, max(CASE WHEN other = own THEN m END) AS a, min(CASE WHEN other <> own THEN m END) AS b FROM md GROUP BY user_id
),
s AS (SELECT CASE WHEN a IS NULL THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END AS s FROM ab)
SELECT avg(s) AS silhouette_score FROM s
"""

PB_CTE = f"""
pb AS (
  SELECT u.*, CAST(coalesce(s.spent, 0) AS DECIMAL(22,2)) AS total_spent,
         CASE WHEN age BETWEEN 0 AND 25 THEN '<=25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
              WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 60 THEN '46-60'
              WHEN age BETWEEN 61 AND 120 THEN '60+' END AS age_group
  FROM shop_users u
  LEFT JOIN (SELECT user_id, sum(pay) AS spent FROM (SELECT user_id, {q.payment()} AS pay FROM shop_orders) WHERE pay IS NOT NULL GROUP BY 1) s
    ON s.user_id = u.user_id
),
bands AS (SELECT * FROM (VALUES ('<=25', 0), ('26-35', 1), ('36-45', 2), ('46-60', 3), ('60+', 4)) b(age_group, band_no))
"""

LABELLED_CTE = f"""
{rsql.ALL_USERS_CTE}, {PB_CTE},
lab AS (SELECT pb.*, r.rfm_label FROM pb LEFT JOIN rfm_labels r ON r.user_id = pb.user_id)
"""

SEG_CTE = f"""
{NAMES_CTE}, {PB_CTE},
seg AS (
  SELECT pb.user_id, pb.age, pb.gender, pb.city, pb.member_level, pb.total_spent, pb.age_group,
         CAST({fsql.MEMBER_SCORE_SQL.replace('member_level', 'pb.member_level')} - 1 AS INTEGER) AS cluster, r.rfm_label, n.cluster_name
  FROM pb LEFT JOIN rfm_labels r ON r.user_id = pb.user_id
  LEFT JOIN names n ON n.cluster = CAST({fsql.MEMBER_SCORE_SQL.replace('member_level', 'pb.member_level')} - 1 AS INTEGER)
)
"""

_MEAN = "count(*) AS user_count, avg(CAST(total_spent AS DOUBLE)) AS avg_spent"

PORTRAIT_BASE_SQL = f"WITH {PB_CTE} SELECT * FROM pb"

PORTRAIT_AGE_SQL = f"""
WITH {PB_CTE}, g AS (SELECT age_group, {_MEAN} FROM pb WHERE age_group IS NOT NULL GROUP BY 1)
SELECT b.age_group, coalesce(g.user_count, 0) AS user_count, g.avg_spent, round_even(g.avg_spent / 1000.0, 2) AS avg_spent_k
FROM bands b LEFT JOIN g USING (age_group)
"""

PORTRAIT_GENDER_SQL = f"WITH {PB_CTE} SELECT gender, {_MEAN} FROM pb GROUP BY gender"

PORTRAIT_CITY_SQL = f"""
WITH {PB_CTE}
SELECT *, round_even(avg_spent / 1000.0, 2) AS avg_spent_k FROM (
  SELECT city, {_MEAN} FROM pb GROUP BY city ORDER BY user_count DESC, avg_spent DESC, city ASC NULLS FIRST LIMIT 10
)
"""

PORTRAIT_MEMBER_SQL = f"""
WITH {PB_CTE}
SELECT member_level, {_MEAN}, round_even(avg(CAST(total_spent AS DOUBLE)) / 1000.0, 2) AS avg_spent_k FROM pb GROUP BY member_level
"""

PORTRAIT_SEGMENTED_SQL = f"WITH {SEG_CTE} SELECT * FROM seg"

HIGH_VALUE_AGE_SQL = f"""
WITH {LABELLED_CTE}, g AS (SELECT age_group, {_MEAN} FROM lab WHERE rfm_label = '高价值用户' AND age_group IS NOT NULL GROUP BY 1)
SELECT b.age_group, coalesce(g.user_count, 0) AS user_count, g.avg_spent FROM bands b LEFT JOIN g USING (age_group)
"""

HIGH_VALUE_GENDER_SQL = f"WITH {LABELLED_CTE} SELECT gender, count(*) AS user_count FROM lab WHERE rfm_label = '高价值用户' GROUP BY gender"

HIGH_VALUE_CITY_SQL = f"""
WITH {LABELLED_CTE}
SELECT city, count(*) AS user_count FROM lab WHERE rfm_label = '高价值用户' AND city IS NOT NULL
GROUP BY city ORDER BY user_count DESC, city ASC LIMIT 10
"""

HIGH_VALUE_MEMBER_SQL = f"WITH {LABELLED_CTE} SELECT member_level, {_MEAN} FROM lab WHERE rfm_label = '高价值用户' GROUP BY member_level"

MEMBER_HIGH_VALUE_RATE_SQL = f"""
WITH {LABELLED_CTE}
SELECT member_level, count(*) AS total_users, count(*) FILTER (WHERE rfm_label = '高价值用户') AS high_value_users,
       (count(*) FILTER (WHERE rfm_label = '高价值用户')) / greatest(count(*), 1) AS high_value_rate
FROM lab GROUP BY member_level
"""

AGE_CHURN_RATE_SQL = f"""
WITH {LABELLED_CTE},
g AS (SELECT age_group, count(*) AS t, count(*) FILTER (WHERE rfm_label = '流失风险用户') AS c FROM lab WHERE age_group IS NOT NULL GROUP BY 1)
SELECT b.age_group, coalesce(g.t, 0) AS total_users, coalesce(g.c, 0) AS churn_users, coalesce(g.c / g.t, 0.0) AS churn_rate
FROM bands b LEFT JOIN g USING (age_group)
"""

CLUSTER_FEMALE_SHARE_SQL = f"""
WITH {SEG_CTE}
SELECT cluster_name, count(*) AS total_users, count(*) FILTER (WHERE gender = '女') AS female_users,
       (count(*) FILTER (WHERE gender = '女')) / greatest(count(*), 1) AS female_share
FROM seg WHERE cluster_name IS NOT NULL GROUP BY cluster_name
"""

CLUSTER_CITY_MATRIX_SQL = f"""
WITH {SEG_CTE},
top AS (SELECT city FROM seg WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city ASC LIMIT 8),
nm AS (SELECT DISTINCT cluster_name FROM seg WHERE cluster_name IS NOT NULL),
cnt AS (SELECT cluster_name, city, count(*) AS n FROM seg WHERE cluster_name IS NOT NULL GROUP BY 1, 2)
SELECT nm.cluster_name, top.city, coalesce(cnt.n, 0) AS user_count
FROM nm, top LEFT JOIN cnt ON cnt.cluster_name = nm.cluster_name AND cnt.city = top.city
"""

TRANSLATE_LABELS_SQL = f"""
WITH {SEG_CTE}
SELECT user_id,
  CASE member_level WHEN '普通会员' THEN 'Regular' WHEN '铜牌会员' THEN 'Bronze' WHEN '银牌会员' THEN 'Silver'
    WHEN '金牌会员' THEN 'Gold' WHEN '钻石会员' THEN 'Diamond' ELSE 'Other' END AS member_level_en,
  CASE gender WHEN '男' THEN 'Male' WHEN '女' THEN 'Female' ELSE 'Unknown' END AS gender_en,
  CASE rfm_label WHEN '高价值用户' THEN 'High Value' WHEN '潜力用户' THEN 'Potential' WHEN '流失风险用户' THEN 'Churn Risk'
    WHEN '一般用户' THEN 'General' ELSE rfm_label END AS rfm_label_en,
  CASE cluster_name WHEN '高价值核心群体' THEN 'High Value Core' WHEN '流失风险群体' THEN 'Churn Risk'
    WHEN '潜力成长群体' THEN 'Growth Potential' WHEN '中等价值稳定群体' THEN 'Stable Mid-Value'
    WHEN '一般活跃群体' THEN 'Active General' ELSE cluster_name END AS cluster_name_en
FROM seg
"""

RANK_ALIASES_SQL = f"""
WITH {PB_CTE},
c AS (SELECT city, {_MEAN} FROM pb GROUP BY city ORDER BY user_count DESC, avg_spent DESC, city ASC NULLS FIRST LIMIT 10)
SELECT city, 'City ' || CAST(row_number() OVER (ORDER BY user_count DESC, avg_spent DESC, city ASC NULLS FIRST) AS VARCHAR) AS alias FROM c
"""
