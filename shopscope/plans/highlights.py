"""Headline-fact jobs for the dashboard, the portraits and the segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import funnel as fu
from shopscope.operators import highlights as hl
from shopscope.operators import portraits as po
from shopscope.operators import rfm as rf
from shopscope.operators import sales as sa
from shopscope.operators import traffic as tr
from shopscope.plans import funnel as fsql
from shopscope.plans import rfm as rsql
from shopscope.plans import sales as ssql
from shopscope.plans import segments as seg
from shopscope.plans import traffic as tsql
from shopscope.sources.tables import ShopTables
from shopscope.session import write_once


def dashboard_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak traffic, top category, conversion, best product, largest segment and a data check."""
    t = ShopTables(spark, data_dir)
    # Both traffic facts come from one pass over the behaviours, and funnel, stage reach
    # and conversion from one over the log.
    visits = write_once(tr.views_by_hour(t.behaviors), "dashboard-views")
    pairs = write_once(fu.pair_stage_flags(t.behavior_log), "dashboard-flags")
    flags = fu.user_flags_of_pairs(pairs).transform(write_once)
    segments = rf.rfm_segments(rf.rfm_scores_quantile(rf.rfm_base(t.orders)))
    return hl.dashboard_highlights(
        daily=tr.daily_of_hours(visits),
        hourly=tr.hourly_of_hours(visits),
        categories=sa.category_revenue(t.orders, t.products),
        funnel=fu.funnel_from_flags(flags),
        conversion_top=fu.product_conversion_top(fu.conversion_of_pairs(pairs)),
        segment_counts=rf.rfm_segment_counts(segments),
        stage_reach=fu.stage_reach_from_flags(flags),
    )


def portrait_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and top-spending groups of the demographic portraits."""
    t = ShopTables(spark, data_dir)
    # Four portraits read the per-user base; it is kept so orders are grouped once.
    base = po.portrait_base(t.users, t.orders).transform(write_once)
    return hl.portrait_highlights(po.portrait_age(base), po.portrait_gender(base), po.portrait_city(base), po.portrait_member(base))


def segment_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading groups of the high-value, churn and cluster portraits."""
    segd = seg._segmented(spark, data_dir)
    lab = segd
    return hl.segment_highlights(
        po.high_value_age(lab),
        po.high_value_member(lab),
        po.member_high_value_rate(lab),
        po.age_churn_rate(lab),
        po.cluster_female_share(segd),
        po.cluster_city_matrix(segd),
    )


def _rate(c: str) -> str:
    return f"CAST(CAST(round({c}, 4) AS DECIMAL(20,4)) AS VARCHAR)"


_BAND = "list_position(['<=25', '26-35', '36-45', '46-60', '60+'], age_group)"

DASHBOARD_HIGHLIGHTS_SQL = f"""
WITH daily AS ({tsql.DAILY_PV_UV_SQL}), hourly AS ({tsql.HOURLY_PV_SQL}), cats AS ({ssql.CATEGORY_REVENUE_SQL}),
fv AS ({fsql.FUNNEL_VIEWERS_SQL}), ct AS ({fsql.PRODUCT_CONVERSION_TOP_SQL}), sc AS ({rsql.RFM_SEGMENT_COUNTS_SQL}),
sr AS ({fsql.FUNNEL_STAGE_REACH_SQL}),
pd AS (SELECT * FROM daily ORDER BY pv DESC, d ASC LIMIT 1),
ph AS (SELECT * FROM hourly ORDER BY pv DESC, hr ASC LIMIT 1),
tc AS (SELECT * FROM cats ORDER BY revenue DESC, category ASC LIMIT 1),
bp AS (SELECT * FROM ct ORDER BY conversion_rate DESC, buy_count DESC, pv_count DESC, product_id ASC LIMIT 1),
ls AS (SELECT * FROM sc ORDER BY user_count DESC, user_segment ASC LIMIT 1)
SELECT 'traffic' AS topic, 'peak_day' AS label, d AS value FROM pd
UNION ALL SELECT 'traffic', 'peak_day_pv', CAST(pv AS VARCHAR) FROM pd
UNION ALL SELECT 'traffic', 'peak_day_uv', CAST(uv AS VARCHAR) FROM pd
UNION ALL SELECT 'traffic', 'peak_hour', CAST(hr AS VARCHAR) FROM ph
UNION ALL SELECT 'sales', 'top_category', category FROM tc WHERE category IS NOT NULL
UNION ALL SELECT 'funnel', 'overall_conversion_rate', {_rate('overall_conversion_rate')} FROM fv
UNION ALL SELECT 'funnel', 'best_product', product_id FROM bp
UNION ALL SELECT 'funnel', 'best_product_rate', {_rate('conversion_rate')} FROM bp WHERE conversion_rate IS NOT NULL
UNION ALL SELECT 'rfm', 'largest_segment', user_segment FROM ls
UNION ALL SELECT 'rfm', 'buyer_total', CAST(sum(user_count) AS VARCHAR) FROM sc HAVING count(*) > 0
UNION ALL SELECT 'check', 'buyers_exceed_viewers', CASE WHEN buy_users > pv_users THEN 'true' ELSE 'false' END FROM sr
"""

PORTRAIT_HIGHLIGHTS_SQL = f"""
WITH age AS ({seg.PORTRAIT_AGE_SQL}), gender AS ({seg.PORTRAIT_GENDER_SQL}), city AS ({seg.PORTRAIT_CITY_SQL}),
member AS ({seg.PORTRAIT_MEMBER_SQL})
SELECT 'age' AS topic, 'largest_group' AS label, value FROM (SELECT age_group AS value FROM age ORDER BY user_count DESC, {_BAND} LIMIT 1)
UNION ALL SELECT 'age', 'top_spending_group', value FROM
  (SELECT age_group AS value FROM age WHERE avg_spent IS NOT NULL ORDER BY avg_spent DESC, {_BAND} LIMIT 1)
UNION ALL SELECT 'gender', 'largest_group', value FROM
  (SELECT gender AS value FROM gender WHERE gender IS NOT NULL ORDER BY user_count DESC, gender ASC LIMIT 1)
UNION ALL SELECT 'city', 'largest_group', value FROM
  (SELECT city AS value FROM city ORDER BY user_count DESC, avg_spent DESC, city ASC NULLS FIRST LIMIT 1) WHERE value IS NOT NULL
UNION ALL SELECT 'member', 'largest_group', value FROM
  (SELECT member_level AS value FROM member WHERE member_level IS NOT NULL ORDER BY user_count DESC, avg_spent DESC, member_level ASC LIMIT 1)
UNION ALL SELECT 'member', 'top_spending_group', value FROM
  (SELECT member_level AS value FROM member WHERE member_level IS NOT NULL AND avg_spent IS NOT NULL ORDER BY avg_spent DESC, member_level ASC LIMIT 1)
"""

SEGMENT_HIGHLIGHTS_SQL = f"""
WITH hva AS ({seg.HIGH_VALUE_AGE_SQL}), hvm AS ({seg.HIGH_VALUE_MEMBER_SQL}), mr AS ({seg.MEMBER_HIGH_VALUE_RATE_SQL}),
ac AS ({seg.AGE_CHURN_RATE_SQL}), fs AS ({seg.CLUSTER_FEMALE_SHARE_SQL}), cm AS ({seg.CLUSTER_CITY_MATRIX_SQL}),
a1 AS (SELECT * FROM hva WHERE user_count > 0 ORDER BY user_count DESC, {_BAND} LIMIT 1),
m1 AS (SELECT * FROM hvm WHERE member_level IS NOT NULL ORDER BY user_count DESC, member_level ASC LIMIT 1),
r1 AS (SELECT * FROM mr WHERE member_level IS NOT NULL ORDER BY high_value_rate DESC, member_level ASC LIMIT 1),
c1 AS (SELECT * FROM ac ORDER BY churn_rate DESC, {_BAND} LIMIT 1),
f1 AS (SELECT * FROM fs ORDER BY female_share DESC, cluster_name ASC LIMIT 1),
x1 AS (SELECT * FROM cm ORDER BY user_count DESC, cluster_name ASC, city ASC LIMIT 1)
SELECT 'high_value' AS topic, 'top_age_group' AS label, age_group AS value FROM a1
UNION ALL SELECT 'high_value', 'top_member_level', member_level FROM m1
UNION ALL SELECT 'high_value', 'top_rate_member_level', member_level FROM r1
UNION ALL SELECT 'high_value', 'top_rate', {_rate('high_value_rate')} FROM r1
UNION ALL SELECT 'churn', 'top_age_group', age_group FROM c1
UNION ALL SELECT 'churn', 'top_rate', {_rate('churn_rate')} FROM c1
UNION ALL SELECT 'cluster', 'top_female_share_name', cluster_name FROM f1
UNION ALL SELECT 'cluster', 'top_female_share', {_rate('female_share')} FROM f1
UNION ALL SELECT 'cluster', 'top_city_cell', cluster_name || '|' || city FROM x1
"""
