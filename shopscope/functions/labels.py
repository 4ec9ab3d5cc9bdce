"""Fixed vocabularies of the shop: tiers, order states, segment and cluster names.

The Chinese strings are the values stored in the shop's tables and expected in
its reports, so they are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Membership tiers in rising order, scored 1 to 5; unknown tiers score 1.
MEMBER_TIERS = ["普通会员", "铜牌会员", "银牌会员", "金牌会员", "钻石会员"]

# English names of the membership tiers, in the same order.
MEMBER_TIERS_EN = ["Regular", "Bronze", "Silver", "Gold", "Diamond"]

# Order states that count as completed, refunded and cancelled.
COMPLETED_STATUSES = ["已完成", "已收货"]
REFUNDED_STATUS = "已退款"
CANCELLED_STATUS = "已取消"

# Gender values and their English names.
FEMALE = "女"
MALE = "男"
GENDER_EN = {MALE: "Male", FEMALE: "Female"}

# RFM segment labels.
HIGH_VALUE = "高价值用户"
POTENTIAL = "潜力用户"
CHURN_RISK = "流失风险用户"
GENERAL = "一般用户"
RFM_LABELS = [HIGH_VALUE, POTENTIAL, CHURN_RISK, GENERAL]
RFM_LABELS_EN = {HIGH_VALUE: "High Value", POTENTIAL: "Potential", CHURN_RISK: "Churn Risk", GENERAL: "General"}

# Business names given to k-means clusters.
CLUSTER_HIGH_VALUE = "高价值核心群体"
CLUSTER_CHURN = "流失风险群体"
CLUSTER_GROWTH = "潜力成长群体"
CLUSTER_STABLE = "中等价值稳定群体"
CLUSTER_ACTIVE = "一般活跃群体"
CLUSTER_NAMES_EN = {
    CLUSTER_HIGH_VALUE: "High Value Core",
    CLUSTER_CHURN: "Churn Risk",
    CLUSTER_GROWTH: "Growth Potential",
    CLUSTER_STABLE: "Stable Mid-Value",
    CLUSTER_ACTIVE: "Active General",
}

# Category placeholder for orders whose product is unknown, and the name given
# to empty or placeholder category names in charts.
UNMATCHED_CATEGORY = "未关联商品表"
UNNAMED_CATEGORY = "未命名"

# Age bands: (label, lowest age, highest age), both ends included.
AGE_BANDS = [("<=25", 0, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-60", 46, 60), ("60+", 61, 120)]
AGE_BAND_LABELS = [b[0] for b in AGE_BANDS]


def member_level_score(c: str | Column = "member_level") -> Column:
    """Tier score 1 to 5; unknown tiers and null score 1."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for score, tier in enumerate(MEMBER_TIERS, start=1):
        out = F.when(col == tier, score) if out is None else out.when(col == tier, score)
    return out.otherwise(1).cast("int")


def age_group(c: str | Column = "age") -> Column:
    """Age band label; null for a null, negative or over-120 age."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (col >= lo) & (col <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def age_band_order(c: str | Column = "age_group") -> Column:
    """Position 0 to 4 of an age band label, for sorting bands in their natural order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(b) for b in AGE_BAND_LABELS]), col)


def translate(c: str | Column, mapping: dict[str, str], default: str | Column | None = None) -> Column:
    """Exact-match recoding of a text column; unmatched values take ``default``
    (the original value when ``default`` is None)."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for key, value in mapping.items():
        out = F.when(col == key, value) if out is None else out.when(col == key, value)
    if default is None:
        fallback = col
    elif isinstance(default, str):
        fallback = F.lit(default)
    else:
        fallback = default
    return out.otherwise(fallback)


def rfm_segment(r: str | Column = "r_score", f: str | Column = "f_score", m: str | Column = "m_score") -> Column:
    """Segment label from 1-5 scores; the first matching rule wins.

    r, f, m >= 4 is high value; r, f >= 3 is potential; r, f <= 2 is churn
    risk; otherwise, or with any null score, general.
    """
    r, f, m = (F.col(x) if isinstance(x, str) else x for x in (r, f, m))
    return (
        F.when(r.isNull() | f.isNull() | m.isNull(), GENERAL)
        .when((r >= 4) & (f >= 4) & (m >= 4), HIGH_VALUE)
        .when((r >= 3) & (f >= 3), POTENTIAL)
        .when((r <= 2) & (f <= 2), CHURN_RISK)
        .otherwise(GENERAL)
    )
