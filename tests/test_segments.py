import pytest

from shopscope.plans import segments
from tests.oracle import assert_same

CASES = [
    (segments.cluster_summary, segments.CLUSTER_SUMMARY_SQL),
    (segments.cluster_names, segments.CLUSTER_NAMES_SQL),
    (segments.cluster_rfm_crosstab, segments.CLUSTER_RFM_CROSSTAB_SQL),
    (segments.cluster_segment_peaks, segments.CLUSTER_SEGMENT_PEAKS_SQL),
    (segments.cluster_metrics_long, segments.CLUSTER_METRICS_LONG_SQL),
    (segments.cluster_silhouette, segments.CLUSTER_SILHOUETTE_SQL),
    (segments.portrait_base, segments.PORTRAIT_BASE_SQL),
    (segments.portrait_age, segments.PORTRAIT_AGE_SQL),
    (segments.portrait_gender, segments.PORTRAIT_GENDER_SQL),
    (segments.portrait_city, segments.PORTRAIT_CITY_SQL),
    (segments.portrait_member, segments.PORTRAIT_MEMBER_SQL),
    (segments.portrait_segmented, segments.PORTRAIT_SEGMENTED_SQL),
    (segments.high_value_age, segments.HIGH_VALUE_AGE_SQL),
    (segments.high_value_gender, segments.HIGH_VALUE_GENDER_SQL),
    (segments.high_value_city, segments.HIGH_VALUE_CITY_SQL),
    (segments.high_value_member, segments.HIGH_VALUE_MEMBER_SQL),
    (segments.member_high_value_rate, segments.MEMBER_HIGH_VALUE_RATE_SQL),
    (segments.age_churn_rate, segments.AGE_CHURN_RATE_SQL),
    (segments.cluster_female_share, segments.CLUSTER_FEMALE_SHARE_SQL),
    (segments.cluster_city_matrix, segments.CLUSTER_CITY_MATRIX_SQL),
    (segments.translate_labels, segments.TRANSLATE_LABELS_SQL),
    (segments.rank_aliases, segments.RANK_ALIASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
