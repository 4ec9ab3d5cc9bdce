import pytest

from shopscope.plans import highlights
from tests.oracle import assert_same

CASES = [
    (highlights.dashboard_highlights, highlights.DASHBOARD_HIGHLIGHTS_SQL),
    (highlights.portrait_highlights, highlights.PORTRAIT_HIGHLIGHTS_SQL),
    (highlights.segment_highlights, highlights.SEGMENT_HIGHLIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
