import datetime as dt

import pytest

from shopscope.operators import traffic as operators
from shopscope.plans import cleaning, traffic
from tests.oracle import assert_same

CASES = [
    (cleaning.behavior_code_map, cleaning.BEHAVIOR_CODE_MAP_SQL),
    (cleaning.coerce_order_types, cleaning.COERCE_ORDER_TYPES_SQL),
    (cleaning.behavior_type_counts, cleaning.BEHAVIOR_TYPE_COUNTS_SQL),
    (cleaning.behavior_log_ingest, cleaning.BEHAVIOR_LOG_INGEST_SQL),
    (cleaning.star_key_audit, cleaning.STAR_KEY_AUDIT_SQL),
    (cleaning.table_row_counts, cleaning.TABLE_ROW_COUNTS_SQL),
    (traffic.daily_pv_uv, traffic.DAILY_PV_UV_SQL),
    (traffic.daily_pv_uv_filled, traffic.DAILY_PV_UV_FILLED_SQL),
    (traffic.hourly_pv, traffic.HOURLY_PV_SQL),
    (traffic.weekday_hour_pv, traffic.WEEKDAY_HOUR_PV_SQL),
    (traffic.weekday_hour_grid, traffic.WEEKDAY_HOUR_GRID_SQL),
    (traffic.traffic_kpis, traffic.TRAFFIC_KPIS_SQL),
    (traffic.unusual_accounts, traffic.UNUSUAL_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_jobs_write_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(cleaning.clean_behaviors_job(spark, path), path, cleaning.CLEAN_BEHAVIORS_JOB_SQL)
    assert_same(cleaning.clean_orders_job(spark, path), path, cleaning.CLEAN_ORDERS_JOB_SQL)
    assert spark.catalog.tableExists(cleaning.CLEAN_BEHAVIORS_TABLE)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_uv_approx_within_five_percent(spark, request, folder):
    import duckdb

    path = request.getfixturevalue(folder)
    got = {r["category"]: (r["pv"], r["uv_approx"]) for r in traffic.category_uv_approx(spark, path).collect()}
    exact = duckdb.sql(
        f"SELECT category, count(*), count(DISTINCT user_id) FROM read_parquet('{path}/behavior_log.parquet') "
        "WHERE lower(trim(behavior_type)) = 'pv' GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for cat, pv, uv in exact:
        g_pv, g_uv = got[cat]
        assert g_pv == pv and abs(g_uv - uv) <= 0.05 * uv and (g_uv == 0) == (uv == 0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_uv_approx_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r["d"]: r for r in traffic.daily_pv_uv(spark, path).collect()}
    approx = traffic.daily_uv_approx(spark, path).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["d"]]
        assert r["pv"] == e["pv"] and abs(r["uv_approx"] - e["uv"]) <= 0.05 * e["uv"]


def test_acceptance_report_writes_four_csvs(spark, sf001):
    import tempfile

    from shopscope.plans import reports

    out = tempfile.mkdtemp(prefix="acceptance-")
    assert_same(reports.acceptance_report(spark, sf001, out), sf001, reports.ACCEPTANCE_REPORT_SQL)
    for name in reports.ACCEPTANCE_QUERIES:
        with open(f"{out}/{name}.csv", encoding="utf-8") as fh:
            header = fh.readline().strip().split(",")
        assert header[0] in ("user_id", "product_id", "city")


def test_one_busy_account_stands_out(spark):
    columns = "user_id string, behavior_type string, behavior_time timestamp_ntz"
    start = dt.datetime(2025, 1, 1)
    rows = [(f"u{i}", "pv", start + dt.timedelta(days=k)) for i in range(30) for k in range(1 + i % 3)]
    rows += [("busy", "buy" if i == 5 else "click", start + dt.timedelta(minutes=20 * i)) for i in range(200)] + [("busy", "pv", None)]
    clean = spark.createDataFrame(rows, columns)
    (busy,) = operators.unusual_accounts(clean).collect()
    assert (busy["user_id"], busy["actions"], busy["active_days"], busy["clock_hours"], busy["busiest_hour"], busy["purchases"]) == ("busy", 200, 3, 24, 3, 1)
    assert busy["share"] == pytest.approx(200 / 260)
    # With one account, or equal ones, nobody stands out.
    assert operators.unusual_accounts(clean.where("user_id = 'busy'")).count() == 0
    assert operators.unusual_accounts(clean.where("user_id IN ('u0', 'u3')")).count() == 0
    assert operators.unusual_accounts(clean.limit(0)).count() == 0
