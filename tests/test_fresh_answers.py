"""Jobs that run again in one session see files that have arrived since."""

import glob
import os

import pytest

from shopscope.plans import funnel, rfm, traffic


@pytest.mark.parametrize("job, table", [(rfm.rfm_base, "shop_orders"), (funnel.product_conversion_top, "behavior_log"), (traffic.weekday_hour_grid, "user_behaviors")])
def test_new_files_count(spark, sf001, tmp_path, job, table):
    for path in glob.glob(os.path.join(sf001, "shop_*.parquet")) + glob.glob(os.path.join(sf001, "*behavior*.parquet")):
        if os.path.basename(path) != f"{table}.parquet":
            os.symlink(path, tmp_path / os.path.basename(path))
    rows = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    folder = str(tmp_path / f"{table}.parquet")
    rows.limit(200).write.parquet(folder)
    before = sorted(map(str, job(spark, str(tmp_path)).collect()))
    rows.write.mode("append").parquet(folder)
    assert sorted(map(str, job(spark, str(tmp_path)).collect())) != before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
