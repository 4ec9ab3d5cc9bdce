import os
import tempfile

from pyspark.sql import functions as F

from shopscope.plans import cleaning, funnel, traffic
from shopscope.sources.clean_table import CleanBehaviorTable
from shopscope.streaming import jobs
from tests.oracle import assert_same


def _split(spark, src: str, parts: int, ordered: bool = False) -> str:
    """Copy a table into `parts` files, so a file stream sees several batches.

    ``ordered`` keeps stored order (contiguous chunks, as events arrive);
    otherwise rows are spread by a hash, an arbitrary batching.
    """
    from pyspark.sql import Window

    out = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(src)
    if ordered:
        pos = df.withColumn("_pos", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1)
        n = df.count()
        chunks = [pos.where((F.col("_pos") * parts / n).cast("int") == i).orderBy("_pos").drop("_pos") for i in range(parts)]
    else:
        chunks = [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i) for i in range(parts)]
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{out}/part{i}")
    flat = tempfile.mkdtemp(prefix="stream-files-")
    for i in range(parts):
        for f in os.listdir(f"{out}/part{i}"):
            if f.endswith(".parquet"):
                os.link(f"{out}/part{i}/{f}", f"{flat}/{i:03d}-{f}")
    return flat


def _forget_last_commit(checkpoint: str) -> None:
    """Leaves ``checkpoint`` as a stop just before the end of a batch does: its
    rows are written, but the batch counts as open and runs again."""
    last = max((name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")


def _arrivals(files: str):
    """A folder that receives the files of ``files`` one by one, yielded after
    each, so that a stream is stopped and started again between them."""
    folder = tempfile.mkdtemp(prefix="stream-arrivals-")
    for name in sorted(os.listdir(files)):
        os.link(f"{files}/{name}", f"{folder}/{name}")
        yield folder


def test_traffic_stream_matches_batch_after_restart(spark, odd):
    files = _split(spark, f"{odd}/user_behaviors.parquet", 4, ordered=True)
    work = tempfile.mkdtemp(prefix="traffic-stream-")
    for run in range(3):  # the second run resumes and must add nothing
        if run == 2:
            _forget_last_commit(f"{work}/c")
        q = jobs.start_daily_traffic(jobs.table_stream(spark, files, files_per_batch=1), f"{work}/s", f"{work}/c")
        q.awaitTermination()
    got = jobs.daily_traffic_from_snapshots(spark, f"{work}/s")
    want = traffic.daily_pv_uv(spark, odd)
    assert sorted(got.collect()) == sorted(want.collect())


def test_funnel_stream_matches_batch_after_restarts(spark, odd):
    files = _split(spark, f"{odd}/behavior_log.parquet", 3)
    work = tempfile.mkdtemp(prefix="funnel-stream-")
    for arrived in _arrivals(files):
        q = jobs.start_funnel_flags(jobs.table_stream(spark, arrived, files_per_batch=1), f"{work}/s", f"{work}/c")
        q.awaitTermination()
    got = jobs.funnel_from_snapshots(spark, f"{work}/s").collect()
    assert got == funnel.funnel_viewers(spark, odd).collect()


def test_clean_stream_equals_clean_job_after_restarts(spark, odd):
    files = _split(spark, f"{odd}/user_behaviors.parquet", 3)
    work = tempfile.mkdtemp(prefix="clean-stream-")
    table = CleanBehaviorTable(spark, f"{work}/t")
    for arrived in _arrivals(files):
        for replay in (False, True):
            if replay:
                _forget_last_commit(f"{work}/c")
            q = jobs.start_clean_behaviors(jobs.table_stream(spark, arrived, files_per_batch=1), table, f"{work}/c")
            q.awaitTermination()
    assert_same(table.read(), odd, cleaning.CLEAN_BEHAVIORS_JOB_SQL)


def test_merge_is_order_free_and_idempotent(spark, odd):
    raw = spark.read.parquet(f"{odd}/user_behaviors.parquet")
    batches = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i) for i in range(3)]
    table = CleanBehaviorTable(spark, tempfile.mkdtemp(prefix="merge-") + "/t")
    for b in (batches[2], batches[0]):
        table.merge(b)
    compact = table.compact_to(f"{table.path}-compact")
    assert spark.read.parquet(compact.path).count() == table.read().count()
    for b in (batches[1], batches[1]):
        compact.merge(b)
    assert_same(compact.read(), odd, cleaning.CLEAN_BEHAVIORS_JOB_SQL)


def test_registered_stream_jobs_run_on_table_file(spark, odd):
    assert sorted(jobs.traffic_stream_daily(spark, odd).collect()) == sorted(traffic.daily_pv_uv(spark, odd).collect())
    assert_same(jobs.behavior_stream_clean(spark, odd), odd, cleaning.CLEAN_BEHAVIORS_JOB_SQL)


def test_compacted_sinks_hold_the_same_and_take_new_batches(spark, odd):
    source, work = _split(spark, f"{odd}/user_behaviors.parquet", 3), tempfile.mkdtemp(prefix="compact-")
    jobs._run(jobs.start_daily_traffic(jobs.table_stream(spark, source, 1), f"{work}/parts", f"{work}/checkpoint"))
    jobs.compact_daily_traffic(spark, f"{work}/parts", f"{work}/once")
    jobs.compact_daily_traffic(spark, f"{work}/once", f"{work}/twice")
    # The last batch runs again after a stop.
    _forget_last_commit(f"{work}/checkpoint")
    jobs._run(jobs.start_daily_traffic(jobs.table_stream(spark, source, 1), f"{work}/twice", f"{work}/checkpoint"))
    assert_same(jobs.daily_traffic_from_snapshots(spark, f"{work}/twice"), odd, traffic.DAILY_PV_UV_SQL)

    log = jobs.table_stream(spark, _split(spark, f"{odd}/behavior_log.parquet", 3), 1)
    jobs._run(jobs.start_funnel_flags(log, f"{work}/flags", f"{work}/flag-checkpoint"))
    jobs.compact_funnel_flags(spark, f"{work}/flags", f"{work}/few-flags")
    assert spark.read.parquet(f"{work}/few-flags").groupBy("user_id").count().where("count > 1").isEmpty()
    assert_same(jobs.funnel_from_snapshots(spark, f"{work}/few-flags"), odd, funnel.FUNNEL_VIEWERS_SQL)
