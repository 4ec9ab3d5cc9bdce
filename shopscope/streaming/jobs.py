"""Streaming versions of the daily traffic, the viewer funnel and the clean
behaviour table.

Each job reads its table as a file stream.  Results leave the stream through
``foreachBatch``, which only ever adds files.  A restart with the same
checkpoint folder resumes after the last committed batch, and a batch that is
replayed after a failure adds rows that readers recognise.  The funnel keeps
per-user stage flags in Spark's checkpointed state store and writes the
changed users each batch (flags only turn on, so a reader takes the largest
value per user); daily traffic writes partial counts with their batch id, and
a reader sums the distinct ones; the clean table is upserted by event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.functions.columns import action_code, blank_to_null, event_time, log_action, strip_ws
from shopscope.operators import visits
from shopscope.operators.funnel import STAGES, funnel_from_flags
from shopscope.plans import cleaning as csql
from shopscope.plans import funnel as fsql
from shopscope.plans import sqlparts as q
from shopscope.plans import traffic as tsql
from shopscope.session import new_work_dir
from shopscope.sources.clean_table import CleanBehaviorTable


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder that receives new files,
    or a single ``.parquet`` file.

    A file stream lists a folder or a glob, so a single file is given as a
    glob that matches only itself (its last character as a one-letter class).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = path.rstrip("/")
    if source.endswith(".parquet"):
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_daily_traffic(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start counting views per (day, user) from raw behaviour rows.

    Views with unreadable time are ignored.  Each micro-batch writes its own
    partial counts, so an event counts toward its day however late it
    arrives, and no event is ever dropped: re-sent rows with far-future times
    would push any watermark past days that still receive events.  The
    stream keeps no aggregation state; the offsets in ``checkpoint`` make a
    restart resume after the last committed batch.
    """
    user = strip_ws("user_id")
    views = events.select(
        F.date_format(event_time("behavior_time"), "yyyy-MM-dd").alias("d"),
        F.when(user != "", user).alias("user"),
        (action_code("behavior_type") == "pv").alias("is_view"),
    ).where(F.col("d").isNotNull() & F.col("is_view"))

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("d", "user").agg(F.count(F.lit(1)).alias("views"))
        partial.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    writer = views.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def daily_traffic_from_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    """Daily PV and UV from the per-batch partial counts of :func:`start_daily_traffic`.

    A replayed batch has the same counts as before, so ``distinct`` drops them.
    """
    per_key = spark.read.parquet(sink).distinct().groupBy("d", "user").agg(F.sum("views").alias("views"))
    return per_key.groupBy("d").agg(F.sum("views").cast("bigint").alias("pv"), F.count("user").alias("uv"))


def compact_daily_traffic(spark: SparkSession, sink: str, path: str) -> None:
    """Add up the partial counts in ``sink`` into the new folder ``path``, to which the
    stream can write from its next start on.

    The last batch stays as it is: should the stream write it again, readers still
    recognise it.
    """
    rows = spark.read.parquet(sink).distinct()
    last = rows.agg(F.max("batch_id")).scalar()
    older = rows.where(F.col("batch_id") < last).groupBy("d", "user").agg(F.sum("views").alias("views"))
    older.withColumn("batch_id", F.lit(-1).cast("long")).unionByName(rows.where(F.col("batch_id") == last)).write.parquet(path)


def start_funnel_flags(log: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start keeping per-user stage flags of the behaviour log."""
    a = log_action("behavior_type")
    flags = log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.max(F.coalesce(a == s, F.lit(False)).cast("int")).alias(s) for s in STAGES]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(sink)

    writer = flags.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def compact_funnel_flags(spark: SparkSession, sink: str, path: str) -> None:
    """Keep one row per user of the snapshots in ``sink`` in the new folder ``path``, to
    which the stream can write from its next start on."""
    spark.read.parquet(sink).groupBy("user_id").agg(*[F.max(s).alias(s) for s in STAGES]).write.parquet(path)


def funnel_from_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    """Viewer funnel from the per-user flag snapshots."""
    flags = spark.read.parquet(sink).groupBy("user_id").agg(*[(F.max(s) > 0).alias(s) for s in STAGES])
    return funnel_from_flags(flags)


def start_clean_behaviors(raw: DataFrame, table: CleanBehaviorTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start upserting each micro-batch of raw behaviours into ``table``."""
    writer = raw.writeStream.foreachBatch(lambda batch, _bid: table.merge(batch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def start_purchases(orders: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start keeping the latest order of each user and product per micro-batch.

    Readers take the latest of all, so a batch that is written twice changes nothing.
    """
    user, product = blank_to_null("user_id").alias("user_id"), blank_to_null("product_id").alias("product_id")
    known = orders.select(user, product, "order_date").dropna()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("user_id", "product_id").agg(F.max("order_date").alias("order_date")).write.mode("append").parquet(sink)

    writer = known.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def traffic_stream_daily(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily PV and UV kept current from the behaviour table read as a stream."""
    work = work_dir or new_work_dir(spark, "traffic-stream")
    _run(start_daily_traffic(table_stream(spark, _source(data_dir, "user_behaviors")), f"{work}/snapshots", f"{work}/checkpoint"))
    return daily_traffic_from_snapshots(spark, f"{work}/snapshots")


def funnel_stream_viewers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The viewer funnel kept current from the behaviour log read as a stream."""
    work = work_dir or new_work_dir(spark, "funnel-stream")
    _run(start_funnel_flags(table_stream(spark, _source(data_dir, "behavior_log")), f"{work}/snapshots", f"{work}/checkpoint"))
    return funnel_from_snapshots(spark, f"{work}/snapshots")


def behavior_stream_clean(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The clean behaviour table kept current from the raw behaviours read as a stream."""
    work = work_dir or new_work_dir(spark, "clean-stream")
    table = CleanBehaviorTable(spark, f"{work}/table")
    _run(start_clean_behaviors(table_stream(spark, _source(data_dir, "user_behaviors")), table, f"{work}/checkpoint"))
    return table.read()


def abandoned_carts(spark: SparkSession, data_dir: str, work_dir: str | None = None, wait_hours: int = 24) -> DataFrame:
    """Carts left without buying, kept current from actions and orders read as streams.

    With the ``work_dir`` of an earlier run, only new files are read.
    """
    work = work_dir or new_work_dir(spark, "cart-stream")
    table = CleanBehaviorTable(spark, f"{work}/actions")
    actions = start_clean_behaviors(table_stream(spark, _source(data_dir, "user_behaviors")), table, f"{work}/action-checkpoint")
    orders = start_purchases(table_stream(spark, _source(data_dir, "shop_orders")), f"{work}/purchases", f"{work}/order-checkpoint")
    _run(actions)
    _run(orders)
    return visits.abandoned_carts(table.read(), spark.read.parquet(f"{work}/purchases"), wait_hours)


# After the whole table has streamed through, each job equals its batch
# counterpart, so the batch reference SQL states its result.
TRAFFIC_STREAM_DAILY_SQL = tsql.DAILY_PV_UV_SQL
FUNNEL_STREAM_VIEWERS_SQL = fsql.FUNNEL_VIEWERS_SQL
BEHAVIOR_STREAM_CLEAN_SQL = csql.CLEAN_BEHAVIORS_JOB_SQL

ABANDONED_CARTS_SQL = f"""
WITH {csql.CLEAN_BEHAVIORS_CTE},
e AS (SELECT * FROM clean WHERE behavior_time IS NOT NULL),
c AS (SELECT user_id, product_id, max(behavior_time) AS carted_at, count(*) AS cart_events FROM e WHERE behavior_type = 'cart' GROUP BY 1, 2)
SELECT * FROM c
WHERE carted_at <= (SELECT max(behavior_time) FROM e) - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM e WHERE behavior_type = 'buy' AND e.user_id = c.user_id AND e.product_id = c.product_id AND behavior_time >= carted_at)
  AND NOT EXISTS (
    SELECT 1 FROM shop_orders o
    WHERE {q.strip('o.user_id')} = c.user_id AND {q.strip('o.product_id')} = c.product_id AND order_date >= carted_at
  )
"""
