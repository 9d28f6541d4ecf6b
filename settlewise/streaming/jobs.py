"""Structured Streaming jobs over the order and traffic exports.

Each job reads a landing path as a file stream, keeps what it must remember in
Spark's checkpointed state store or in tables of its own, and writes every micro-batch through
``foreachBatch`` into a folder keyed by the batch id. A replayed batch rewrites
its own folder, so restarts never double count, and the current table is the
compaction of those folders (latest row per key, or the sum of signed changes).
``trigger(availableNow=True)`` processes what has landed and stops; a scheduler
re-runs the job with the same target to continue from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewise.functions.calendar import wallclock_micros
from settlewise.functions.numeric import count_decimal, ratio
from settlewise.functions.text import text_key
from settlewise.operators.windows import latest_version
from settlewise.plans import warehouse as wh
from settlewise.sources import tables as io
from settlewise.sources.schemas import TRAFFIC_LOG, VOUCHER_ORDER

# Traffic may be ingested up to ten days after its hour; state is kept a day longer.
TRAFFIC_LATENESS = "11 days"
# An order first loaded more than this many hours after payment is a late load.
LATE_LOAD_HOURS = 72


def table_glob(location: str, name: str) -> str:
    """A path pattern matching exactly the table ``<name>.parquet``, file or folder.

    File streams need a pattern when the table is a single file.
    """
    return f"{location.rstrip('/')}/{name}.[p]arquet"


def _read(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _batch_log(path: str, prepare=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _run(df: DataFrame, sink, checkpoint: str, mode: str) -> None:
    query = (df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not io.exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(path)


def _conformed_stream(stream: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(10,2)")
    return stream.select(
        "order_id", "shop_id", "sku_id", "user_id",
        text_key("channel").alias("channel"), text_key("account_type").alias("account_type"),
        "creator_level", "original_price", "deal_price",
        F.coalesce(F.col("quantity"), F.lit(1)).alias("quantity"),
        F.coalesce(F.col("merchant_discount"), zero).alias("merchant_discount"),
        F.coalesce(F.col("platform_subsidy"), zero).alias("platform_subsidy"),
        "user_pay", "pay_time", "writeoff_status", "writeoff_time",
        F.coalesce(F.col("writeoff_gmv"), zero).alias("writeoff_gmv"),
        "refund_status", "refund_time",
        F.coalesce(F.col("refund_amount"), zero).alias("refund_amount"),
        "refund_reason", "created_at")


# Latest version of every order.

UPSERT_COLUMNS = ["order_id", "shop_id", "sku_id", "channel", "account_type", "user_pay", "pay_time",
                  "writeoff_status", "writeoff_time", "writeoff_gmv", "refund_status", "refund_time",
                  "refund_amount", "created_at"]


def stream_order_state_upsert(spark: SparkSession, source: str, target: str,
                              max_files: int | None = None) -> DataFrame:
    """Keep an order table holding each order's latest version as exports arrive.

    A streaming aggregate per order keeps the newest row by ``created_at`` in
    the state store, on the JVM; each batch emits the current version of the
    orders it touched, so an older or repeated export changes nothing.
    """
    conformed = _conformed_stream(_read(spark, source, VOUCHER_ORDER, max_files))
    latest = conformed.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in conformed.columns if c != "order_id"]), "created_at").alias("v"))
    flat = latest.select("order_id", "v.*")
    _run(flat, _batch_log(f"{target}/orders_log"), f"{target}/checkpoint", "update")
    return order_table(spark, target)


def order_table(spark: SparkSession, target: str) -> DataFrame:
    """The compacted order table: per order, the newest version written by any batch."""
    log = spark.read.parquet(f"{target}/orders_log")
    w = Window.partitionBy("order_id").orderBy(F.col("created_at").desc(), F.col("batch_id").desc())
    current = log.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return current.select(*UPSERT_COLUMNS)


# Signed changes of order versions, for additive daily totals.

_DAILY_VALUES = ["dt", "shop_id", "user_pay", "writeoff_gmv", "refund_amount"]


def _order_versions(stream: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(10,2)")
    return stream.select(
        "order_id", "created_at", F.to_date("pay_time").alias("dt"), "shop_id", "user_pay",
        F.coalesce("writeoff_gmv", zero).alias("writeoff_gmv"), F.coalesce("refund_amount", zero).alias("refund_amount"))


def _order_changes(spark: SparkSession, batch: DataFrame, batch_id: int, kept: str) -> DataFrame:
    """How a batch changes the current orders: a newer version retracts the applied one and adds itself.

    The newest version of each order in the batch is written to ``kept``, where later batches
    find it. The applied version is the newest of all earlier batches, and only
    orders that arrived again are looked up there.
    """
    latest_version(batch, ["order_id"], "created_at").write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")
    arrived = spark.read.parquet(f"{kept}/batch_id={batch_id}")
    if batch_id == 0:
        return arrived.select(F.lit(1).alias("sign"), *_DAILY_VALUES)
    # Named one by one, so a missing batch is an error and not a wrong total.
    earlier = spark.read.parquet(*(f"{kept}/batch_id={i}" for i in range(batch_id)))
    again = earlier.join(arrived.select("order_id"), "order_id", "left_semi")
    version = F.struct("created_at", *_DAILY_VALUES)
    both = arrived.withColumn("_new", F.lit(True)).unionByName(again.withColumn("_new", F.lit(False)))
    orders = both.groupBy("order_id").agg(
        F.max(F.when(F.col("_new"), version)).alias("new"), F.max(F.when(~F.col("_new"), version)).alias("old"))
    newer = orders.where(F.col("old").isNull() | (F.col("new.created_at") > F.col("old.created_at")))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")),
                               F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v"))))
    return newer.select(signed.alias("c")).where("c.v is not null").select("c.sign", "c.v.*").drop("created_at")


def _signed(c: str):
    return F.col("sign") * F.col(c)


def _daily_deltas(changes: DataFrame) -> DataFrame:
    signed = _signed
    return changes.groupBy("dt", "shop_id").agg(
        F.sum("sign").cast("bigint").alias("orders"),
        *[F.sum(signed(c)).cast("decimal(18,2)").alias(c) for c in ("user_pay", "writeoff_gmv", "refund_amount")])


def stream_shop_daily_gmv(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Daily order count and money per shop, maintained as order versions arrive.

    Each order's applied version is kept; a newer version turns into a
    retraction of the old one and an addition of the new one, so late loads and
    state changes of old orders move the right days.
    """
    def deltas(batch: DataFrame, batch_id: int) -> DataFrame:
        return _daily_deltas(_order_changes(spark, batch, batch_id, f"{target}/order_versions"))

    _run(_order_versions(_read(spark, source, VOUCHER_ORDER, max_files)), _batch_log(f"{target}/daily_changes", deltas),
         f"{target}/checkpoint", "append")
    return shop_daily_table(spark, target)


def shop_daily_table(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(f"{target}/daily_changes")
    totals = log.groupBy("dt", "shop_id").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("user_pay", "writeoff_gmv", "refund_amount")])
    return totals.where(F.col("orders") > 0).select(
        "dt", "shop_id", "orders", F.col("user_pay").alias("pay_gmv"), "writeoff_gmv", "refund_amount")


def _latest_snapshot(spark: SparkSession, path: str, before: int) -> str | None:
    fs, jpath = io._hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    ids = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and int(name.split("=")[1]) < before and \
                fs.exists(st.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=")[1]))
    return f"{path}/batch_id={max(ids)}" if ids else None


def stream_rebate_alerts(spark: SparkSession, source: str, shop_location: str, target: str,
                         max_files: int | None = None) -> DataFrame:
    """Alert when an agreement shop's cumulative redemptions first reach its target.

    Signed order changes update a daily-totals snapshot each batch (one row per
    shop-day, far smaller than the orders); rebate crossings are recomputed
    from it, and the alert table is upserted, updated or retracted to match.
    Each batch also records its alert changes.
    """
    shop = wh.conform_shop(io.read_table(spark, shop_location, "shop"))
    daily_schema = ("stat_date date, shop_id bigint, orders bigint, pay_gmv decimal(18,2), "
                    "writeoff_gmv decimal(18,2), refund_amount decimal(18,2)")

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = _order_changes(spark, batch, batch_id, f"{target}/order_versions")
        deltas = _daily_deltas(changes).withColumnRenamed("dt", "stat_date").withColumnRenamed("user_pay", "pay_gmv")
        prev = _latest_snapshot(spark, f"{target}/daily", batch_id)
        base = spark.read.parquet(prev) if prev else spark.createDataFrame([], daily_schema)
        merged = base.unionByName(deltas).groupBy("stat_date", "shop_id").agg(
            F.sum("orders").cast("bigint").alias("orders"),
            *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("pay_gmv", "writeoff_gmv", "refund_amount")],
        ).where(F.col("orders") > 0)
        merged.write.mode("overwrite").parquet(f"{target}/daily/batch_id={batch_id}")
        daily = spark.read.parquet(f"{target}/daily/batch_id={batch_id}")
        posted = wh.post_rebates(daily, shop).where(F.col("rebate_posted"))
        alerts = posted.select(
            "shop_id", "stat_date", F.col("cum_writeoff_gmv").cast("decimal(18,2)").alias("cum_writeoff_gmv"),
            F.round("rebate_amount", 2).cast("decimal(18,2)").alias("rebate_amount")).where(F.col("rebate_amount") != 0)
        alerts.write.mode("overwrite").parquet(f"{target}/alerts/batch_id={batch_id}")
        prev_alerts_path = _latest_snapshot(spark, f"{target}/alerts", batch_id)
        new = spark.read.parquet(f"{target}/alerts/batch_id={batch_id}")
        old = spark.read.parquet(prev_alerts_path) if prev_alerts_path else spark.createDataFrame([], new.schema)
        changes = new.alias("n").join(old.alias("o"), "shop_id", "full_outer").select(
            "shop_id",
            F.when(F.col("o.stat_date").isNull(), "alert")
             .when(F.col("n.stat_date").isNull(), "retract")
             .when((F.col("n.stat_date") != F.col("o.stat_date")) | (F.col("n.rebate_amount") != F.col("o.rebate_amount")),
                   "update").alias("action"),
            F.col("n.stat_date").alias("stat_date"), F.col("n.rebate_amount").alias("rebate_amount"),
        ).where(F.col("action").isNotNull())
        changes.write.mode("overwrite").parquet(f"{target}/alert_changes/batch_id={batch_id}")

    _run(_order_versions(_read(spark, source, VOUCHER_ORDER, max_files)), apply, f"{target}/checkpoint", "append")
    return rebate_alert_table(spark, target)


def rebate_alert_table(spark: SparkSession, target: str) -> DataFrame:
    latest = _latest_snapshot(spark, f"{target}/alerts", 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "shop_id bigint, stat_date date, cum_writeoff_gmv decimal(18,2), "
                                         "rebate_amount decimal(18,2)")
    return spark.read.parquet(latest).select("shop_id", "stat_date", "cum_writeoff_gmv", "rebate_amount")


# Traffic.

def _traffic_once(stream: DataFrame, event_col: str) -> DataFrame:
    """Drop re-delivered log rows; ids are remembered for the lateness horizon."""
    return stream.withWatermark(event_col, TRAFFIC_LATENESS).dropDuplicatesWithinWatermark(["log_id"])


def stream_traffic_rollup(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Daily traffic rollup from the raw log, exactly once despite re-delivery and late ingestion.

    Every applied ``log_id`` is remembered, so no row is dropped for coming late or out of
    order. That state grows with the log; RocksDB keeps it on disk.
    """
    once = _read(spark, source, TRAFFIC_LOG, max_files).dropDuplicates(["log_id"])

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        return wh.rollup_traffic(batch)

    _run(once, _batch_log(f"{target}/traffic_changes", prepare), f"{target}/checkpoint", "append")
    return traffic_daily_table(spark, target)


def traffic_daily_table(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(f"{target}/traffic_changes")
    return log.groupBy("stat_date", "shop_id", "channel", "account_type").agg(
        F.max("creator_level").alias("creator_level"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("exposure", "clicks", "detail_views")])


def stream_hourly_funnel(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Hourly traffic funnel per channel over event time, counting traffic up to ten days late.

    A one-hour tumbling window aggregate with an event-time watermark keeps
    each window's state for the lateness horizon; each batch upserts the
    windows it changed.
    """
    # Event time is the wall-clock hour read as UTC, so windows fall on wall-clock hours in any session zone.
    stream = _read(spark, source, TRAFFIC_LOG, max_files).withColumn(
        "event_time", F.timestamp_micros(wallclock_micros("stat_hour")))
    once = _traffic_once(stream, "event_time")
    hourly = once.groupBy(F.window("event_time", "1 hour").alias("w"), text_key("channel").alias("channel")).agg(
        F.min("stat_hour").alias("_first"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("exposure", "clicks", "detail_views")])
    start = F.make_timestamp_ntz(F.year("_first"), F.month("_first"), F.dayofmonth("_first"), F.hour("_first"),
                                 F.lit(0), F.lit(0))
    flat = hourly.select(start.alias("window_start"), "channel", "exposure", "clicks", "detail_views")
    _run(flat, _batch_log(f"{target}/hourly_log"), f"{target}/checkpoint", "update")
    return hourly_funnel_table(spark, target)


def hourly_funnel_table(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(f"{target}/hourly_log")
    w = Window.partitionBy("window_start", "channel").orderBy(F.col("batch_id").desc())
    current = log.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return current.select(
        "window_start", "channel", "exposure", "clicks", "detail_views",
        ratio(count_decimal("clicks"), count_decimal("exposure"), 4, as_type="decimal(10,4)").alias("ctr"))


# Late loads.

def stream_late_order_quarantine(spark: SparkSession, source: str, target: str, max_files: int | None = None,
                                 late_hours: int = LATE_LOAD_HOURS) -> DataFrame:
    """Route each order's first arrival to the on-time or the late-arrivals table.

    A streaming aggregate keeps every order's earliest load in the state store.
    A first load is late when its UTC load time is more than ``late_hours``
    after payment; late first arrivals go to ``late_arrivals``, on-time ones to
    ``order_arrivals``.
    """
    stream = _conformed_stream(_read(spark, source, VOUCHER_ORDER, max_files))
    first = stream.groupBy("order_id").agg(
        F.min_by(F.struct(*[c for c in stream.columns if c != "order_id"]), "created_at").alias("v"))
    flat = first.select("order_id", "v.*")

    def route(batch: DataFrame, batch_id: int) -> None:
        delay = (F.unix_micros("created_at") - wallclock_micros("pay_time")) / F.lit(3.6e9)
        tagged = batch.withColumn("delay_hours", delay.cast("double"))
        late = F.col("delay_hours") > late_hours
        tagged.where(late).write.mode("overwrite").parquet(f"{target}/late_arrivals/batch_id={batch_id}")
        tagged.where(~late).write.mode("overwrite").parquet(f"{target}/order_arrivals/batch_id={batch_id}")

    _run(flat, route, f"{target}/checkpoint", "update")
    return late_order_summary(spark, target)


def first_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """Each order's earliest load across both routes, with its lateness."""
    late = spark.read.parquet(f"{target}/late_arrivals").withColumn("is_late", F.lit(True))
    on_time = spark.read.parquet(f"{target}/order_arrivals").withColumn("is_late", F.lit(False))
    log = late.unionByName(on_time)
    w = Window.partitionBy("order_id").orderBy(F.col("created_at").asc(), F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def late_order_summary(spark: SparkSession, target: str) -> DataFrame:
    first = first_arrivals(spark, target).withColumn("dt", F.to_date("pay_time"))
    return first.groupBy("dt").agg(
        F.count_distinct(F.when(~F.col("is_late"), F.col("order_id"))).alias("on_time_orders"),
        F.count_distinct(F.when(F.col("is_late"), F.col("order_id"))).alias("late_orders"),
        F.max("delay_hours").cast("double").alias("max_delay_hours"),
    ).orderBy("dt")
