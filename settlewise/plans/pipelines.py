"""Table-maintaining pipelines: the nightly rebuild, the T+1 incremental refresh and report export.

Every write replaces a table whole through a committed version (see
``sources.tables.write_table``), so a pipeline stopped part way and started
again never leaves a table with a mix of old and new rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewise.functions.calendar import pay_date, utc_date
from settlewise.functions.numeric import money_sum
from settlewise.plans import reports
from settlewise.plans import warehouse as wh
from settlewise.sources import catalog
from settlewise.sources import tables as io
from settlewise.sources.csv_exports import read_csv_export, store_rejects
from settlewise.warehouse_inputs import CatalogInputs, Inputs

# Warehouse tables of the nightly rebuild, with their partition columns.
WAREHOUSE_TABLES = (
    ("shop", ()),
    ("sku", ()),
    ("order", ("pay_date",)),
    ("traffic_daily", ("stat_date",)),
    ("shop_metric_posted", ("stat_date",)),
    ("shop_metric", ("stat_date",)),
)


def _counts_of(spark: SparkSession, written: dict[str, str], label: str) -> DataFrame:
    """Row counts of written tables, read back from the committed files."""
    frames = [spark.read.parquet(path).agg(F.count("*").cast("bigint").alias("row_count"))
              .select(F.lit(name).alias(label), "row_count") for name, path in written.items()]
    return reduce(DataFrame.unionByName, frames)


def _warehouse_tables(inputs: Inputs) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The conformed and derived tables with their partition columns."""
    built = {
        "shop": inputs.shop,
        "sku": inputs.sku,
        "order": inputs.orders.withColumn("pay_date", pay_date("pay_time")),
        "traffic_daily": inputs.traffic,
        "shop_metric_posted": inputs.posted,
        "shop_metric": inputs.shop_metric,
    }
    return {name: (built[name], partition_by) for name, partition_by in WAREHOUSE_TABLES}


def nightly_warehouse_refresh(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild every warehouse table from the raw exports and register them for SQL.

    Returns one row per written table with the number of rows written.
    """
    tables = _warehouse_tables(Inputs(spark, source))
    written = {name: io.write_table(rows, target, name, partition_by=by) for name, (rows, by) in tables.items()}
    io.register_warehouse(spark, {name: io.read_table(spark, target, name) for name in written})
    return _counts_of(spark, written, "table_name")


def store_warehouse(spark: SparkSession, source: str, target: str, namespace: str) -> CatalogInputs:
    """Build the warehouse tables below ``target`` and name them in ``namespace`` of the catalog."""
    catalog.store_tables(namespace, target, _warehouse_tables(Inputs(spark, source)))
    return CatalogInputs(spark, namespace)


def open_warehouse(spark: SparkSession, target: str, namespace: str) -> CatalogInputs:
    """A stored warehouse in a later session. Tables that its catalog has forgotten are named again, not rebuilt."""
    names = [name for name, _ in WAREHOUSE_TABLES]
    if not all(spark.catalog.tableExists(catalog.qualified(namespace, name)) for name in names):
        catalog.attach_tables(spark, namespace, target, names)
    return CatalogInputs(spark, namespace)


def _report_builders(inputs: Inputs) -> dict[str, DataFrame]:
    """The twelve reports by name, each in its own row order."""
    paid, posted, seen = inputs.last_pay_day, inputs.last_posted_day, inputs.last_traffic_day
    return {
        "shop_daily_quality": reports.shop_daily_quality(inputs.orders, inputs.shop),
        "channel_writeoff_rate": reports.channel_writeoff_rate(inputs.orders),
        "channel_aov": reports.channel_aov(inputs.orders),
        "refund_structure": reports.refund_structure(inputs.orders),
        "channel_shop_contribution": reports.channel_shop_contribution(inputs.orders, inputs.shop),
        "shop_quadrant": reports.shop_quadrant(inputs.posted, inputs.shop, as_of=posted),
        "q2_root_cause": reports.q2_root_cause(inputs.orders, inputs.shop, as_of=paid),
        "channel_funnel": reports.channel_funnel(inputs.traffic, inputs.orders, as_of=seen),
        "sku_price_band_effect": reports.sku_price_band_effect(inputs.orders, inputs.sku_prices, as_of=paid),
        "agreement_settlement": reports.agreement_settlement(inputs.posted, inputs.shop, as_of=posted),
        "chain_performance": reports.chain_performance(inputs.posted, inputs.shop, as_of=posted),
        "settlement_quality": reports.settlement_quality(inputs.posted, inputs.shop, as_of=posted),
    }


def stored_warehouse_reports(inputs: CatalogInputs) -> DataFrame:
    """The twelve reports answered from a stored warehouse: rows and paid money of each.

    Reports that state paid money under different names still compare, as their totals must agree
    within each window.
    """
    frames = []
    for name, df in _report_builders(inputs).items():
        money = next(c for c in ("pay_gmv", "shop_pay_gmv", "pay_gmv_30d") if c in df.columns)
        frames.append(df.agg(F.count("*").cast("bigint").alias("row_count"), money_sum(money).alias("pay_gmv_total"))
                      .select(F.lit(name).alias("report"), "row_count", "pay_gmv_total"))
    return reduce(DataFrame.unionByName, frames)


def report_export_run(spark: SparkSession, source: str, target: str, inputs: Inputs | None = None) -> DataFrame:
    """Run the twelve reports and export each as UTF-8 CSV with a header, in its row order.

    Each report is already sorted by its stated order, so the writer keeps that
    order across its ordered part files. ``inputs`` may be a stored warehouse;
    otherwise the exports in ``source`` are read. Returns one row per report with the
    number of rows exported, read back from the files.
    """
    frames = []
    for name, df in _report_builders(inputs or Inputs(spark, source)).items():
        path = io.export_report(df, f"{target.rstrip('/')}/{name}")
        frames.append(spark.read.option("header", True).csv(path).agg(F.count("*").cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, frames)


# Incremental T+1 refresh.

_DAILY_SCHEMA = ("stat_date date, shop_id bigint, orders bigint, pay_gmv decimal(18,2), "
                 "writeoff_gmv decimal(18,2), refund_amount decimal(18,2)")
_VERSION_COLUMNS = ["order_id", "created_at", "stat_date", "shop_id", "user_pay", "writeoff_gmv", "refund_amount"]


def _committed_batches(spark: SparkSession, state: str) -> list[str]:
    """Names of committed batches, oldest first."""
    fs, jpath = io._hadoop_fs(spark, state)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    return sorted(n[len("_committed_"):] for n in names if n.startswith("_committed_"))


def _batch_day(name: str) -> _dt.date:
    return _dt.date.fromisoformat(name.split("_")[0])


def _run_of(name: str) -> str:
    return name.split("_")[1]


def _applied(committed: list[str], loads: dict[_dt.date, str]) -> list[str]:
    """The committed batches that still hold, in date order: those before the first changed one.

    A batch holds while its date has the rows it was computed from and no earlier date
    was applied again after it. Run names ascend, so the latest batch of a date wins.
    """
    latest = {_batch_day(name): name for name in sorted(committed)}
    held: list[str] = []
    for day, digest in sorted(loads.items()):
        name = latest.get(day, "")
        if not name.endswith(f"_{digest}") or (held and _run_of(name) < _run_of(held[-1])):
            break
        held.append(name)
    return held


def incremental_metric_refresh(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Fold each day's order loads into the shop metric table, in load-date order.

    A batch is every ``voucher_order`` row loaded on one UTC date. The signed
    changes of all pending batches are computed in one pass over the loads
    (see ``_write_batch_changes``) and written as a change log partitioned by
    batch date; each batch's partition holds exactly the shop-days it touches.
    Batches are then committed in date order, each by its own marker file, and
    the daily totals are the sum of the committed changes. Rebates and
    settlement are recomputed from those totals, so a restated old day moves a
    rebate correctly.

    A marker names the digest of the rows it covers. If more rows arrive for a
    date that was committed before, that date and the later ones are applied
    again. A restart resumes after the last batch that still holds; change files
    that no marker names are never read.

    Returns the metric table; it equals ``build_shop_metric`` over all loaded
    rows.
    """
    state = f"{target.rstrip('/')}/incremental_state"
    raw = io.read_table(spark, source, "voucher_order")
    shop = wh.conform_shop(io.read_table(spark, source, "shop"))
    versions = raw.select(
        *_VERSION_COLUMNS[:2], pay_date("pay_time").alias("stat_date"), "shop_id", "user_pay",
        F.coalesce("writeoff_gmv", F.lit(0).cast("decimal(10,2)")).alias("writeoff_gmv"),
        F.coalesce("refund_amount", F.lit(0).cast("decimal(10,2)")).alias("refund_amount"),
        utc_date("created_at").alias("load_date"))
    # The load calendar: one small row per load date.
    row = F.xxhash64(*_VERSION_COLUMNS).cast("decimal(38,0)")
    calendar = versions.groupBy("load_date").agg(F.count("*").alias("n"), F.sum(row).alias("digest")).collect()
    loads = {r.load_date: f"{r.n:x}-{int(r.digest) % (1 << 64):016x}" for r in calendar}
    committed = _committed_batches(spark, state)
    held = _applied(committed, loads)
    todo = sorted(loads)[len(held):]
    if todo:
        number = max((int(_run_of(name).split("-")[0]) for name in committed), default=0) + 1
        run = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        _write_batch_changes(versions, todo, f"{state}/changes/run={run}")
        for day in todo:
            name = f"{day.isoformat()}_{run}_{loads[day]}"
            io.commit(spark, state, name)
            held.append(name)
    if not held:
        return wh.metric_from_daily(spark.createDataFrame([], _DAILY_SCHEMA), shop)
    path = f"{state}/shop_metric/{uuid.uuid4().hex}"
    wh.metric_from_daily(_daily_totals(spark, state, held), shop).write.parquet(path)
    return spark.read.parquet(path)


def _daily_totals(spark: SparkSession, state: str, batches: list[str]) -> DataFrame:
    """Daily totals per shop: the sum of the changes of these batches."""
    runs = sorted({_run_of(n) for n in batches})
    # An explicit schema keeps a run whose batches changed nothing readable.
    log = (spark.read.schema(_DAILY_SCHEMA + ", batch_day date, run string")
           .option("basePath", f"{state}/changes").parquet(*[f"{state}/changes/run={r}" for r in runs]))
    key = F.concat(F.col("batch_day").cast("string"), F.lit("_"), F.col("run").cast("string"))
    applied = log.where(key.isin(*[f"{_batch_day(n).isoformat()}_{_run_of(n)}" for n in batches]))
    return applied.groupBy("stat_date", "shop_id").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("pay_gmv", "writeoff_gmv", "refund_amount")],
    ).where(F.col("orders") > 0)


def _write_batch_changes(versions: DataFrame, days: list[_dt.date], path: str) -> None:
    """Signed daily changes of every pending batch, computed in one pass over the loads.

    Per order, the applied version after a batch is the newest version loaded
    on or before the batch's date: a running maximum over the order's load
    dates. A batch changes an order when its own newest version is newer than
    the one applied before it; the change adds the new version and takes the
    replaced one away. The window per order spans that order's load dates only.
    """
    per_load = versions.groupBy("order_id", "load_date").agg(
        F.max_by(F.struct(*_VERSION_COLUMNS[1:]), "created_at").alias("v"))
    before = Window.partitionBy("order_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_load.withColumn("old", F.max_by("v", "v.created_at").over(before))
    changed = ranked.where(F.col("old").isNull() | (F.col("v.created_at") > F.col("old.created_at")))
    plus = changed.select(F.col("load_date").alias("batch_day"), "v.stat_date", "v.shop_id", F.lit(1).alias("orders"),
                          F.col("v.user_pay").alias("pay_gmv"), "v.writeoff_gmv", "v.refund_amount")
    minus = changed.where(F.col("old").isNotNull()).select(
        F.col("load_date").alias("batch_day"), "old.stat_date", "old.shop_id", F.lit(-1).alias("orders"),
        (-F.col("old.user_pay")).alias("pay_gmv"), (-F.col("old.writeoff_gmv")).alias("writeoff_gmv"),
        (-F.col("old.refund_amount")).alias("refund_amount"))
    pending = plus.unionByName(minus).where(F.col("batch_day").isin(*days))
    deltas = pending.groupBy("batch_day", "stat_date", "shop_id").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("pay_gmv", "writeoff_gmv", "refund_amount")])
    deltas.write.mode("overwrite").partitionBy("batch_day").parquet(path)


def import_csv_orders(spark: SparkSession, exports: str, folder: str) -> DataFrame:
    """Load order exports that arrive as CSV files below ``exports`` into tables in ``folder``.

    Damaged records go to ``voucher_order_rejects``. Of the others, the latest of each order goes to
    ``imported_order``. Returns for each order how many ``records`` came, how many of them were
    ``damaged``, and what was loaded; nulls if all its records are damaged.
    """
    intact, damaged = read_csv_export(spark, exports, "voucher_order", folder)
    rejects = store_rejects(damaged, folder, "voucher_order")
    loaded = spark.read.parquet(io.write_table(wh.conform_orders(intact), folder, "imported_order"))
    both = intact.select("order_id", F.lit(0).alias("_bad")).unionByName(rejects.select("order_id", F.lit(1).alias("_bad")))
    counts = both.groupBy("order_id").agg(F.count("*").alias("records"), F.sum("_bad").cast("bigint").alias("damaged"))
    values = loaded.select("order_id", "channel", "user_pay", "pay_time", "refund_amount", "refund_reason", "created_at")
    return counts.join(values, "order_id", "left")
