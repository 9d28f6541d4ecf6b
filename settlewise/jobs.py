"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler calls. Each reads the tables it needs
with their declared schemas, conforms them and returns the result DataFrame;
jobs that maintain tables also write them under the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.functions.calendar import utc_date
from settlewise.functions.numeric import rate6
from settlewise.operators import analytics, lineage, median, ranking, windows
from settlewise.plans import approximate, attribution, audits, histories, insights, models, pipelines, reports, trends
from settlewise.plans import warehouse as wh
from settlewise.session import job_dir, run_dir
from settlewise.sources import conform
from settlewise.sources import tables as io
from settlewise.streaming import jobs as streaming
from settlewise.warehouse_inputs import CatalogInputs, Inputs


# Conformed tables and derived facts.

def _kept_by_date(spark: SparkSession, location: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace the table ``name``, partitioned by ``stat_date``, and return its stored rows."""
    folder = io.write_table(rows, job_dir(spark, name, location), name, ("stat_date",))
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def conform_shop(spark: SparkSession, location: str) -> DataFrame:
    return Inputs(spark, location).shop


def conform_sku(spark: SparkSession, location: str) -> DataFrame:
    return Inputs(spark, location).sku


def conform_orders(spark: SparkSession, location: str) -> DataFrame:
    """Current orders, merged into the table ``order`` by order id; the latest export wins."""
    rows, folder = Inputs(spark, location).orders, job_dir(spark, "order", location)
    if io.is_written(spark, folder, "order"):
        before = io.read_table(spark, folder, "order").select(*rows.columns)
        merged = windows.latest_version(before.unionByName(rows), ["order_id"], "created_at")
    else:
        merged = rows
    io.write_table(merged.withColumn("pay_date", F.to_date("pay_time")), folder, "order", ("pay_date",))
    return io.read_table(spark, folder, "order").select(*rows.columns)


def conform_shop_metric(spark: SparkSession, location: str) -> DataFrame:
    return Inputs(spark, location).posted


def rollup_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Daily traffic, written as the table ``traffic_daily``."""
    return _kept_by_date(spark, location, "traffic_daily", Inputs(spark, location).traffic)


def build_shop_metric(spark: SparkSession, location: str) -> DataFrame:
    """Daily settlement of each shop, written as the table ``shop_metric``."""
    return _kept_by_date(spark, location, "shop_metric", Inputs(spark, location).shop_metric)


def derive_order_outcomes(spark: SparkSession, location: str) -> DataFrame:
    derived = wh.derive_order_outcomes(Inputs(spark, location).orders)
    return derived.select("order_id", "writeoff_status", "writeoff_gmv", "refund_status", "refund_amount",
                          "refund_reason")


def tag_promo_calendar(spark: SparkSession, location: str) -> DataFrame:
    tagged = wh.tag_promo_calendar(Inputs(spark, location).orders)
    return tagged.select("order_id", "dt", "channel", "in_super_sale", "is_boost_day")


def price_orders(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    priced = wh.price_orders(inputs.orders, inputs.sku)
    return priced.select("order_id", "merchant_discount", "platform_subsidy", "user_pay")


# The twelve reports.

def shop_daily_quality(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.shop_daily_quality(inputs.orders, inputs.shop)


def channel_writeoff_rate(spark: SparkSession, location: str) -> DataFrame:
    return reports.channel_writeoff_rate(Inputs(spark, location).orders)


def channel_aov(spark: SparkSession, location: str) -> DataFrame:
    return reports.channel_aov(Inputs(spark, location).orders)


def refund_structure(spark: SparkSession, location: str) -> DataFrame:
    return reports.refund_structure(Inputs(spark, location).orders)


def channel_shop_contribution(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.channel_shop_contribution(inputs.orders, inputs.shop)


def shop_quadrant(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.shop_quadrant(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


def q2_root_cause(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.q2_root_cause(inputs.orders, inputs.shop)


def channel_funnel(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.channel_funnel(inputs.traffic, inputs.orders, as_of=inputs.last_traffic_day)


def sku_price_band_effect(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.sku_price_band_effect(inputs.orders, inputs.raw("sku"))


def agreement_settlement(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.agreement_settlement(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


def chain_performance(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.chain_performance(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


def settlement_quality(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.settlement_quality(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


# Further analyses.

def top10_shop_concentration(spark: SparkSession, location: str) -> DataFrame:
    return insights.top10_shop_concentration(Inputs(spark, location).orders)


def sku_share_rank(spark: SparkSession, location: str) -> DataFrame:
    return insights.sku_share_rank(Inputs(spark, location).orders)


def traffic_moving_average(spark: SparkSession, location: str) -> DataFrame:
    return insights.traffic_moving_average(Inputs(spark, location).traffic)


def pay_median_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return insights.pay_median_by_channel(Inputs(spark, location).orders)


def sku_quadrant(spark: SparkSession, location: str) -> DataFrame:
    return insights.sku_quadrant(Inputs(spark, location).orders)


def shop_funnel(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return insights.shop_funnel(inputs.traffic, inputs.orders, as_of=inputs.last_traffic_day)


def user_pay_bands(spark: SparkSession, location: str) -> DataFrame:
    return insights.user_pay_bands(Inputs(spark, location).orders)


def district_segment_comparison(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return insights.district_segment_comparison(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


def outcome_delay_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return insights.outcome_delay_by_channel(Inputs(spark, location).orders)


def gmv_milestone_crossing(spark: SparkSession, location: str) -> DataFrame:
    return insights.gmv_milestone_crossing(Inputs(spark, location).shop_metric)


def creator_level_funnel(spark: SparkSession, location: str) -> DataFrame:
    return insights.creator_level_funnel(Inputs(spark, location).raw("traffic_log"))


def shop_channel_mix(spark: SparkSession, location: str) -> DataFrame:
    return insights.shop_channel_mix(Inputs(spark, location).orders)


def promo_lift(spark: SparkSession, location: str) -> DataFrame:
    return insights.promo_lift(Inputs(spark, location).orders)


def boost_day_effect(spark: SparkSession, location: str) -> DataFrame:
    return insights.boost_day_effect(Inputs(spark, location).orders)


def subsidy_cost_report(spark: SparkSession, location: str) -> DataFrame:
    return insights.subsidy_cost_report(Inputs(spark, location).orders)


def refund_reason_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return insights.refund_reason_breakdown(Inputs(spark, location).orders)


def user_repeat_rate(spark: SparkSession, location: str) -> DataFrame:
    return insights.user_repeat_rate(Inputs(spark, location).orders)


def weekly_settlement_statement(spark: SparkSession, location: str) -> DataFrame:
    """Weekly statements, also written as one partition per week under the shared folder."""
    statement = insights.weekly_settlement_statement(Inputs(spark, location).shop_metric)
    target = run_dir(spark, "weekly_settlement_statement")
    io.write_table(statement, target, "weekly_settlement_statement", partition_by=("week_start",))
    return io.read_table(spark, target, "weekly_settlement_statement").select(*statement.columns)


def agreement_target_progress(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return insights.agreement_target_progress(inputs.orders, inputs.shop,
                                              wh.rebate_crossings(inputs.orders, inputs.shop))


def unredeemed_liability(spark: SparkSession, location: str) -> DataFrame:
    return insights.unredeemed_liability(Inputs(spark, location).orders)


def sku_sales_top10(spark: SparkSession, location: str) -> DataFrame:
    return insights.sku_sales_top10(Inputs(spark, location).orders)


def daily_kpi_summary(spark: SparkSession, location: str) -> DataFrame:
    return insights.daily_kpi_summary(Inputs(spark, location).shop_metric)


def daily_voucher_backlog(spark: SparkSession, location: str) -> DataFrame:
    return insights.daily_voucher_backlog(Inputs(spark, location).orders)


def customer_retention_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return insights.customer_retention_by_channel(Inputs(spark, location).orders)


def t7_refund_rate(spark: SparkSession, location: str) -> DataFrame:
    return insights.t7_refund_rate(Inputs(spark, location).orders)


# Histories.

def order_state_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each order with its period of validity, written by load date.

    A read as of an earlier moment skips the loads after it.
    """
    history = histories.order_history(Inputs(spark, location).raw("voucher_order"))
    folder = io.write_table(history.withColumn("load_date", utc_date("valid_from")), job_dir(spark, "order_history", location),
                            "order_history", ("load_date",))
    return spark.read.schema(history.schema).parquet(folder).select(*history.columns)


def settlement_adjustment_ledger(spark: SparkSession, location: str) -> DataFrame:
    """What each settlement posting pays or claws back, written as the table ``settlement_ledger``."""
    return _kept_by_date(spark, location, "settlement_ledger", histories.settlement_ledger(Inputs(spark, location).posted_rows))


# Approximate analytics.

def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_distinct_buyers(Inputs(spark, location).orders)


def approx_pay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_pay_quantiles(Inputs(spark, location).orders)


def approx_shop_quadrant(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return approximate.approx_shop_quadrant(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


def heavy_hitter_shops(spark: SparkSession, location: str) -> DataFrame:
    return approximate.heavy_hitter_shops(Inputs(spark, location).orders)


# Clicks and the orders they earn.

def _credited_orders(spark: SparkSession, location: str, inputs: Inputs) -> DataFrame:
    """All current orders with the click that earned each, written as the table ``credited_order``."""
    rows = attribution.credited_orders(inputs.orders, inputs.clicks)
    folder = job_dir(spark, "credited_order", location)
    io.write_table(rows.withColumn("pay_date", F.to_date("pay_time")), folder, "credited_order", ("pay_date",))
    return io.read_table(spark, folder, "credited_order")


def creator_scorecard(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return attribution.creator_scorecard(_credited_orders(spark, location, inputs), inputs.clicks)


def sku_funnel(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return attribution.sku_funnel(attribution.credited_orders(inputs.orders, inputs.clicks), inputs.clicks)


# Trends and shifts.

def settlement_aging(spark: SparkSession, location: str) -> DataFrame:
    return trends.settlement_aging(Inputs(spark, location).posted)


def refund_reason_trend(spark: SparkSession, location: str) -> DataFrame:
    return trends.refund_reason_trend(Inputs(spark, location).orders)


def agreement_forecast(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return trends.agreement_forecast(inputs.orders, inputs.shop)


def outcome_curve_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return trends.outcome_curve_by_channel(Inputs(spark, location).orders)


def redemption_rate_bridge(spark: SparkSession, location: str) -> DataFrame:
    return trends.redemption_rate_bridge(Inputs(spark, location).orders)


def shop_gmv_alerts(spark: SparkSession, location: str) -> DataFrame:
    return trends.shop_gmv_alerts(Inputs(spark, location).orders)


def quadrant_migration(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return trends.quadrant_migration(inputs.posted, inputs.shop, inputs.last_posted_day)


# Learned analyses.

def refund_risk_model(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return models.refund_risk_model(inputs.orders, inputs.sku, inputs.shop,
                                    model_dir=run_dir(spark, "refund_risk_model"))


def shop_kmeans_segments(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return models.shop_kmeans_segments(inputs.posted, inputs.shop, as_of=inputs.last_posted_day)


def gmv_forecast(spark: SparkSession, location: str) -> DataFrame:
    return models.gmv_forecast(Inputs(spark, location).shop_metric)


# Audits.

def _raw_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return io.read_raw(spark, location)


def audit_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    return audits.audit_primary_keys(_raw_tables(spark, location))


def audit_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return audits.audit_foreign_keys(_raw_tables(spark, location))


def audit_columns(spark: SparkSession, location: str) -> DataFrame:
    return audits.audit_columns(_raw_tables(spark, location))


def audit_orders(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return audits.audit_orders(inputs.orders, inputs.raw("sku"))


def reconcile_settlement(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return audits.reconcile_settlement(inputs.shop_metric, inputs.posted)


def all_audits(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {
        "audit_primary_keys": audit_primary_keys(spark, location),
        "audit_foreign_keys": audit_foreign_keys(spark, location),
        "audit_columns": audit_columns(spark, location),
        "audit_orders": audit_orders(spark, location),
        "reconcile_settlement": reconcile_settlement(spark, location),
    }


def data_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """All audits in one report, also added to a table partitioned by report date.

    Each run keeps its rows under a ``run_id`` of its own, so earlier days, and earlier
    runs of the same day, stay as they were.
    """
    report = audits.data_quality_report(all_audits(spark, location))
    folder, run_id = job_dir(spark, "data_quality_report", location), uuid.uuid4().hex
    dated = report.withColumns({"run_id": F.lit(run_id), "report_date": F.current_date()})
    dated.coalesce(1).write.mode("append").partitionBy("report_date").parquet(folder)
    return spark.read.parquet(folder).where(F.col("run_id") == run_id).select(*report.columns)


def quarantine_bad_orders(spark: SparkSession, location: str) -> DataFrame:
    """Clean orders to the order table, failing orders with their rules to a quarantine table."""
    inputs = Inputs(spark, location)
    clean, bad = audits.split_orders(inputs.orders, inputs.raw("shop"), inputs.raw("sku"))
    target = job_dir(spark, "order_quarantine", location)
    io.write_table(bad, target, "order_quarantine")
    io.write_table(clean.withColumn("pay_date", F.to_date("pay_time")), job_dir(spark, "order", location), "order", partition_by=("pay_date",))
    return io.read_table(spark, target, "order_quarantine")


# Pipelines.

def nightly_warehouse_refresh(spark: SparkSession, location: str) -> DataFrame:
    return pipelines.nightly_warehouse_refresh(spark, location, job_dir(spark, "warehouse", location))


def _stored_warehouse(spark: SparkSession, location: str) -> CatalogInputs:
    """The warehouse of one source, stored anew under a namespace of its own."""
    folder = job_dir(spark, "warehouse", location)
    return pipelines.store_warehouse(spark, location, folder, f"warehouse_{folder.rsplit('/', 1)[1]}")


def stored_warehouse_reports(spark: SparkSession, location: str) -> DataFrame:
    """Store the warehouse under a lasting namespace and answer the twelve reports from it alone."""
    return pipelines.stored_warehouse_reports(_stored_warehouse(spark, location))


def incremental_metric_refresh(spark: SparkSession, location: str) -> DataFrame:
    return pipelines.incremental_metric_refresh(spark, location, job_dir(spark, "incremental_metric_refresh", location))


def report_export_run(spark: SparkSession, location: str) -> DataFrame:
    """Export the twelve reports from the stored warehouse; a finished run becomes the current one."""
    folder, version = job_dir(spark, "reports", location), io.new_version()
    exported = pipelines.report_export_run(spark, location, f"{folder}/{version}", _stored_warehouse(spark, location))
    io.commit(spark, folder, version)
    return exported


# Streaming.

def stream_order_state_upsert(spark: SparkSession, location: str) -> DataFrame:
    return streaming.stream_order_state_upsert(spark, streaming.table_glob(location, "voucher_order"),
                                               job_dir(spark, "stream_order_state_upsert", location))


def stream_shop_daily_gmv(spark: SparkSession, location: str) -> DataFrame:
    return streaming.stream_shop_daily_gmv(spark, streaming.table_glob(location, "voucher_order"),
                                           job_dir(spark, "stream_shop_daily_gmv", location))


def stream_rebate_alerts(spark: SparkSession, location: str) -> DataFrame:
    return streaming.stream_rebate_alerts(spark, streaming.table_glob(location, "voucher_order"), location,
                                          job_dir(spark, "stream_rebate_alerts", location))


def stream_traffic_rollup(spark: SparkSession, location: str) -> DataFrame:
    return streaming.stream_traffic_rollup(spark, streaming.table_glob(location, "traffic_log"),
                                           job_dir(spark, "stream_traffic_rollup", location))


def stream_hourly_funnel(spark: SparkSession, location: str) -> DataFrame:
    return streaming.stream_hourly_funnel(spark, streaming.table_glob(location, "traffic_log"),
                                          job_dir(spark, "stream_hourly_funnel", location))


def stream_late_order_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return streaming.stream_late_order_quarantine(spark, streaming.table_glob(location, "voucher_order"),
                                                  job_dir(spark, "stream_late_order_quarantine", location))


# The generic operators and sources, each applied to the given tables.

def read_table(spark: SparkSession, location: str) -> DataFrame:
    """The order export scanned with its declared schema."""
    return io.read_table(spark, location, "voucher_order")


def conform_table(spark: SparkSession, location: str) -> DataFrame:
    """The order export cast to its declared schema, defaults filled for absent columns."""
    return conform.conform_table(spark.read.parquet(io.table_path(location, "voucher_order")), "voucher_order")


def register_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Register the conformed tables as SQL views and count each view's rows through SQL."""
    inputs = Inputs(spark, location)
    views = io.register_warehouse(spark, {"shop": inputs.shop, "sku": inputs.sku, "order": inputs.orders,
                                          "traffic_daily": inputs.traffic, "shop_metric_posted": inputs.posted})
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {v}" for v in views))


def write_table(spark: SparkSession, location: str) -> DataFrame:
    """Write the order fact partitioned by pay date as a committed version, and read it back."""
    orders = Inputs(spark, location).orders
    target = run_dir(spark, "write_table")
    io.write_table(orders.withColumn("pay_date", F.to_date("pay_time")), target, "order", partition_by=("pay_date",))
    return io.read_table(spark, target, "order").select(*orders.columns)


def export_report(spark: SparkSession, location: str) -> DataFrame:
    """Export the settlement-quality report as CSV and read the file back with its header."""
    report = settlement_quality(spark, location)
    path = run_dir(spark, "export_report")
    io.export_report(report, path)
    return spark.read.option("header", True).csv(path).agg(F.count("*").cast("bigint").alias("row_count"))


def label_shops(spark: SparkSession, location: str) -> DataFrame:
    return wh.label_shops(Inputs(spark, location).raw("shop"))


def enrich_skus(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return wh.enrich_skus(inputs.raw("sku"), inputs.raw("shop"))


def rollup_shop_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily paid, redeemed and refunded sums per shop with unrounded commission and fee."""
    daily = wh.rollup_shop_daily(Inputs(spark, location).orders)
    return daily.withColumns({
        "commission": (F.col("writeoff_gmv") * wh._dec(wh.COMMISSION_RATE)).cast("decimal(22,5)"),
        "payment_fee": (F.col("writeoff_gmv") * wh._dec(wh.PAYMENT_FEE_RATE)).cast("decimal(22,5)"),
    })


def post_rebates(spark: SparkSession, location: str) -> DataFrame:
    """Daily running redemptions per shop and the unrounded rebate on the crossing day."""
    inputs = Inputs(spark, location)
    posted = wh.post_rebates(wh.rollup_shop_daily(inputs.orders), inputs.shop)
    return posted.select("stat_date", "shop_id", F.col("cum_writeoff_gmv").cast("decimal(18,2)").alias("cum_writeoff_gmv"),
                         "rebate_posted", F.col("rebate_amount").cast("decimal(28,9)").alias("rebate_amount"))


def settle_daily(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return wh.settle_daily(wh.post_rebates(wh.rollup_shop_daily(inputs.orders), inputs.shop))


def trailing_window(spark: SparkSession, location: str) -> DataFrame:
    """Current orders paid in the 30 days ending at the latest pay date."""
    dated = wh.with_pay_date(Inputs(spark, location).orders)
    return windows.trailing_window(dated, "dt", 30).select("order_id", "dt")


def moving_average(spark: SparkSession, location: str) -> DataFrame:
    """Seven-row moving average of each shop's daily paid money."""
    daily = wh.rollup_shop_daily(Inputs(spark, location).orders)
    return windows.moving_average(daily, ["shop_id"], "stat_date", ["pay_gmv"]).select(
        "shop_id", "stat_date", "pay_gmv", "pay_gmv_ma7")


def ratio_of_sums(spark: SparkSession, location: str) -> DataFrame:
    """Redemption and refund rates of current orders per channel, as ratios of sums."""
    return analytics.ratio_of_sums(Inputs(spark, location).orders, ["channel"], {
        "writeoff_rate": ("writeoff_gmv", "user_pay"), "refund_rate": ("refund_amount", "user_pay")}).select(
        "channel", "sum_user_pay", "writeoff_rate", "refund_rate")


def share_and_rank(spark: SparkSession, location: str) -> DataFrame:
    """Each shop's share and rank of its channel's daily paid money, all shops included."""
    per_shop = wh.with_pay_date(Inputs(spark, location).orders).groupBy("dt", "channel", "shop_id").agg(
        F.sum("user_pay").cast("decimal(18,2)").alias("gmv"))
    return ranking.share_and_rank(per_shop, ["dt", "channel"], "gmv").select(
        "dt", "channel", "shop_id", "gmv", "group_total", "share", "rank")


def top_n_concentration(spark: SparkSession, location: str) -> DataFrame:
    return insights.top10_shop_concentration(Inputs(spark, location).orders)


def exact_median(spark: SparkSession, location: str) -> DataFrame:
    """Exact median customer payment per channel over all current orders."""
    return median.exact_median(Inputs(spark, location).orders, "user_pay", ["channel"], name="median_user_pay")


def median_quadrant(spark: SparkSession, location: str) -> DataFrame:
    """Shops split at the medians of their 30-day paid money and redemption rate, from orders."""
    dated = wh.with_pay_date(Inputs(spark, location).orders)
    per_shop = windows.trailing_window(dated, "dt", 30).groupBy("shop_id").agg(
        F.sum("user_pay").cast("decimal(18,2)").alias("pay_gmv_30d"),
        F.sum("writeoff_gmv").cast("decimal(18,2)").alias("_w"))
    rated = per_shop.withColumn("writeoff_rate_30d", rate6("_w", "pay_gmv_30d"))
    out = median.median_quadrant(lineage.materialize(rated), "pay_gmv_30d", "writeoff_rate_30d")
    return out.select("shop_id", "pay_gmv_30d", "writeoff_rate_30d", "quadrant")


def funnel(spark: SparkSession, location: str) -> DataFrame:
    inputs = Inputs(spark, location)
    return reports.channel_funnel(inputs.traffic, inputs.orders, as_of=inputs.last_traffic_day)


def band(spark: SparkSession, location: str) -> DataFrame:
    """Current orders per deal-price band of the order's own price."""
    banded = Inputs(spark, location).orders.withColumn(
        "deal_price_band", analytics.band("deal_price", reports.PRICE_BAND_EDGES, reports.PRICE_BAND_LABELS))
    return banded.groupBy("deal_price_band").agg(F.count("*").alias("orders"))


def segment_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Thirty-day settlement KPIs by cuisine."""
    inputs = Inputs(spark, location)
    seg = reports.segment_comparison(inputs.posted, inputs.shop, "biz_type", as_of=inputs.last_posted_day)
    return seg.select("biz_type", "shop_cnt", "pay_gmv_30d", "writeoff_rate_30d", "settlement_rate_by_gmv",
                      "platform_take_rate")


def event_delay(spark: SparkSession, location: str) -> DataFrame:
    """Per shop: orders not yet redeemed and mean days from payment to redemption."""
    dated = wh.with_pay_date(Inputs(spark, location).orders)
    return analytics.event_delay(dated, ["shop_id"], "dt", "writeoff_time", "unredeemed_orders", "avg_writeoff_days")


def first_threshold_crossing(spark: SparkSession, location: str) -> DataFrame:
    return insights.gmv_milestone_crossing(Inputs(spark, location).shop_metric)
