"""Physical-plan checks: pruning, pushdown, partial aggregation, and no Python on report paths."""

from __future__ import annotations

import datetime as dt

import pytest

from settlewise import jobs
from settlewise.plans import pipelines, reports
from settlewise.warehouse_inputs import WarehouseInputs
from tests.compare import rows_equal
from tests.conftest import scale

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REPORTS = ["shop_daily_quality", "channel_writeoff_rate", "channel_aov", "refund_structure",
           "channel_shop_contribution", "shop_quadrant", "q2_root_cause", "channel_funnel",
           "sku_price_band_effect", "agreement_settlement", "chain_performance", "settlement_quality",
           "build_shop_metric", "rollup_traffic", "audit_orders", "reconcile_settlement"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_on_the_jvm(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, scale("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_order_versions_are_cut_before_the_shuffle_and_columns_pruned(spark):
    plan = plan_of(jobs.channel_writeoff_rate(spark, scale("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "voucher_order" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "refund_reason" not in schema and "user_pay" in schema


def test_daily_report_aggregates_before_the_shop_join(spark):
    plan = plan_of(jobs.shop_daily_quality(spark, scale("sf0.001")))
    join_at = min(i for i, line in enumerate(plan.split("\n")) if "Join" in line)
    below = "\n".join(plan.split("\n")[join_at:])
    assert "HashAggregate" in below


def test_warehouse_reads_prune_partitions_and_match_raw(spark, workdir):
    source = scale("sf0.01")
    pipelines.nightly_warehouse_refresh(spark, source, workdir)
    wh_inputs = WarehouseInputs(spark, workdir, source)
    as_of = jobs.conform_shop_metric(spark, source).agg({"stat_date": "max"}).collect()[0][0]
    pruned = reports.settlement_quality(wh_inputs.posted, wh_inputs.shop, as_of=as_of)
    plan = plan_of(pruned)
    assert "PartitionFilters: [isnotnull(stat_date" in plan
    assert (as_of - dt.timedelta(days=29)).isoformat() in plan
    expected = jobs.settlement_quality(spark, source)
    ok, message = rows_equal([tuple(r) for r in pruned.collect()], [tuple(r) for r in expected.collect()])
    assert ok, message
    daily = reports.shop_daily_quality(wh_inputs.orders, wh_inputs.shop)
    ok, message = rows_equal([tuple(r) for r in daily.collect()],
                             [tuple(r) for r in jobs.shop_daily_quality(spark, source).collect()])
    assert ok, message
    assert "Window [row_number()" not in plan_of(daily)


@pytest.mark.parametrize("name, table, column", [("settlement_quality", "shop_metric", "stat_date"),
                                                 ("channel_funnel", "traffic_log", "stat_hour")])
def test_thirty_day_reports_filter_dates_at_the_scan(spark, name, table, column):
    plan = plan_of(getattr(jobs, name)(spark, scale("sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and f"{table}.parquet" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert f"GreaterThanOrEqual({column}," in pushed, pushed
