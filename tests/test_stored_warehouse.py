"""The warehouse under names in the catalog: reports read it alone, and later sessions find it."""

from __future__ import annotations

import datetime as dt

import pytest

from settlewise import jobs
from settlewise.plans import pipelines
from settlewise.sources.tables import read_table
from tests.compare import rows_equal
from tests.conftest import scale

NAMESPACE = "stored_warehouse_test"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warehouse"))
    return target, pipelines.store_warehouse(spark, scale("sf0.01"), target, NAMESPACE)


def test_reports_from_stored_tables_equal_those_from_exports(spark, stored):
    _, inputs = stored
    for name, report in pipelines._report_builders(inputs).items():
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert "voucher_order" not in plan and "traffic_log" not in plan, name
        ok, message = rows_equal([tuple(r) for r in report.collect()], [tuple(r) for r in getattr(jobs, name)(spark, scale("sf0.01")).collect()])
        assert ok, f"{name}: {message}"


def test_totals_agree_within_each_window(stored):
    totals = {r.report: r.pay_gmv_total for r in pipelines.stored_warehouse_reports(stored[1]).collect()}
    assert len(totals) == 12
    for same in (["channel_writeoff_rate", "channel_aov", "refund_structure"], ["shop_daily_quality", "channel_shop_contribution"],
                 ["shop_quadrant", "agreement_settlement", "chain_performance", "settlement_quality"]):
        assert len({totals[name] for name in same}) == 1, same


def test_thirty_day_reports_open_thirty_days_of_order_files(spark, stored):
    _, inputs = stored
    last = inputs.last_pay_day
    assert last == spark.table(f"{NAMESPACE}.`order`").agg({"pay_date": "max"}).first()[0]
    recent = pipelines._report_builders(inputs)["sku_price_band_effect"]
    scan = next(line for line in recent._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters" in line and "pay_date" in line)
    assert f">= {last - dt.timedelta(days=29)}" in scan and f"<= {last}" in scan


def test_a_later_session_names_the_tables_again(spark, stored):
    target, _ = stored
    later = spark.newSession()
    assert later.sql(f"SELECT count(*) FROM {NAMESPACE}.shop").first()[0] > 0
    spark.sql(f"DROP DATABASE {NAMESPACE} CASCADE")  # what a catalog without a metastore does at the end
    inputs = pipelines.open_warehouse(later, target, NAMESPACE)
    assert inputs.orders.count() == read_table(spark, target, "order").count()
    assert later.table(f"{NAMESPACE}.shop_metric").count() > 0
    with pytest.raises(LookupError):
        inputs.raw("voucher_order")


def test_a_new_build_replaces_the_tables(spark, workdir):
    name = "replaced_warehouse_test"
    pipelines.store_warehouse(spark, scale("sf0.001"), workdir, name)
    small = spark.table(f"{name}.`order`").count()
    pipelines.store_warehouse(spark, scale("sf0.01"), workdir, name)
    assert spark.table(f"{name}.`order`").count() == jobs.conform_orders(spark, scale("sf0.01")).count() > small
