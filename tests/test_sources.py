"""Sources and sinks: declared schemas, defaults, versioned writes and the operator aliases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from settlewise import jobs
from settlewise.sources.conform import conform_table
from settlewise.sources.tables import read_table, write_table
from tests.compare import rows_equal
from tests.conftest import scale


def test_conform_table_fills_declared_defaults(spark):
    # A made-up export that lacks most columns and names its daily key ``date``.
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 5, "1.50")], "date date, shop_id int, pay_gmv string")
    row = conform_table(df, "shop_metric").collect()[0]
    assert row.stat_date == dt.date(2025, 1, 1) and row.shop_id == 5
    assert row.pay_gmv == D("1.50") and row.commission == D("0.00") and row.writeoff_rate == D("0.0000")
    assert row.created_at is not None
    orders = conform_table(spark.createDataFrame([(1,)], "order_id long"), "voucher_order").collect()[0]
    assert orders.quantity == 1 and orders.writeoff_status == 0 and orders.user_pay is None


def test_versioned_write_replaces_whole_table(spark, workdir):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_table(first, workdir, "t")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    write_table(second, workdir, "t")
    assert [tuple(r) for r in read_table(spark, workdir, "t").collect()] == [(3, "c")]
    # An unfinished version without its commit marker is never read.
    os.makedirs(os.path.join(workdir, "t.parquet", "v-99999999999999999999-deadbeef"))
    assert read_table(spark, workdir, "t").count() == 1


@pytest.mark.parametrize("alias,original", [
    ("label_shops", "conform_shop"), ("enrich_skus", "conform_sku"), ("settle_daily", "build_shop_metric"),
    ("top_n_concentration", "top10_shop_concentration"), ("funnel", "channel_funnel"),
    ("first_threshold_crossing", "gmv_milestone_crossing"),
])
def test_operator_aliases_match_their_reports(spark, alias, original):
    loc = scale("sf0.001")
    a = [tuple(r) for r in getattr(jobs, alias)(spark, loc).collect()]
    b = [tuple(r) for r in getattr(jobs, original)(spark, loc).collect()]
    ok, message = rows_equal(a, b)
    assert ok, message


def test_export_report_round_trip(spark):
    loc = scale("sf0.001")
    assert jobs.export_report(spark, loc).collect()[0].row_count == jobs.settlement_quality(spark, loc).count()


def test_daily_tables_are_partitioned_by_date(spark):
    stored = jobs.rollup_traffic(spark, scale("sf0.001"))
    dates = stored.select("stat_date").distinct().count()
    assert len(stored.inputFiles()) == dates
    assert all("/stat_date=" in path for path in stored.inputFiles())
