"""Table-maintaining pipelines: resumable incremental refresh, idempotent rebuild, report export."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from settlewise import jobs
from settlewise.plans import audits, pipelines
from settlewise.plans import warehouse as wh
from settlewise.sources.schemas import SHOP, VOUCHER_ORDER
from settlewise.sources.tables import export_report, read_table
from tests.compare import rows_equal
from tests.conftest import scale


def _order(order_id, created, pay, shop=1, pay_amt="100.00", writeoff=None, refund=None):
    ts = dt.datetime.fromisoformat
    return (order_id, shop, 10, 7, "search", "merchant_self", None, D("120.00"), D(pay_amt), 1, D("0"), D("0"),
            D(pay_amt), ts(pay), 1 if writeoff else 0, ts(writeoff) if writeoff else None,
            D(pay_amt) if writeoff else None, 1 if refund else 0, ts(refund) if refund else None,
            D(pay_amt) if refund else D("0"), None, ts(created))


def _raw_folder(spark, folder, orders, shops):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(orders, VOUCHER_ORDER).write.parquet(os.path.join(folder, "voucher_order.parquet"))
    spark.createDataFrame(shops, SHOP).write.parquet(os.path.join(folder, "shop.parquet"))


def test_incremental_refresh_resumes_and_equals_full_build(spark, workdir):
    raw = os.path.join(workdir, "raw")
    shops = [(1, "a", "d", "b", D("1"), 0, 1, D("250.00"), D("0.2000"), dt.datetime(2025, 1, 1)),
             (2, None, "d", "b", D("1"), 1, 0, None, None, dt.datetime(2025, 1, 1))]
    orders = [
        _order(1, "2025-01-01 20:00:00", "2025-01-01 10:00:00"),
        _order(2, "2025-01-01 21:00:00", "2025-01-01 11:00:00", shop=2),
        _order(1, "2025-01-02 08:00:00", "2025-01-01 10:00:00", writeoff="2025-01-02 07:00:00"),
        _order(3, "2025-01-02 09:00:00", "2025-01-02 10:00:00", pay_amt="200.00", writeoff="2025-01-02 12:00:00"),
        # Made-up repeat export and a stale version loaded after a newer one.
        _order(3, "2025-01-02 09:00:00", "2025-01-02 10:00:00", pay_amt="200.00", writeoff="2025-01-02 12:00:00"),
        _order(2, "2025-01-03 08:00:00", "2025-01-01 11:00:00", shop=2, refund="2025-01-03 07:00:00"),
        _order(1, "2025-01-01 22:00:00", "2025-01-01 10:00:00"),
        _order(3, "2025-01-04 08:00:00", "2025-01-02 10:00:00", pay_amt="200.00", refund="2025-01-03 07:00:00"),
        _order(4, "2025-01-04 09:00:00", "2025-01-03 10:00:00", pay_amt="300.00", writeoff="2025-01-04 07:00:00"),
    ]
    _raw_folder(spark, raw, orders, shops)
    target = os.path.join(workdir, "target")
    early_raw = os.path.join(workdir, "early")
    _raw_folder(spark, early_raw, [o for o in orders if o[-1] < dt.datetime(2025, 1, 3)], shops)
    partial = pipelines.incremental_metric_refresh(spark, early_raw, target)
    early = {(r.shop_id, r.stat_date.isoformat()): r.rebate_amount
             for r in partial.where(F.col("rebate_amount") != 0).collect()}
    assert early == {(1, "2025-01-02"): D("1.50")}
    # A run killed before its commits leaves change files that a restart must ignore.
    half = os.path.join(target, "incremental_state", "changes", "run=000000000000", "batch_day=2025-01-03")
    os.makedirs(half)
    spark.createDataFrame([(dt.date(2025, 1, 1), 1, 5, D("999.00"), D("999.00"), D("0.00"))],
                          "stat_date date, shop_id bigint, orders bigint, pay_gmv decimal(18,2), "
                          "writeoff_gmv decimal(18,2), refund_amount decimal(18,2)").write.mode("overwrite").parquet(
        os.path.join(half, "junk"))
    final = pipelines.incremental_metric_refresh(spark, raw, target)
    inputs_orders = wh.conform_orders(read_table(spark, raw, "voucher_order"))
    expected = wh.build_shop_metric(inputs_orders, wh.conform_shop(read_table(spark, raw, "shop")))
    ok, message = rows_equal([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])
    assert ok, message
    # The refund restated on the fourth load moves the rebate to the next crossing day.
    rebates = {(r.shop_id, r.stat_date.isoformat()): r.rebate_amount
               for r in final.where(F.col("rebate_amount") != 0).collect()}
    assert rebates == {(1, "2025-01-03"): D("2.00")}
    # Running again with nothing new returns the same table.
    again = pipelines.incremental_metric_refresh(spark, raw, target)
    ok, message = rows_equal([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])
    assert ok, message


def test_registered_refresh_applies_rows_that_arrive_for_a_finished_date(spark, workdir):
    shops = [(1, "a", "d", "b", D("1"), 0, 0, None, None, dt.datetime(2025, 1, 1))]
    _raw_folder(spark, workdir, [_order(1, "2025-01-01 20:00:00", "2025-01-01 10:00:00"),
                                 _order(2, "2025-01-02 20:00:00", "2025-01-02 10:00:00")], shops)
    first = jobs.incremental_metric_refresh(spark, workdir).collect()
    assert [(r.stat_date.day, r.pay_gmv) for r in sorted(first)] == [(1, D("100.00")), (2, D("100.00"))]
    late = [_order(3, "2025-01-01 23:00:00", "2025-01-01 12:00:00", pay_amt="50.00"),
            _order(2, "2025-01-01 22:00:00", "2025-01-02 10:00:00", pay_amt="70.00")]
    spark.createDataFrame(late, VOUCHER_ORDER).write.mode("append").parquet(os.path.join(workdir, "voucher_order.parquet"))
    second = jobs.incremental_metric_refresh(spark, workdir)
    ok, message = rows_equal([tuple(r) for r in second.collect()], [tuple(r) for r in jobs.build_shop_metric(spark, workdir).collect()])
    assert ok, message
    assert [(r.stat_date.day, r.pay_gmv) for r in sorted(second.collect())] == [(1, D("150.00")), (2, D("100.00"))]


def test_exported_values_keep_their_blanks(spark, workdir):
    path = os.path.join(workdir, "report")
    export_report(spark.createDataFrame([(" a ", 1), ("b\t", 2)], "name string, n int"), path)
    read = spark.read.csv(path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(r.name for r in read.collect()) == [" a ", "b\t"]


def test_nightly_refresh_is_repeatable(spark, workdir):
    source = scale("sf0.001")
    first = {r.table_name: r.row_count for r in pipelines.nightly_warehouse_refresh(spark, source, workdir).collect()}
    second = {r.table_name: r.row_count for r in pipelines.nightly_warehouse_refresh(spark, source, workdir).collect()}
    assert first == second
    assert first["order"] == jobs.conform_orders(spark, source).count()
    assert spark.table("wh_shop_metric").count() == first["shop_metric"]
    order = read_table(spark, workdir, "order")
    assert "pay_date" in order.columns


def test_report_export_writes_ordered_csv_with_header(spark, workdir):
    source = scale("sf0.001")
    counts = {r.report: r.row_count for r in pipelines.report_export_run(spark, source, workdir).collect()}
    assert len(counts) == 12
    report = jobs.channel_writeoff_rate(spark, source)
    assert counts["channel_writeoff_rate"] == report.count()
    folder = os.path.join(workdir, "channel_writeoff_rate")
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))
    lines = []
    for part in parts:
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            content = fh.read().splitlines()
        assert content[0] == ",".join(report.columns)
        lines += content[1:]
    expected = [(r.dt.isoformat(), r.channel) for r in report.collect()]
    assert [tuple(line.split(",")[:2]) for line in lines] == expected


def test_quarantine_rows_match_audit_counts(spark):
    source = scale("sf0.01")
    inputs_orders = jobs.conform_orders(spark, source)
    raw_sku = read_table(spark, source, "sku")
    raw_shop = read_table(spark, source, "shop")
    counts = {r.rule: r.violations for r in audits.audit_orders(inputs_orders, raw_sku).collect()}
    clean, bad = audits.split_orders(inputs_orders, raw_shop, raw_sku)
    quarantined = {r.rule: r["count"] for r in bad.groupBy("rule").count().collect()}
    for rule, n in counts.items():
        assert quarantined.get(rule, 0) == n
    assert clean.count() + bad.select("order_id").distinct().count() == inputs_orders.count()


def test_data_quality_report_is_the_union_of_audits(spark):
    source = scale("sf0.001")
    report = jobs.data_quality_report(spark, source)
    parts = jobs.all_audits(spark, source)
    assert report.count() == sum(df.count() for df in parts.values())
    assert set(r.audit for r in report.select("audit").distinct().collect()) == set(parts)


def test_incremental_refresh_with_a_batch_that_changes_nothing(spark, workdir):
    raw = os.path.join(workdir, "raw")
    shops = [(1, "a", "d", "b", D("1"), 0, 0, None, None, dt.datetime(2025, 1, 1))]
    # Made-up loads: the second day only repeats the first day's export exactly.
    orders = [_order(1, "2025-01-01 20:00:00", "2025-01-01 10:00:00"),
              _order(1, "2025-01-01 20:00:00", "2025-01-01 10:00:00")]
    _raw_folder(spark, raw, orders, shops)
    target = os.path.join(workdir, "target")
    pipelines.incremental_metric_refresh(spark, raw, target)
    stale = [_order(1, "2025-01-01 20:00:00", "2025-01-01 10:00:00"),
             _order(1, "2025-01-02 01:00:00", "2025-01-01 10:00:00"),
             _order(1, "2025-01-01 19:00:00", "2025-01-01 10:00:00", pay_amt="5.00")]
    raw2 = os.path.join(workdir, "raw2")
    _raw_folder(spark, raw2, stale, shops)
    out = pipelines.incremental_metric_refresh(spark, raw2, os.path.join(workdir, "target2")).collect()
    assert [(r.stat_date.isoformat(), r.pay_gmv) for r in out] == [("2025-01-01", D("100.00"))]


def test_order_table_takes_later_exports_and_keeps_the_rest(spark, workdir):
    """The second export holds only newer rows; orders absent from it stay in the table."""
    export = spark.read.parquet(f"{scale('sf0.001')}/voucher_order.parquet")
    half = export.selectExpr("percentile_approx(created_at, 0.5)").first()[0]
    path = f"{workdir}/voucher_order.parquet"
    export.where(export.created_at <= half).write.parquet(path)
    first = jobs.conform_orders(spark, workdir).count()
    export.where(export.created_at > half).write.mode("overwrite").parquet(path)
    found = jobs.conform_orders(spark, workdir)
    want = jobs.conform_orders(spark, scale("sf0.001"))
    assert 0 < first < found.count() == want.count()
    assert found.exceptAll(want).count() == 0
