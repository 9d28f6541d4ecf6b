"""Streaming jobs: several micro-batches, a restart from the checkpoint, and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from settlewise import jobs
from settlewise.reference_sql import reference_statements
from settlewise.sources.schemas import SHOP, TRAFFIC_LOG, VOUCHER_ORDER
from settlewise.streaming import jobs as streaming
from tests.conftest import scale

STATEMENTS = reference_statements()


def stage(table_path: str, landing: str, parts: range, n_parts: int) -> None:
    """Land slices of a table, in stored order, as separate files of a landing folder."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // n_parts)
    os.makedirs(landing, exist_ok=True)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i:05d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(landing, f"part-{i:05d}.parquet"), (mtime, mtime))


@pytest.fixture(scope="module")
def small():
    return scale("sf0.001")


def test_registered_traffic_rollup_keeps_rows_that_land_out_of_order(spark, workdir):
    def row(log_id, hour, ingested, clicks):
        at = dt.datetime.fromisoformat
        return (log_id, at(hour), 1, "live", "koc_creator", None, 10, clicks, 1, at(ingested))

    folder = os.path.join(workdir, "traffic_log.parquet")
    landed = [[row(1, "2026-02-20 10:00:00", "2026-02-20 12:00:00", 3)],
              [row(2, "2026-01-01 10:00:00", "2026-01-01 12:00:00", 5), row(1, "2026-02-20 10:00:00", "2026-02-20 12:00:00", 3)]]
    for rows in landed:
        spark.createDataFrame(rows, TRAFFIC_LOG).write.mode("append").parquet(folder)
        found = jobs.stream_traffic_rollup(spark, workdir).collect()
    assert sorted((r.stat_date.isoformat(), r.clicks) for r in found) == [("2026-01-01", 5), ("2026-02-20", 3)]


def _order(order_id, created, pay, writeoff=None, user_pay="600.00"):
    ts = dt.datetime.fromisoformat
    return (order_id, 1, 10, 7, "search", "merchant_self", None, D("700.00"), D(user_pay), 1, D("0"), D("0"),
            D(user_pay), ts(pay), 1 if writeoff else 0, ts(writeoff) if writeoff else None,
            D(user_pay) if writeoff else D("0"), 0, None, D("0"), None, ts(created))


def test_restated_order_retracts_and_restores_an_alert(spark, workdir):
    shops = os.path.join(workdir, "dims")
    os.makedirs(shops)
    spark.createDataFrame([(1, "s", "d", "b", D("80.00"), 0, 1, D("1000.00"), D("0.2000"),
                            dt.datetime(2025, 1, 1))], SHOP).write.parquet(os.path.join(shops, "shop.parquet"))
    landing = os.path.join(workdir, "landing")
    target = os.path.join(workdir, "target")
    batches = [
        [_order(1, "2025-01-01 12:00:00", "2025-01-01 10:00:00", "2025-01-01 11:00:00"),
         _order(2, "2025-01-02 12:00:00", "2025-01-02 10:00:00", "2025-01-02 11:00:00", "500.00")],
        [_order(1, "2025-01-05 12:00:00", "2025-01-01 10:00:00")],
        [_order(3, "2025-01-06 12:00:00", "2025-01-03 10:00:00", "2025-01-03 11:00:00", "700.00")],
    ]
    seen = []
    for i, rows in enumerate(batches):
        written = os.path.join(workdir, f"batch-{i}")
        spark.createDataFrame(rows, VOUCHER_ORDER).coalesce(1).write.parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        shutil.copy(os.path.join(written, part), os.path.join(landing, f"part-{i:05d}.parquet"))
        alerts = streaming.stream_rebate_alerts(spark, landing, shops, target).collect()
        seen.append([(r.stat_date.isoformat(), r.rebate_amount) for r in alerts])
    assert seen[0] == [("2025-01-02", D("5.50"))]
    assert seen[1] == []
    assert seen[2] == [("2025-01-03", D("6.00"))]
    actions = spark.read.parquet(os.path.join(target, "alert_changes")).select("action").collect()
    assert sorted(r.action for r in actions) == ["alert", "alert", "retract"]


@pytest.fixture()
def no_python_workers(spark):
    """Tasks that call Python fail, as one call for each order takes far too long on large exports."""
    spark.conf.set("spark.sql.execution.pyspark.python", "/no/such/python")
    yield
    spark.conf.unset("spark.sql.execution.pyspark.python")


def test_daily_totals_follow_newer_versions_only_and_call_no_python(spark, workdir, no_python_workers):
    first = _order(1, "2025-01-05 12:00:00", "2025-01-01 10:00:00", user_pay="600.00")
    older = _order(1, "2025-01-02 12:00:00", "2025-01-01 10:00:00", user_pay="1.00")
    newer = _order(1, "2025-01-06 12:00:00", "2025-01-03 10:00:00", user_pay="500.00")
    seen = []
    for rows in ([first, first], [older, first], [newer, _order(2, "2025-01-06 12:00:00", "2025-01-03 11:00:00", user_pay="7.00")]):
        spark.createDataFrame(rows, VOUCHER_ORDER).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        found = streaming.stream_shop_daily_gmv(spark, f"{workdir}/landing", f"{workdir}/target").collect()
        seen.append([(r.dt.isoformat(), r.orders, r.pay_gmv) for r in found])
    assert seen == [[("2025-01-01", 1, D("600.00"))]] * 2 + [[("2025-01-03", 2, D("507.00"))]]
