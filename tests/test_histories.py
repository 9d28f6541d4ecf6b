"""Order versions, the settlement ledger and the daily sweeps, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from settlewise import jobs
from settlewise.operators.windows import daily_balance
from settlewise.plans import histories, insights
from settlewise.plans import warehouse as wh
from settlewise.sources.schemas import SHOP_METRIC, VOUCHER_ORDER
from tests.compare import rows_equal
from tests.conftest import scale

DAY = dt.date.fromisoformat
TIME = dt.datetime.fromisoformat


def order(order_id, pay, loaded="2026-01-31 00:00:00", shop=1, user=7, channel="search", pays="10.00", redeemed=None, refunded=None):
    """A made-up order export."""
    at = [x and TIME(x) for x in (redeemed, refunded)]
    return (order_id, shop, 10, user, channel, "merchant_self", None, D("12"), D("10"), None, None, None, D(pays), TIME(pay),
            int(bool(redeemed)), at[0], None, int(bool(refunded)), at[1], D(pays) if refunded else None, None, TIME(loaded))


def orders_of(spark, rows):
    return wh.conform_orders(spark.createDataFrame(rows, VOUCHER_ORDER))


def tuples(df):
    return [tuple(row) for row in df.collect()]


def test_versions_follow_each_other(spark):
    rows = [order(1, "2026-01-01 10:00:00", "2026-01-03 00:00:00", redeemed="2026-01-02 09:00:00"), order(1, "2026-01-01 10:00:00", "2026-01-01 12:00:00"),
            order(1, "2026-01-01 10:00:00", "2026-01-01 12:00:00"), order(2, "2026-01-02 10:00:00", "2026-01-02 12:00:00")]
    history = histories.order_history(spark.createDataFrame(rows, VOUCHER_ORDER))
    found = tuples(history.select("order_id", "version", "valid_from", "valid_to", "is_current", "writeoff_status", "quantity").orderBy("order_id", "version"))
    first, second, other = (TIME(x) for x in ("2026-01-01 12:00:00", "2026-01-03 00:00:00", "2026-01-02 12:00:00"))
    assert found == [(1, 1, first, second, False, 0, 1), (1, 2, second, None, True, 1, 1), (2, 1, other, None, True, 0, 1)]
    for moment, known in [("2026-01-01 11:59:59", []), ("2026-01-01 12:00:00", [(1, 0)]), ("2026-01-02 23:00:00", [(1, 0), (2, 0)]), ("2026-01-03 00:00:00", [(1, 1), (2, 0)])]:
        assert sorted(tuples(histories.orders_as_of(history, moment).select("order_id", "writeoff_status"))) == known


def test_history_agrees_with_current_orders_at_any_time(spark):
    location = scale("sf0.01")
    history = jobs.order_state_history(spark, location)
    raw = jobs.read_table(spark, location)
    for moment in ["2026-02-10 00:00:00", "2027-01-01 00:00:00"]:
        then = histories.orders_as_of(history, moment)
        ok, message = rows_equal(tuples(then.select(*sorted(then.columns))), tuples(wh.conform_orders(raw.where(F.col("created_at") <= moment)).select(*sorted(then.columns))))
        assert ok, message
    overlapping = history.alias("a").join(history.alias("b"), "order_id").where(
        "a.version < b.version and (a.valid_to is null or a.valid_to > b.valid_from)")
    assert overlapping.isEmpty()


def test_revisions_pay_the_difference(spark):
    def posting(day, shop, amount, at):
        return (DAY(day), shop, *[None] * 6, amount and D(amount), None, None, TIME(at))

    names = [f.name for f in SHOP_METRIC]
    assert names[:2] == ["stat_date", "shop_id"] and names[8] == "settlement_amount" and names[-1] == "created_at"
    rows = [posting("2026-01-01", 1, "100.00", "2026-01-02 08:00:00"), posting("2026-01-01", 1, "100.00", "2026-01-02 08:00:00"),
            posting("2026-01-02", 1, "5.00", "2026-01-03 08:00:00"), posting("2026-01-01", 1, "80.00", "2026-01-04 08:00:00"),
            posting("2026-01-01", 1, "80.00", "2026-01-05 08:00:00"), posting("2026-01-01", 2, None, "2026-01-02 08:00:00")]
    ledger = histories.settlement_ledger(spark.createDataFrame(rows, SHOP_METRIC))
    found = tuples(ledger.orderBy("shop_id", "posted_at").select("shop_id", "stat_date", "posting_no", "adjustment", "balance"))
    assert found == [(1, DAY("2026-01-01"), 1, D("100.00"), D("100.00")), (1, DAY("2026-01-02"), 1, D("5.00"), D("105.00")),
                     (1, DAY("2026-01-01"), 2, D("-20.00"), D("85.00")), (1, DAY("2026-01-01"), 3, D("0.00"), D("85.00")), (2, DAY("2026-01-01"), 1, D("0.00"), D("0.00"))]


def test_adjustments_add_up_to_the_current_statements(spark):
    location = scale("sf0.01")
    ledger = jobs.settlement_adjustment_ledger(spark, location)
    added = ledger.groupBy("stat_date", "shop_id").agg(F.sum("adjustment").cast("decimal(14,2)"))
    posted = jobs.conform_shop_metric(spark, location).select("stat_date", "shop_id", "settlement_amount")
    ok, message = rows_equal(tuples(added), tuples(posted))
    assert ok, message


def test_daily_balance_fills_quiet_days(spark):
    changes = spark.createDataFrame([("a", DAY("2026-01-01"), 2, 5), ("a", DAY("2026-01-04"), -1, 0), ("b", DAY("2026-01-03"), 1, 1), ("b", DAY("2026-01-09"), 4, 4)],
                                    "k string, d date, held int, came int")
    last = spark.createDataFrame([(DAY("2026-01-05"),)], "d date")
    found = sorted((k, d.day, held, came) for k, d, held, came in tuples(daily_balance(changes, ["k"], "d", ["held"], last)))
    assert found == [("a", 1, 2, 5), ("a", 2, 2, 0), ("a", 3, 2, 0), ("a", 4, 1, 0), ("a", 5, 1, 0), ("b", 3, 1, 1), ("b", 4, 1, 0), ("b", 5, 1, 0)]


def test_backlog_counts_open_vouchers_day_by_day(spark):
    rows = [order(1, "2026-01-01 10:00:00", redeemed="2026-01-03 09:00:00"), order(2, "2026-01-01 10:00:00", redeemed="2026-01-01 11:00:00"),
            order(3, "2026-01-02 10:00:00", redeemed="2026-01-09 00:00:00", refunded="2026-01-04 00:00:00", pays="2.50"),
            order(4, "2026-01-03 10:00:00", refunded="2026-01-02 10:00:00"), order(5, "2026-01-05 10:00:00", shop=2)]
    found = {(s, d.day): rest for s, d, *rest in tuples(insights.daily_voucher_backlog(orders_of(spark, rows)))}
    assert found == {(1, 1): [2, 1, D("10.00")], (1, 2): [1, 2, D("12.50")], (1, 3): [1, 1, D("2.50")], (1, 4): [0, 0, D("0.00")],
                     (1, 5): [0, 0, D("0.00")], (2, 5): [1, 1, D("10.00")]}
    assert insights.daily_voucher_backlog(orders_of(spark, rows).where("false")).isEmpty()


def test_retention_has_every_week(spark):
    rows = [order(2, "2026-01-05 10:00:00", user=1, channel="live"), order(1, "2026-01-05 10:00:00", user=1), order(3, "2026-01-19 10:00:00", user=1, channel="live"),
            order(4, "2026-01-11 23:00:00", user=2), order(5, "2026-01-12 00:00:00", user=3, channel="live"), order(6, "2026-01-28 00:00:00", user=None)]
    found = {(w.day, c, n): (total, back, share) for w, c, n, total, back, share in tuples(insights.customer_retention_by_channel(orders_of(spark, rows)))}
    assert found == {(5, "search", 0): (2, 2, D("1.0000")), (5, "search", 1): (2, 0, D("0.0000")), (5, "search", 2): (2, 1, D("0.5000")),
                     (12, "live", 0): (1, 1, D("1.0000")), (12, "live", 1): (1, 0, D("0.0000"))}


def test_early_refunds(spark):
    rows = [order(1, "2026-01-01 23:59:00", refunded="2026-01-08 23:00:00"), order(2, "2026-01-01 23:59:00", refunded="2026-01-09 00:00:00"),
            order(3, "2026-01-01 08:00:00", refunded="2026-01-02 00:00:00", redeemed="2026-01-02 00:00:00"), order(4, "2026-01-02 08:00:00"), order(5, "2026-01-08 08:00:00")]
    assert tuples(insights.t7_refund_rate(orders_of(spark, rows))) == [(DAY("2026-01-01"), "search", 3, D("30.00"), 1, D("10.00"), D("0.3333"))]
