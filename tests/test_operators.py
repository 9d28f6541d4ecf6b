"""Hand-computed cases for the operators and warehouse rules, on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from settlewise.operators.analytics import band, event_delay, first_threshold_crossing, funnel, ratio_of_sums
from settlewise.operators.ranking import global_dense_rank, share_and_rank, top_n_concentration
from settlewise.operators.windows import latest_version, moving_average, trailing_window
from settlewise.plans import reports
from settlewise.plans import warehouse as wh
from settlewise.sources.schemas import SHOP, SKU, VOUCHER_ORDER


def day(d: str) -> dt.date:
    return dt.date.fromisoformat(d)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def order_row(order_id, **kw):
    base = dict(order_id=order_id, shop_id=1, sku_id=10, user_id=7, channel="search", account_type="merchant_self",
                creator_level=None, original_price=D("150.00"), deal_price=D("100.00"), quantity=1,
                merchant_discount=D("0.00"), platform_subsidy=D("0.00"), user_pay=D("100.00"),
                pay_time=ts("2025-01-01 10:00:00"), writeoff_status=None, writeoff_time=None,
                writeoff_gmv=D("0.00"), refund_status=None, refund_time=None, refund_amount=D("0.00"),
                refund_reason=None, created_at=ts("2025-01-01 10:00:00"))
    base.update(kw)
    return tuple(base[f.name] for f in VOUCHER_ORDER.fields)


def shop_row(shop_id, **kw):
    base = dict(shop_id=shop_id, shop_name=f"s{shop_id}", district="d", biz_type="b", avg_price=D("80.00"),
                is_chain=0, has_agreement=0, agreement_target=None, agreement_rebate_rate=None,
                created_at=ts("2025-01-01 00:00:00"))
    base.update(kw)
    return tuple(base[f.name] for f in SHOP.fields)


def sku_row(sku_id, **kw):
    base = dict(sku_id=sku_id, shop_id=1, sku_name="n", sku_type="t", category="c", original_price=D("150.00"),
                deal_price=D("100.00"), exclusive_flag=0, lowest_price_flag=0, is_activity_sku=1,
                platform_subsidy_cap=D("15.00"), merchant_discount_rate=D("0.1500"), created_at=ts("2025-01-01 00:00:00"))
    base.update(kw)
    return tuple(base[f.name] for f in SKU.fields)


def test_price_in_sale_outside_sale_and_floor(spark):
    orders = spark.createDataFrame([
        order_row(1, pay_time=ts("2025-01-01 10:00:00")),
        order_row(2, pay_time=ts("2025-01-09 10:00:00"), platform_subsidy=D("4.20")),
        order_row(3, pay_time=ts("2025-01-09 11:00:00"), sku_id=11, deal_price=D("10.00"),
                  platform_subsidy=D("8.00")),
    ], VOUCHER_ORDER)
    skus = spark.createDataFrame([sku_row(10), sku_row(11, merchant_discount_rate=D("0.3000"),
                                                        is_activity_sku=0, platform_subsidy_cap=D("9.00"))], SKU)
    priced = {r.order_id: r for r in wh.price_orders(wh.conform_orders(orders), skus).collect()}
    assert (priced[1].merchant_discount, priced[1].platform_subsidy, priced[1].user_pay) == (D("15.00"), D("15.00"), D("70.00"))
    assert priced[2].user_pay == D("80.80")
    assert priced[3].user_pay == D("0.01")


def test_sale_calendar_edges(spark):
    rows = [order_row(i, pay_time=ts(f"{d} 09:00:00")) for i, d in
            enumerate(["2025-01-01", "2025-01-07", "2025-01-08", "2025-01-30", "2025-01-31"])]
    tagged = wh.tag_promo_calendar(wh.conform_orders(spark.createDataFrame(rows, VOUCHER_ORDER)))
    got = {r.dt.isoformat(): r.in_super_sale for r in tagged.collect()}
    assert got == {"2025-01-01": True, "2025-01-07": True, "2025-01-08": False, "2025-01-30": False,
                   "2025-01-31": True}


def test_rebate_posts_once_on_cumulative_crossing(spark):
    daily = spark.createDataFrame(
        [(day("2025-01-01"), 1, D("600.00"), D("600.00"), D("0.00")),
         (day("2025-01-02"), 1, D("500.00"), D("500.00"), D("0.00")),
         (day("2025-01-03"), 1, D("700.00"), D("700.00"), D("0.00"))],
        "stat_date date, shop_id bigint, pay_gmv decimal(18,2), writeoff_gmv decimal(18,2), refund_amount decimal(18,2)")
    shop = wh.conform_shop(spark.createDataFrame(
        [shop_row(1, has_agreement=1, agreement_target=D("1000.00"), agreement_rebate_rate=D("0.2000"))], SHOP))
    out = {r.stat_date.isoformat(): r for r in wh.metric_from_daily(daily, shop).collect()}
    assert [out[d].rebate_amount for d in sorted(out)] == [D("0.00"), D("5.50"), D("0.00")]
    assert out["2025-01-02"].settlement_amount == D("490.00")


def test_no_usable_target_posts_no_rebate(spark):
    daily = spark.createDataFrame(
        [(day("2025-01-01"), 1, D("900.00"), D("900.00"), D("0.00")),
         (day("2025-01-01"), 2, D("900.00"), D("900.00"), D("0.00"))],
        "stat_date date, shop_id bigint, pay_gmv decimal(18,2), writeoff_gmv decimal(18,2), refund_amount decimal(18,2)")
    shop = wh.conform_shop(spark.createDataFrame(
        [shop_row(1, has_agreement=1, agreement_target=None, agreement_rebate_rate=D("0.2000")),
         shop_row(2, has_agreement=1, agreement_target=D("0.00"), agreement_rebate_rate=D("0.2000"))], SHOP))
    assert {r.rebate_amount for r in wh.metric_from_daily(daily, shop).collect()} == {D("0.00")}


def test_negative_settlement_of_a_refund(spark):
    orders = spark.createDataFrame([order_row(1, user_pay=D("80.00"), refund_status=1,
                                              refund_time=ts("2025-01-02 10:00:00"), refund_amount=D("80.00"))],
                                   VOUCHER_ORDER)
    shop = wh.conform_shop(spark.createDataFrame([shop_row(1)], SHOP))
    row = wh.build_shop_metric(wh.conform_orders(orders), shop).collect()[0]
    assert row.settlement_amount == D("-80.00") and row.refund_rate == D("1.0000")


def test_latest_version_keeps_newest_export(spark):
    orders = spark.createDataFrame([
        order_row(1, created_at=ts("2025-01-01 10:00:00"), channel=" Search "),
        order_row(1, created_at=ts("2025-01-03 10:00:00"), writeoff_time=ts("2025-01-02 12:00:00")),
        order_row(1, created_at=ts("2025-01-03 10:00:00"), writeoff_time=ts("2025-01-02 12:00:00")),
        order_row(2, quantity=None, merchant_discount=None),
    ], VOUCHER_ORDER)
    got = {r.order_id: r for r in wh.conform_orders(orders).collect()}
    assert got[1].writeoff_time is not None and got[1].channel == "search"
    assert got[2].quantity == 1 and got[2].merchant_discount == D("0.00")
    assert latest_version(orders, ["order_id"], "created_at").count() == 2


def test_trailing_window_edge(spark):
    df = spark.createDataFrame([(day("2025-03-01"),), (day("2025-01-31"),), (day("2025-01-30"),)], "d date")
    assert sorted(r.d.isoformat() for r in trailing_window(df, "d").collect()) == ["2025-01-31", "2025-03-01"]
    assert trailing_window(df, "d", as_of="2025-01-31").count() == 2
    assert trailing_window(df.where("false"), "d").count() == 0


def test_moving_average_spans_gaps(spark):
    df = spark.createDataFrame([(1, day("2025-01-01"), D("10.00")), (1, day("2025-01-20"), D("30.00"))],
                               "k int, d date, v decimal(18,2)")
    got = [r.v_ma7 for r in moving_average(df, ["k"], "d", ["v"]).orderBy("d").collect()]
    assert got == [10.0, 20.0]


def test_zero_gmv_rates(spark):
    orders = spark.createDataFrame([order_row(1, user_pay=D("0.00"))], VOUCHER_ORDER)
    shop = wh.conform_shop(spark.createDataFrame([shop_row(1)], SHOP))
    daily = reports.shop_daily_quality(wh.conform_orders(orders), shop).collect()[0]
    assert daily.writeoff_rate == D("0")
    posted = spark.createDataFrame([(day("2025-01-01"), 1, *[D("0.00")] * 7, D("0"), D("0"))],
                                   "stat_date date, shop_id bigint, pay_gmv decimal(14,2), writeoff_gmv decimal(14,2), "
                                   "refund_amount decimal(14,2), commission decimal(14,2), payment_fee decimal(14,2), "
                                   "rebate_amount decimal(14,2), settlement_amount decimal(14,2), "
                                   "writeoff_rate decimal(5,4), refund_rate decimal(5,4)")
    row = reports.settlement_quality(posted, shop).collect()[0]
    assert row.writeoff_rate_30d is None and row.platform_take_rate is None


def test_double_rounding_of_money_ratio(spark):
    df = spark.createDataFrame([(1, D("150.27"), D("31637.24"))], "k int, fee decimal(18,2), gmv decimal(18,2)")
    row = ratio_of_sums(df, ["k"], {"fee_rate": ("fee", "gmv")}).collect()[0]
    assert row.fee_rate == D("0.0048")


def test_rank_ties_and_lagged_share(spark):
    df = spark.createDataFrame([(1, 1, D("10.00")), (1, 2, D("10.00")), (1, 3, D("5.00"))],
                               "g int, shop int, v decimal(18,2)")
    assert sorted(r["rank"] for r in share_and_rank(df, ["g"], "v").collect()) == [1, 1, 3]
    orders = spark.createDataFrame(
        [order_row(i, shop_id=i, user_pay=D(21 - i)) for i in range(1, 21)], VOUCHER_ORDER)
    shop = wh.conform_shop(spark.createDataFrame([shop_row(i) for i in range(1, 21)], SHOP))
    rows = reports.channel_shop_contribution(wh.conform_orders(orders), shop).collect()
    by_pos = {r.channel_rank: r.top10_channel_gmv_share for r in rows}
    assert all(by_pos[p] is None for p in range(1, 10))
    assert by_pos[10] == D("0.095238") and by_pos[19] == D("0.738095")
    per_shop = spark.createDataFrame([(1, i, D(21 - i)) for i in range(1, 21)], "g int, shop int, v decimal(18,2)")
    assert top_n_concentration(per_shop, ["g"], "v", "shop").collect()[0].top_share == D("0.738095")


def test_global_dense_rank_keeps_null_keys_without_exchange_reuse(spark):
    df = spark.range(20000).select("id", F.expr("if(id % 100 = 0, null, id % 5000)").alias("k")).repartition(8)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_dense_rank(df, [("k", True)], "r", partitions=7).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(got) == 20000 and got.r.nunique() == got.r.max() == 4951
    assert set(got.r[got.k.isna()]) == {1}


def test_global_dense_rank_matches_window(spark):
    import random
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 4), rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, q int, g int")
    got = {r.id: r.r for r in global_dense_rank(df, [("q", True), ("g", False)], "r", partitions=7).collect()}
    keys = sorted({(q, -g) for _, q, g in rows})
    rank = {k: i + 1 for i, k in enumerate(keys)}
    assert all(got[i] == rank[(q, -g)] for i, q, g in rows)


def test_delay_counts_calendar_days(spark):
    df = spark.createDataFrame([(1, ts("2025-01-01 23:59:00"), ts("2025-01-02 00:01:00")),
                                (1, ts("2025-01-01 10:00:00"), None)], "k int, s timestamp_ntz, e timestamp_ntz")
    row = event_delay(df, ["k"], "s", "e").collect()[0]
    assert row.avg_days == D("1.00") and row.open_rows == 1


def test_funnel_keeps_traffic_without_orders_and_drops_orphans(spark):
    traffic = spark.createDataFrame([(1, 100), (2, 50)], "k int, exposure bigint")
    orders = spark.createDataFrame([(1, 5), (3, 9)], "k int, amount int")
    out = funnel(traffic, orders, ["k"], [], ["exposure"], {"orders": F.count("*")}).collect()[0]
    assert out.exposure == 150 and out.orders == 1


def test_band_edges(spark):
    df = spark.createDataFrame([(D(v),) for v in ["19.99", "20", "49.99", "50", "100"]], "p decimal(10,2)")
    got = [r.b for r in df.select(band("p", (20, 50, 100), ("<20", "20-49", "50-99", ">=100")).alias("b")).collect()]
    assert got == ["<20", "20-49", "20-49", "50-99", ">=100"]


def test_null_status_is_its_own_refund_group(spark):
    orders = spark.createDataFrame([order_row(1, writeoff_status=None), order_row(2, writeoff_status=0)], VOUCHER_ORDER)
    rows = reports.refund_structure(wh.conform_orders(orders)).collect()
    assert [r.refund_stage for r in rows] == ["before_writeoff", "before_writeoff"]


def test_first_threshold_crossing_never_resets(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (1, 3, 100)], "k int, d int, v int")
    flags = [r.is_first_crossing for r in first_threshold_crossing(df, ["k"], "d", "v", F.lit(10)).orderBy("d").collect()]
    assert flags == [False, True, False]
