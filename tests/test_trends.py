"""Click attribution, alerts, outcome curves and shifts between periods, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from statistics import median

import pytest

from settlewise import jobs
from settlewise.plans import attribution, trends
from settlewise.sources.schemas import SHOP, VOUCHER_CLICK
from tests.conftest import scale
from tests.test_histories import TIME, order, orders_of, tuples

START = dt.datetime(2026, 1, 1)


def click(click_id, at, user=7, creator=1, sku=10):
    return (click_id, TIME(at), user, sku, "search", creator, 1, TIME(at))


def test_last_click_of_the_week_earns_the_order(spark):
    clicks = [click(1, "2026-01-01 10:00:00", creator=1), click(2, "2026-01-02 10:00:00", creator=2), click(3, "2026-01-02 10:00:00", creator=None),
              click(3, "2026-01-02 10:00:00", creator=None), click(4, "2026-01-01 09:00:00", user=None), click(5, "2026-01-01 09:00:00", sku=11)]
    pays = {1: "2026-01-01 10:00:00", 2: "2026-01-02 09:59:59", 3: "2026-01-02 10:00:00", 4: "2026-01-09 10:00:00", 5: "2026-01-09 10:00:01", 6: "2026-01-01 09:59:59"}
    orders = [order(i, at) for i, at in pays.items()] + [order(7, "2026-01-03 00:00:00", user=None)]
    df = spark.createDataFrame(clicks, VOUCHER_CLICK)
    credited = attribution.credited_orders(orders_of(spark, orders), df)
    assert dict(tuples(credited.select("order_id", "click_id"))) == {1: 1, 2: 1, 3: 3, 4: 3, 5: None, 6: None, 7: None}
    card = {r.creator_id: (r.clicks, r.orders, r.pay_gmv) for r in attribution.creator_scorecard(credited, df).collect()}
    assert card == {None: (1, 5, D("50.00")), 1: (3, 2, D("20.00")), 2: (1, 0, D("0.00"))}


def random_orders(count, seed):
    rng, rows = random.Random(seed), []
    for i in range(count):
        paid = START + dt.timedelta(days=rng.randint(0, 70), hours=rng.randint(0, 23))
        out = [str(paid + dt.timedelta(days=rng.randint(-1, 30))) if rng.random() < 0.5 else None for _ in range(2)]
        rows.append(order(i, str(paid), shop=rng.choice([1, 1, 1, 2]), channel=rng.choice(["live", "search"]), pays=f"{rng.randint(1, 9) ** 3}.50",
                          redeemed=out[0], refunded=out[1]))
    return rows


def test_outcome_curve_against_a_plain_version(spark):
    rows = random_orders(400, 1)
    held = {}
    for row in rows:
        paid, used, back = (row[i] and row[i].date() for i in (13, 15, 18))
        ends = [x for x in (used, back) if x]
        held.setdefault(row[4], []).append((paid, max((min(ends) - paid).days, 0) if ends else None, bool(used) and used == min(ends)))
    end = max(x[0] for own in held.values() for x in own)
    want = {}
    for channel, own in held.items():
        shares = [0.0, 0.0]
        for day in range((end - min(x[0] for x in own)).days + 1):
            risk = [x for x in own if x[0] + dt.timedelta(days=day) <= end and (x[1] is None or x[1] >= day)]
            out = [sum(x[1] == day and x[2] == kind for x in risk) for kind in (True, False)]
            left = 1 - sum(shares)
            shares = [s + left * n / len(risk) if risk else s for s, n in zip(shares, out, strict=True)]
            want[channel, day] = [len(risk), *out, *shares]
    found = {(r[0], r[1]): list(r[2:]) for r in trends.outcome_curve_by_channel(orders_of(spark, rows)).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_alerts_against_a_plain_version(spark):
    rows = random_orders(500, 2)
    paid = {}
    for row in rows:
        own = paid.setdefault(row[1], {})
        own[row[13].date()] = own.get(row[13].date(), D(0)) + row[12]
    last, want = max(d for own in paid.values() for d in own), []
    for shop, own in paid.items():
        day = min(own) + dt.timedelta(days=28)
        while day <= last:
            before = [own.get(day - dt.timedelta(days=i), D(0)) for i in range(1, 29)]
            level = median(before)
            spread, value = median(abs(x - level) for x in before), own.get(day, D(0))
            if spread and abs(value - level) > 3 * spread:
                want.append((shop, day, value, level, spread, "surge" if value > level else "drop"))
            day += dt.timedelta(days=1)
    assert want and sorted(want) == tuples(trends.shop_gmv_alerts(orders_of(spark, rows)))


def test_alerts_sort_each_day_once_for_a_median(spark):
    plan = trends.shop_gmv_alerts(orders_of(spark, random_orders(5, 1)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2


def test_effects_add_up_to_the_change_of_the_rate(spark):
    orders = jobs.Inputs(spark, scale("sf0.01")).orders
    rows = trends.redemption_rate_bridge(orders).collect()
    last = max(r.d for r in orders.selectExpr("max(to_date(pay_time)) d").collect())
    rates = []
    for back in (30, 0):
        span = orders.where(f"to_date(pay_time) between date'{last - dt.timedelta(days=back + 29)}' and date'{last - dt.timedelta(days=back)}'")
        pay, used = span.selectExpr("sum(user_pay)", "sum(writeoff_gmv)").first()
        rates.append(float(used) / float(pay))
    assert sum(r.rate_effect + r.mix_effect for r in rows) == pytest.approx(rates[1] - rates[0], abs=1e-9)
    assert trends.redemption_rate_bridge(orders.limit(0)).count() == 0


def test_quadrants_of_the_latest_days_are_those_of_the_report(spark):
    location = scale("sf0.01")
    moved = {r.shop_id: (r.quadrant, r.pay_gmv_30d) for r in jobs.quadrant_migration(spark, location).collect() if r.quadrant}
    assert moved == {r.shop_id: (r.quadrant, r.pay_gmv_30d) for r in jobs.shop_quadrant(spark, location).collect()}
    assert trends.quadrant_migration(jobs.Inputs(spark, location).posted.limit(0), jobs.Inputs(spark, location).shop, None).count() == 0


def test_days_to_the_target(spark):
    shops = [(i, "s", "d", "b", None, 0, 1, None if t is None else D(t), None, START) for i, t in enumerate(["1000", "700", None, "0", "701", "1000"], 1)]
    old = [order(10 * i, "2026-01-01 10:00:00", shop=i) for i in (1, 2, 3, 4, 5)]
    new = [order(10 * i + 1, "2026-03-01 10:00:00", shop=i) for i in (1, 2, 3, 4)]
    orders = orders_of(spark, old + new).selectExpr("* except (writeoff_gmv)", "cast(if(pay_time < '2026-02-01', 410, 290) as decimal(10,2)) as writeoff_gmv")
    found = dict(tuples(trends.agreement_forecast(orders, spark.createDataFrame(shops, SHOP)).select("shop_id", "days_to_target")))
    assert found == {1: 32, 2: 0, 3: None, 4: None, 5: None, 6: None}


def test_new_refund_causes(spark):
    def refund(i, day, reason):
        row = list(order(i, "2026-01-01 10:00:00", refunded=f"2026-01-{day} 10:00:00"))
        return (*row[:20], reason, row[21])

    rows = [refund(1, "05", "Late: a"), refund(2, "11", "ＬＡＴＥ"), refund(3, "06", None), refund(4, "12", "late"), refund(5, "26", "late")]
    found = tuples(trends.refund_reason_trend(orders_of(spark, rows)).select("week_start", "reason_key", "refunds", "share", "share_change", "first_week"))
    first, second, fourth = (dt.date(2026, 1, x) for x in (5, 12, 26))
    assert found == [(first, "late", 2, D("0.6667"), D("0.6667"), first), (first, "unknown", 1, D("0.3333"), D("0.3333"), first),
                     (second, "late", 1, D("1.0000"), D("0.3333"), first), (fourth, "late", 1, D("1.0000"), D("1.0000"), first)]
