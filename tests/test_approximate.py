"""Approximate queries against exact answers computed with plain aggregates."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from settlewise import jobs
from settlewise.plans.warehouse import with_pay_date
from tests.conftest import scale


@pytest.fixture(scope="module")
def loc():
    return scale("sf0.01")


def test_distinct_buyers_within_bounds(spark, loc):
    est = jobs.approx_distinct_buyers(spark, loc)
    exact = with_pay_date(jobs.conform_orders(spark, loc)).where(F.col("user_id").isNotNull()).groupBy(
        "dt", "shop_id").agg(F.count("*").alias("orders_exact"), F.count_distinct("user_id").alias("exact"))
    joined = est.join(exact, ["dt", "shop_id"], "full_outer").toPandas()
    assert joined["orders"].notna().all() and joined["exact"].notna().all()
    assert (joined["orders"] == joined["orders_exact"]).all()
    rel = (joined["buyers_est"] - joined["exact"]).abs() / joined["exact"]
    assert rel.max() <= 0.10 and rel.mean() <= 0.03


def test_pay_quantiles_by_rank(spark, loc):
    orders = jobs.conform_orders(spark, loc).select("channel", F.col("user_pay").cast("double").alias("v")).toPandas()
    for row in jobs.approx_pay_quantiles(spark, loc).collect():
        vals = orders.loc[orders.channel == row.channel, "v"]
        n = len(vals)
        assert row.orders == n
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = int((vals < p).sum()) + 1, int((vals <= p).sum())
            assert hi >= lo, "the estimate must be a stored value"
            best = min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n


def test_approx_quadrant_agrees_outside_the_border(spark, loc):
    exact = jobs.shop_quadrant(spark, loc).select("shop_id", "pay_gmv_30d", "writeoff_rate_30d", "quadrant")
    approx = jobs.approx_shop_quadrant(spark, loc)
    a = approx.toPandas().set_index("shop_id").sort_index()
    e = exact.toPandas().set_index("shop_id").sort_index()
    assert list(a.index) == list(e.index)
    assert (a["pay_gmv_30d"] == e["pay_gmv_30d"]).all()
    n = len(e)
    band = max(1, int(0.01 * n))
    gmv_sorted = sorted(e["pay_gmv_30d"])
    mid = (n - 1) // 2
    lo_g, hi_g = gmv_sorted[max(0, mid - band)], gmv_sorted[min(n - 1, mid + band + 1)]
    rates = sorted(r for r in e["writeoff_rate_30d"] if r is not None)
    m = (len(rates) - 1) // 2
    lo_r, hi_r = rates[max(0, m - band)], rates[min(len(rates) - 1, m + band + 1)]
    clear = [(g < lo_g or g > hi_g) and (r is None or r < lo_r or r > hi_r)
             for g, r in zip(e["pay_gmv_30d"], e["writeoff_rate_30d"])]
    assert (a.loc[clear, "quadrant"] == e.loc[clear, "quadrant"]).all()


def test_heavy_hitters(spark, loc):
    dated = with_pay_date(jobs.conform_orders(spark, loc))
    per_shop = dated.groupBy("dt", "shop_id").count().toPandas()
    per_shop["share"] = per_shop["count"] / per_shop.groupby("dt")["count"].transform("sum")
    got = jobs.heavy_hitter_shops(spark, loc).toPandas()
    merged = per_shop.merge(got, on=["dt", "shop_id"], how="left")
    assert merged.loc[merged.share >= 0.05, "share_est"].notna().all()
    assert merged.loc[merged.share < 0.04, "share_est"].isna().all()
    found = merged.dropna(subset=["share_est"])
    assert ((found.share_est - found.share).abs() <= 0.01).all()
    assert len(got) == len(found)


def test_heavy_hitters_on_skewed_built_rows(spark):
    # Made-up orders: one shop takes a third of every day, the rest spread thin.
    rows = [(d, 1) for d in range(5) for _ in range(400)]
    rows += [(d, 100 + (i % 700)) for d in range(5) for i in range(800)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["d", "shop_id"])).select(
        F.date_add(F.lit("2025-01-01").cast("date"), F.col("d").cast("int")).alias("pay_date"), "shop_id")
    from settlewise.plans.approximate import heavy_hitter_shops
    orders = df.select(F.col("pay_date").cast("timestamp_ntz").alias("pay_time"), "shop_id").repartition(6)
    out = heavy_hitter_shops(orders, counters=50).toPandas()
    assert set(out.shop_id) == {1} and len(out) == 5
    assert ((out.share_est - 1 / 3).abs() <= 0.01).all()


def test_distinct_sketch_estimates_large_groups(spark):
    from settlewise.plans.approximate import approx_distinct_buyers
    # Made-up orders: one shop-day with 30,000 buyers (each twice), one with 40 buyers.
    rows = [(1, u % 30000) for u in range(60000)] + [(2, u) for u in range(40)]
    df = spark.createDataFrame(rows, "shop_id bigint, user_id bigint").select(
        "shop_id", "user_id", F.lit("2025-01-01 10:00:00").cast("timestamp_ntz").alias("pay_time")).repartition(8)
    got = {r.shop_id: r for r in approx_distinct_buyers(df, log_size=10).collect()}
    assert got[2].buyers_est == 40.0 and got[2].orders == 40
    assert got[1].orders == 60000
    assert abs(got[1].buyers_est - 30000) / 30000 <= 0.10
