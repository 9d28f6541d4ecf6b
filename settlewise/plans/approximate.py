"""Approximate analytics: sketches that trade a bounded error for less shuffle and state.

Distinct counts use Spark's HyperLogLog sketches, quantiles use Spark's mergeable
quantile summaries, and heavy hitters use Spark's frequent-item sketches, so no step
ever holds an exact count per shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.plans.reports import QUADRANT_LABELS, posted_window_by_shop
from settlewise.functions.numeric import rate6
from settlewise.plans.warehouse import with_pay_date

# Base-2 logarithm of the distinct sketch's registers: 4,096, about 1.6% relative error.
DISTINCT_SKETCH_LOG_SIZE = 12
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Precision of the heavy-hitter sketches: an estimate exceeds the count by less than a day's orders / k.
HEAVY_HITTER_COUNTERS = 500


def approx_distinct_buyers(orders: DataFrame, log_size: int = DISTINCT_SKETCH_LOG_SIZE) -> DataFrame:
    """Approximate distinct buyers per day and shop, with the exact order count.

    Each task keeps one HyperLogLog sketch of at most ``2 ** log_size`` registers per day
    and shop, and only sketches are shuffled, so one very large shop costs no more than
    any other. Small groups are counted almost exactly. Orders without a buyer are ignored.
    """
    buyers = with_pay_date(orders).where(F.col("user_id").isNotNull())
    return buyers.groupBy("dt", "shop_id").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).cast("double").alias("buyers_est"),
    ).orderBy("dt", "shop_id")


def approx_pay_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer payment per channel."""
    out = orders.groupBy("channel").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("user_pay", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return out.select("channel", "orders", *[F.col("_q")[i].cast("double").alias(name)
                                             for i, name in enumerate(("p50", "p90", "p99"))]).orderBy("channel")


def approx_shop_quadrant(posted: DataFrame, shop: DataFrame, days: int = 30, as_of=None,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """The shop quadrants against sketch medians instead of exact ones."""
    per_shop = posted_window_by_shop(posted, days, as_of).withColumn(
        "_rate6", rate6("writeoff_gmv_30d", "pay_gmv_30d"))
    medians = per_shop.agg(
        F.percentile_approx("pay_gmv_30d", 0.5, accuracy).alias("_m_gmv"),
        F.percentile_approx("_rate6", 0.5, accuracy).alias("_m_rate"))
    # A single row of medians.
    scored = per_shop.crossJoin(F.broadcast(medians))
    gmv_high = F.col("pay_gmv_30d") >= F.col("_m_gmv")
    rate_high = F.coalesce(F.col("_rate6") >= F.col("_m_rate"), F.lit(False))
    quadrant = (F.when(gmv_high & rate_high, QUADRANT_LABELS[(True, True)])
                .when(gmv_high, QUADRANT_LABELS[(True, False)])
                .when(rate_high, QUADRANT_LABELS[(False, True)])
                .otherwise(QUADRANT_LABELS[(False, False)]))
    joined = scored.join(shop.select("shop_id"), "shop_id", "inner")
    return joined.select("shop_id", "pay_gmv_30d", F.round("_rate6", 4).cast("decimal(10,4)").alias("writeoff_rate_30d"),
                         quadrant.alias("quadrant")).orderBy("shop_id")


def heavy_hitter_shops(orders: DataFrame, min_share: float = 0.05, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Shops taking at least ``min_share`` of a day's orders, from Spark's frequent-item sketch.

    Each task keeps one sketch of bounded size a day, and only sketches are shuffled. An
    estimate never falls short of the true count and exceeds it by less than
    ``1 / counters`` of the day's orders, so no shop at ``min_share`` is missed.
    """
    tracked, most = 4 * counters, min(int(2 / min_share), 4 * counters)
    days = with_pay_date(orders).groupBy("dt").agg(
        F.count("*").alias("_day_orders"), F.expr(f"approx_top_k(shop_id, {most}, {tracked})").alias("_top"))
    shops = days.select("dt", "_day_orders", F.inline("_top"))
    share = (F.col("count") / F.col("_day_orders")).cast("double")
    return shops.select("dt", F.col("item").alias("shop_id"), share.alias("share_est")).where(
        F.col("share_est") >= min_share).orderBy("dt", "shop_id")
