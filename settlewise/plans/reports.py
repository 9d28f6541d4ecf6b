"""The twelve standard reports on sales quality, channels, refunds, pricing and settlement.

Daily trend reports (``shop_daily_quality`` to ``channel_shop_contribution``)
cover the whole history; the others cover a trailing 30-day window anchored on
the latest date of the fact they read. Every report aggregates its fact before
joining a dimension, so a join never fans out and a dimension join only ever
sees one row per shop or SKU.

Inputs are conformed tables: ``orders`` from ``conform_orders``, ``shop`` from
``conform_shop``, ``posted`` from ``conform_shop_metric``, ``traffic`` from
``rollup_traffic`` and ``sku`` from the raw or conformed SKU table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.numeric import count_decimal, count_true, money_sum, rate4, rate6, ratio
from settlewise.operators.analytics import band, funnel
from settlewise.operators.lineage import materialize
from settlewise.operators.median import exact_medians
from settlewise.operators.ranking import global_dense_rank
from settlewise.operators.windows import moving_average, trailing_window, window_bounds, within
from settlewise.plans.warehouse import METRIC_MONEY, with_pay_date

SHOP_ATTRIBUTES = ["shop_name", "district", "biz_type", "is_chain", "has_agreement"]

# Labels of the shop quadrants: GMV high or low, redemption rate high or low.
QUADRANT_LABELS = {
    (True, True): "Q1 高GMV·高核销（核心优质）",
    (True, False): "Q2 高GMV·低核销（履约短板）",
    (False, True): "Q3 低GMV·高核销（增长潜力）",
    (False, False): "Q4 低GMV·低核销（治理/淘汰）",
}

# Deal-price bands with exclusive upper edges.
PRICE_BAND_EDGES = (20, 50, 100)
PRICE_BAND_LABELS = ("<20", "20-49", "50-99", ">=100")


def _is_one(c: str):
    return F.coalesce(F.col(c) == 1, F.lit(False))


def shop_daily_quality(orders: DataFrame, shop: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Daily paid, redeemed and refunded money per shop with rates, counts and moving averages."""
    daily = with_pay_date(orders).groupBy("shop_id", "dt").agg(
        money_sum("user_pay").alias("pay_gmv"),
        money_sum("writeoff_gmv").alias("writeoff_gmv"),
        money_sum(F.when(_is_one("refund_status"), F.col("refund_amount"))).alias("refund_amount"),
        F.count("*").alias("pay_orders"),
        count_true(F.col("writeoff_status") == 1).alias("writeoff_orders"),
        count_true(F.col("refund_status") == 1).alias("refund_orders"),
    )
    joined = daily.join(shop.select("shop_id", "shop_name"), "shop_id", "inner")
    rated = joined.withColumns({
        "net_gmv": (F.col("pay_gmv") - F.col("refund_amount")).cast("decimal(18,2)"),
        "writeoff_rate": rate6("writeoff_gmv", "pay_gmv", on_zero=0),
        "refund_rate": rate6("refund_amount", "pay_gmv", on_zero=0),
    })
    averaged = moving_average(rated, ["shop_id"], "dt",
                              ["pay_gmv", "writeoff_gmv", "refund_amount", "writeoff_rate", "refund_rate"],
                              rows=ma_rows, suffix="_ma7")
    return averaged.select(
        "shop_id", "shop_name", "dt", "pay_gmv", "writeoff_gmv", "refund_amount", "net_gmv",
        "writeoff_rate", "refund_rate", "pay_orders", "writeoff_orders", "refund_orders",
        "pay_gmv_ma7", "writeoff_gmv_ma7", "refund_amount_ma7", "writeoff_rate_ma7", "refund_rate_ma7",
    ).orderBy("shop_id", "dt")


def channel_writeoff_rate(orders: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Daily redemption rate per channel with moving averages of money and rate."""
    daily = with_pay_date(orders).groupBy("dt", "channel").agg(
        money_sum("user_pay").alias("pay_gmv"),
        money_sum("writeoff_gmv").alias("writeoff_gmv"),
        F.count("*").alias("pay_orders"),
        count_true(F.col("writeoff_status") == 1).alias("writeoff_orders"),
    ).withColumn("writeoff_rate", rate6("writeoff_gmv", "pay_gmv", on_zero=0))
    averaged = moving_average(daily, ["channel"], "dt", ["pay_gmv", "writeoff_gmv", "writeoff_rate"],
                              rows=ma_rows, suffix="_ma7")
    return averaged.select(
        "dt", "channel", "pay_gmv", "writeoff_gmv", "writeoff_rate", "pay_orders", "writeoff_orders",
        "pay_gmv_ma7", "writeoff_gmv_ma7", "writeoff_rate_ma7",
    ).orderBy("dt", "channel")


def channel_aov(orders: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Daily paid and redeemed average order value per channel with moving averages."""
    daily = with_pay_date(orders).groupBy("dt", "channel").agg(
        money_sum("user_pay").alias("pay_gmv"),
        F.count("*").alias("pay_orders"),
        money_sum("writeoff_gmv").alias("writeoff_gmv"),
        count_true(F.col("writeoff_status") == 1).alias("writeoff_orders"),
    ).withColumns({
        "pay_aov": ratio("pay_gmv", "pay_orders", 6, 0, as_type="decimal(18,6)"),
        "writeoff_aov": ratio("writeoff_gmv", "writeoff_orders", 6, 0, as_type="decimal(18,6)"),
    })
    averaged = moving_average(daily, ["channel"], "dt", ["pay_aov", "writeoff_aov"], rows=ma_rows, suffix="_ma7")
    return averaged.select(
        "dt", "channel", "pay_gmv", "pay_orders", "pay_aov", "writeoff_gmv", "writeoff_orders", "writeoff_aov",
        "pay_aov_ma7", "writeoff_aov_ma7",
    ).orderBy("dt", "channel")


def refund_structure(orders: DataFrame, ma_rows: int = 7) -> DataFrame:
    """Daily refunds per channel split by the stored redemption status (before / after redemption).

    Status 0 and NULL stay separate groups that share the ``before_writeoff`` label.
    """
    daily = with_pay_date(orders).groupBy("dt", "channel", "writeoff_status").agg(
        money_sum("user_pay").alias("pay_gmv"),
        money_sum(F.when(_is_one("refund_status"), F.col("refund_amount"))).alias("refund_amount"),
        F.count("*").alias("pay_orders"),
        count_true(F.col("refund_status") == 1).alias("refund_orders"),
    ).withColumns({
        "refund_stage": F.when(_is_one("writeoff_status"), "after_writeoff").otherwise("before_writeoff"),
        "refund_rate": rate6("refund_amount", "pay_gmv", on_zero=0),
    })
    averaged = moving_average(daily, ["channel", "writeoff_status"], "dt", ["refund_rate"],
                              rows=ma_rows, suffix="_ma7")
    return averaged.select(
        "dt", "channel", "refund_stage", "pay_gmv", "refund_amount", "refund_rate", "pay_orders",
        "refund_orders", "refund_rate_ma7",
    ).orderBy("dt", "channel", "refund_stage", F.col("writeoff_status").asc_nulls_first())


def channel_shop_contribution(orders: DataFrame, shop: DataFrame, lag_rows: int = 9) -> DataFrame:
    """Each shop's share of its channel's daily paid money, its rank, and the lagged running share.

    ``top10_channel_gmv_share`` at position p sums the shares of positions 1 to
    p - 9 (ordered by GMV, then shop id) and is NULL before position 10.
    """
    per_shop = with_pay_date(orders).groupBy("dt", "channel", "shop_id").agg(
        money_sum("user_pay").alias("shop_pay_gmv"))
    joined = per_shop.join(shop.select("shop_id", "shop_name"), "shop_id", "inner")
    group = Window.partitionBy("dt", "channel")
    ordered = Window.partitionBy("dt", "channel").orderBy(F.col("shop_pay_gmv").desc(), F.col("shop_id").asc())
    out = (joined
           .withColumn("channel_pay_gmv", F.sum("shop_pay_gmv").over(group).cast("decimal(18,2)"))
           .withColumn("channel_gmv_share", rate6("shop_pay_gmv", "channel_pay_gmv", on_zero=0))
           .withColumn("channel_rank",
                       F.rank().over(group.orderBy(F.col("shop_pay_gmv").desc())).cast("bigint"))
           .withColumn("top10_channel_gmv_share",
                       F.sum("channel_gmv_share").over(ordered.rowsBetween(Window.unboundedPreceding, -lag_rows))
                       .cast("decimal(18,6)")))
    return out.select(
        "dt", "channel", "shop_id", "shop_name", "shop_pay_gmv", "channel_pay_gmv", "channel_gmv_share",
        "channel_rank", "top10_channel_gmv_share",
    ).orderBy("dt", "channel", "channel_rank", "shop_id")


def posted_window_by_shop(posted: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Per shop, sums of the posted money columns over the trailing window."""
    window = trailing_window(posted, "stat_date", days, as_of)
    return window.groupBy("shop_id").agg(*[money_sum(c).alias(f"{c}_30d") for c in METRIC_MONEY])


def shop_quadrant(posted: DataFrame, shop: DataFrame, days: int = 30, as_of=None,
                  labels: dict | None = None) -> DataFrame:
    """Shops segmented by 30-day paid money and redemption rate against the cross-shop medians.

    Medians cover every shop with window rows; the output keeps shops of the
    shop dimension, ranked by quadrant and then GMV. The per-shop sums are
    checkpointed once, since both medians and the rank read them.
    """
    labels = labels or QUADRANT_LABELS
    per_shop = materialize(posted_window_by_shop(posted, days, as_of).withColumn(
        "_rate6", rate6("writeoff_gmv_30d", "pay_gmv_30d")))
    medians = exact_medians(per_shop, ["pay_gmv_30d", "_rate6"]).withColumnRenamed("_rate6_median", "_rate_median")
    # The medians are a one-row frame.
    scored = per_shop.crossJoin(F.broadcast(medians))
    gmv_high = F.col("pay_gmv_30d") >= F.col("pay_gmv_30d_median")
    rate_high = F.coalesce(F.col("_rate6") >= F.col("_rate_median"), F.lit(False))
    scored = scored.withColumns({
        "_quadrant_no": F.when(gmv_high & rate_high, 1).when(gmv_high, 2).when(rate_high, 3).otherwise(4),
        "quadrant": F.when(gmv_high & rate_high, labels[(True, True)]).when(gmv_high, labels[(True, False)])
                     .when(rate_high, labels[(False, True)]).otherwise(labels[(False, False)]),
        "writeoff_rate_30d": F.round("_rate6", 4).cast("decimal(10,4)"),
        "writeoff_rate_30d_median": F.round("_rate_median", 4).cast("decimal(10,4)"),
        "pay_gmv_30d_median": F.col("pay_gmv_30d_median").cast("decimal(20,6)"),
    })
    joined = scored.join(shop.select("shop_id", *SHOP_ATTRIBUTES), "shop_id", "inner")
    ranked = global_dense_rank(joined, [("_quadrant_no", True), ("pay_gmv_30d", False)], name="priority_rank")
    return ranked.select(
        "shop_id", *SHOP_ATTRIBUTES, "pay_gmv_30d", "writeoff_gmv_30d", "writeoff_rate_30d", "refund_amount_30d",
        "settlement_amount_30d", "commission_30d", "payment_fee_30d", "rebate_amount_30d", "pay_gmv_30d_median",
        "writeoff_rate_30d_median", "quadrant", "priority_rank", "_quadrant_no",
    ).orderBy("_quadrant_no", F.col("pay_gmv_30d").desc(), F.col("writeoff_rate_30d").desc_nulls_last(),
              "shop_id").drop("_quadrant_no")


def q2_root_cause(orders: DataFrame, shop: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Why high-GMV, low-redemption shops redeem poorly: delay, open vouchers and refunds.

    The window, medians and causes come from orders alone, in one aggregate per
    shop; Q2 means GMV at or above its median and a rate that is NULL or below
    its median.
    """
    window = trailing_window(with_pay_date(orders), "dt", days, as_of)
    per_shop = window.groupBy("shop_id").agg(
        money_sum("user_pay").alias("pay_gmv_30d"),
        money_sum("writeoff_gmv").alias("_writeoff_30d"),
        money_sum("refund_amount").alias("_refund_30d"),
        F.count("*").alias("orders_30d"),
        F.count_if(F.col("writeoff_time").isNull()).cast("bigint").alias("unwriteoff_orders_30d"),
        F.count_if(F.col("refund_time").isNotNull()).cast("bigint").alias("refund_orders_30d"),
        F.round(F.avg(F.when(F.col("writeoff_time").isNotNull(),
                             F.datediff(F.to_date("writeoff_time"), F.col("dt")).cast("decimal(12,0)"))), 2)
        .cast("decimal(10,2)").alias("avg_writeoff_days"),
    ).withColumn("_rate6", rate6("_writeoff_30d", "pay_gmv_30d"))
    per_shop = materialize(per_shop)
    medians = exact_medians(per_shop, ["pay_gmv_30d", "_rate6"]).select(
        F.col("pay_gmv_30d_median").alias("_gmv_median"), F.col("_rate6_median").alias("_rate_median"))
    # The medians are a one-row frame.
    scored = per_shop.crossJoin(F.broadcast(medians))
    q2 = scored.where((F.col("pay_gmv_30d") >= F.col("_gmv_median"))
                      & (F.col("_rate6").isNull() | (F.col("_rate6") < F.col("_rate_median"))))
    joined = q2.join(shop.select("shop_id", *SHOP_ATTRIBUTES), "shop_id", "inner")
    return joined.select(
        "shop_id", *SHOP_ATTRIBUTES, "pay_gmv_30d",
        F.round("_rate6", 4).cast("decimal(10,4)").alias("writeoff_rate_30d"),
        rate4("_refund_30d", "pay_gmv_30d").alias("refund_rate_amount_30d"),
        "orders_30d", "unwriteoff_orders_30d",
        ratio(count_decimal("unwriteoff_orders_30d"), count_decimal("orders_30d"), 4,
              as_type="decimal(10,4)").alias("unwriteoff_rate_orders"),
        "avg_writeoff_days", "refund_orders_30d",
        ratio(count_decimal("refund_orders_30d"), count_decimal("orders_30d"), 4,
              as_type="decimal(10,4)").alias("refund_rate_orders"),
    ).orderBy(F.col("pay_gmv_30d").desc(), "shop_id")


def _traffic_order_funnel(traffic: DataFrame, orders: DataFrame, keys: list[str], group_keys: list[str],
                          days: int, as_of) -> DataFrame:
    if as_of is None:
        bounds = window_bounds(traffic, "stat_date", days)
        t_win = within(traffic, "stat_date", bounds)
        o_win = within(with_pay_date(orders, "stat_date"), "stat_date", bounds)
    else:
        t_win = trailing_window(traffic, "stat_date", days, as_of)
        o_win = trailing_window(with_pay_date(orders, "stat_date"), "stat_date", days, as_of)
    return funnel(t_win, o_win, keys, group_keys, ["exposure", "clicks", "detail_views"],
                  {"orders": F.count("*"), "pay_gmv": money_sum("user_pay")})


def channel_funnel(traffic: DataFrame, orders: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Thirty-day funnel from exposure to paid money per channel and account type.

    The window is anchored on traffic. Orders whose date, channel and account
    type have no traffic row are dropped.
    """
    agg = _traffic_order_funnel(traffic, orders, ["stat_date", "channel", "account_type"],
                                ["channel", "account_type"], days, as_of)
    out = agg.select(
        "channel", "account_type",
        F.col("exposure").cast("bigint").alias("exposure_30d"),
        F.col("clicks").cast("bigint").alias("clicks_30d"),
        F.col("detail_views").cast("bigint").alias("detail_views_30d"),
        F.col("orders").cast("bigint").alias("orders_30d"),
        F.col("pay_gmv").cast("decimal(18,2)").alias("pay_gmv_30d"),
    )
    return out.select(
        "*",
        ratio(count_decimal("clicks_30d"), count_decimal("exposure_30d"), 4, as_type="decimal(10,4)").alias("ctr"),
        ratio(count_decimal("detail_views_30d"), count_decimal("clicks_30d"), 4,
              as_type="decimal(10,4)").alias("detail_per_click"),
        ratio(count_decimal("orders_30d"), count_decimal("detail_views_30d"), 4,
              as_type="decimal(10,4)").alias("order_per_detail"),
        ratio("pay_gmv_30d", count_decimal("detail_views_30d"), 6, then=4,
              as_type="decimal(10,4)").alias("pay_gmv_per_detail"),
        ratio("pay_gmv_30d", count_decimal("orders_30d"), 6, then=2, as_type="decimal(18,2)").alias("aov"),
    ).orderBy(F.col("pay_gmv_30d").desc(), "channel", "account_type")


def sku_price_band_effect(orders: DataFrame, sku: DataFrame, days: int = 30, as_of=None,
                          edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> DataFrame:
    """Thirty-day sales and outcomes by the SKU's deal-price band and promotion flag.

    Orders are summed per SKU first, so the join sees one row per SKU and the
    distinct SKU count becomes a plain count.
    """
    window = trailing_window(with_pay_date(orders), "dt", days, as_of)
    per_sku = window.groupBy("sku_id").agg(
        F.count("*").alias("_orders"),
        money_sum("user_pay").alias("_pay"),
        money_sum("writeoff_gmv").alias("_writeoff"),
        money_sum("refund_amount").alias("_refund"),
    )
    joined = per_sku.join(sku.select("sku_id", "deal_price", "is_activity_sku"), "sku_id", "inner")
    banded = joined.withColumn("deal_price_band", band("deal_price", edges, labels))
    grouped = banded.groupBy("deal_price_band", "is_activity_sku").agg(
        F.count("*").cast("bigint").alias("sku_cnt"),
        F.sum("_orders").cast("bigint").alias("orders_30d"),
        money_sum("_pay").alias("pay_gmv_30d"),
        money_sum("_writeoff").alias("_writeoff_30d"),
        money_sum("_refund").alias("_refund_30d"),
    )
    return grouped.select(
        "deal_price_band", "is_activity_sku", "sku_cnt", "orders_30d", "pay_gmv_30d",
        rate4("_writeoff_30d", "pay_gmv_30d").alias("writeoff_rate_30d"),
        rate4("_refund_30d", "pay_gmv_30d").alias("refund_rate_amount_30d"),
    ).orderBy(F.col("pay_gmv_30d").desc(), "deal_price_band", F.col("is_activity_sku").asc_nulls_first())


def segment_comparison(posted: DataFrame, shop: DataFrame, by, days: int = 30, as_of=None,
                       segment_name: str | None = None, extra: dict | None = None) -> DataFrame:
    """Thirty-day settlement KPIs of shops grouped by any shop attribute or expression.

    Per-shop window sums are joined to the shop dimension and summed per
    segment. Returns shop_cnt, every summed money column and the standard rates;
    ``extra`` adds aggregate expressions over the joined per-shop rows.
    """
    per_shop = posted_window_by_shop(posted, days, as_of)
    seg = F.col(by) if isinstance(by, str) else by
    name = segment_name or (by if isinstance(by, str) else "segment")
    joined = per_shop.join(shop, "shop_id", "inner").withColumn("_segment", seg)
    extra = extra or {}
    grouped = joined.groupBy("_segment").agg(
        F.count("*").cast("bigint").alias("shop_cnt"),
        *[money_sum(f"{c}_30d").alias(f"{c}_30d") for c in METRIC_MONEY],
        *[expr.alias(key) for key, expr in extra.items()],
    )
    take = F.col("commission_30d") + F.col("payment_fee_30d") - F.col("rebate_amount_30d")
    return grouped.withColumnRenamed("_segment", name).withColumns({
        "writeoff_rate_30d": rate4("writeoff_gmv_30d", "pay_gmv_30d"),
        "refund_rate_amount_30d": rate4("refund_amount_30d", "pay_gmv_30d"),
        "rebate_rate_by_gmv": rate4("rebate_amount_30d", "pay_gmv_30d"),
        "settlement_rate_by_gmv": rate4("settlement_amount_30d", "pay_gmv_30d"),
        "platform_take_rate": rate4(take, "pay_gmv_30d"),
    })


def agreement_settlement(posted: DataFrame, shop: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Thirty-day settlement of shops with and without a rebate agreement.

    ``avg_target_attainment`` is the unweighted mean over shops with a usable
    target of 30-day *paid* money over the redemption target: a rough gauge,
    since the target counts redemptions over the agreement's term.
    """
    usable = F.col("agreement_target").isNotNull() & (F.col("agreement_target") != 0)
    attainment = F.round(F.avg(F.when(usable, rate6("pay_gmv_30d", "agreement_target"))), 4) \
        .cast("decimal(10,4)")
    seg = segment_comparison(posted, shop, "has_agreement", days, as_of,
                             extra={"avg_target_attainment": attainment})
    return seg.select(
        "has_agreement", "shop_cnt", "pay_gmv_30d", "writeoff_rate_30d", "rebate_amount_30d",
        "rebate_rate_by_gmv", "settlement_amount_30d", "settlement_rate_by_gmv", "platform_take_rate",
        "avg_target_attainment",
    ).orderBy(F.col("pay_gmv_30d").desc(), F.col("has_agreement").asc_nulls_first())


def chain_performance(posted: DataFrame, shop: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Thirty-day performance and settlement of chain shops against single shops."""
    seg = segment_comparison(posted, shop, "is_chain", days, as_of)
    return seg.select(
        "is_chain", "shop_cnt", "pay_gmv_30d", "writeoff_rate_30d", "refund_rate_amount_30d",
        "settlement_rate_by_gmv", "platform_take_rate",
    ).orderBy(F.col("pay_gmv_30d").desc(), F.col("is_chain").asc_nulls_first())


def settlement_quality(posted: DataFrame, shop: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Per-shop 30-day settlement breakdown, each part also as a share of paid money.

    Settlement is the sum of the posted daily settlements, never recomputed.
    """
    per_shop = posted_window_by_shop(posted, days, as_of)
    joined = per_shop.join(shop.select("shop_id", *SHOP_ATTRIBUTES), "shop_id", "inner")
    take = F.col("commission_30d") + F.col("payment_fee_30d") - F.col("rebate_amount_30d")
    return joined.select(
        "shop_id", *SHOP_ATTRIBUTES, "pay_gmv_30d", "writeoff_gmv_30d",
        rate4("writeoff_gmv_30d", "pay_gmv_30d").alias("writeoff_rate_30d"),
        "refund_amount_30d",
        rate4("refund_amount_30d", "pay_gmv_30d").alias("refund_rate_amount_30d"),
        "commission_30d", "payment_fee_30d", "rebate_amount_30d", "settlement_amount_30d",
        rate4("commission_30d", "pay_gmv_30d").alias("commission_rate"),
        rate4("payment_fee_30d", "pay_gmv_30d").alias("fee_rate"),
        rate4("rebate_amount_30d", "pay_gmv_30d").alias("rebate_rate"),
        rate4("settlement_amount_30d", "pay_gmv_30d").alias("settlement_rate"),
        rate4(take, "pay_gmv_30d").alias("platform_take_rate"),
    ).orderBy(F.col("settlement_amount_30d").desc(), "shop_id")
