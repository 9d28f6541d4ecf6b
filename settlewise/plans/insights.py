"""Further analyses in the same domain: concentration, pricing, promotions, customers and liabilities.

Each function takes conformed inputs (``orders`` from ``conform_orders``,
``traffic`` from ``rollup_traffic``, ``posted`` from ``conform_shop_metric``,
``shop_metric`` from ``build_shop_metric``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.calendar import week_start
from settlewise.functions.numeric import count_decimal, count_true, money_sum, rate4, rate6, ratio
from settlewise.functions.text import reason_key, text_key
from settlewise.operators.analytics import band, event_delay, first_threshold_crossing, funnel
from settlewise.operators.lineage import materialize
from settlewise.operators.median import exact_median, exact_medians
from settlewise.operators.ranking import share_and_rank, top_n_concentration
from settlewise.operators.windows import daily_balance, moving_average, trailing_window, window_bounds, within
from settlewise.plans.reports import segment_comparison
from settlewise.plans.warehouse import METRIC_MONEY, tag_promo_calendar, with_pay_date

# Customer-payment bands with exclusive upper edges.
USER_PAY_BAND_EDGES = (50, 100, 200)
USER_PAY_BAND_LABELS = ("<50", "50-99", "100-199", ">=200")
# Cumulative paid money a shop must reach for the milestone report.
GMV_MILESTONE = "10000.00"
# Age in days from which an open voucher counts as long outstanding.
LONG_OPEN_DAYS = 15
CHANNELS = ("search", "short_video", "live")


def _money(c):
    return F.col(c).cast("decimal(18,2)")


def top10_shop_concentration(orders: DataFrame, n: int = 10) -> DataFrame:
    """Share of each channel's daily paid money held by its ``n`` largest shops."""
    per_shop = with_pay_date(orders).groupBy("dt", "channel", "shop_id").agg(money_sum("user_pay").alias("gmv"))
    conc = top_n_concentration(per_shop, ["dt", "channel"], "gmv", "shop_id", n)
    return conc.select(
        "dt", "channel", F.col("row_cnt").alias("shop_cnt"), F.col("total").alias("channel_pay_gmv"),
        F.col("top_total").alias("top10_pay_gmv"), F.col("top_share").alias("top10_share"),
    ).orderBy("dt", "channel")


def sku_share_rank(orders: DataFrame) -> DataFrame:
    """Each SKU's share of its shop's paid money over the whole history, and its rank in the shop."""
    per_sku = orders.groupBy("shop_id", "sku_id").agg(money_sum("user_pay").alias("sku_pay_gmv"))
    ranked = share_and_rank(per_sku, ["shop_id"], "sku_pay_gmv", total="shop_pay_gmv", share="share",
                            rank="sku_rank")
    return ranked.select("shop_id", "sku_id", "sku_pay_gmv", "shop_pay_gmv", "share", "sku_rank") \
        .orderBy("shop_id", "sku_rank", "sku_id")


def traffic_moving_average(traffic: DataFrame, rows: int = 7) -> DataFrame:
    """Seven-row moving averages of daily exposure, clicks and detail views per shop and channel."""
    daily = traffic.groupBy("stat_date", "shop_id", "channel").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("exposure", "clicks", "detail_views")])
    out = moving_average(daily, ["shop_id", "channel"], "stat_date", ["exposure", "clicks", "detail_views"],
                         rows=rows, suffix="_ma7")
    return out.select("stat_date", "shop_id", "channel", "exposure", "clicks", "detail_views",
                      "exposure_ma7", "clicks_ma7", "detail_views_ma7").orderBy("shop_id", "channel", "stat_date")


def pay_median_by_channel(orders: DataFrame) -> DataFrame:
    """Exact median and mean customer payment per day and channel."""
    dated = with_pay_date(orders)
    stats = dated.groupBy("dt", "channel").agg(F.count("*").alias("orders"), money_sum("user_pay").alias("_sum"))
    med = exact_median(dated, "user_pay", ["dt", "channel"], name="median_user_pay")
    joined = stats.join(med, ["dt", "channel"], "left")
    return joined.select(
        "dt", "channel", "orders",
        F.col("median_user_pay").cast("decimal(18,3)").alias("median_user_pay"),
        ratio("_sum", count_decimal("orders"), 6, as_type="decimal(18,6)").alias("mean_user_pay"),
    ).orderBy("dt", "channel")


def sku_quadrant(orders: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """SKUs sold in the window split at the cross-SKU medians of order count and redemption rate."""
    window = trailing_window(with_pay_date(orders), "dt", days, as_of)
    per_sku = window.groupBy("sku_id").agg(
        F.count("*").alias("orders_30d"),
        money_sum("user_pay").alias("_pay"),
        money_sum("writeoff_gmv").alias("_writeoff"),
    ).withColumn("writeoff_rate_30d", rate6("_writeoff", "_pay"))
    per_sku = materialize(per_sku)
    medians = exact_medians(per_sku, ["orders_30d", "writeoff_rate_30d"]).select(
        F.col("orders_30d_median").alias("_m_orders"), F.col("writeoff_rate_30d_median").alias("_m_rate"))
    # The medians are a one-row frame.
    scored = per_sku.crossJoin(F.broadcast(medians))
    hi_orders = F.col("orders_30d") >= F.col("_m_orders")
    hi_rate = F.coalesce(F.col("writeoff_rate_30d") >= F.col("_m_rate"), F.lit(False))
    quadrant = F.when(hi_orders & hi_rate, "Q1").when(hi_orders, "Q2").when(hi_rate, "Q3").otherwise("Q4")
    return scored.select("sku_id", "orders_30d", "writeoff_rate_30d", quadrant.alias("quadrant")).orderBy("sku_id")


def shop_funnel(traffic: DataFrame, orders: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Thirty-day traffic-to-order funnel per shop, aligned at date, shop, channel and account type."""
    if as_of is None:
        bounds = window_bounds(traffic, "stat_date", days)
        t_win = within(traffic, "stat_date", bounds)
        o_win = within(with_pay_date(orders, "stat_date"), "stat_date", bounds)
    else:
        t_win = trailing_window(traffic, "stat_date", days, as_of)
        o_win = trailing_window(with_pay_date(orders, "stat_date"), "stat_date", days, as_of)
    agg = funnel(t_win, o_win, ["stat_date", "shop_id", "channel", "account_type"], ["shop_id"],
                 ["exposure", "clicks", "detail_views"], {"orders": F.count("*"), "pay_gmv": money_sum("user_pay")})
    out = agg.select(
        "shop_id",
        F.col("exposure").cast("bigint").alias("exposure_30d"),
        F.col("clicks").cast("bigint").alias("clicks_30d"),
        F.col("detail_views").cast("bigint").alias("detail_views_30d"),
        F.col("orders").cast("bigint").alias("orders_30d"),
        _money("pay_gmv").alias("pay_gmv_30d"),
    )
    return out.select(
        "*",
        ratio(count_decimal("clicks_30d"), count_decimal("exposure_30d"), 4, as_type="decimal(10,4)").alias("ctr"),
        ratio(count_decimal("orders_30d"), count_decimal("detail_views_30d"), 4,
              as_type="decimal(10,4)").alias("order_per_detail"),
    ).orderBy("shop_id")


def user_pay_bands(orders: DataFrame, edges=USER_PAY_BAND_EDGES, labels=USER_PAY_BAND_LABELS) -> DataFrame:
    """Orders, paid money and redemption rate by customer-payment band and channel."""
    banded = orders.withColumn("band", band("user_pay", edges, labels))
    out = banded.groupBy("band", "channel").agg(
        F.count("*").alias("orders"), money_sum("user_pay").alias("pay_gmv"),
        money_sum("writeoff_gmv").alias("_writeoff"))
    return out.select("band", "channel", "orders", "pay_gmv",
                      ratio("_writeoff", "pay_gmv", 4, as_type="decimal(10,4)").alias("writeoff_rate")) \
        .orderBy("band", "channel")


def district_segment_comparison(posted: DataFrame, shop: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Thirty-day settlement KPIs by district (trimmed of blanks, case kept)."""
    seg = segment_comparison(posted, shop, F.trim(F.col("district")), days, as_of, segment_name="district")
    return seg.select("district", "shop_cnt", "pay_gmv_30d", "writeoff_rate_30d", "refund_rate_amount_30d",
                      "settlement_rate_by_gmv", "platform_take_rate").orderBy(F.col("pay_gmv_30d").desc(), "district")


def outcome_delay_by_channel(orders: DataFrame) -> DataFrame:
    """Per channel: open orders and mean calendar days from payment to redemption and to refund."""
    dated = with_pay_date(orders)
    redeem = event_delay(dated, ["channel"], "dt", "writeoff_time", "_unused", "avg_writeoff_days")
    refund = event_delay(dated, ["channel"], "dt", "refund_time", "_unused2", "avg_refund_days")
    counts = dated.groupBy("channel").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("writeoff_time").isNull() & F.col("refund_time").isNull()).cast("bigint")
        .alias("open_orders"))
    return counts.join(redeem.drop("_unused"), "channel").join(refund.drop("_unused2"), "channel") \
        .select("channel", "orders", "open_orders", "avg_writeoff_days", "avg_refund_days").orderBy("channel")


def gmv_milestone_crossing(shop_metric: DataFrame, milestone: str = GMV_MILESTONE) -> DataFrame:
    """First day each shop's cumulative paid money reaches the milestone."""
    crossed = first_threshold_crossing(shop_metric, ["shop_id"], "stat_date", "pay_gmv", F.lit(Decimal(milestone)),
                                       running="_cum", crossed="_first")
    per_shop = crossed.groupBy("shop_id").agg(
        F.min("stat_date").alias("_start"),
        F.min(F.when(F.col("_first"), F.col("stat_date"))).alias("crossing_date"),
        F.max(F.when(F.col("_first"), F.col("_cum"))).cast("decimal(18,2)").alias("cum_pay_gmv"))
    return per_shop.select("shop_id", "crossing_date", "cum_pay_gmv",
                           F.datediff("crossing_date", "_start").cast("int").alias("days_to_cross")) \
        .orderBy("shop_id")


def creator_level_funnel(traffic_log: DataFrame) -> DataFrame:
    """Short-video traffic funnel by creator level over the whole history."""
    once = traffic_log.dropDuplicates(["log_id"]).where(text_key("channel") == "short_video")
    out = once.groupBy("creator_level").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("exposure", "clicks", "detail_views")])
    return out.select(
        "creator_level", "exposure", "clicks", "detail_views",
        ratio(count_decimal("clicks"), count_decimal("exposure"), 4, as_type="decimal(10,4)").alias("ctr"),
        ratio(count_decimal("detail_views"), count_decimal("clicks"), 4,
              as_type="decimal(10,4)").alias("detail_per_click"),
    ).orderBy(F.col("creator_level").asc_nulls_first())


def shop_channel_mix(orders: DataFrame, days: int = 30, as_of=None, channels=CHANNELS) -> DataFrame:
    """Each shop's 30-day paid money split across the channels, one share column per channel."""
    window = trailing_window(with_pay_date(orders), "dt", days, as_of)
    per_shop = window.groupBy("shop_id").agg(
        money_sum("user_pay").alias("pay_gmv_30d"),
        *[money_sum(F.when(F.col("channel") == ch, F.col("user_pay"))).alias(f"_{ch}") for ch in channels])
    shares = {f"{ch}_share": ratio(f"_{ch}", "pay_gmv_30d", 4, as_type="decimal(10,4)") for ch in channels}
    return per_shop.select("shop_id", "pay_gmv_30d", *[v.alias(k) for k, v in shares.items()]).orderBy("shop_id")


def promo_lift(orders: DataFrame) -> DataFrame:
    """Sale days against other days per channel: daily paid money, redemption and subsidy per order."""
    tagged = tag_promo_calendar(orders)
    out = tagged.groupBy("channel", "in_super_sale").agg(
        F.count_distinct("dt").alias("days"), F.count("*").alias("orders"),
        money_sum("user_pay").alias("pay_gmv"), money_sum("writeoff_gmv").alias("_writeoff"),
        money_sum("platform_subsidy").alias("_subsidy"))
    return out.select(
        "channel", "in_super_sale", "days", "orders", "pay_gmv",
        ratio("pay_gmv", count_decimal("days"), 6, as_type="decimal(18,6)").alias("gmv_per_day"),
        ratio("_writeoff", "pay_gmv", 4, as_type="decimal(10,4)").alias("writeoff_rate"),
        ratio("_subsidy", count_decimal("orders"), 6, as_type="decimal(18,6)").alias("avg_subsidy"),
    ).orderBy("channel", "in_super_sale")


def boost_day_effect(orders: DataFrame) -> DataFrame:
    """Channel boost weekdays against other days: orders per day, paid money and redemption rate."""
    tagged = tag_promo_calendar(orders)
    out = tagged.groupBy("channel", "is_boost_day").agg(
        F.count_distinct("dt").alias("days"), F.count("*").alias("orders"),
        money_sum("user_pay").alias("pay_gmv"), money_sum("writeoff_gmv").alias("_writeoff"))
    return out.select(
        "channel", "is_boost_day", "days", "orders",
        ratio(count_decimal("orders"), count_decimal("days"), 4, as_type="decimal(10,4)").alias("orders_per_day"),
        "pay_gmv",
        ratio("_writeoff", "pay_gmv", 4, as_type="decimal(10,4)").alias("writeoff_rate"),
    ).orderBy("channel", "is_boost_day")


def subsidy_cost_report(orders: DataFrame) -> DataFrame:
    """Weekly gross voucher value, merchant discount, platform subsidy and payment per shop."""
    weekly = with_pay_date(orders).withColumn("week_start", week_start("dt"))
    out = weekly.groupBy("shop_id", "week_start").agg(
        F.count("*").alias("orders"),
        money_sum(F.col("deal_price") * F.col("quantity")).alias("gross_value"),
        money_sum("merchant_discount").alias("merchant_discount"),
        money_sum("platform_subsidy").alias("platform_subsidy"),
        money_sum("user_pay").alias("user_pay"))
    return out.select(
        "shop_id", "week_start", "orders", "gross_value", "merchant_discount", "platform_subsidy", "user_pay",
        ratio("platform_subsidy", "gross_value", 4, as_type="decimal(10,4)").alias("subsidy_rate"),
        ratio("merchant_discount", "gross_value", 4, as_type="decimal(10,4)").alias("discount_rate"),
    ).orderBy("shop_id", "week_start")


def refund_reason_breakdown(orders: DataFrame) -> DataFrame:
    """Refund counts and money by normalised refund reason and channel.

    Refunds are first summed per raw reason and channel on the JVM; the Unicode
    normalisation then runs on those distinct reasons only.
    """
    refunds = orders.where(F.col("refund_status") == 1)
    per_raw = refunds.groupBy("refund_reason", "channel").agg(
        F.count("*").alias("_n"), money_sum("refund_amount").alias("_amt"))
    keyed = per_raw.withColumn("reason_key", reason_key(F.col("refund_reason")))
    out = keyed.groupBy("reason_key", "channel").agg(
        F.sum("_n").cast("bigint").alias("refunds"), money_sum("_amt").alias("refund_amount"))
    total = F.sum("refunds").over(Window.partitionBy("channel"))
    return out.withColumn("_channel_refunds", total).select(
        "reason_key", "channel", "refunds", "refund_amount",
        ratio(count_decimal("refunds"), count_decimal("_channel_refunds"), 4, as_type="decimal(10,4)").alias("share"),
    ).orderBy("channel", F.col("refunds").desc(), "reason_key")


def user_repeat_rate(orders: DataFrame) -> DataFrame:
    """Per shop: distinct buyers and buyers with two or more orders."""
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("shop_id", "user_id").agg(F.count("*").alias("_n"))
    out = per_user.groupBy("shop_id").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("_n") >= 2).cast("bigint").alias("repeat_buyers"))
    return out.select("shop_id", "buyers", "repeat_buyers",
                      ratio(count_decimal("repeat_buyers"), count_decimal("buyers"), 4,
                            as_type="decimal(10,4)").alias("repeat_rate")).orderBy("shop_id")


def weekly_settlement_statement(shop_metric: DataFrame) -> DataFrame:
    """Weekly settlement statement per shop: sums of the daily, already rounded values."""
    weekly = shop_metric.withColumn("week_start", week_start("stat_date"))
    out = weekly.groupBy("shop_id", "week_start").agg(
        F.count("*").alias("days"), *[money_sum(c).alias(c) for c in METRIC_MONEY])
    return out.select("shop_id", "week_start", "days", *METRIC_MONEY).orderBy("shop_id", "week_start")


def agreement_target_progress(orders: DataFrame, shop: DataFrame, crossings: DataFrame) -> DataFrame:
    """Progress of every agreement shop towards its redemption target.

    ``crossings`` comes from ``rebate_crossings``: one row per shop reaching a
    usable target.
    """
    agreed = shop.where(F.col("has_agreement") == 1).select("shop_id", "agreement_target", "agreement_rebate_rate")
    redeemed = orders.groupBy("shop_id").agg(money_sum("writeoff_gmv").alias("cum_writeoff_gmv"))
    joined = agreed.join(redeemed, "shop_id", "left").join(
        crossings.select("shop_id", F.col("stat_date").alias("crossing_date"), "rebate_amount"), "shop_id", "left")
    cum = F.coalesce(F.col("cum_writeoff_gmv"), F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        "shop_id", "agreement_target", "agreement_rebate_rate", cum.alias("cum_writeoff_gmv"),
        ratio(cum, "agreement_target", 4, as_type="decimal(10,4)").alias("attainment"),
        "crossing_date", "rebate_amount",
    ).orderBy("shop_id")


def unredeemed_liability(orders: DataFrame, long_open_days: int = LONG_OPEN_DAYS) -> DataFrame:
    """Open vouchers per shop as of the latest pay date, with their money and age."""
    dated = with_pay_date(orders)
    anchor = dated.agg(F.max("dt").alias("_anchor"))
    open_orders = dated.where(F.col("writeoff_time").isNull() & F.col("refund_time").isNull())
    # The anchor is a single row.
    aged = open_orders.crossJoin(F.broadcast(anchor))
    out = aged.groupBy("shop_id").agg(
        F.count("*").alias("open_orders"), money_sum("user_pay").alias("open_amount"),
        F.min("dt").alias("oldest_open_dt"),
        count_true(F.col("dt") <= F.date_sub("_anchor", long_open_days)).alias("open_over_15d"))
    return out.orderBy("shop_id")


def sku_sales_top10(orders: DataFrame, days: int = 30, as_of=None, n: int = 10) -> DataFrame:
    """The ``n`` best-selling SKUs of each shop by paid money over the window."""
    window = trailing_window(with_pay_date(orders), "dt", days, as_of)
    per_sku = window.groupBy("shop_id", "sku_id").agg(
        money_sum("user_pay").alias("pay_gmv_30d"), F.count("*").alias("orders_30d"))
    w = Window.partitionBy("shop_id").orderBy(F.col("pay_gmv_30d").desc(), F.col("sku_id").asc())
    ranked = per_sku.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
    return ranked.select("shop_id", "position", "sku_id", "pay_gmv_30d", "orders_30d").orderBy("shop_id", "position")


def daily_kpi_summary(shop_metric: DataFrame) -> DataFrame:
    """Platform-wide daily totals with the platform's take rate."""
    out = shop_metric.groupBy("stat_date").agg(F.count("*").alias("shops"), *[money_sum(c).alias(c) for c in METRIC_MONEY])
    take = F.col("commission") + F.col("payment_fee") - F.col("rebate_amount")
    return out.select("stat_date", "shops", *METRIC_MONEY, rate4(take, "pay_gmv").alias("take_rate")).orderBy("stat_date")


def daily_voucher_backlog(orders: DataFrame) -> DataFrame:
    """Paid vouchers that each shop still has to serve at the end of every day.

    A voucher closes on the day of its redemption or refund, whichever comes first. Orders
    are summed by the days on which they open and close before these become events, so a
    shop adds a few rows per day however many orders it has.
    """
    closed = F.least(F.to_date("writeoff_time"), F.to_date("refund_time"))
    dated = with_pay_date(orders).withColumn("closed", closed)
    spans = dated.groupBy("shop_id", "dt", "closed").agg(F.count("*").alias("n"), F.sum("user_pay").alias("amount"))
    stays = F.col("closed").isNull() | (F.col("closed") > F.col("dt"))

    def event(day: str, new, sign) -> Column:
        return F.struct(F.col(day).alias("stat_date"), new.alias("new_orders"), (sign * F.col("n")).alias("open_orders"),
                        (sign * F.col("amount")).alias("open_amount"))

    opening = event("dt", F.col("n"), F.when(stays, 1).otherwise(0))
    closing = event("closed", F.lit(0).cast("bigint"), F.lit(-1))
    events = spans.select("shop_id", F.explode(F.when(stays & F.col("closed").isNotNull(), F.array(opening, closing)).otherwise(F.array(opening))).alias("e"))
    changes = events.groupBy("shop_id", "e.stat_date").agg(*(F.sum(f"e.{c}").alias(c) for c in ("new_orders", "open_orders", "open_amount")))
    days = daily_balance(changes, ["shop_id"], "stat_date", ["open_orders", "open_amount"], dated.agg(F.max("dt")))
    return days.select("shop_id", "stat_date", F.col("new_orders").cast("bigint"), F.col("open_orders").cast("bigint"), _money("open_amount"))


def customer_retention_by_channel(orders: DataFrame) -> DataFrame:
    """How many new customers of each week and channel buy again, week by week.

    A customer belongs to the week and channel of the first order. Every cohort has a row for
    each week up to the last one with orders, also where nobody came back. One shuffle
    by customer gathers no more than the weeks in which each one bought.
    """
    known = with_pay_date(orders).where(F.col("user_id").isNotNull())
    week = week_start("dt")
    customers = known.groupBy("user_id").agg(
        F.min(F.struct("pay_time", "order_id", "channel", week.alias("week"))).alias("first"), F.collect_set(week).alias("weeks"))
    weeks_since = F.floor(F.datediff("active", "cohort_week") / 7).cast("int")
    active = customers.select(F.col("first.week").alias("cohort_week"), F.col("first.channel").alias("channel"), F.explode("weeks").alias("active")) \
        .groupBy("cohort_week", "channel", weeks_since.alias("weeks_since")).agg(F.count("*").alias("active_customers"))
    last = known.agg(week_start(F.max("dt")).alias("last_week"))
    span = F.sequence(F.lit(0), F.floor(F.datediff("last_week", "cohort_week") / 7).cast("int"))
    grid = active.where("weeks_since = 0").withColumnRenamed("active_customers", "customers").drop("weeks_since") \
        .crossJoin(F.broadcast(last)).select("cohort_week", "channel", "customers", F.explode(span).alias("weeks_since"))
    full = grid.join(active, ["cohort_week", "channel", "weeks_since"], "left").withColumn("active_customers", F.coalesce("active_customers", F.lit(0)))
    return full.select("cohort_week", "channel", "weeks_since", "customers", "active_customers",
                       ratio(count_decimal("active_customers"), count_decimal("customers"), 4).alias("retention"))


def t7_refund_rate(orders: DataFrame, days: int = 7) -> DataFrame:
    """Share of each channel's daily orders that are refunded unredeemed within ``days`` days of payment.

    Pay dates whose ``days`` days are not over yet have no row.
    """
    dated = with_pay_date(orders)
    early = F.col("refund_time").isNotNull() & F.col("writeoff_time").isNull() & (F.datediff(F.to_date("refund_time"), "dt") <= days)
    daily = dated.groupBy("dt", "channel").agg(
        F.count("*").alias("orders"), money_sum("user_pay").alias("pay_gmv"), count_true(early).alias("t7_refund_orders"),
        money_sum(F.when(early, F.col("refund_amount"))).alias("t7_refund_amount"))
    over = daily.agg(F.date_sub(F.max("dt"), days).alias("_last"))
    return daily.join(F.broadcast(over), F.col("dt") <= F.col("_last")).drop("_last").withColumn(
        "t7_refund_rate", ratio(count_decimal("t7_refund_orders"), count_decimal("orders"), 4)).orderBy("dt", "channel")
