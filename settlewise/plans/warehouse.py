"""Warehouse-building transforms: conform the raw exports and derive daily facts.

Raw exports carry every version of an order, re-delivered traffic rows and
restated settlement postings. These transforms turn them into the warehouse's
dimensions (``shop``, ``sku``) and facts (``order``, ``traffic_daily``,
``shop_metric``), with declared defaults and exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.calendar import in_super_sale, is_boost_day, pay_date
from settlewise.functions.numeric import flag_true, money_sum, ratio
from settlewise.functions.text import text_key
from settlewise.operators.analytics import first_threshold_crossing
from settlewise.operators.windows import latest_version

# Platform fee terms: commission and payment fee as shares of redeemed money,
# and the rebate base share paid on an agreement's cumulative redemptions.
COMMISSION_RATE = "0.025"
PAYMENT_FEE_RATE = "0.006"
REBATE_BASE_RATE = "0.025"
# Default subsidy cap as a share of the list price.
SUBSIDY_CAP_RATE = "0.10"
# Reason recorded for a refund of a voucher that was never redeemed.
NO_SHOW_REFUND_REASON = "未到店自动退款"
# Minimum customer payment of an order.
MIN_USER_PAY = "0.01"

ORDER_COLUMNS = [
    "order_id", "shop_id", "sku_id", "user_id", "channel", "account_type", "creator_level",
    "original_price", "deal_price", "quantity", "merchant_discount", "platform_subsidy", "user_pay",
    "pay_time", "writeoff_status", "writeoff_time", "writeoff_gmv", "refund_status", "refund_time",
    "refund_amount", "refund_reason", "created_at",
]

METRIC_MONEY = ["pay_gmv", "writeoff_gmv", "refund_amount", "commission", "payment_fee",
                "rebate_amount", "settlement_amount"]
METRIC_RATES = ["writeoff_rate", "refund_rate"]


def _dec(value: str):
    """An exact decimal literal."""
    return F.lit(Decimal(value))


def conform_shop(shop: DataFrame) -> DataFrame:
    """Shop dimension: a display name for unnamed shops, agreement terms only under an agreement."""
    agreed = flag_true("has_agreement")
    name = F.coalesce(F.col("shop_name"),
                      F.concat(F.col("district"), F.col("biz_type"), F.lit("店_"), F.col("shop_id").cast("string")))
    return shop.select(
        "shop_id",
        name.alias("shop_name"),
        "district", "biz_type", "avg_price", "is_chain", "has_agreement",
        F.when(agreed, F.col("agreement_target")).cast("decimal(14,2)").alias("agreement_target"),
        F.when(agreed, F.col("agreement_rebate_rate")).cast("decimal(5,4)").alias("agreement_rebate_rate"),
    )


label_shops = conform_shop


def conform_sku(sku: DataFrame, shop: DataFrame, cap_rate: str = SUBSIDY_CAP_RATE) -> DataFrame:
    """SKU dimension: category and name from the owning shop, subsidy cap from the list price.

    SKUs whose shop is unknown are kept with what can be filled.
    """
    owner = shop.select("shop_id", F.col("biz_type").alias("_shop_biz_type"))
    joined = sku.join(owner, "shop_id", "left")
    name = F.when(F.col("_shop_biz_type").isNull() & F.col("sku_type").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws("", F.col("_shop_biz_type"), F.col("sku_type")))
    cap = F.round(F.col("original_price") * _dec(cap_rate), 2)
    return joined.select(
        "sku_id", "shop_id",
        F.coalesce(F.col("sku_name"), name).alias("sku_name"),
        "sku_type",
        F.coalesce(F.col("category"), F.col("_shop_biz_type")).alias("category"),
        "original_price", "deal_price", "exclusive_flag", "lowest_price_flag", "is_activity_sku",
        F.coalesce(F.col("platform_subsidy_cap"), cap).cast("decimal(10,2)").alias("platform_subsidy_cap"),
        "merchant_discount_rate",
    )


enrich_skus = conform_sku


def normalised_orders(rows: DataFrame) -> DataFrame:
    """Order exports with normalised text keys and declared defaults."""
    zero = F.lit(0).cast("decimal(10,2)")
    return rows.select(
        "order_id", "shop_id", "sku_id", "user_id",
        text_key("channel").alias("channel"),
        text_key("account_type").alias("account_type"),
        "creator_level", "original_price", "deal_price",
        F.coalesce(F.col("quantity"), F.lit(1)).alias("quantity"),
        F.coalesce(F.col("merchant_discount"), zero).alias("merchant_discount"),
        F.coalesce(F.col("platform_subsidy"), zero).alias("platform_subsidy"),
        "user_pay", "pay_time", "writeoff_status", "writeoff_time",
        F.coalesce(F.col("writeoff_gmv"), zero).alias("writeoff_gmv"),
        "refund_status", "refund_time",
        F.coalesce(F.col("refund_amount"), zero).alias("refund_amount"),
        "refund_reason", "created_at",
    )


def conform_orders(voucher_order: DataFrame) -> DataFrame:
    """The order fact: each order's latest export, text keys normalised, declared defaults filled.

    Nothing else is repaired: contradictory flags, unknown shops and SKUs are
    kept so audits can count them.
    """
    return normalised_orders(latest_version(voucher_order, ["order_id"], "created_at"))


def conform_shop_metric(shop_metric: DataFrame) -> DataFrame:
    """Posted daily statements: the latest posting per shop-day, nulls as the declared 0."""
    current = latest_version(shop_metric, ["stat_date", "shop_id"], "created_at")
    return current.select(
        "stat_date", "shop_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("decimal(14,2)")).alias(c) for c in METRIC_MONEY],
        *[F.coalesce(F.col(c), F.lit(0).cast("decimal(5,4)")).alias(c) for c in METRIC_RATES],
    )


def with_pay_date(orders: DataFrame, name: str = "dt") -> DataFrame:
    """Orders with their pay date; a stored one is taken, so date filters prune its partitions."""
    stored = "pay_date" in orders.columns
    return orders.withColumn(name, F.col("pay_date") if stored else pay_date("pay_time"))


def tag_promo_calendar(orders: DataFrame, origin=None) -> DataFrame:
    """Tag orders with the sale calendar and the channel boost weekdays.

    The sale cycle starts at ``origin``, by default the earliest pay date of the
    given orders (a one-row aggregate joined back as a broadcast).
    """
    dated = with_pay_date(orders)
    if origin is None:
        first = dated.agg(F.min("dt").alias("_origin"))
        dated = dated.crossJoin(F.broadcast(first))
    else:
        dated = dated.withColumn("_origin", F.lit(origin).cast("date"))
    return (dated.withColumn("in_super_sale", F.coalesce(in_super_sale("dt", "_origin"), F.lit(False)))
                 .withColumn("is_boost_day", is_boost_day("dt", "channel"))
                 .drop("_origin"))


def price_orders(orders: DataFrame, sku: DataFrame) -> DataFrame:
    """Recompute each order's price split from its SKU terms and the sale calendar.

    ``orders`` are current orders and ``sku`` the conformed SKU dimension; orders
    of unknown SKUs drop. Returns the orders with recomputed ``merchant_discount``,
    ``platform_subsidy`` and ``user_pay``.
    """
    tagged = tag_promo_calendar(orders)
    terms = sku.select("sku_id", "merchant_discount_rate", "platform_subsidy_cap",
                       F.col("is_activity_sku").alias("_sku_activity"))
    joined = tagged.join(terms, "sku_id", "inner")
    q = F.col("quantity")
    gross = F.col("deal_price") * q
    discount = F.round(gross * F.coalesce(F.col("merchant_discount_rate"), F.lit(0).cast("decimal(5,4)")), 2)
    cap = F.col("platform_subsidy_cap") * q
    clamped = F.least(F.greatest(F.col("platform_subsidy"), F.lit(0)), cap)
    subsidy = F.round(F.when(flag_true("_sku_activity") & F.col("in_super_sale"), cap).otherwise(clamped), 2)
    priced = joined.withColumn("merchant_discount", discount.cast("decimal(10,2)")) \
        .withColumn("platform_subsidy", subsidy.cast("decimal(10,2)"))
    pay = F.greatest(_dec(MIN_USER_PAY), gross - F.col("merchant_discount") - F.col("platform_subsidy"))
    return priced.withColumn("user_pay", pay.cast("decimal(10,2)")).drop(
        "merchant_discount_rate", "platform_subsidy_cap", "_sku_activity")


def derive_order_outcomes(orders: DataFrame, no_show_reason: str = NO_SHOW_REFUND_REASON) -> DataFrame:
    """Outcome columns that follow from the redemption and refund times.

    Stored flags and amounts are replaced: redeemed means ``writeoff_time`` is
    set, refunded means ``refund_time`` is set, and the amounts are the customer
    payment or 0.
    """
    redeemed = F.col("writeoff_time").isNotNull()
    refunded = F.col("refund_time").isNotNull()
    zero = F.lit(0).cast("decimal(10,2)")
    reason = (F.when(refunded & F.col("refund_reason").isNotNull(), F.col("refund_reason"))
              .when(refunded & ~redeemed, F.lit(no_show_reason)))
    return orders.withColumns({
        "writeoff_status": redeemed.cast("tinyint"),
        "writeoff_gmv": F.when(redeemed, F.col("user_pay")).otherwise(zero).cast("decimal(10,2)"),
        "refund_status": refunded.cast("tinyint"),
        "refund_amount": F.when(refunded, F.col("user_pay")).otherwise(zero).cast("decimal(10,2)"),
        "refund_reason": reason,
    })


def rollup_traffic(traffic_log: DataFrame) -> DataFrame:
    """Daily traffic grain: counters summed per date, shop, channel and account type.

    A re-delivered ``log_id`` counts once; null counters count 0; the creator
    level is the largest one seen. Re-delivered rows are identical, so naming the hour
    as well changes no row, and lets date filters reach the scan.
    """
    once = traffic_log.dropDuplicates(["log_id", "stat_hour"])
    keyed = once.select(
        F.to_date("stat_hour").alias("stat_date"), "shop_id",
        text_key("channel").alias("channel"), text_key("account_type").alias("account_type"),
        "creator_level", "exposure", "clicks", "detail_views")
    return keyed.groupBy("stat_date", "shop_id", "channel", "account_type").agg(
        F.max("creator_level").alias("creator_level"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("exposure", "clicks", "detail_views")])


def rollup_shop_daily(orders: DataFrame) -> DataFrame:
    """Per pay date and shop: paid, redeemed and refunded money (unrounded sums).

    Redemptions and refunds are booked on the pay date.
    """
    return with_pay_date(orders, "stat_date").groupBy("stat_date", "shop_id").agg(
        money_sum("user_pay").alias("pay_gmv"),
        money_sum("writeoff_gmv").alias("writeoff_gmv"),
        money_sum("refund_amount").alias("refund_amount"),
    )


def post_rebates(daily: DataFrame, shop: DataFrame, base_rate: str = REBATE_BASE_RATE) -> DataFrame:
    """Agreement rebates: paid once, on the first day cumulative redemptions reach the target.

    The rebate is the cumulative redeemed money that day times the base rate
    times the shop's rebate rate. Shops without an agreement, a rate or a
    positive target earn none. Needs each shop's whole history.
    """
    terms = shop.where(flag_true("has_agreement")).select(
        "shop_id", F.col("agreement_target").alias("_target"), F.col("agreement_rebate_rate").alias("_rate"))
    joined = daily.join(terms, "shop_id", "left")
    eligible = F.col("_rate").isNotNull() & F.col("_target").isNotNull() & (F.col("_target") > 0)
    target = F.when(eligible, F.col("_target"))
    crossed = first_threshold_crossing(joined, ["shop_id"], "stat_date", "writeoff_gmv", target,
                                       running="cum_writeoff_gmv", crossed="_first")
    rebate = F.when(F.col("_first"), F.col("cum_writeoff_gmv") * _dec(base_rate) * F.col("_rate"))
    return (crossed.withColumn("rebate_amount", F.coalesce(rebate, F.lit(0)))
                   .withColumnRenamed("_first", "rebate_posted")
                   .drop("_target", "_rate"))


def settle_daily(daily: DataFrame, commission: str = COMMISSION_RATE, fee: str = PAYMENT_FEE_RATE) -> DataFrame:
    """Fees, settlement and rates of each daily row, rounded once at the end.

    Settlement = redeemed - commission - fee - refund + rebate from unrounded
    parts and may be negative. Rates are over paid money and 0 when it is 0.
    """
    comm = F.col("writeoff_gmv") * _dec(commission)
    pfee = F.col("writeoff_gmv") * _dec(fee)
    settlement = F.col("writeoff_gmv") - comm - pfee - F.col("refund_amount") + F.col("rebate_amount")
    money = "decimal(18,2)"
    return daily.select(
        "stat_date", "shop_id",
        F.round("pay_gmv", 2).cast(money).alias("pay_gmv"),
        F.round("writeoff_gmv", 2).cast(money).alias("writeoff_gmv"),
        F.round("refund_amount", 2).cast(money).alias("refund_amount"),
        F.round(comm, 2).cast(money).alias("commission"),
        F.round(pfee, 2).cast(money).alias("payment_fee"),
        F.round("rebate_amount", 2).cast(money).alias("rebate_amount"),
        F.round(settlement, 2).cast(money).alias("settlement_amount"),
        ratio("writeoff_gmv", "pay_gmv", 4, 0, as_type="decimal(10,4)").alias("writeoff_rate"),
        ratio("refund_amount", "pay_gmv", 4, 0, as_type="decimal(10,4)").alias("refund_rate"),
    )


def build_shop_metric(orders: DataFrame, shop: DataFrame) -> DataFrame:
    """Daily shop settlement table from current orders and the conformed shops.

    One row per pay date and shop with orders, unknown shops included.
    """
    return settle_daily(post_rebates(rollup_shop_daily(orders), shop))


def metric_from_daily(daily: DataFrame, shop: DataFrame) -> DataFrame:
    """Settlement table from daily paid / redeemed / refunded sums kept elsewhere."""
    return settle_daily(post_rebates(daily.select("stat_date", "shop_id", "pay_gmv", "writeoff_gmv",
                                                  "refund_amount"), shop))


def rebate_crossings(orders: DataFrame, shop: DataFrame) -> DataFrame:
    """Per agreement shop reaching its target: the crossing day, running total and rebate."""
    posted = post_rebates(rollup_shop_daily(orders), shop).where("rebate_posted")
    return posted.select(
        "shop_id", "stat_date",
        F.col("cum_writeoff_gmv").cast("decimal(18,2)").alias("cum_writeoff_gmv"),
        F.round("rebate_amount", 2).cast("decimal(18,2)").alias("rebate_amount"))
