"""Which click led to which order, and what creators and vouchers gain from it.

An order is credited to the last click of the same customer on the same SKU in the week
before payment. Clicks and orders are merged into one timeline per customer and SKU, so each
side is shuffled once and no pair of click and order is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.numeric import count_decimal, count_true, money_sum, rate4, ratio
from settlewise.operators.windows import trailing_window

#: Hours before payment in which a click can earn the order.
CREDIT_HOURS = 168


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks without repeated deliveries, which share their ``click_id``."""
    return clicks.dropDuplicates(["click_id"])


def credited_orders(orders: DataFrame, clicks: DataFrame, hours: int = CREDIT_HOURS) -> DataFrame:
    """``orders`` with ``click_id``, ``click_time`` and ``creator_id`` of the click that earned each.

    It is the latest one at or before payment and at most ``hours`` earlier, of equal times the
    one with the larger id. Orders without a customer or SKU, or without such a click, get nulls.
    Repeated clicks do no harm.
    """
    click = F.struct("click_id", "click_time", "creator_id")
    matchable = F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()
    row = F.struct(*orders.columns)
    nothing = F.lit(None).cast(clicks.select(click.alias("c")).schema["c"].dataType)
    buys = orders.where(matchable).select("user_id", "sku_id", F.col("pay_time").alias("at"), row.alias("order"), nothing.alias("click"))
    looks = clicks.where(matchable).select("user_id", "sku_id", F.col("click_time").alias("at"),
                                           F.lit(None).cast(buys.schema["order"].dataType).alias("order"), click.alias("click"))
    # At one moment clicks come before orders.
    timeline = Window.partitionBy("user_id", "sku_id").orderBy("at", F.col("order").isNotNull(), "click.click_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = buys.unionByName(looks).withColumn("last", F.last("click", ignorenulls=True).over(timeline)).where(F.col("order").isNotNull())
    recent = F.col("last.click_time") >= F.col("at") - F.expr(f"make_dt_interval(0, {hours})")

    def of_click(name: str) -> Column:
        return F.when(recent, F.col(f"last.{name}")).alias(name)

    names = ("click_id", "click_time", "creator_id")
    unmatched = orders.where(~matchable).select("*", *(nothing.getField(x).alias(x) for x in names))
    return found.select("order.*", *(of_click(x) for x in names)).unionByName(unmatched)


def creator_scorecard(credited: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks, orders and money of each creator.

    The row without ``creator_id`` holds clicks on content without a creator, and the orders
    that no creator earned.
    """
    money = ("pay_gmv", "writeoff_gmv", "refund_amount")
    looks = distinct_clicks(clicks.select("click_id", "creator_id")).groupBy("creator_id").agg(F.count("*").alias("clicks"))
    buys = credited.groupBy("creator_id").agg(F.count("*").alias("orders"), money_sum("user_pay").alias("pay_gmv"),
                                              money_sum("writeoff_gmv").alias("writeoff_gmv"), money_sum("refund_amount").alias("refund_amount"))
    both = looks.unionByName(buys, allowMissingColumns=True).groupBy("creator_id").agg(
        *(F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in ("clicks", "orders")), *(money_sum(x).alias(x) for x in money))
    return both.withColumn("redemption_rate", rate4("writeoff_gmv", "pay_gmv")).orderBy("creator_id")


def sku_funnel(credited: DataFrame, clicks: DataFrame, days: int = 30) -> DataFrame:
    """From click to page view, order and redemption for each SKU clicked in the last ``days`` days.

    Orders count with the click that earned them, whenever they were paid.
    """
    dated = clicks.withColumn("_day", F.to_date("click_time"))
    looks = distinct_clicks(trailing_window(dated, "_day", days)).groupBy("sku_id").agg(
        F.count("*").alias("clicks_30d"), F.count_distinct("user_id").alias("visitors_30d"), count_true(F.col("detail_view") == 1).alias("detail_views_30d"))
    earned = credited.where("click_id is not null").withColumn("_day", F.to_date("click_time"))
    buys = trailing_window(earned, "_day", days, anchor=dated).groupBy("sku_id").agg(
        F.count("*").alias("orders_30d"), count_true(F.col("writeoff_time").isNotNull()).alias("redeemed_orders_30d"), money_sum("user_pay").alias("pay_gmv_30d"))
    joined = looks.join(buys, "sku_id", "left").na.fill(0, ["orders_30d", "redeemed_orders_30d"])
    clicked = count_decimal("clicks_30d")
    return joined.select(
        "sku_id", "clicks_30d", "visitors_30d", "detail_views_30d", "orders_30d", "redeemed_orders_30d",
        F.coalesce("pay_gmv_30d", F.lit(0)).cast("decimal(18,2)").alias("pay_gmv_30d"),
        ratio(count_decimal("detail_views_30d"), clicked, 4).alias("detail_per_click"),
        ratio(count_decimal("orders_30d"), clicked, 4).alias("order_per_click")).orderBy("sku_id")
