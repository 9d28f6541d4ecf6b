"""How shops and channels develop: alerts, outcome curves, refund causes, forecasts and shifts between periods.

Every function first sums orders or postings to days, weeks or periods, so its windows run over
these short tables.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.calendar import week_start
from settlewise.functions.numeric import count_decimal, money_sum, ratio
from settlewise.functions.text import reason_key
from settlewise.operators.lineage import materialize
from settlewise.operators.windows import daily_balance, trailing_window
from settlewise.plans.reports import shop_quadrant
from settlewise.plans.warehouse import with_pay_date

MONEY = "decimal(18,2)"


def settlement_aging(posted: DataFrame) -> DataFrame:
    """Settlement money of each shop by days since the pay date, counted from the latest posted day."""
    last = posted.agg(F.max("stat_date").alias("_last"))
    age = F.datediff("_last", "stat_date")

    def band(condition: Column | None, name: str) -> Column:
        amount = F.col("settlement_amount")
        return money_sum(amount if condition is None else F.when(condition, amount)).alias(f"settlement_{name}")

    return posted.crossJoin(F.broadcast(last)).groupBy("shop_id").agg(
        band(age <= 7, "0_7d"), band(age.between(8, 15), "8_15d"), band(age.between(16, 30), "16_30d"),
        band(age > 30, "over_30d"), band(None, "total")).orderBy("shop_id")


def refund_reason_trend(orders: DataFrame) -> DataFrame:
    """Weekly share of each refund reason in its channel's refunds, and how it changed since the week before.

    A reason is new in the week that equals its ``first_week``.
    """
    refunds = orders.where(F.col("refund_time").isNotNull()).withColumn("week_start", week_start(F.to_date("refund_time")))
    per_text = refunds.groupBy("week_start", "channel", "refund_reason").agg(F.count("*").alias("n"), F.sum("refund_amount").alias("amount"))
    weekly = per_text.withColumn("reason_key", reason_key("refund_reason")).groupBy("week_start", "channel", "reason_key").agg(
        F.sum("n").cast("bigint").alias("refunds"), money_sum("amount").alias("refund_amount"))
    everything = F.sum("refunds").over(Window.partitionBy("week_start", "channel"))
    cause = Window.partitionBy("channel", "reason_key")
    by_week = cause.orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("share").over(by_week)).otherwise(F.lit(0))
    shared = weekly.withColumn("share", ratio(count_decimal("refunds"), count_decimal(everything), 4))
    return shared.withColumns({
        "share_change": (F.col("share") - before).cast("decimal(10,4)"), "first_week": F.min("week_start").over(cause),
    }).orderBy("week_start", "channel", "reason_key")


def agreement_forecast(orders: DataFrame, shop: DataFrame, days: int = 30, as_of: date | None = None) -> DataFrame:
    """Days until each agreement shop reaches its redemption target at its pace of the last ``days`` days.

    0 once the target is reached; null without a target above 0, and for shops that stand still.
    """
    daily = with_pay_date(orders).groupBy("shop_id", "dt").agg(F.sum("writeoff_gmv").alias("gmv"))
    whole = daily.groupBy("shop_id").agg(money_sum("gmv").alias("cum_writeoff_gmv"))
    recent = trailing_window(daily, "dt", days, as_of).groupBy("shop_id").agg(money_sum("gmv").alias("recent_writeoff_gmv"))
    agreed = shop.where("has_agreement = 1").select("shop_id", F.col("agreement_target").cast("decimal(14,2)").alias("agreement_target"))
    found = agreed.join(whole, "shop_id", "left").join(recent, "shop_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("cum_writeoff_gmv", "recent_writeoff_gmv")})
    # In whole cents, so the division that is rounded up is exact.
    missing = f"cast((agreement_target - cum_writeoff_gmv) * 100 as decimal(20,0)) * {days}"
    pace = "cast(recent_writeoff_gmv * 100 as decimal(20,0))"
    left = F.expr(f"""case when agreement_target is null or agreement_target <= 0 then null when cum_writeoff_gmv >= agreement_target then 0L
        when recent_writeoff_gmv > 0 then ({missing} + {pace} - 1) div {pace} end""")
    return found.withColumn("days_to_target", left).orderBy("shop_id")


def outcome_curve_by_channel(orders: DataFrame) -> DataFrame:
    """Share of vouchers redeemed and refunded by days since payment, for each channel.

    Each day's rates count only vouchers that are old enough for that day and still open before
    it, so recent open orders don't pass for failures.
    """
    dated = with_pay_date(orders)
    redeemed, refunded = F.to_date("writeoff_time"), F.to_date("refund_time")
    kind = F.when(redeemed.isNull() & refunded.isNull(), None).when(refunded.isNull() | (redeemed <= refunded), "redeemed").otherwise("refunded")
    day = F.when(kind.isNotNull(), F.greatest(F.datediff(F.least(redeemed, refunded), "dt"), F.lit(0)))
    daily = dated.groupBy("channel", "dt", kind.alias("kind"), day.alias("left_on")).agg(F.count("*").alias("n"))
    end = daily.agg(F.max("dt").alias("_end"))
    # A voucher is watched until its outcome or the end of the data, whichever comes first.
    watched = daily.crossJoin(F.broadcast(end)).withColumn("_span", F.datediff("_end", "dt"))
    seen = F.col("left_on") <= F.col("_span")
    last = watched.groupBy("channel", F.least("left_on", "_span").alias("day")).agg(
        F.sum("n").alias("watched"), F.max("_span").alias("_span"),
        *(F.sum(F.when(seen & (F.col("kind") == x), F.col("n")).otherwise(0)).alias(x) for x in ("redeemed", "refunded")))
    days = watched.groupBy("channel").agg(F.max("_span").alias("s")).select("channel", F.explode(F.sequence(F.lit(0), "s")).alias("day"))
    grid = days.join(last.drop("_span"), ["channel", "day"], "left").na.fill(0)
    by_day = Window.partitionBy("channel").orderBy("day")
    at_risk = F.sum("watched").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    rates = grid.withColumn("at_risk", at_risk).withColumns({
        f"_{x}": F.when(F.col("at_risk") > 0, F.col(x) / F.col("at_risk")).otherwise(0.0) for x in ("redeemed", "refunded")})
    still_open = F.coalesce(F.product(1 - F.col("_redeemed") - F.col("_refunded")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return rates.withColumn("_open", F.greatest(still_open, F.lit(0.0))).select(
        "channel", "day", *(F.col(x).cast("bigint").alias(x) for x in ("at_risk", "redeemed", "refunded")),
        *(F.sum(F.col("_open") * F.col(f"_{x}")).over(upto).alias(f"{x}_share") for x in ("redeemed", "refunded"))).orderBy("channel", "day")


def redemption_rate_bridge(orders: DataFrame, days: int = 30) -> DataFrame:
    """What each shop and channel adds to the change of the overall redemption rate between two periods.

    ``rate_effect`` is due to its own rate, ``mix_effect`` to its share of sales. All effects
    add up to the whole change. Without paid money in either period there is nothing to explain.
    """
    recent = trailing_window(with_pay_date(orders), "dt", 2 * days)
    daily = recent.groupBy("shop_id", "channel", "dt").agg(F.sum("user_pay").alias("pay"), F.sum("writeoff_gmv").alias("used"))
    latest = F.col("dt") > F.date_sub("_end", days)

    def period(column: str, chosen: Column, name: str) -> Column:
        return money_sum(F.when(chosen, F.col(column))).alias(name)

    sums = daily.crossJoin(F.broadcast(daily.agg(F.max("dt").alias("_end")))).groupBy("shop_id", "channel").agg(
        period("pay", ~latest, "pay_0"), period("pay", latest, "pay_1"), period("used", ~latest, "used_0"), period("used", latest, "used_1"))
    sums = sums.where("pay_0 > 0 or pay_1 > 0")
    totals = sums.agg(*(F.sum(f"pay_{i}").cast("double").alias(f"all_{i}") for i in (0, 1)),
                      *(F.sum(F.when(F.col(f"pay_{i}") > 0, F.col(f"used_{i}"))).cast("double").alias(f"used_all_{i}") for i in (0, 1)))
    own = [F.when(F.col(f"pay_{i}") > 0, F.col(f"used_{i}").cast("double") / F.col(f"pay_{i}").cast("double")) for i in (0, 1)]
    weight = [F.col(f"pay_{i}").cast("double") / F.col(f"all_{i}") for i in (0, 1)]
    rate = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
    total = [F.col(f"used_all_{i}") / F.col(f"all_{i}") for i in (0, 1)]
    return sums.crossJoin(F.broadcast(totals.where("all_0 > 0 and all_1 > 0"))).select(
        "shop_id", "channel", F.col("pay_0").alias("previous_pay_gmv"), F.col("pay_1").alias("latest_pay_gmv"),
        ((weight[0] + weight[1]) / 2 * (rate[1] - rate[0])).alias("rate_effect"),
        ((weight[1] - weight[0]) * ((rate[0] + rate[1]) / 2 - (total[0] + total[1]) / 2)).alias("mix_effect")).orderBy("shop_id", "channel")


def shop_gmv_alerts(orders: DataFrame, days: int = 28, spreads: int = 3) -> DataFrame:
    """Days on which a shop's paid money lies far from its own level of the ``days`` days before.

    The level is the median day, and the usual distance from it the median of all distances. A day
    is reported beyond ``spreads`` such distances. Days without orders count as 0.00.
    """
    # In whole cents, so medians and distances are exact without decimals. Stored, as the last day is needed first.
    paid = materialize(with_pay_date(orders).groupBy("shop_id", F.col("dt").alias("stat_date")).agg(
        (money_sum("user_pay") * 100).cast("bigint").alias("cents")))
    calendar = daily_balance(paid, ["shop_id"], "stat_date", [], paid.agg(F.max("stat_date")))
    recent = Window.partitionBy("shop_id").orderBy("stat_date").rowsBetween(-days, -1)

    def twice_median(values: Column) -> Column:
        """Exploded, so that Spark computes it once a row and not wherever it is used."""
        middle = F.slice(F.sort_array(values), (days + 1) // 2, 2 - days % 2)
        return F.explode(F.transform(F.array(middle), lambda m: F.element_at(m, 1) + F.element_at(m, -1)))

    before = calendar.withColumn("_before", F.collect_list("cents").over(recent)).where(F.size("_before") == days)
    levels = before.select("*", twice_median(F.col("_before")).alias("_level"))
    # Distances from twice the value to twice the level, so ``_spread`` is four times the spread.
    judged = levels.select("*", twice_median(F.transform("_before", lambda x: F.abs(2 * x - F.col("_level")))).alias("_spread"))
    distance = F.abs(2 * F.col("cents") - F.col("_level"))
    return judged.where((F.col("_spread") > 0) & (2 * distance > spreads * F.col("_spread"))).select(
        "shop_id", "stat_date", (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("pay_gmv"),
        (F.col("_level").cast("decimal(20,0)") / 200).cast("decimal(20,4)").alias("baseline"),
        (F.col("_spread").cast("decimal(20,0)") / 400).cast("decimal(20,4)").alias("spread"),
        F.when(2 * F.col("cents") > F.col("_level"), "surge").otherwise("drop").alias("direction")).orderBy("shop_id", "stat_date")


def quadrant_migration(posted: DataFrame, shop: DataFrame, last_day: date | None, days: int = 30) -> DataFrame:
    """How shops moved between the quadrants of ``shop_quadrant`` since the ``days`` days before the latest ones.

    ``last_day`` is the latest posted day. Each period is judged by its own medians.
    """
    end = last_day or date.today()  # without postings any day does
    now, then = (shop_quadrant(posted, shop, days, as_of=x).select("shop_id", "quadrant", "pay_gmv_30d", "writeoff_rate_30d")
                 for x in (end, end - timedelta(days=days)))
    before = then.toDF("shop_id", "previous_quadrant", "previous_pay_gmv_30d", "_rate")
    return now.join(before, "shop_id", "full").select(
        "shop_id", "previous_quadrant", "quadrant",
        *(F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("previous_pay_gmv_30d", "pay_gmv_30d")),
        (F.col("writeoff_rate_30d") - F.col("_rate")).cast("decimal(10,4)").alias("writeoff_rate_change")).orderBy("shop_id")
