"""Tables that keep the past: every exported version of an order, and every settlement posting.

The exports overwrite what they said before. These tables put each row in its place in
time, so a report can be repeated as of an earlier day and a revised statement
pays only the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.plans.warehouse import normalised_orders


def _distinct_in_place(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row for each key and ``order`` value, with all rows of the first key in one partition."""
    placed = rows.repartition(keys[0])
    before = F.lag(order).over(Window.partitionBy(*keys).orderBy(order))
    return placed.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") < F.col(order))).drop("_before")


def order_history(voucher_order: DataFrame) -> DataFrame:
    """Every exported version of each order with the time in which it was the current one.

    A version holds from its export (``valid_from``) until the next one (``valid_to``, null for
    the last). Exports that share an order and a load time are copies and count once. The values
    are those of the version itself, normalised as in ``conform_orders``. One shuffle by order
    serves the removal of copies and the numbering.
    """
    versions = _distinct_in_place(voucher_order, ["order_id"], "created_at")
    by_time = Window.partitionBy("order_id").orderBy("created_at")
    dated = normalised_orders(versions).withColumns({
        "version": F.row_number().over(by_time), "valid_from": F.col("created_at"), "valid_to": F.lead("created_at").over(by_time)})
    first = ["order_id", "version", "valid_from", "valid_to"]
    others = [c for c in dated.columns if c not in (*first, "created_at")]
    return dated.select(*first, F.col("valid_to").isNull().alias("is_current"), *others)


def orders_as_of(history: DataFrame, moment: str | Column) -> DataFrame:
    """The orders as they were known at ``moment``, in the columns of ``conform_orders``.

    At its very moment of export, a version is the current one. Orders exported later are left out.
    """
    at = F.lit(moment).cast("timestamp") if isinstance(moment, str) else moment
    known = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    values = [c for c in history.columns if c not in ("version", "valid_from", "valid_to", "is_current", "load_date")]
    return known.select(*values, F.col("valid_from").alias("created_at"))


def settlement_ledger(shop_metric: DataFrame) -> DataFrame:
    """One entry per settlement posting: what it changes for its shop-day, and the shop's balance after it.

    The first posting of a shop-day pays its whole settlement, a later one the difference
    from the one before, which is negative where money is claimed back. Repeated postings
    count once.
    """
    postings = _distinct_in_place(shop_metric, ["shop_id", "stat_date"], "created_at")
    by_day = Window.partitionBy("shop_id", "stat_date").orderBy("created_at")
    by_shop = Window.partitionBy("shop_id").orderBy("created_at", "stat_date").rowsBetween(Window.unboundedPreceding, 0)
    amount = F.coalesce("settlement_amount", F.lit(0)).cast("decimal(18,2)")
    entries = postings.select("shop_id", "stat_date", "created_at", amount.alias("settlement_amount")).withColumns({
        "posting_no": F.row_number().over(by_day),
        "adjustment": (F.col("settlement_amount") - F.coalesce(F.lag("settlement_amount").over(by_day), F.lit(0))).cast("decimal(18,2)")})
    return entries.withColumn("balance", F.sum("adjustment").over(by_shop).cast("decimal(18,2)")).select(
        "shop_id", "stat_date", "posting_no", F.col("created_at").alias("posted_at"), "settlement_amount", "adjustment", "balance")
