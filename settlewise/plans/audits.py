"""Data-quality audits: keys, references, columns, order rules and settlement reconciliation.

Parquet enforces no constraint, so each audit is a job returning one row per
rule, ``(table, rule, violations)``, including rules with no violation. Every
count is a distributed aggregate; no audit collects rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.sources.schemas import ACCOUNT_TYPES, CHANNEL_ACCOUNTS, CHANNELS, CREATOR_LEVELS
from settlewise.plans.warehouse import MIN_USER_PAY

AUDIT_COLUMNS = ["table", "rule", "violations"]

PRIMARY_KEY_RULES = [
    ("shop", "pk_shop_id", ("shop_id",)),
    ("sku", "pk_sku_id", ("sku_id",)),
    ("voucher_order", "pk_order_id", ("order_id",)),
    ("traffic_log", "pk_log_id", ("log_id",)),
    ("shop_metric", "pk_stat_date_shop_id", ("stat_date", "shop_id")),
]

FOREIGN_KEY_RULES = [
    ("sku", "fk_sku_shop", "shop_id", "shop", "shop_id"),
    ("voucher_order", "fk_order_shop", "shop_id", "shop", "shop_id"),
    ("voucher_order", "fk_order_sku", "sku_id", "sku", "sku_id"),
    ("traffic_log", "fk_traffic_shop", "shop_id", "shop", "shop_id"),
    ("shop_metric", "fk_metric_shop", "shop_id", "shop", "shop_id"),
]

NOT_NULL_RULES = {
    "shop": ["shop_name"],
    "sku": ["sku_name", "sku_type", "category"],
    "voucher_order": ["quantity"],
}

# Declared maximum string lengths, in characters.
MAX_LENGTH_RULES = {
    "shop": [("shop_name", 255), ("district", 50), ("biz_type", 100)],
    "sku": [("sku_name", 255)],
    "voucher_order": [("refund_reason", 255)],
}

ORDER_RULES = ["price_split", "writeoff_flag", "refund_flag", "writeoff_amount", "refund_amount", "before_pay",
               "sku_shop", "account_channel"]

SETTLEMENT_TOLERANCE = "0.02"


def _rule_rows(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of per-rule counts into ``(table, rule, violations)`` rows."""
    rules = counts.columns
    long = counts.unpivot([], rules, "rule", "violations")
    return long.select(F.lit(table).alias("table"), "rule", F.col("violations").cast("bigint").alias("violations"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Null key parts plus, per non-null key value, every row beyond the first."""
    frames = []
    for table, rule, keys in PRIMARY_KEY_RULES:
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        per_key = tables[table].groupBy(*keys).agg(F.count("*").alias("_n"))
        excess = F.when(any_null, F.col("_n")).otherwise(F.col("_n") - 1)
        counts = per_key.agg(F.coalesce(F.sum(excess), F.lit(0)).alias(rule))
        frames.append(_rule_rows(table, counts))
    return _union(frames)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose reference is null or matches no parent row; every stored row counts."""
    frames = []
    for table, rule, col, parent, parent_col in FOREIGN_KEY_RULES:
        parent_keys = tables[parent].select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
        # Count rows per reference first: a hot shop collapses map-side before the join.
        per_key = tables[table].groupBy(col).agg(F.count("*").alias("_n"))
        orphans = per_key.join(parent_keys, col, "left_anti")
        frames.append(_rule_rows(table, orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(rule))))
    return _union(frames)


def _domain_violation(c: str, values) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL columns, maximum string lengths and documented value domains, as stored."""
    frames = []
    lo, hi = CREATOR_LEVELS
    for table in ("shop", "sku", "voucher_order", "traffic_log"):
        checks: dict[str, Column] = {}
        for c in NOT_NULL_RULES.get(table, []):
            checks[f"{c} not_null"] = F.count_if(F.col(c).isNull())
        for c, limit in MAX_LENGTH_RULES.get(table, []):
            checks[f"{c} max_len"] = F.count_if(F.char_length(c) > limit)
        if table in ("voucher_order", "traffic_log"):
            checks["channel domain"] = F.count_if(_domain_violation("channel", CHANNELS))
            checks["account_type domain"] = F.count_if(_domain_violation("account_type", ACCOUNT_TYPES))
            checks["creator_level domain"] = F.count_if(
                F.col("creator_level").isNotNull() & ~F.col("creator_level").between(lo, hi))
        counts = tables[table].agg(*[expr.alias(name) for name, expr in checks.items()])
        frames.append(_rule_rows(table, counts))
    return _union(frames)


def _one(c: str) -> Column:
    return F.coalesce(F.col(c) == 1, F.lit(False))


def order_rule_flags(orders: DataFrame, sku: DataFrame) -> DataFrame:
    """Current orders with one boolean column per business rule they break.

    ``orders`` are conformed current orders; ``sku`` is the SKU table as stored.
    """
    owners = sku.select("sku_id", F.col("shop_id").alias("_sku_shop")).where(F.col("sku_id").isNotNull())
    joined = orders.join(owners, "sku_id", "left")
    expected_pay = F.greatest(F.lit(Decimal(MIN_USER_PAY)), F.col("deal_price") * F.col("quantity")
                              - F.col("merchant_discount") - F.col("platform_subsidy"))
    pairs = reduce(lambda a, b: a | b, [(F.col("channel") == ch) & (F.col("account_type") == acc)
                                        for ch, acc in CHANNEL_ACCOUNTS])
    flags = {
        "price_split": F.col("user_pay") != expected_pay,
        "writeoff_flag": _one("writeoff_status") != F.col("writeoff_time").isNotNull(),
        "refund_flag": _one("refund_status") != F.col("refund_time").isNotNull(),
        "writeoff_amount": F.when(_one("writeoff_status"), F.col("writeoff_gmv") != F.col("user_pay"))
                            .otherwise(F.col("writeoff_gmv") != 0),
        "refund_amount": (F.col("refund_amount") > F.col("user_pay"))
                         | F.when(_one("refund_status"), F.col("refund_amount") <= 0)
                            .otherwise(F.col("refund_amount") != 0),
        "before_pay": (F.col("writeoff_time") < F.col("pay_time")) | (F.col("refund_time") < F.col("pay_time")),
        "sku_shop": F.col("_sku_shop").isNotNull() & (F.col("_sku_shop") != F.col("shop_id")),
        "account_channel": ~F.coalesce(pairs, F.lit(False)),
    }
    return joined.withColumns({f"_rule_{k}": F.coalesce(v, F.lit(False)) for k, v in flags.items()})


def audit_orders(orders: DataFrame, sku: DataFrame) -> DataFrame:
    """Business rules of current orders: price split, flags, amounts, event order, ownership, pairs."""
    flagged = order_rule_flags(orders, sku)
    counts = flagged.agg(*[F.count_if(F.col(f"_rule_{r}")).alias(r) for r in ORDER_RULES])
    return _rule_rows("voucher_order", counts)


def quarantine_rules(orders: DataFrame, shop: DataFrame, sku: DataFrame) -> DataFrame:
    """One row per current order and rule it breaks, adding unknown shop and SKU references."""
    flagged = order_rule_flags(orders, sku)
    shops = shop.select(F.col("shop_id").alias("_known_shop")).where(F.col("_known_shop").isNotNull()).distinct()
    skus = sku.select(F.col("sku_id").alias("_known_sku")).where(F.col("_known_sku").isNotNull()).distinct()
    flagged = (flagged.join(shops, F.col("shop_id") == F.col("_known_shop"), "left")
                      .join(skus, F.col("sku_id") == F.col("_known_sku"), "left")
                      .withColumn("_rule_unknown_shop", F.col("_known_shop").isNull())
                      .withColumn("_rule_unknown_sku", F.col("_known_sku").isNull()))
    rules = ORDER_RULES + ["unknown_shop", "unknown_sku"]
    names = F.filter(F.array(*[F.when(F.col(f"_rule_{r}"), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    return flagged.select("order_id", F.explode(names).alias("rule"))


def split_orders(orders: DataFrame, shop: DataFrame, sku: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean current orders and the quarantined ``(order_id, rule)`` rows."""
    bad = quarantine_rules(orders, shop, sku)
    clean = orders.join(bad.select("order_id").distinct(), "order_id", "left_anti")
    return clean, bad


def reconcile_settlement(derived: DataFrame, posted: DataFrame) -> DataFrame:
    """Posted daily statements against the totals derived from orders, and each posting's identity."""
    d = derived.select("stat_date", "shop_id", *[F.col(c).alias(f"d_{c}") for c in
                                                  ("pay_gmv", "writeoff_gmv", "refund_amount")],
                       F.lit(True).alias("_derived"))
    p = posted.select("stat_date", "shop_id", *[F.col(c).alias(f"p_{c}") for c in
                                                 ("pay_gmv", "writeoff_gmv", "refund_amount")],
                      F.lit(True).alias("_posted"))
    both = d.join(p, ["stat_date", "shop_id"], "full_outer")
    matched = F.col("_derived").isNotNull() & F.col("_posted").isNotNull()
    counts = both.agg(
        F.count_if(F.col("_posted").isNull()).alias("missing_posting"),
        F.count_if(F.col("_derived").isNull()).alias("missing_orders"),
        *[F.count_if(matched & (F.col(f"d_{c}") != F.col(f"p_{c}"))).alias(f"{c}_diff")
          for c in ("pay_gmv", "writeoff_gmv", "refund_amount")],
    )
    identity = (F.col("writeoff_gmv") - F.col("commission") - F.col("payment_fee") - F.col("refund_amount")
                + F.col("rebate_amount"))
    broken = posted.agg(F.count_if(F.abs(F.col("settlement_amount") - identity) > F.lit(Decimal(SETTLEMENT_TOLERANCE)))
                        .alias("settlement_identity"))
    return _union([_rule_rows("shop_metric", counts), _rule_rows("shop_metric", broken)])


def data_quality_report(audits: dict[str, DataFrame]) -> DataFrame:
    """Every audit's rows, tagged with the audit that produced them."""
    return _union([df.select(F.lit(name).alias("audit"), *AUDIT_COLUMNS) for name, df in audits.items()])
