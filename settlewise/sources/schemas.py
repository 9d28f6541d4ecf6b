"""Declared schemas of the raw exports and of the warehouse tables.

Raw tables are read with these schemas instead of inferring them, so a file that
drifts in type fails at the scan rather than deep inside a report. Money is
decimal, business times are wall-clock ``timestamp_ntz`` and load times are UTC
``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(14, 2)
RATE = T.DecimalType(5, 4)
FLAG = T.ByteType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP = _struct(
    ("shop_id", T.LongType()),
    ("shop_name", T.StringType()),
    ("district", T.StringType()),
    ("biz_type", T.StringType()),
    ("avg_price", MONEY),
    ("is_chain", FLAG),
    ("has_agreement", FLAG),
    ("agreement_target", TOTAL),
    ("agreement_rebate_rate", RATE),
    ("created_at", T.TimestampType()),
)

SKU = _struct(
    ("sku_id", T.LongType()),
    ("shop_id", T.LongType()),
    ("sku_name", T.StringType()),
    ("sku_type", T.StringType()),
    ("category", T.StringType()),
    ("original_price", MONEY),
    ("deal_price", MONEY),
    ("exclusive_flag", FLAG),
    ("lowest_price_flag", FLAG),
    ("is_activity_sku", FLAG),
    ("platform_subsidy_cap", MONEY),
    ("merchant_discount_rate", RATE),
    ("created_at", T.TimestampType()),
)

VOUCHER_ORDER = _struct(
    ("order_id", T.LongType()),
    ("shop_id", T.LongType()),
    ("sku_id", T.LongType()),
    ("user_id", T.LongType()),
    ("channel", T.StringType()),
    ("account_type", T.StringType()),
    ("creator_level", T.ByteType()),
    ("original_price", MONEY),
    ("deal_price", MONEY),
    ("quantity", T.IntegerType()),
    ("merchant_discount", MONEY),
    ("platform_subsidy", MONEY),
    ("user_pay", MONEY),
    ("pay_time", T.TimestampNTZType()),
    ("writeoff_status", FLAG),
    ("writeoff_time", T.TimestampNTZType()),
    ("writeoff_gmv", MONEY),
    ("refund_status", FLAG),
    ("refund_time", T.TimestampNTZType()),
    ("refund_amount", MONEY),
    ("refund_reason", T.StringType()),
    ("created_at", T.TimestampType()),
)

TRAFFIC_LOG = _struct(
    ("log_id", T.LongType()),
    ("stat_hour", T.TimestampNTZType()),
    ("shop_id", T.LongType()),
    ("channel", T.StringType()),
    ("account_type", T.StringType()),
    ("creator_level", T.ByteType()),
    ("exposure", T.LongType()),
    ("clicks", T.LongType()),
    ("detail_views", T.LongType()),
    ("ingest_time", T.TimestampType()),
)

VOUCHER_CLICK = _struct(
    ("click_id", T.LongType()),
    ("click_time", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("sku_id", T.LongType()),
    ("channel", T.StringType()),
    ("creator_id", T.LongType()),
    ("detail_view", FLAG),
    ("ingest_time", T.TimestampType()),
)

SHOP_METRIC = _struct(
    ("stat_date", T.DateType()),
    ("shop_id", T.LongType()),
    ("pay_gmv", TOTAL),
    ("writeoff_gmv", TOTAL),
    ("refund_amount", TOTAL),
    ("commission", TOTAL),
    ("payment_fee", TOTAL),
    ("rebate_amount", TOTAL),
    ("settlement_amount", TOTAL),
    ("writeoff_rate", RATE),
    ("refund_rate", RATE),
    ("created_at", T.TimestampType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop": SHOP,
    "sku": SKU,
    "voucher_order": VOUCHER_ORDER,
    "traffic_log": TRAFFIC_LOG,
    "shop_metric": SHOP_METRIC,
}

# Primary keys of the raw tables, as the warehouse declares them.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "shop": ("shop_id",),
    "sku": ("sku_id",),
    "voucher_order": ("order_id",),
    "traffic_log": ("log_id",),
    "shop_metric": ("stat_date", "shop_id"),
}

# Documented value domains of the text keys and the creator level.
CHANNELS = ("search", "short_video", "live")
ACCOUNT_TYPES = ("koc_creator", "agency_official", "merchant_self")
CREATOR_LEVELS = (1, 8)

# The channel and account-type pairs an order may carry.
CHANNEL_ACCOUNTS = (
    ("search", "merchant_self"),
    ("short_video", "koc_creator"),
    ("live", "agency_official"),
    ("live", "merchant_self"),
)
