"""Applying a table's declared schema to whatever columns an export carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewise.sources.schemas import RAW_SCHEMAS

# Declared defaults for columns an export may lack: flags and money are 0,
# quantity is 1 and load times are the load's own time. Other columns are null.
_DEFAULTS = {
    "is_chain": 0, "has_agreement": 0, "exclusive_flag": 0, "lowest_price_flag": 0, "is_activity_sku": 0,
    "writeoff_status": 0, "refund_status": 0, "quantity": 1,
    "merchant_discount": 0, "platform_subsidy": 0, "writeoff_gmv": 0, "refund_amount": 0,
    "pay_gmv": 0, "commission": 0, "payment_fee": 0, "rebate_amount": 0, "settlement_amount": 0,
    "writeoff_rate": 0, "refund_rate": 0, "exposure": 0, "clicks": 0, "detail_views": 0,
}
# Older exports name the daily key ``date``.
_ALIASES = {"stat_date": ("date",)}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``, in declared column order.

    Absent columns get their declared default (``created_at`` and
    ``ingest_time`` the current time); extra columns are dropped.
    """
    schema: T.StructType = RAW_SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = field.name if field.name in present else next(
            (alias for alias in _ALIASES.get(field.name, ()) if alias in present), None)
        if source is not None:
            expr = F.col(source)
        elif field.name in ("created_at", "ingest_time"):
            expr = F.current_timestamp()
        elif field.name in _DEFAULTS:
            expr = F.lit(_DEFAULTS[field.name])
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
