"""Time windows: trailing date windows, moving averages and latest versions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows tied on key and order column are copies, so any one of them is kept.
    Spark plans this as a partial top-1 before the shuffle by key, so repeated
    versions are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def trailing_window(df: DataFrame, date_col: str, days: int = 30, as_of=None,
                    anchor: DataFrame | None = None) -> DataFrame:
    """Rows whose date lies in the ``days`` days ending at the anchor, inclusive.

    The anchor is the latest date in ``df`` (or in ``anchor``, a DataFrame with a
    ``date_col`` column), never today's date, so an empty input gives an empty
    output. Passing ``as_of`` turns the window into a literal filter that Spark
    pushes into the scan and uses for partition pruning.
    """
    if as_of is not None:
        hi = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
        lo = hi - _dt.timedelta(days=days - 1)
        return df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    source = anchor if anchor is not None else df
    bounds = source.agg(F.max(date_col).alias("_window_hi")).select(
        F.date_sub("_window_hi", days - 1).alias("_window_lo"), "_window_hi")
    # One row, so the broadcast is bounded whatever the data size.
    joined = df.join(F.broadcast(bounds), F.col(date_col).between(F.col("_window_lo"), F.col("_window_hi")))
    return joined.drop("_window_lo", "_window_hi")


def window_bounds(df: DataFrame, date_col: str, days: int = 30) -> DataFrame:
    """One row holding the window's first and last date, for reuse across facts."""
    return df.agg(F.max(date_col).alias("_window_hi")).select(
        F.date_sub("_window_hi", days - 1).alias("_window_lo"), "_window_hi")


def within(df: DataFrame, date_col: str, bounds: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose date lies inside a one-row ``window_bounds`` frame."""
    joined = df.join(F.broadcast(bounds), F.col(date_col).between(F.col("_window_lo"), F.col("_window_hi")))
    return joined.drop("_window_lo", "_window_hi")


def daily_balance(changes: DataFrame, keys: Sequence[str], date_col: str, balances: Sequence[str], last: DataFrame) -> DataFrame:
    """A row for every calendar day of each key, with running totals carried over quiet days.

    ``changes`` has one row per key and day on which something changed. Columns in
    ``balances`` become running totals; the other numbers belong to their own day and are 0
    on days without a row. Each key's days run from its first change to ``last``, a frame
    with that one date. Rows are only made for the days of the result, never for
    what the totals count.
    """
    days = Window.partitionBy(*keys).orderBy(date_col)
    own = [c for c in changes.columns if c not in (*keys, date_col, *balances)]
    until = F.coalesce(F.date_sub(F.lead(date_col).over(days), 1), F.col("_last"))
    summed = changes.crossJoin(F.broadcast(last.toDF("_last"))).where(F.col(date_col) <= F.col("_last")).withColumns(
        {c: F.sum(c).over(days.rowsBetween(Window.unboundedPreceding, 0)) for c in balances} | {"_until": until})
    spread = summed.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    return spread.select(*keys, F.col("_day").alias(date_col), *balances,
                         *(F.when(F.col("_day") == F.col(date_col), F.col(c)).otherwise(F.lit(0)).alias(c) for c in own))


def moving_average(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], rows: int = 7,
                   suffix: str | None = None) -> DataFrame:
    """Trailing mean of each column over this row and the ``rows - 1`` rows before it.

    Frames count rows, not calendar days: gaps are spanned and the first rows of
    each key average fewer values. All columns share one window, so Spark sorts
    once. Means are taken in double precision.
    """
    suffix = suffix if suffix is not None else f"_ma{rows}"
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumns({f"{c}{suffix}": F.avg(F.col(c).cast("double")).over(w) for c in cols})
