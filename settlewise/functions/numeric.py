"""Exact decimal arithmetic for money, ratios and means.

Money stays decimal end to end. Sums are cast to ``decimal(18,2)`` before they
are divided, which keeps 20 fractional digits in the quotient; quotients are then
rounded half-up to the reported scale. Spark's ``round`` is half-up on decimals.
Division uses ``try_divide`` so a zero denominator never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_MONEY = "decimal(18,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of a money column as ``decimal(18,2)``; an empty or all-null group sums to 0.00."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(SUM_MONEY)


def count_decimal(c) -> Column:
    """A count as a decimal, so count / count divides exactly."""
    return col_(c).cast("decimal(20,0)")


def ratio(num, den, scale: int = 6, on_zero=None, then: int | None = None, as_type: str | None = None) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, optionally re-rounded to ``then``.

    ``on_zero`` is the value when the denominator is 0 (or null): ``None`` gives
    NULL, ``0`` gives zero. ``as_type`` casts the final value.
    """
    num_c, den_c = col_(num), col_(den)
    q = F.round(F.try_divide(num_c, den_c), scale)
    if then is not None:
        q = F.round(q, then)
    if on_zero is not None:
        q = F.when(den_c.isNull() | (den_c == 0), F.lit(on_zero)).otherwise(q)
    if as_type is None:
        final_scale = then if then is not None else scale
        as_type = f"decimal(18,{final_scale})" if final_scale > 4 else f"decimal(10,{final_scale})"
    return q.cast(as_type)


def rate4(num, den) -> Column:
    """A money ratio reported at 4 places: half-up to 6, then to 4; NULL on a zero denominator."""
    return ratio(num, den, 6, None, then=4, as_type="decimal(10,4)")


def rate6(num, den, on_zero=None) -> Column:
    return ratio(num, den, 6, on_zero, as_type="decimal(18,6)")


def mean_double(c) -> Column:
    """Mean of a decimal column, taken exactly and returned as a double."""
    return F.avg(col_(c)).cast("double")


def flag_true(c) -> Column:
    """A 0/1 flag that may be null; only 1 is true."""
    return F.coalesce(col_(c) == 1, F.lit(False))


def count_true(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")
