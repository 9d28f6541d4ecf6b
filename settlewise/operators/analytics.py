"""Ratios of sums, funnels, bands, delays and first threshold crossings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.numeric import ratio


def ratio_of_sums(df: DataFrame, keys: Sequence[str], ratios: Mapping[str, tuple[str, str]],
                  on_zero=None, scale: int = 6, then: int | None = 4) -> DataFrame:
    """Weighted rate per group: sum(numerator) / sum(denominator).

    ``ratios`` maps an output name to ``(numerator, denominator)`` columns. The
    sums are also returned as ``sum_<column>``. A zero denominator gives
    ``on_zero`` (NULL by default). Rates are rounded half-up to ``scale`` and
    then to ``then`` places.
    """
    cols = sorted({c for pair in ratios.values() for c in pair})
    sums = df.groupBy(*keys).agg(*[F.sum(c).cast("decimal(18,2)").alias(f"sum_{c}") for c in cols])
    out_type = f"decimal(10,{then})" if then is not None else f"decimal(18,{scale})"
    return sums.withColumns({
        name: ratio(f"sum_{num}", f"sum_{den}", scale, on_zero, then=then, as_type=out_type)
        for name, (num, den) in ratios.items()
    })


def band(c, edges: Sequence, labels: Sequence[str]) -> Column:
    """Label values by half-open ranges: ``labels[i]`` covers ``edges[i-1] <= x < edges[i]``.

    There is one more label than edges; NULL input gives NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(x < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def funnel(upper: DataFrame, lower: DataFrame, join_keys: Sequence[str], group_keys: Sequence[str],
           upper_measures: Sequence[str], lower_measures: Mapping[str, Column]) -> DataFrame:
    """Align two facts at one grain and sum their stage measures per group.

    ``upper`` (for example traffic) and ``lower`` (orders) are each summed to
    ``join_keys`` before the join, so neither side fans out the other. Upper
    rows without lower rows count 0; lower rows without an upper row are
    dropped. ``lower_measures`` maps output names to aggregate expressions over
    ``lower``.
    """
    up = upper.groupBy(*join_keys).agg(*[F.sum(m).alias(m) for m in upper_measures])
    low = lower.groupBy(*join_keys).agg(*[expr.alias(name) for name, expr in lower_measures.items()])
    joined = up.join(low, list(join_keys), "left")
    filled = joined.fillna(0, subset=list(lower_measures))
    return filled.groupBy(*group_keys).agg(
        *[F.sum(m).alias(m) for m in upper_measures],
        *[F.sum(name).alias(name) for name in lower_measures])


def event_delay(df: DataFrame, keys: Sequence[str], start: str, end: str,
                open_name: str = "open_rows", delay_name: str = "avg_days") -> DataFrame:
    """Per group: rows whose ``end`` is still null, and mean calendar days from start to end.

    The mean covers finished rows only and is rounded half-up to 2 places; it is
    NULL when no row has finished.
    """
    days = F.datediff(F.to_date(end), F.to_date(start))
    return df.groupBy(*keys).agg(
        F.count_if(F.col(end).isNull()).cast("bigint").alias(open_name),
        F.round(F.avg(F.when(F.col(end).isNotNull(), days.cast("decimal(12,0)"))), 2)
        .cast("decimal(10,2)").alias(delay_name))


def first_threshold_crossing(df: DataFrame, keys: Sequence[str], order: str, value: str, target,
                             running: str = "running_total", crossed: str = "is_first_crossing") -> DataFrame:
    """Running total of ``value`` per key in ``order``, flagging the first row reaching ``target``.

    ``target`` is a column name or Column; a NULL or non-positive target never
    crosses. The running total never resets.
    """
    tgt = F.col(target) if isinstance(target, str) else target
    w_run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    with_run = df.withColumn(running, F.sum(value).over(w_run))
    reached = (tgt.isNotNull() & (tgt > 0) & (F.col(running) >= tgt))
    w_all = Window.partitionBy(*keys)
    first_day = F.min(F.when(reached, F.col(order))).over(w_all)
    return with_run.withColumn(crossed, F.coalesce(F.col(order) == first_day, F.lit(False)))
