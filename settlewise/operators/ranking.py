"""Shares, ranks and concentration within groups, and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.numeric import ratio
from settlewise.operators.lineage import materialize


def share_and_rank(df: DataFrame, keys: Sequence[str], value: str, total: str = "group_total",
                   share: str = "share", rank: str = "rank", on_zero=0) -> DataFrame:
    """Attach the group total, each row's share of it (6 places) and its rank.

    The rank orders by ``value`` descending; ties share a rank and the next rank
    skips. Total and rank share one shuffle by the group keys.
    """
    by_group = Window.partitionBy(*keys)
    ranked = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.withColumn(total, F.sum(value).over(by_group).cast("decimal(18,2)"))
              .withColumn(share, ratio(F.col(value), F.col(total), 6, on_zero, as_type="decimal(18,6)"))
              .withColumn(rank, F.rank().over(ranked).cast("bigint")))


def top_n_concentration(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str, n: int = 10) -> DataFrame:
    """Per group: row count, total, the sum of the ``n`` largest values and their share.

    Ties at the cut are broken by ``tiebreak`` ascending. The share is rounded
    half-up to 6 places and is NULL when the total is 0.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    ranked = df.withColumn("_pos", F.row_number().over(w))
    out = ranked.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("row_cnt"),
        F.sum(value).cast("decimal(18,2)").alias("total"),
        F.coalesce(F.sum(F.when(F.col("_pos") <= n, F.col(value))), F.lit(0)).cast("decimal(18,2)").alias("top_total"))
    return out.withColumn("top_share", ratio("top_total", "total", 6, None, as_type="decimal(18,6)"))


def global_dense_rank(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "dense_rank",
                      partitions: int | None = None) -> DataFrame:
    """Dense rank over the whole DataFrame without moving it into one partition.

    ``order`` lists ``(column, ascending)`` pairs. The distinct sort keys are
    range-partitioned, ranked inside each range, and offset by the number of
    keys in earlier ranges; only one count per range reaches a single task.
    Range limits are sampled, so the ranges are stored once for both of their
    uses. Null keys are ranked like any other value.
    """
    cols = [c for c, _ in order]
    sort = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(*cols).distinct()
    ranged = materialize(keys.repartitionByRange(n_parts, *sort).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*sort)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    # At most one row per range partition: bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    ranks = local.join(F.broadcast(offsets.select("_range", "_offset")), "_range").select(
        *(F.col(c).alias(f"_key_{c}") for c in cols), (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in cols]
    return df.join(ranks, same, "inner").drop(*(f"_key_{c}" for c in cols))
