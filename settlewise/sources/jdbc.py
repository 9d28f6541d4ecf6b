"""Exchanging warehouse tables with a relational database over JDBC.

Reads are split into parallel range scans on a numeric key; writes are batched
and replace the table by truncating it, keeping its definition and grants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewise.sources.schemas import RAW_KEYS


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """Read one table, as ``partitions`` parallel range scans when a numeric key and bounds are given.

    Without bounds the table's first key column is used and its bounds are read
    with one small ``min``/``max`` query.
    """
    options = {"url": url, "dbtable": name, "fetchsize": str(fetch_size), **(properties or {})}
    column = partition_column or RAW_KEYS.get(name, (None,))[-1]
    if column is not None and (lower is None or upper is None):
        bounds = (spark.read.format("jdbc").options(**options)
                  .option("dbtable", f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}) bounds")
                  .load().collect()[0])
        lower, upper = bounds["lo"], bounds["hi"]
    reader = spark.read.format("jdbc").options(**options)
    if column is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, name: str, properties: dict | None = None, batch_size: int = 5000,
               writers: int = 16) -> None:
    """Full refresh of one table: truncate it, then insert all rows in batches from ``writers`` tasks."""
    (df.repartition(writers).write.format("jdbc")
       .options(url=url, dbtable=name, batchsize=str(batch_size), truncate="true", **(properties or {}))
       .mode("overwrite").save())
