"""Reading, writing and registering warehouse tables.

A *location* is a folder holding one Parquet table per name (``<name>.parquet``
files or folders). Writers replace a table whole: rows go to a fresh folder that
becomes visible only once committed, so a stopped and restarted job never leaves a
mix of old and new rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from settlewise.sources.schemas import RAW_SCHEMAS

_MARKER = "_committed_"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, schema=None) -> DataFrame:
    """Scan one table with its declared schema (raw tables) or as stored.

    A table written by :func:`write_table` is read at its newest committed version.
    """
    path = table_path(location, name)
    committed = committed_version(spark, path)
    if committed is not None:
        path = committed
    schema = schema if schema is not None else RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None and committed is None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All five raw exports, each with its declared schema."""
    return {name: read_table(spark, location, name) for name in RAW_SCHEMAS}


def committed_version(spark: SparkSession, path: str) -> str | None:
    """The newest version folder of a table that carries a commit marker."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return None
    markers = [st.getPath().getName() for st in fs.listStatus(jpath)
               if st.getPath().getName().startswith(_MARKER)]
    if not markers:
        return None
    return f"{path}/{max(markers)[len(_MARKER):]}"


def is_written(spark: SparkSession, location: str, name: str) -> bool:
    """Whether :func:`write_table` has committed a version of the table."""
    return committed_version(spark, table_path(location, name)) is not None


def commit(spark: SparkSession, path: str, version: str) -> None:
    """Publish a finished version by creating its marker, a single atomic file create."""
    fs, marker = _hadoop_fs(spark, f"{path}/{_MARKER}{version}")
    fs.create(marker, False).close()


def new_version() -> str:
    """Version names sort by creation time, so the newest committed one wins."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, location: str, name: str, partition_by: tuple[str, ...] = (),
                sort_within: tuple[str, ...] = ()) -> str:
    """Full refresh of one table: write a new version folder, then commit it.

    Readers see either the previous version or the new one, never a mix, and a
    run stopped before its commit leaves the table as it was. Facts are
    partitioned by date so later scans prune by the literal date filters of
    their windows; rows are first gathered by date, and large dates split, so
    files follow the dates and not the tasks. Returns the folder the rows were
    written to.
    """
    spark = df.sparkSession
    path = table_path(location, name)
    version = new_version()
    gathered = df.hint("rebalance", *partition_by) if partition_by else df
    writer_df = gathered.sortWithinPartitions(*sort_within) if sort_within else gathered
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    commit(spark, path, version)
    return f"{path}/{version}"


def register_warehouse(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "wh_") -> list[str]:
    """Expose tables to SQL as temporary views named ``<prefix><name>``.

    ``order`` is an SQL keyword, hence the prefix.
    """
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def export_report(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write a report as UTF-8 CSV with a header line, in the report's row order.

    The rows are range-sorted across the cluster and written as ordered part
    files, each a complete CSV with its header, so no single task handles the
    whole report; a small report arrives as one file. The folder must be new.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    (ordered.write
        .option("header", True).option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
