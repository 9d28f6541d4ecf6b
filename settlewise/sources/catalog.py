"""Warehouse tables in a namespace of Spark's catalog, so SQL and later sessions find them by name.

The rows lie in the versioned folders of :func:`settlewise.sources.tables.write_table`; the
catalog points at the newest version of each table. A catalog with a metastore keeps the names for
all sessions. One without forgets them with the application: :func:`attach_tables` then
names the stored tables again, without rebuilding any.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from settlewise.sources.tables import committed_version, table_path, write_table


def qualified(namespace: str, name: str) -> str:
    """The table's full name for SQL; quoted, as ``order`` is a keyword."""
    return f"`{namespace}`.`{name}`"


def attach_tables(spark: SparkSession, namespace: str, location: str, names: Iterable[str]) -> None:
    """Point the tables of ``namespace`` at the newest committed versions below ``location``.

    Only names change hands: a table that is replaced loses its entry in the catalog, never a file.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for name in names:
        folder, table = committed_version(spark, table_path(location, name)), qualified(namespace, name)
        if folder is None:
            raise FileNotFoundError(f"no committed version of {name} in {location}")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=folder, source="parquet")
        if any(column.isPartition for column in spark.catalog.listColumns(table)):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def store_tables(namespace: str, location: str, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Write each table whole, with its partition columns, then name all of them in ``namespace``.

    Names move to the new versions only after every table is written, so a run that stops
    before leaves the old tables in place.
    """
    for name, (rows, partition_by) in tables.items():
        write_table(rows, location, name, partition_by=tuple(partition_by))
    attach_tables(next(iter(tables.values()))[0].sparkSession, namespace, location, tables)


def last_partition(spark: SparkSession, table: str) -> str | None:
    """The greatest value of the table's first partition column, read from the catalog and from no file."""
    parts = spark.sql(f"SHOW PARTITIONS {table}").selectExpr("substring_index(substring_index(partition, '/', 1), '=', -1) AS value")
    return parts.where("value <> '__HIVE_DEFAULT_PARTITION__'").agg({"value": "max"}).first()[0]
