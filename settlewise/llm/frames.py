"""Adding computed columns to a table of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewise.llm.word_arrays import sliced
from settlewise.session import run_dir


#: Rows that Spark hands to Python at once while a table is stored; texts may be long.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    before = spark.conf.get(_BATCH_SETTING)
    if not 0 < int(before) <= rows:
        spark.conf.set(_BATCH_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def other_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``df`` whose names differ from ``names``, whatever their case."""
    taken = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in taken]


def set_apart(df: DataFrame, used: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with every column but ``used`` under a name that no operator takes, and what restores the names."""
    names = [name if name in used else f"own_{i}" for i, name in enumerate(df.columns)]
    return df.toDF(*names), [F.col(name).alias(before) for name, before in zip(names, df.columns, strict=True)]


def add_text_columns(df: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], fields: str,
                     column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` that ``compute`` makes from slices of its text column.

    ``fields`` is a DDL string. A column of ``df`` that bears the name of a new one
    is replaced. ``keep`` limits the columns that are carried along.
    """
    new = T.StructType.fromDDL(fields)
    kept = other_columns(df, new.names) if keep is None else list(keep)
    schema = T.StructType([*(df.schema[name] for name in kept), *new])
    source = df.select(*(F.col(f"`{name}`") for name in kept), F.col(f"`{column}`").alias("__text"))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "__text"):
            made = compute(batch.column("__text"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=names)

    return source.mapInArrow(run, schema)


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    Later steps that read it several times then repeat none of its work, also when an
    executor is lost. Python steps get ``batch_rows`` rows at a time, which bounds the
    memory that pairs of texts take.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    with _small_batches(spark, batch_rows):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
