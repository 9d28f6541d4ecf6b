"""Importing tables that arrive as CSV files, without losing or bending damaged records.

The files are UTF-8 with a header. Fields are quoted with ``"`` where needed, a quote inside
is doubled, and line breaks inside a quoted field are part of it. An empty field is null,
and a quoted empty one an empty text. Each file is read by one task, as only a whole file
tells which line breaks end a record, so large exports should come in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewise.sources.schemas import RAW_SCHEMAS
from settlewise.sources.tables import write_table

#: Ways of the files that hold for writing and for reading.
CSV_FORMAT = {
    "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Stands for a quoted empty field until the records are parsed; no text can hold it by chance.
_EMPTY = "\u0001empty\u0001"
_RECORD = "_record"


def read_csv_export(spark: SparkSession, path: str, name: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The intact and the damaged records of table ``name`` in the CSV files below ``path``.

    A record is damaged if it has more or fewer fields than the table has columns, or a value that
    its column's type can't hold. Damaged ones keep the columns that could be read,
    with their text as ``record`` and what is wrong as ``fault``. The files are read once: both
    results come from a table in ``folder``.
    """
    schema = RAW_SCHEMAS[name]
    options = CSV_FORMAT | {"header": "true", "multiLine": "true", "emptyValue": _EMPTY, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD}
    parsed = spark.read.options(**options).schema(T.StructType([*schema, T.StructField(_RECORD, T.StringType())])).csv(path)
    texts = {f.name: F.when(F.col(f.name) != _EMPTY, F.col(f.name)).when(F.col(f.name) == _EMPTY, "") for f in schema if f.dataType == T.StringType()}
    stored = write_table(parsed.withColumns(texts), folder, f"{name}_records")
    records = spark.read.parquet(stored)

    as_text = ", ".join(f"`{x}` string" for x in schema.names)
    fields = F.from_csv(_RECORD, as_text, {k: v for k, v in CSV_FORMAT.items() if "Format" not in k})
    unreadable = F.concat_ws(", ", *(F.when(F.col(f"_fields.{x}").isNotNull() & F.col(x).isNull(), F.lit(x)) for x in schema.names))
    damaged = records.where(F.col(_RECORD).isNotNull()).withColumn("_fields", fields).select(
        *schema.names, F.col(_RECORD).alias("record"),
        F.when(unreadable == "", "wrong number of fields").otherwise(F.concat(F.lit("unreadable: "), unreadable)).alias("fault"))
    return records.where(F.col(_RECORD).isNull()).drop(_RECORD), damaged


def store_rejects(damaged: DataFrame, folder: str, name: str) -> DataFrame:
    """Write damaged records as the table ``<name>_rejects`` and return it as stored."""
    written = write_table(damaged, folder, f"{name}_rejects")
    return damaged.sparkSession.read.parquet(written)
