"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A change row is an insert, a delete or a revised count. Each becomes signed amounts
that simply add up, so a batch never reads the documents loaded before it. A batch is
stored under its id as one small table of sums. Running it again finds it finished, and
a run that was cut short leaves nothing that counts.
"""

from __future__ import annotations


import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.frames import add_text_columns
from settlewise.llm.tokenizing import encoder, read_definition

KEYS = ("source", "lang", "tokenizer_version")
SUMS = "batch string, source string, lang string, tokenizer_version string, docs bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tokenizer_version`` in place of their text; a null text has 0 tokens."""
    definition = read_definition(tokenizer_path)

    def count(texts: pa.Array) -> list[pa.Array]:
        tool = encoder(definition)
        return [pa.array([len(x) // tool.width for x in tool.encode(texts.to_pylist())], pa.int64())]

    counted = add_text_columns(docs, count, "n_tokens bigint",
                               keep=[c for c in docs.columns if c.lower() not in ("text", "n_tokens", "tokenizer_version")])
    return counted.withColumn("tokenizer_version", F.lit(version))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Changes as signed amounts of documents and tokens.

    ``change`` is ``insert``, ``delete`` or ``revise``; any other value, or null, is an
    error. ``n_tokens`` is the count inserted, deleted or now valid, and
    ``previous_tokens`` the one that a revision replaces. Null counts are 0.
    """
    kind, now, old = F.col("change"), F.coalesce("n_tokens", F.lit(0)), F.coalesce("previous_tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    return changes.select(
        *KEYS,
        F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int")).alias("docs"),
        F.when(kind == "insert", now).when(kind == "delete", -now).otherwise(now - old).alias("tokens"))


def _committed(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(SUMS).parquet(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def commit_batch(changes: DataFrame, folder: str, batch_id: str) -> bool:
    """Add a batch of changes to the rollup in ``folder``; False if that batch is already there.

    The sums of a batch are one file that appears whole when Spark commits the write. An
    empty batch is recorded too. Batches may arrive in any order, one writer at a time.
    """
    before = _committed(changes.sparkSession, folder)
    if before is not None and before.where(F.col("batch") == batch_id).limit(1).count():
        return False
    sums = signed_changes(changes).groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    none = changes.sparkSession.range(1).select(*(F.lit(None).cast("string").alias(k) for k in KEYS), F.lit(0).alias("docs"), F.lit(0).alias("tokens"))
    rows = sums.unionByName(none).select(F.lit(batch_id).alias("batch"), *KEYS, F.col("docs").cast("bigint"), F.col("tokens").cast("bigint"))
    rows.coalesce(1).write.mode("append").parquet(folder)
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches.

    Null sources and languages form groups of their own. Groups left without documents or
    tokens are not listed, and a folder without batches gives no rows.
    """
    found = _committed(spark, folder)
    if found is None:
        found = spark.createDataFrame([], SUMS)
    totals = found.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return totals.where("docs <> 0 or tokens <> 0")
