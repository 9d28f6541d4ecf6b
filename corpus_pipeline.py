"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept, written as Parquet in between. The first
four return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewise.llm.decontamination import drop_contaminated
from settlewise.llm.jobs import tokenizer_file
from settlewise.llm.near_dedup import drop_near_copies
from settlewise.llm.packing import pack_documents
from settlewise.llm.personal_data import mask_personal_data
from settlewise.llm.quality_classifier import drop_poor_texts
from settlewise.session import run_dir


def good_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return drop_poor_texts(docs, spark.read.parquet(f"{location}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that benchmark passages do not make up to a twentieth or more."""
    return drop_contaminated(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents with personal data masked."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents' tokens in sequences of 1,024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_texts),
    ("near copies", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents in ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES[:-1]:
        folder = run_dir(spark, "corpus")
        stage(spark, docs, location).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, location)
