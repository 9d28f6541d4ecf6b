"""The text-preparation jobs as functions of a session and a folder of tables.

``location`` holds ``documents.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``pages.parquet``. Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm import (
    collocations,
    decontamination,
    html_text,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_files,
    token_rollup,
    vector_search,
)
from settlewise.llm.personal_data import find_personal_data
from settlewise.session import run_dir


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words of each document, those cut as repeats of earlier documents, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(_table(spark, location, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies of each document at 85 % common five-word shingles."""
    return near_dedup.near_copies(_table(spark, location, "documents"), percent=85)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    docs = _table(spark, location, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=0, with_ids=False)


def token_id_files(spark: SparkSession, location: str) -> DataFrame:
    """Each document's place and checksum in bit-packed token files, as read back from them."""
    files = token_files.write_token_files(_table(spark, location, "documents"), run_dir(spark, "token-files"),
                                          tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files, with_ids=False)


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after loading the documents."""
    folder, version = run_dir(spark, "token-totals"), "byte_bpe_50k"
    counted = token_rollup.count_tokens(_table(spark, location, "documents"), tokenizer_file(f"{version}.json"), version)
    loaded = counted.withColumns({"change": F.lit("insert"), "previous_tokens": F.lit(None).cast("bigint")})
    token_rollup.commit_batch(loaded, folder, "documents")
    return token_rollup.token_totals(spark, folder)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in each document, and whether they cover 5 % of its words."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, _table(spark, location, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    texts = html_text.extract_text(_table(spark, location, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts of each document, and whether the base rules and the learned rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reason")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is a good text, learned from trusted and unlabelled documents."""
    return quality_classifier.score_quality(_table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "labels"))


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in each document: counts and digest of the base spans, and all spans."""
    found = find_personal_data(_table(spark, location, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth one, components in steps of 1/256.

    Vectors with a component that is null or not finite take no part.
    """
    vectors = _table(spark, location, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(cast(x as double)) = double('infinity'))")
    rows = vectors.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, (x, i) -> i)").alias("terms"),
                          F.expr("transform(embedding, x -> floor(256 * cast(x as double)))").alias("weights"))
    found = vector_search.top_items(rows.where("id % 50 = 0"), rows, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, location, "documents").select("lang", "text"))
