"""Prepare training tokens from raw documents: filter by language, dedupe, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
All stages except the last only filter rows and preserve the input schema. Null text is treated
as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import bpe, decontamination, exact_copies, language, near_copies
from duebook.llm.queries import read_table
from duebook.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are unlikely to match a source language label.

    Duplicate rows are either all kept or all dropped.
    """
    model = language.fit_text_model(read_table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return near_copies.drop_near_copies(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Losslessly tokenize each document, returning ``doc_id``, ``n_tokens`` and token ``ids``."""
    encoded = bpe.encode_documents(docs, bpe.load_vocabulary(), verify=True)
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
