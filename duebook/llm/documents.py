"""Document keys and helpers for joining per-document results back to a corpus.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, and ids
need not be unique. Rows with the same id and text are one document and get the same result. Other
columns pass through unchanged unless an operator overwrites them with a column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a compact document join ``key``. It is a struct so that null ids still match."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("digest")).alias("key")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have one row per ``key``."""
    result_columns = [name for name in results.columns if name != "key"]
    key_col = _unused_column_name(docs)
    keyed = docs.withColumn(key_col, document_key()).drop(*result_columns)
    return keyed.join(results.withColumnRenamed("key", key_col), key_col, "left").drop(
        key_col
    )


def exclude_documents(
    docs: DataFrame, keys: DataFrame, once: bool = False
) -> DataFrame:
    """Drop rows whose ``key`` is in ``keys``. With ``once``, also deduplicate by document."""
    key_col = _unused_column_name(docs)
    keyed = docs.withColumn(key_col, document_key())
    if once:
        keyed = keyed.dropDuplicates([key_col])
    return keyed.join(
        keys.select(col("key").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def _unused_column_name(docs: DataFrame) -> str:
    return "key".rjust(max(map(len, docs.columns)) + 1, "_")
