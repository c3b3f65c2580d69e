"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

A source is a directory with the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). The results are
small enough to store and compare across runs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from duebook.llm import (
    bpe,
    decontamination,
    exact_copies,
    language,
    main_text,
    near_copies,
    pii,
    repeats,
    secret_scan,
    toxicity,
)
from duebook.llm.documents import text_or_empty
from duebook.sources.workspace import escape_glob


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``source`` directory."""
    return spark.read.parquet(escape_glob(f"{source}/{name}.parquet"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report the duplicate substrings (50+ bytes) removed per document, and a digest of the rest."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_table(spark, source, "documents")
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        _digest("kept").alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's rule-based PII counts and all its spans, including predicted ones."""
    detector = pii.fit_detector(pii.invented_examples())
    annotated = pii.find_personal_data(read_table(spark, source, "documents"), detector)
    return _span_report(annotated, "personal_data", pii.CERTAIN_KINDS)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability, with 20% of labels ``held_out`` of training.

    The remaining labels supply the known positives, and their positive rate is the class prior.
    """
    docs = read_table(spark, source, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = read_table(spark, source, "labels").filter(
        col("doc_id").isNotNull() & ~held_out
    )
    labels = labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("is_toxic"))
    prior = labels.agg(avg(col("is_toxic").cast("double"))).first()[0] or 0.0
    model = toxicity.fit_toxicity(docs, labels.filter("is_toxic"), prior)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, as matched words and items."""
    marked = decontamination.mark_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        _digest(array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its connected component.

    Edges connect fingerprints within a Hamming distance of 3.
    """
    marked = near_copies.mark_near_copies(read_table(spark, source, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return marked.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret counts by format and all spans, including high-entropy ones."""
    annotated = secret_scan.find_secrets(read_table(spark, source, "documents"))
    return _span_report(annotated, "secrets", secret_scan.FORMATS)


def text_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and web page (by ``page_id``).

    The documents' ``lang`` column is used only to train the text model.
    """
    docs = read_table(spark, source, "documents")
    pages = read_table(spark, source, "pages")
    key = struct(
        *(col(name).cast("long").alias(name) for name in ("doc_id", "page_id"))
    )
    evidence = language.document_evidence(
        docs.withColumn("page_id", lit(None)), key
    ).unionByName(language.page_evidence(pages.withColumn("doc_id", lit(None)), key))
    predictions = language.identify_languages(evidence, language.fit_text_model(docs))
    return predictions.select(
        "key.*", "language", "confidence", "text_language", "accepted"
    )


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    digest = _digest(exact_copies.without_white_space(text_or_empty()))
    docs = read_table(spark, source, "documents").withColumn("text_sha256", digest)
    marked = exact_copies.mark_exact_copies(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokens = bpe.round_trip("text", bpe.load_vocabulary()).alias("tokens")
    encoded = read_table(spark, source, "documents").select("doc_id", tokens)
    return encoded.select(
        "doc_id",
        _array_size("tokens.ids").alias("n_tokens"),
        _digest(array_join(col("tokens.ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _digest("tokens.decoded").alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's main text and its length in code points."""
    extracted = main_text.extract_main_text(read_table(spark, source, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _span_report(
    docs: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    """Return per-kind counts and a digest of rule-based spans, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(serialize_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _digest(content: Column | str) -> Column:
    return sha2(content, 256)
