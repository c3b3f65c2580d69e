"""Language identification for web pages and documents, based on their text and source.

A language's posterior is proportional to the product of three terms:

- the likelihood of the text, under naive Bayes on byte trigrams;
- the likelihood of the language declared in the markup, based on that declaration's accuracy;
- a leave-one-out prior from other texts on the same host, smoothed hierarchically towards the
  domain, the top-level domain and finally the corpus.

The last two are learned without labels, by aggregating text-only predictions per group. The text
likelihood dominates for long texts, while short texts rely on the prior.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    exp,
    from_json,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from duebook.llm.arrays import split_batches, segment_sums, text_udf
from duebook.llm.documents import document_key, text_or_empty, exclude_documents
from duebook.llm.expressions import bind
from duebook.llm.letters import letter_bytes, pad_text
from duebook.llm.main_text import main_text
from duebook.operators.joins import salted_join
from duebook.sources.workspace import materialize

UNKNOWN = "und"
MIN_CONFIDENCE = 0.5

# Trigrams are hashed into this many buckets. Each language is smoothed with this share of a uniform
# distribution over the buckets, which also serves as the model for unknown languages.
NUM_HASH_BUCKETS = 1 << 16
BACKGROUND_SHARE = 0.1

# Each byte appears in three trigrams, which naive Bayes would count as independent evidence.
TRIGRAM_WEIGHT = 1 / 3

# The prior's strength as a pseudo-count of texts, and the initial trust in a declared language.
PRIOR_TEXTS = 10.0
DECLARATION_TRUST = 0.8

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN = r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
_SUFFIX = r"\.([a-z][^.]*)$"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """Trigram log-likelihood ratios of ``languages`` against ``UNKNOWN``, which is listed last."""

    languages: Sequence[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array of the full text's log-likelihood per language, up to a constant."""

        def score_batch(texts: pa.Array) -> pa.Array:
            buckets, offsets = _hash_trigrams(texts)
            sums = np.column_stack(
                [segment_sums(r.take(buckets), offsets) for r in self.log_ratios]
            )
            row_offsets = np.arange(len(offsets)) * len(self.languages)
            return pa.ListArray.from_arrays(
                row_offsets, TRIGRAM_WEIGHT * sums.ravel().astype(np.float64)
            )

        return text_udf(score_batch, "array<double>")(pad_text(text))


def fit_text_model(labelled_df: DataFrame) -> TextModel:
    """Fit a model from the ``text`` trigram counts of each ``lang``, including rare languages.

    Rows whose ``lang`` is null, empty or ``UNKNOWN`` are ignored.
    """
    train_df = labelled_df.filter(~col("lang").isin("", UNKNOWN))
    languages = sorted(
        row["lang"] for row in train_df.select("lang").distinct().collect()
    )
    shape = len(languages) + 1, NUM_HASH_BUCKETS + 1

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        for batch in split_batches(batches, "text"):
            buckets, offsets = _hash_trigrams(batch["text"])
            language_offsets = batch["number"].to_numpy() * shape[1]
            np.add.at(
                counts, np.repeat(language_offsets, np.diff(offsets)) + buckets, 1
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    language_id = _language_index([*languages, UNKNOWN], col("lang")).alias("number")
    texts_df = train_df.select(language_id, pad_text("text").alias("text"))
    cell_counts = (
        texts_df.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["sum(count)"].to_numpy()

    counts = counts[:-1, :NUM_HASH_BUCKETS]
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    log_ratios = np.zeros(shape, np.float32)
    log_ratios[:-1, :NUM_HASH_BUCKETS] = np.log(
        BACKGROUND_SHARE + (1 - BACKGROUND_SHARE) * NUM_HASH_BUCKETS * probs
    )
    return TextModel([*languages, UNKNOWN], log_ratios)


def page_evidence(pages_df: DataFrame, key: Column) -> DataFrame:
    """Extract the main text, address and declared language from each page's ``url`` and ``html``."""
    declarations = (
        nullif(regexp_extract("html", pattern, 1), lit("")) for pattern in _DECLARATIONS
    )
    return pages_df.select(
        key.alias("key"),
        main_text("html").alias("text"),
        col("url").alias("address"),
        lower(coalesce(*declarations)).alias("declared"),
    )


def document_evidence(docs_df: DataFrame, key: Column) -> DataFrame:
    """Build evidence rows for plain documents, with ``source`` as host and no declared language."""
    source = col("source") if "source" in docs_df.columns else lit(None)
    return docs_df.select(
        key.alias("key"),
        text_or_empty().alias("text"),
        source.cast("string").alias("address"),
        lit(None).cast("string").alias("declared"),
    )


def identify_languages(
    evidence_df: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Predict a language per row of ``key``, ``text``, ``address`` and ``declared`` (all nullable).

    The result has the ``key``, the most likely ``language`` (the first on ties), its posterior as
    ``confidence``, the text-only prediction ``text_language``, and an ``accepted`` flag. A row is
    accepted if it has letters, a known language and at least ``min_confidence``; a model with no
    known languages accepts any row with letters. Rows without an address are grouped as one host.
    Every row with letters contributes to the priors of other rows, but never to its own.
    """
    num_languages = len(model.languages)
    scored_df = materialize(
        evidence_df.select(
            "key",
            regexp_extract(lower(coalesce("address", lit(""))), _HOST, 1).alias("host"),
            _language_index(model.languages, col("declared")).alias("claim"),
            text_or_empty().rlike(r"\p{L}").alias("has_letters"),
            model.log_likelihoods("text").alias("by_text"),
        )
    )
    vote = when(col("has_letters"), _softmax(col("by_text"))).otherwise(
        lit([0.0] * num_languages)
    )
    scored_df = scored_df.withColumn("vote", vote)
    corpus_prior, declaration_probs = _corpus_rates(scored_df, num_languages)
    hosts_df = materialize(_host_priors(scored_df, corpus_prior))
    prior = _leave_one_out_prior(col("votes"), col("vote"), col("prior"))
    # Use a single literal for the lookup table, since it has an entry for every pair of languages.
    declaration_lookup = from_json(
        lit(json.dumps(np.log(declaration_probs).tolist())), "array<array<double>>"
    )
    declaration_scores = coalesce(
        get(declaration_lookup, "claim"), lit([0.0] * num_languages)
    )
    log_joint = zip_with(
        zip_with("by_text", declaration_scores, lambda a, b: a + b),
        prior,
        lambda a, p: a + log(p),
    )
    joined_df = salted_join(scored_df, hosts_df, ["host"], "members", ["key"])

    def argmax_language(scores_col: str) -> Column:
        return lit(list(model.languages))[
            array_position(scores_col, array_max(scores_col)) - 1
        ]

    language = argmax_language("posterior")
    confidence = array_max("posterior")
    text_language = when(col("has_letters"), argmax_language("by_text")).otherwise(
        UNKNOWN
    )
    is_known = (language != UNKNOWN) | lit(num_languages == 1)
    return joined_df.withColumn("posterior", _softmax(log_joint)).select(
        "key",
        language.alias("language"),
        confidence.alias("confidence"),
        text_language.alias("text_language"),
        (col("has_letters") & is_known & (confidence >= min_confidence)).alias(
            "accepted"
        ),
    )


def filter_by_language(
    docs_df: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the accepted rows of ``docs_df`` unchanged, restricted to ``languages`` if given."""
    predictions_df = identify_languages(
        document_evidence(docs_df, document_key()), model, min_confidence
    )
    should_keep = col("accepted") & col("language").isin(
        list(languages or model.languages)
    )
    return exclude_documents(
        docs_df,
        materialize(predictions_df.filter(~should_keep).select("key").distinct()),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's trigram bucket (``NUM_HASH_BUCKETS`` for non-letters) and row offsets."""
    letters, offsets = letter_bytes(texts)
    letters_u32 = letters.astype(np.uint32)
    codes = np.roll(letters_u32, 1) << 16 | letters_u32 << 8 | np.roll(letters_u32, -1)
    return (
        np.where(
            letters, codes * np.uint32(2_654_435_761) >> 16, np.int64(NUM_HASH_BUCKETS)
        ),
        offsets,
    )


def _language_index(languages: Sequence[str], code: Column) -> Column:
    """Return the index of ``code``. Unlisted codes map to ``UNKNOWN``, and null stays null."""
    return pmod(array_position(lit(list(languages)), code) - 1, lit(len(languages)))


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda v: exp(v - max_logit)),
        )

    return _normalize_weights(bind(logits, shifted_exp))


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return bind(weights, normalize)


def _sum_votes(
    df: DataFrame, keys: Sequence[Column | str], votes_col: str, num_languages: int
) -> DataFrame:
    """Group by ``keys``, returning the element-wise sum as ``votes`` and row count as ``members``."""
    sums = array(*(F.sum(col(votes_col)[i]) for i in range(num_languages)))
    return df.groupBy(*keys).agg(sums.alias("votes"), count("*").alias("members"))


def _leave_one_out_prior(
    group_votes: Column, member_votes: Column, prior: Column
) -> Column:
    """Return a group's language distribution excluding one member, smoothed towards ``prior``."""
    other_votes = zip_with(
        group_votes, member_votes, lambda total, vote: greatest(total - vote, lit(0.0))
    )
    return _normalize_weights(
        zip_with(other_votes, prior, lambda votes, p: votes + PRIOR_TEXTS * p)
    )


def _corpus_rates(
    scored_df: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus prior and P(declaration | language), indexed by declaration and language."""
    votes = np.zeros((num_languages + 1, num_languages))
    for declared_id, vote_sums, _ in _sum_votes(
        scored_df, ["claim"], "vote", num_languages
    ).collect():
        votes[num_languages if declared_id is None else declared_id] = vote_sums
    language_counts = votes.sum(axis=0) + PRIOR_TEXTS / num_languages
    declaration_prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    joint_counts = votes[:num_languages] + PRIOR_TEXTS * declaration_prior
    return language_counts / language_counts.sum(), joint_counts / joint_counts.sum(
        axis=0
    )


def _host_priors(scored_df: DataFrame, corpus_prior: np.ndarray) -> DataFrame:
    """Return each ``host`` with its ``votes``, ``members`` count and leave-one-out ``prior``."""

    def aggregate_level(df: DataFrame, level: str, votes_col: str) -> DataFrame:
        return materialize(_sum_votes(df, [level], votes_col, len(corpus_prior)))

    def propagate_prior(
        child_df: DataFrame, parent_df: DataFrame, join_key: str, child_key: str
    ) -> DataFrame:
        parent_df = parent_df.withColumnsRenamed(
            {"votes": "all_votes", "members": "siblings"}
        )
        prior = _leave_one_out_prior(
            col("all_votes"), col("votes"), col("prior")
        ).alias("prior")
        joined_df = salted_join(
            child_df, parent_df, [join_key], "siblings", [child_key]
        )
        return joined_df.select(child_key, "votes", "members", prior)

    hosts_df = aggregate_level(scored_df, "host", "vote")
    hosts_df = hosts_df.withColumn("domain", regexp_extract("host", _DOMAIN, 1))
    domains_df = aggregate_level(hosts_df, "domain", "votes")
    domains_df = domains_df.withColumn("suffix", regexp_extract("domain", _SUFFIX, 1))
    suffixes_df = aggregate_level(domains_df, "suffix", "votes").withColumn(
        "prior", lit(corpus_prior.tolist())
    )
    domains_df = materialize(
        propagate_prior(domains_df, suffixes_df, "suffix", "domain")
    )
    return propagate_prior(hosts_df, domains_df, "domain", "host")
