"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields confirmed positives but hardly any confirmed negatives, and the unlabelled corpus
also contains toxic text. Given the class prior, the loss on negatives can be estimated as the loss
on the corpus minus the prior-weighted loss on positives. A flexible model can push this estimate
below zero by overfitting the positives, so training applies gradient ascent to it whenever that
happens (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

The model is linear in the log-scaled term frequencies of words and word stems.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, log, xxhash64

from duebook.llm.arrays import sliding_uint64, hash_columns, split_batches, text_udf
from duebook.llm.boosting import sigmoid
from duebook.llm.letters import letter_bytes, pad_text
from duebook.sources.workspace import materialize

MAX_CONFIRMED = 10_000
MAX_UNLABELLED = 30_000
MAX_TERMS = 2_000

STEM_BYTES = (4, 5, 6, 7)
TERM_BITS = 40

# Feature selection thresholds: a term's minimum document frequency in confirmed texts, and the
# minimum log-likelihood ratio for its overrepresentation in them.
MIN_CONFIRMED_TEXTS = 2
MIN_EVIDENCE = 5.0

# Term frequencies are per hundred words, smoothed by adding this many words to the text length.
DAMPING_WORDS = 50

TRAINING_STEPS = 300
LEARNING_RATE = 0.1

# L1 penalty per unit of weight, as a fraction of the loss from misclassifying one confirmed text.
PENALTY = 0.01

_FILTER_BITS = 18
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Features(NamedTuple):
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.row, self.value * weights[self.column], self.count)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model defined by the sorted hashes of its ``terms``, their ``weights`` and a ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, or ``sigmoid(bias)`` if null or empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(texts, self.terms).times(self.weights) + self.bias
                )
            )

        return text_udf(score_batch, "double")(pad_text(text))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = MAX_CONFIRMED,
    max_unlabelled: int = MAX_UNLABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed`` as positive and all ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. Training samples at most
    ``max_confirmed`` confirmed and ``max_unlabelled`` unlabelled documents by id hash, and selects
    the ``max_terms`` most discriminative terms. Rows with a null id are not sampled, and ids and
    texts are deduplicated. Without usable training data, the model predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be between 0 and 1")
    sample = materialize(
        _sample_training_texts(docs, confirmed, max_confirmed, max_unlabelled)
    )
    terms = _select_discriminative_terms(sample, max_terms)

    def vectorize(texts: pa.Array) -> pa.Array:
        matrix = _extract_features(texts, terms)
        cells = pa.StructArray.from_arrays(
            [matrix.column, matrix.value], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(matrix.row, range(matrix.count + 1)), cells
        )

    cells = text_udf(vectorize, "array<struct<column: int, value: float>>")("text")
    vectorized = sample.withColumns({"cells": cells, "digest": xxhash64("text")}).drop(
        "text"
    )
    table = vectorized.toArrow().sort_by("digest")
    cells = table["cells"].combine_chunks()
    columns = cells.value_parent_indices(), *cells.flatten().flatten()
    features = Features(len(cells), *(column.to_numpy() for column in columns))
    weights, bias = minimise_risk(
        features,
        len(terms),
        table["is_confirmed"].to_numpy(),
        table["is_drawn"].to_numpy(),
        prior,
    )
    return ToxicityModel(terms, weights, bias)


def minimise_risk(
    features: Features,
    num_features: int,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under sigmoid loss.

    Weights are constrained to be non-negative, since only terms that indicate toxicity are selected.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    if not (is_positive.any() and is_unlabelled.any()):
        return parameters[:-1], parameters[-1]

    toxic_weights = prior * is_positive / is_positive.sum()
    clean_weights = is_unlabelled / is_unlabelled.sum() - toxic_weights
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, TRAINING_STEPS + 1):
        probs = sigmoid(features.times(parameters[:-1]) + parameters[-1])
        clean_risk = clean_weights @ probs
        logit_grads = (
            (clean_weights - toxic_weights if clean_risk >= 0 else -clean_weights)
            * probs
            * (1 - probs)
        )
        term_grads = np.bincount(
            features.column, features.value * logit_grads[features.row], num_features
        )
        gradient = np.append(
            term_grads + PENALTY * toxic_weights.max(), logit_grads.sum()
        )

        # Use Adam so that rare terms get updates as large as those of common terms.
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        parameters -= LEARNING_RATE * first_moment / (1 - 0.9**step) / grad_rms
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], parameters[-1]


def _sample_training_texts(
    docs: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    """Sample distinct padded texts, flagged ``is_confirmed`` (positive) and ``is_drawn`` (unlabelled)."""

    def sample_ids(df: DataFrame, limit: int, flag: str) -> DataFrame:
        ids = df.select("doc_id").dropna().distinct()
        # Pre-filter so that the final task does not receive a full sample from every partition.
        sample_key = xxhash64("doc_id", lit(flag)) / 2.0**64 + 0.5
        candidates = ids.filter(sample_key * ids.count() <= 2 * limit)
        return candidates.orderBy(sample_key).limit(limit).withColumn(flag, lit(True))

    confirmed_in_corpus = confirmed.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_ids = sample_ids(confirmed_in_corpus, max_confirmed, "is_confirmed").join(
        sample_ids(docs, max_unlabelled, "is_drawn"), "doc_id", "full"
    )
    flags = ["is_confirmed", "is_drawn"]
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids.fillna(False)), "doc_id")
        .groupBy("doc_id", *flags)
        .agg(pad_text(F.min("text")).alias("text"))
        .groupBy("text")
        .agg(*(F.max(flag).alias(flag) for flag in flags))
    )


def _select_discriminative_terms(sample: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of the terms most significantly overrepresented in confirmed texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            row_ids, term_hashes = _hash_terms(batch["text"])
            row_ids, terms, _ = _count_terms(
                np.tile(row_ids, len(term_hashes)), np.concatenate(term_hashes)
            )
            is_confirmed = batch["is_confirmed"].to_numpy(zero_copy_only=False)[row_ids]
            unique_terms, term_ids, doc_freq = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            confirmed_freq = np.bincount(
                term_ids[is_confirmed], minlength=len(unique_terms)
            )
            yield pa.record_batch(
                {"term": unique_terms, "texts": doc_freq, "confirmed": confirmed_freq}
            )

    confirmed_rate = sample.agg(avg(col("is_confirmed").cast("double"))).first()[0]
    if not confirmed_rate or confirmed_rate == 1:
        return np.zeros(0, np.int64)
    counts = (
        sample.mapInArrow(
            count_doc_frequencies, "term long, texts long, confirmed long"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("confirmed").alias("confirmed"))
    )
    doc_freq = col("texts")
    confirmed_freq = col("confirmed")
    llr = sum(
        coalesce(observed * log(observed / (doc_freq * expected_rate)), lit(0.0))
        for observed, expected_rate in (
            (confirmed_freq, confirmed_rate),
            (doc_freq - confirmed_freq, 1 - confirmed_rate),
        )
    )
    candidates = counts.filter(
        (confirmed_freq >= MIN_CONFIRMED_TEXTS)
        & (confirmed_freq > doc_freq * confirmed_rate)
    )
    top_terms = (
        candidates.filter(llr >= MIN_EVIDENCE).orderBy(llr.desc(), "term").limit(limit)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's row index and the hashes of the word and its stems.

    A stem's hash is -1 unless the word is longer than the stem.
    """
    letters, offsets = letter_bytes(texts)
    starts, ends = (np.flatnonzero(np.diff(letters > 0)) + 1).reshape(-1, 2).T
    byte_windows = sliding_uint64(letters)
    lengths = ends - starts
    prefix = byte_windows[starts] & _PREFIX_MASKS[lengths.clip(max=8)]
    suffix = byte_windows[ends - 8] * (lengths > 8)

    def hash_parts(*parts: np.ndarray) -> np.ndarray:
        return (hash_columns(*parts) >> np.uint64(64 - TERM_BITS)).view(np.int64)

    stems = [
        np.where(lengths > n, hash_parts(prefix & _PREFIX_MASKS[n]), -1)
        for n in STEM_BYTES
    ]
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return row_ids, [hash_parts(prefix, suffix, lengths), *stems]


def _count_terms(
    row_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs, counts = np.unique(
        (row_ids << TERM_BITS | terms)[terms >= 0], return_counts=True
    )
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1), counts


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> Features:
    """Compute ``log1p`` of the smoothed frequency of each ``vocabulary`` term in each text."""
    row_ids, term_hashes = _hash_terms(texts)
    filter_mask = (1 << _FILTER_BITS) - 1
    vocab_filter = np.zeros(filter_mask + 1, bool)
    vocab_filter[vocabulary & filter_mask] = True
    candidates = [
        np.flatnonzero(vocab_filter[terms & filter_mask]) for terms in term_hashes
    ]
    term_rows, terms, counts = _count_terms(
        row_ids[np.concatenate(candidates)],
        np.concatenate([t[indices] for t, indices in zip(term_hashes, candidates)]),
    )
    in_vocab = np.isin(terms, vocabulary)
    word_counts = np.bincount(row_ids, minlength=len(texts))[term_rows]
    values = np.log1p(100 * counts / (word_counts + DAMPING_WORDS)).astype(np.float32)
    column_ids = np.searchsorted(vocabulary, terms).astype(np.int32)
    return Features(
        len(texts), term_rows[in_vocab], column_ids[in_vocab], values[in_vocab]
    )
