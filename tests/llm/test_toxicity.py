"""Tests for the positive-unlabeled (PU) toxicity classifier. The toxic terms are invented."""

import numpy as np
import pytest

from duebook.llm import toxicity
from duebook.llm.boosting import sigmoid
from tests.llm import plain


def test_detects_unlabeled_toxic_texts_and_unseen_word_forms(corpus):
    suffixes = ["er", "ish", "ful", "ing"]
    rows = [
        (i, plain.prose(i, 60) + f" Grobnak{suffixes[i // 5 % 4]}! " * 2 * (i % 5 == 0))
        for i in range(100, 600)
    ]
    docs_df = corpus([*rows, *plain.edge_case_rows()])
    positives_df = corpus([(i, None) for i in [*range(100, 200, 5), 100, 9_999, None]])
    model = toxicity.fit_toxicity(docs_df, positives_df, prior=0.2, max_unlabelled=400)

    unseen_rows = [
        (1_000, "you grobnakless grobnakoid"),
        (1_001, plain.prose(0, 200_000) + " grobnaker"),
        (1_005, plain.prose(0, 50_000) + " grobnaker" * 2_000),
    ]
    scores = (
        docs_df.union(corpus(unseen_rows))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert len(scores) == len(rows) + len(plain.edge_case_rows()) + 3
    assert {i for i, score in scores if score >= 0.5} == {
        *range(100, 600, 5),
        1_000,
        1_005,
    }


def test_scores_equal_prior_without_positive_labels(corpus):
    docs_df = corpus(plain.edge_case_rows())
    model = toxicity.fit_toxicity(docs_df, corpus([]), prior=0.1)
    scores = [score for (score,) in docs_df.select(model.score("text")).collect()]
    assert scores == pytest.approx([0.1] * len(plain.edge_case_rows()))


def test_negative_class_risk_stays_non_negative():
    """Each of the 20 positive rows has a unique feature, so the model could memorize them."""
    features = toxicity.Features(200, np.arange(20), np.arange(20), np.ones(20))
    is_positive = np.arange(200) < 20
    weights, bias = toxicity.minimise_risk(
        features, 20, is_positive, ~is_positive, prior=0.3
    )
    probabilities = sigmoid(features.times(weights) + bias)
    assert (
        probabilities[~is_positive].mean() - 0.3 * probabilities[is_positive].mean()
        > -0.05
    )
