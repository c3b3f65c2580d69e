"""Tests for PII detection with patterns and boosted trees. All names and numbers are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import boosting, pii
from duebook.llm.pii.detector import LEARNED_KIND_PREFIX
from duebook.llm.pii.formats import certain_spans
from tests.llm import plain

TEXT_FRAGMENTS = [
    *"aé@.- +(07",
    "255",
    "256",
    "1.2.",
    "b.org",
    "x@y.z",
    "+49 30 ",
    "4" + "1" * 15,
]


@pytest.fixture(scope="module")
def detector():
    return pii.fit_detector(pii.invented_examples())


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(certain_spans(text)) == sorted(
        plain.find_pattern_spans(text, plain.PII_FORMATS)
    )


def test_model_detects_pii_missed_by_patterns_in_unseen_text(detector):
    texts, labeled_spans = zip(*pii.invented_examples(1_000, seed=99))
    expected, detected, pattern_matches = (
        {
            (i, s.kind.removeprefix(LEARNED_KIND_PREFIX), *s[1:])
            for i, spans in enumerate(spans_per_text)
            for s in spans
        }
        for spans_per_text in (
            labeled_spans,
            detector.detect(texts),
            map(certain_spans, texts),
        )
    )
    assert pattern_matches <= detected and len(pattern_matches & expected) < 0.4 * len(
        expected
    )
    assert len(detected & expected) > 0.97 * len(expected)
    # Pattern matches are always kept, even false positives, so exclude them from precision.
    assert len((detected - pattern_matches) & expected) > 0.97 * len(
        detected - pattern_matches
    )


def test_redaction_depends_on_context(corpus, detector):
    expected = {
        "Please call 2125550143 after six.": "Please call [likely_phone] after six.",
        "Your order 2125550143 has shipped.": "Your order 2125550143 has shipped.",
        "😀 Write to jo.doe [at] mailbox [dot] org today": "😀 Write to [likely_email] today",
        "SSN: 219-09-9999, born 1984-03-12.": "SSN: [likely_ssn], born 1984-03-12.",
        "Pay to DE89 3704 0044 0532 0130 00 by Friday": "Pay to [likely_iban] by Friday",
        "jo@example.org at 192.0.2.7, (212) 555-0143.": "[email] at [ip], [likely_phone].",
        None: "",
    }
    result_df = pii.find_personal_data(corpus(enumerate(expected)), detector)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_preserves_rows_for_edge_case_and_long_texts(corpus, detector):
    long_text = "a" * 500_000 + " " + "1" * 100_000 + " jo@example.org"
    result_df = pii.find_personal_data(
        corpus([*plain.edge_case_rows(), (20, long_text)]), detector
    )
    expected = [(doc_id, ()) for doc_id, _ in plain.edge_case_rows()]
    expected.append((20, (("email", len(long_text) - 14, len(long_text)),)))
    assert plain.collect_rows(result_df, "doc_id", "personal_data") == Counter(expected)


def test_calibrated_scores_match_noisy_label_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (12_000, 3))
    probabilities = np.where((features[:, 0] > 1) != (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(len(features)) < probabilities
    model = boosting.fit_trees(features[:6_000], labels[:6_000], trees=3, depth=3)
    calibration = boosting.fit_calibration(
        model.margins(features[6_000:]), labels[6_000:]
    )
    assert (
        np.abs(np.interp(model.margins(features), *calibration) - probabilities).mean()
        < 0.03
    )
