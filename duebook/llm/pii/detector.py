"""Score candidate PII spans with boosted trees and select the spans to redact."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from duebook.llm.arrays import decode_strings, text_udf
from duebook.llm.boosting import BoostedTrees, fit_calibration, fit_trees
from duebook.llm.documents import text_or_empty
from duebook.llm.expressions import redact
from duebook.llm.pii.candidates import ANCHOR, extract_features, generate_candidates
from duebook.llm.pii.examples import Example
from duebook.llm.pii.formats import KINDS, Span, certain_spans

MAX_EXAMPLES = 50_000
TARGET_PRECISION = 0.98

# Distinguishes the kinds of model-predicted spans from those of rule-based spans.
LEARNED_KIND_PREFIX = "likely_"

# Every Nth example is held out of training to calibrate the scores.
_CALIBRATION_STRIDE = 4
_SCORE_BATCH_SIZE = 20_000
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, margin calibration and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: Mapping[str, float]

    def detect(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return all rule-based spans and the top-scoring accepted candidates for each text."""
        accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
        for text_idx, margin, span in self._accepted(texts):
            accepted[text_idx].append((-margin, span))
        return [
            _select_spans(text, sorted(scored)) for text, scored in zip(texts, accepted)
        ]

    def _accepted(self, texts: Sequence[str]) -> Iterator[tuple[int, float, Span]]:
        candidates = (
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        while batch := list(islice(candidates, _SCORE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_features(texts[i], span) for i, span in batch])
            )
            probs = np.interp(margins, *self.calibration)
            for (text_idx, span), margin, prob in zip(batch, margins, probs):
                if prob >= self.thresholds[span.kind]:
                    yield text_idx, margin, span


def fit_detector(
    examples: Iterable[Example],
    precision: float = TARGET_PRECISION,
    max_examples: int = MAX_EXAMPLES,
) -> Detector:
    """Train a detector on the first ``max_examples`` (text, ground-truth spans) pairs.

    A candidate is positive if it exactly matches a ground-truth span. Each kind's threshold is the
    lowest calibrated probability, at least 0.5, at which held-out candidates reach ``precision``.
    """
    samples = [
        (
            extract_features(text, span),
            span in true_spans,
            span.kind,
            i % _CALIBRATION_STRIDE == 0,
        )
        for i, (text, true_spans) in enumerate(islice(examples, max_examples))
        for span in generate_candidates(text)
    ]
    if len({held_out for *_, held_out in samples}) < 2:
        raise ValueError(
            "the examples hold too few candidates to fit and calibrate a detector"
        )
    features, labels, kinds, held_out = map(np.array, zip(*samples))
    trees = fit_trees(features[~held_out], labels[~held_out])

    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_calibration(margins, labels)
    probs = np.interp(margins, *calibration)
    thresholds = {
        k: _threshold_for_precision(probs[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return Detector(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add the ``personal_data`` spans and the ``redacted`` text to every row of ``docs``.

    Spans are sorted by start offset, then by kind: ``CERTAIN_KINDS`` in order, followed by
    predicted kinds such as ``likely_phone``. Predicted spans never overlap each other. Rows are
    processed independently, including duplicates, and null text is treated as empty.
    """
    detect_udf = text_udf(
        lambda texts: pa.array(detector.detect(decode_strings(texts)), _SPANS_TYPE),
        "array<struct<kind: string, start: int, end: int>>",
    )
    # Text without an anchor has no spans, so avoid sending it from the JVM to Python.
    text = text_or_empty()
    annotated = docs.withColumn(
        "personal_data", detect_udf(when(text.rlike(ANCHOR), text))
    )
    return annotated.withColumn("redacted", redact(text, col("personal_data")))


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 51):
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return np.inf


def _select_spans(text: str, ranked_candidates: list[tuple[float, Span]]) -> list[Span]:
    """Combine rule-based spans with predicted spans chosen by non-maximum suppression.

    A predicted span is also dropped if rule-based spans fully cover it.
    """
    spans = certain_spans(text)
    rule_mask, predicted_mask = np.zeros((2, len(text)), bool)
    for span in spans:
        rule_mask[span.start : span.end] = True
    for _, span in ranked_candidates:
        span_slice = slice(span.start, span.end)
        if not predicted_mask[span_slice].any():
            predicted_mask[span_slice] = True
            if not rule_mask[span_slice].all():
                spans.append(span._replace(kind=LEARNED_KIND_PREFIX + span.kind))
    return sorted(spans, key=lambda span: span.start)
