"""PII detection in text, using fixed-format rules and a boosted-tree candidate classifier."""

from duebook.llm.pii.detector import Detector, find_personal_data, fit_detector
from duebook.llm.pii.examples import invented_examples
from duebook.llm.pii.formats import CERTAIN_KINDS

__all__ = [
    "CERTAIN_KINDS",
    "Detector",
    "find_personal_data",
    "fit_detector",
    "invented_examples",
]
