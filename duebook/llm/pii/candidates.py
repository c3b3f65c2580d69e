"""High-recall generation of candidate PII spans, and feature extraction for scoring them."""

import re
from collections.abc import Iterator

from duebook.llm.boosting import LEVELS
from duebook.llm.pii.formats import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    is_ipv4,
    passes_luhn,
)

# Every candidate contains an anchor and extends at most ``_ANCHOR_RADIUS`` characters from it.
ANCHOR = r"[0-9@]+|[\[(](?:at|AT)[\])]"
_ANCHOR_RADIUS = 100

_AT = r"(?:@| @ | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}[\w-]+(?:{_DOT}[\w-]+)+"),
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])")),
    ("ip", re.compile(r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?!\w)")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
)

# Any run of up to six adjacent digit groups is a candidate for each kind with that digit count.
_DIGIT_GROUP = re.compile(r"\([0-9]{1,5}\)|\+?[0-9]+")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/", " - ", " / ")
_MAX_GROUPS = 6
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}

# Cue words that precede each kind of PII, in English, German, French and Spanish. The last
# group holds cues for numbers that are not PII.
CUES = {
    "email": "email mail contact write courriel correo",
    "ip": "ip host server address client login adresse dirección",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon handy téléphone teléfono móvil",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "other": """order invoice ref reference isbn sku part serial tracking version build release
        section total price page date time ticket item rechnung bestellung commande pedido""",
}
_CUE_GROUPS = {
    word: group for group, words in enumerate(CUES.values()) for word in words.split()
}
_CONTEXT_CHARS = 40
_MAX_CUE_DISTANCE = 6

_ANCHORS = re.compile(ANCHOR)
_WORD = re.compile(r"[^\W\d_]+")
_PART = re.compile(r"[^\W_]+")
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"\b(?:{_YEAR}([-./])[01]\d\1[0-3]\d|[0-3]\d([-./])[0-3]\d\2{_YEAR})\b"
)
_MORE_DIGITS = re.compile(r"[ ()./-]{0,3}[0-9]")
_NEIGHBOUR_CLASSES = ("", " \n\t", ".,;!?", ":=", "()[]<>\"'", "-/+", "#$€£%")


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate spans of every kind. Overlaps are allowed and resolved later by score."""
    for region_start, region_end in _find_anchor_regions(text):
        for kind, pattern in _CANDIDATE_PATTERNS:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, region_start, region_end)
            )

    recent_groups: list[tuple[int, int]] = []
    digit_count, previous_end = 0, 0
    for group in _DIGIT_GROUP.finditer(text):
        if (
            text[previous_end : group.start()] not in _GROUP_SEPARATORS
            or group[0][0] == "+"
        ):
            recent_groups = []
        recent_groups = [
            *recent_groups[1 - _MAX_GROUPS :],
            (group.start(), digit_count),
        ]
        digit_count = digit_count + len(group[0].strip("+()"))
        previous_end = group.end()
        for start, digits_before in recent_groups:
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if digit_count - digits_before in valid_counts:
                    yield Span(kind, start, group.end())


def extract_features(text: str, span: Span) -> list[int]:
    """Return a candidate's format and context features, each capped at ``LEVELS - 1``."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 4]
    digits = extract_digits(value)
    part_lengths = [len(part) for part in _PART.findall(value)] or [0]
    validators = {
        "card": passes_luhn,
        "ip": is_ipv4,
        "iban": lambda v: iban_remainder(v) == 1,
    }

    cue_distances = [_MAX_CUE_DISTANCE] * len(CUES)
    words = _WORD.findall(before.lower())[-_MAX_CUE_DISTANCE:]
    for position, word in enumerate(words, 1):
        if word in _CUE_GROUPS:
            cue_distances[_CUE_GROUPS[word]] = len(words) - position

    features = [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        int(digits[:1] or 0),
        len(part_lengths),
        part_lengths[0],
        part_lengths[-1],
        min(part_lengths),
        max(part_lengths),
        *map(value.count, " -.:/(+"),
        "::" in value,
        value[-1].isalpha(),
        span.kind in validators and validators[span.kind](value),
        _DATE.search(value) is not None,
        _neighbour_class(before[-1:]),
        _neighbour_class(after[:1]),
        sum(
            _MORE_DIGITS.match(context) is not None for context in (before[::-1], after)
        ),
        cue_distances[KINDS.index(span.kind)],
        min(cue_distances[:-1]),
        cue_distances[-1],
    ]
    return [min(feature, LEVELS - 1) for feature in features]


def _find_anchor_regions(text: str) -> list[list[int]]:
    regions: list[list[int]] = []
    for anchor in _ANCHORS.finditer(text):
        if not regions or regions[-1][1] < anchor.start() - _ANCHOR_RADIUS:
            regions.append([max(0, anchor.start() - _ANCHOR_RADIUS), 0])
        regions[-1][1] = anchor.end() + _ANCHOR_RADIUS
    return regions


def _neighbour_class(character: str) -> int:
    return next(
        (i for i, chars in enumerate(_NEIGHBOUR_CLASSES) if character in chars),
        len(_NEIGHBOUR_CLASSES),
    )
