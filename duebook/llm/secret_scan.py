"""Detect credentials in text by matching known formats and high-entropy strings.

Candidates are long runs of the characters used in keys. For each character class, a window slides
over the candidate's runs of that class, and its Shannon entropy is updated incrementally from the
counts of the entering and leaving characters. Scoring windows instead of the whole string detects
keys that are padded or concatenated with a name. An allow-list suppresses high-entropy values that
are public.

The scan is a single row-level expression of built-in functions, with no shuffle or Python UDF.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    exists,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from duebook.llm.documents import text_or_empty
from duebook.llm.expressions import bind, match_spans, redact
from duebook.operators.joins import any_of

# Formats reported regardless of entropy: an assignment to a credential-like name, a cloud
# access key id and a long hexadecimal number.
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 8
HIGH_ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` with its ``window`` size and entropy threshold in ``bits`` per character."""

    alphabet: str
    window: int
    bits: float


CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, bits=3.5),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, bits=3.6),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", window=20, bits=3.8),
    # Shorter keys: about 98% of random 16-character windows reach these thresholds.
    CharacterClass(string.hexdigits, window=16, bits=2.7),
    CharacterClass(string.ascii_uppercase + string.digits, window=16, bits=3.2),
    CharacterClass(string.ascii_lowercase + string.digits, window=16, bits=3.2),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", window=16, bits=3.4),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress a candidate when they match its value or the text just before it."""

    values: Sequence[str]
    contexts: Sequence[str]


CONTEXT_LENGTH = 32
ALLOW_LIST = AllowList(
    values=(
        # A number or a long word; an identifier or path made of words with optional numeric suffixes.
        r"^(?:[0-9]+|[A-Z]+)$",
        r"^[/_+-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?+[0-9]*+(?:[/_+-]++|$))++$",
        # A UUID, a documentation placeholder, or sequential letters or digits.
        r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"(?i)example|placeholder|changeme|redacted",
        r"(?i)abcdefgh|01234567",
        # The integrity digest of a script or package.
        r"^sha(?:1|256|384|512)-",
    ),
    contexts=(
        # A labelled checksum or commit hash, or the payload of a data URI.
        r"(?i)\b(?:md5|sha-?[0-9]+|checksum|digest|commit|etag)\W{1,4}\z",
        r";base64,\z",
    ),
)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Add the detected ``secrets`` and the ``redacted`` text to each row of ``docs``.

    ``secrets`` holds spans sorted by start, then by kind in ``FORMATS`` order with
    ``HIGH_ENTROPY_KIND`` last. Spans of different kinds may overlap, and the allow-list never
    suppresses a known format. Rows are scanned independently, including duplicates; null text is
    treated as empty.
    """
    text = text_or_empty()
    matches_by_kind = {
        kind: match_spans(text, pattern) for kind, pattern in FORMATS.items()
    }
    matches_by_kind["assign"] = F.filter(matches_by_kind["assign"], _assigns_long_value)
    matches_by_kind[HIGH_ENTROPY_KIND] = _find_high_entropy_spans(
        text, char_classes, allow_list
    )

    def add_rank(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
            ),
        )

    def label_span(span: Column) -> Column:
        kind = lit(list(matches_by_kind))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        *(
            add_rank(matches, rank)
            for rank, matches in enumerate(matches_by_kind.values())
        )
    )
    scanned = docs.withColumn("secrets", transform(sort_array(spans), label_span))
    return scanned.withColumn("redacted", redact(text, col("secrets")))


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of ``run``.

    ``run`` must be at least one window long.

    The entropy of a window of ``w`` characters is ``log2(w) - weight / w``, where ``weight`` is
    the sum of ``count * log2(count)`` over its characters. Each step changes only two counts.
    """
    window = char_class.window
    weights = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    weight_deltas = lit([after - before for before, after in zip(weights, weights[1:])])

    def scan_windows(symbols: Column) -> Column:
        def update_state(state: Column, position: Column) -> Column:
            counts = state["counts"]
            entering = symbols[position]
            leaving = get(symbols, position - window)
            removed_weight = when(
                position >= window, weight_deltas[counts[leaving] - 1]
            ).otherwise(0.0)
            weight = state["weight"] + when(entering == leaving, 0.0).otherwise(
                weight_deltas[counts[entering]] - removed_weight
            )
            new_counts = transform(
                counts,
                lambda n, i: n
                + (i == entering).cast("int")
                - i.eqNullSafe(leaving).cast("int"),
            )
            min_weight = least(state["least"], when(position >= window - 1, weight))
            return struct(
                new_counts.alias("counts"),
                weight.alias("weight"),
                min_weight.alias("least"),
            )

        initial_state = struct(
            array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
            lit(0.0).alias("weight"),
            lit(weights[window]).alias("least"),
        )
        positions = sequence(lit(0), size(symbols) - 1)
        return (
            math.log2(window)
            - aggregate(positions, initial_state, update_state)["least"] / window
        )

    alphabet = lit(char_class.alphabet)
    return bind(
        transform(split(run, ""), lambda char: instr(alphabet, char) - 1), scan_windows
    )


def _assigns_long_value(match: Column) -> Column:
    value = regexp_extract(match["value"], FORMATS["assign"], 2)
    return length(value) >= MIN_ASSIGNED_VALUE_LENGTH


def _find_high_entropy_spans(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: AllowList
) -> Column:
    def has_high_entropy(value: Column, char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(value, lit(_build_run_pattern([char_class])), 0)
        return exists(
            runs, lambda run: peak_entropy(run, char_class) >= char_class.bits
        )

    def is_secret(candidate: Column) -> Column:
        value = candidate["value"]
        context = substr(candidate["before"], lit(-CONTEXT_LENGTH))
        allow_conditions = [
            *map(value.rlike, allow_list.values),
            *map(context.rlike, allow_list.contexts),
        ]
        return ~any_of([lit(False), *allow_conditions]) & any_of(
            has_high_entropy(value, c) for c in char_classes
        )

    return F.filter(match_spans(text, _build_run_pattern(char_classes)), is_secret)


def _build_run_pattern(char_classes: Sequence[CharacterClass]) -> str:
    """Build a regex for maximal runs of the classes' characters that fill their smallest window."""
    codes = {ord(char) for char_class in char_classes for char in char_class.alphabet}
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}"
        for a, b in zip(range_starts, range_ends)
    )
    return f"(?<![{ranges}])[{ranges}]{{{min(char_class.window for char_class in char_classes)},}}"
