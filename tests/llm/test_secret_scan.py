"""Tests for pattern- and entropy-based secret detection. All credentials are fake."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from duebook.llm import secret_scan
from tests.llm import plain

FAKE_SECRET = "q8Zr/T2vLx9Kb+W4nYd7Hs1GfJ"


def test_pattern_spans_match_reference_regexes(corpus):
    fragments = [
        "Token",
        "api_key",
        "paſſword",
        ": ",
        "AKIA",
        "A1" * 6,
        "0f" * 8,
        *"=' 😀x",
    ]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=30))) for i in range(100, 400)]
    rows += [*plain.edge_case_rows(), (20, "token=1234567 token=12345678 é " * 2_000)]
    actual = secret_scan.find_secrets(corpus(rows)).collect()
    assert Counter(
        (
            row.doc_id,
            tuple(tuple(span) for span in row.secrets if span.kind != "entropy"),
        )
        for row in actual
    ) == Counter(
        (doc_id, plain.find_pattern_spans(text, plain.SECRET_FORMATS))
        for doc_id, text in rows
    )


def test_incremental_peak_entropy_matches_sliding_window_maximum(corpus):
    char_class = secret_scan.CharacterClass(string.ascii_lowercase, window=8, bits=0)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.ascii_lowercase[: rng.randint(1, 26)], k=length))
        for length in range(8, 60)
    ]

    def compute_entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    peak_entropy_col = secret_scan.peak_entropy(col("text"), char_class)
    for text, actual in (
        corpus(enumerate(texts)).select("text", peak_entropy_col).collect()
    ):
        expected = max(
            compute_entropy(text[start : start + 8]) for start in range(len(text) - 7)
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def test_redacts_high_entropy_strings_unless_allowlisted(corpus):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "src/main/java/org/QuickBrownFoxJumpsLazy2",
        "3f2b8c1e-9a47-4d05-b6e3-7c1d0a9f5e28",
        f"EXAMPLE{FAKE_SECRET}",
        f"data:image/png;base64,{FAKE_SECRET}",
        f"{'filler ' * 20}checksum: {FAKE_SECRET}",
    ]
    expected = {
        **{text: text for text in non_secrets},
        f"😀 use {FAKE_SECRET} here": "😀 use [entropy] here",
        f"padded {'z' * 200}{FAKE_SECRET}{'z' * 200}.": "padded [entropy].",
        f'a token = "{FAKE_SECRET}" and {FAKE_SECRET}': 'a [assign]" and [entropy]',
        None: "",
    }
    result_df = secret_scan.find_secrets(corpus(enumerate(expected)))
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_detects_short_random_keys_but_not_identifiers(corpus):
    letter_sets = (
        "abcdef",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters,
    )
    key_formats = [
        (letters + string.digits, length)
        for letters in letter_sets
        for length in (16, 19, 20)
    ]
    # These keys are generated for the test and are not real credentials.
    rng = random.Random(2)
    rows = [
        (format_id, "".join(rng.choices(alphabet, k=length)))
        for format_id, (alphabet, length) in enumerate(key_formats)
        for _ in range(200)
    ]
    rows += [
        (-1, name)
        for name in ("responsibilities", "maxRowsPerWorker", "2025-01-31_backup")
    ]
    results = (
        secret_scan.find_secrets(corpus(rows)).select("doc_id", "redacted").collect()
    )
    detection_counts = Counter(
        format_id for format_id, redacted in results if redacted == "[entropy]"
    )
    assert set(detection_counts) == set(range(len(key_formats)))
    assert min(detection_counts.values()) >= 0.95 * 200
