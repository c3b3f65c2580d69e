"""Tests that redaction matches a reference implementation and handles large texts with many spans."""

import random

from pyspark.sql.functions import col, lit, transform

from duebook.llm.expressions import match_spans, redact

SPANS_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def reference_redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, max_end = [], 0
    for kind, start, end in spans:
        if start >= max_end:
            parts.append(f"{text[max_end:start]}[{kind}]")
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def test_redacts_nested_overlapping_and_adjacent_spans(spark):
    rng = random.Random(0)
    rows = [
        ("", []),
        ("whole", [("a", 0, 5)]),
        ("x" * 1024, [("a", 0, 512), ("b", 512, 1024)]),
    ]
    for length in rng.choices([3, 20, 511, 512, 513, 2_000], k=300):
        starts = sorted(rng.choices(range(length), k=rng.randrange(9)))
        ends = [min(length, start + rng.choice([1, 2, 30, 700])) for start in starts]
        text = "".join(rng.choices("a\r\né語😀", k=length))
        rows.append((text, list(zip("abcdefgh", starts, ends))))
    spans_df = spark.createDataFrame(rows, SPANS_SCHEMA).coalesce(1)
    for text, spans, actual in spans_df.select(
        "*", redact(col("text"), col("spans"))
    ).collect():
        assert actual == reference_redact(text, spans)


def test_redacts_large_text_with_span_on_every_line(corpus):
    num_lines, text = 200_000, col("text")
    spans = transform(
        match_spans(text, "[0-9]+"), lambda span: span.withField("kind", lit("n"))
    )
    spans_df = corpus([(1, "größe 😀 1234567890\n" * num_lines)]).withColumn(
        "spans", spans
    )
    assert (
        spans_df.select(redact(text, col("spans"))).first()[0]
        == "größe 😀 [n]\n" * num_lines
    )
