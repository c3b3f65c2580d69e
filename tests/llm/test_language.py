"""Tests for language identification from text, markup, hosts and domain suffixes. All sites are fictional."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from duebook.llm import language
from tests.llm import plain

ENGLISH = "the weather is with them and they think that this is the right thing hotel"
GERMAN = "das wetter ist schön und ich möchte nicht schon wieder nach hause gehen hotel"
EVIDENCE_SCHEMA = "key string, text string, address string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        (None, "xyz"),
        ("en", None),
        ("und", "xyz"),
    ]
    training_df = spark.createDataFrame(rows, "lang string, text string")
    return language.fit_text_model(training_df.coalesce(2))


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    background_rows = [
        *((None, GERMAN, "https://blog.verein.example.org/a", None) for _ in range(30)),
        *((None, GERMAN, f"http://city{i}.verband.co.uk", None) for i in range(30)),
        *((None, GERMAN, f"https://site{i}.de/", "de") for i in range(30)),
        *((None, ENGLISH, f"https://site{i}.example.org/", "en") for i in range(150)),
        *((None, ENGLISH, f"https://shop{i}.co.uk/", None) for i in range(50)),
    ]
    cases = {
        ("host", "Hotel", "HTTPS://me@Blog.Verein.example.org:8080/b", None): "de",
        ("domain", "Hotel", "http://new.verband.co.uk", None): "de",
        ("other domain", "Hotel", "http://new.other.co.uk", None): "en",
        ("suffix", "Hotel", "https://unseen.de./x", None): "de",
        ("markup", "Hotel", "https://one.test/", "de"): "de",
        ("no markup", "Hotel", "https://two.invalid/", None): "en",
        ("clear text", ENGLISH, "https://blog.verein.example.org/c", "de"): "en",
        (
            "unknown",
            "Сегодня очень хорошая погода, и мы идём гулять",
            None,
            "en",
        ): "und",
    }
    evidence_df = spark.createDataFrame(
        [*background_rows, *cases], EVIDENCE_SCHEMA
    ).coalesce(2)
    predictions = language.identify_languages(evidence_df, model).collect()
    assert len(predictions) == len(background_rows) + len(cases)
    assert {
        row.key: (row.language, row.accepted) for row in predictions if row.key
    } == {case[0]: (expected, expected != "und") for case, expected in cases.items()}


def test_filter_keeps_known_language_rows_unchanged(corpus, model):
    accepted_rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, GERMAN.upper()),
        (2, f"{GERMAN} " * 20_000),
    ]
    rejected_rows = [
        (1, "今日はとても良い天気ですね"),
        (3, None),
        (4, ""),
        (None, "12 345 — ?!"),
    ]
    assert plain.collect_rows(
        language.filter_by_language(corpus(accepted_rows + rejected_rows), model)
    ) == Counter(accepted_rows)


def test_filter_selects_one_of_many_languages(corpus):
    """Each synthetic language uses three unique characters."""
    rows = [
        (n, "".join(chr(0x4E00 + 3 * n + i % 3) for i in range(30))) for n in range(60)
    ]
    docs_df = corpus(rows).withColumn("lang", col("doc_id").cast("string"))
    filtered_df = language.filter_by_language(
        docs_df, language.fit_text_model(docs_df), ["17"]
    )
    assert plain.collect_rows(filtered_df, "doc_id") == Counter([(17,)])


def test_identifies_rare_languages_among_hundreds(corpus):
    """Each synthetic language uses three unique characters, and the last ten have fewer documents."""
    rows = [
        (n, "".join(chr(0x4E00 + 3 * n + i % 3) for i in range(30))) for n in range(210)
    ]
    docs_df = corpus(rows + rows[:200]).withColumn("lang", col("doc_id").cast("string"))
    evidence_df = language.document_evidence(docs_df, col("lang"))
    predictions = language.identify_languages(
        evidence_df, language.fit_text_model(docs_df)
    ).collect()
    assert {(row.key, row.language, row.accepted) for row in predictions} == {
        (str(n), str(n), True) for n, _ in rows
    }


def test_extracts_declared_language_from_html(spark):
    expected = {
        '<!DOCTYPE html><HTML class="a" LANG="de-AT">': "de",
        "<html xml:lang='FR'>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html data-lang="it"><p lang="it">': None,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [(None, html) for html in expected], "url string, html string"
    )
    evidence_df = language.page_evidence(pages_df, col("html"))
    assert dict(evidence_df.select("key", "declared").collect()) == expected
