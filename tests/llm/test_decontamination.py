"""Tests for benchmark contamination detection, span removal and document filtering."""

from collections import Counter

import pytest

from duebook.llm import decontamination
from tests.llm import plain

QUESTION = " ".join(f"q{number}" for number in range(15))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper() + " and more"),
    (9, QUESTION.upper() + " and more"),
    (3, "Éa, short-item!"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
    (6, plain.prose(1, 30)),
]


@pytest.fixture
def benchmark(corpus):
    return corpus(BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "broadcast_bytes, filter_cells",
    [(decontamination.BROADCAST_BYTES, 1), (0, decontamination.FILTER_CELLS), (0, 1)],
    ids=["broadcast set", "sparse filter", "crowded filter"],
)
def test_contamination_matches_brute_force(
    corpus, benchmark, monkeypatch, broadcast_bytes, filter_cells
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", filter_cells)
    ngram = QUESTION.split()[:13]
    rows = [
        *plain.edge_case_rows(),
        (20, " ".join(ngram[:12])),
        (21, "_".join(ngram) + " w" * 247),
        (22, "_".join(ngram) + " w" * 248),
        (23, f"Éa SHORT item, éa short item; nameless {QUESTION} and"),
        (24, "Éa short item"),
        (25, f"{QUESTION} gap " * 3_000),
    ]
    marked_df = decontamination.mark_contamination(
        corpus(rows), benchmark, broadcast_bytes=broadcast_bytes
    )
    expected = plain.find_contamination(rows, BENCHMARK_ITEMS)
    assert [row[-1] for row in expected[-6:-3]] == [False, True, False]
    assert plain.collect_rows(marked_df.drop("text")) == Counter(expected)


def test_clean_ngrams_are_filtered_before_shuffle_join(corpus, benchmark, monkeypatch):
    original_join = decontamination.salted_join
    shuffled_counts = []

    def spy_join(ngrams_df, *args):
        shuffled_counts.append(ngrams_df.count())
        return original_join(ngrams_df, *args)

    monkeypatch.setattr(decontamination, "salted_join", spy_join)
    clean_text = " ".join(f"w{number}" for number in range(20_000))
    decontamination.mark_contamination(
        corpus([(1, clean_text)]), benchmark, broadcast_bytes=0
    )
    assert shuffled_counts[0] < 10


def test_removes_contaminated_spans_and_preserves_other_text(corpus, benchmark):
    text = f"(Before: {QUESTION}. Between nameless, After!"
    docs_df = corpus([(1, text), (2, " Clean. "), (3, None)])
    cleaned_df = decontamination.remove_contaminated_spans(docs_df, benchmark)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: "(Before: Between After!",
        2: " Clean. ",
        3: None,
    }


def test_empty_benchmark_drops_no_documents(corpus, benchmark):
    filtered_df = decontamination.drop_contaminated(
        corpus(plain.edge_case_rows()), benchmark.limit(0)
    )
    assert plain.collect_rows(filtered_df) == Counter(plain.edge_case_rows())
