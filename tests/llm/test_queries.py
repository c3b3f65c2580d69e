"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook.llm import bpe, queries
from duebook.sources.workspace import materialize
from tests.llm import plain

TEXT, ID = pa.string(), pa.int64()

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """key hash tag bytes place start words ids kept items score host fingerprint secrets
    personal_data n_tokens n_words contaminated held_out text_sha256 is_drawn a.b""".split()
COLUMNS = {
    "documents": {"doc_id": ID, "text": TEXT, "lang": TEXT, "source": TEXT},
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
    "benchmark": {"item_id": ID, "text": TEXT},
    "labels": {"doc_id": ID, "toxic": pa.int32()},
}
QUERIES = [
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.near_copy_groups,
    queries.secret_spans,
    queries.text_languages,
    queries.exact_copy_groups,
    queries.token_round_trip,
    queries.page_texts,
]


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in COLUMNS.items():
        schema = pa.schema({**columns, **dict.fromkeys(CONFLICTING_COLUMNS, TEXT)})
        rows = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    long_texts = [
        plain.prose(6, 30_000),
        "a" * 30_000,
        "a" * 30_001,
        "1a-" * 3_000,
        " " * 30_000,
    ]
    # Synthetic PII and secrets, covering both pattern-matched and inferred types.
    sensitive_text = (
        "Call (212) 555-0143 or +49 30 1234567, mail jo [at] example [dot] org or 1.2.3.4@a.org"
        " with the card 4111 1111 1111 1111 and token=q8Zr/T2vLx9Kb+W4nYd7Hs1GfJ"
    )
    documents = [*plain.edge_case_rows(), *enumerate([sensitive_text, *long_texts], 20)]
    page = f"<article><h1>Title</h1><p>{plain.prose(1, 50)}</article>"
    return {
        "documents": [
            doc + metadata
            for doc, metadata in zip(documents, cycle([("en", None), (None, "source")]))
        ],
        "pages": [(1, None, page), (1, None, page), (None, "::", None), (2, "", "")],
        "benchmark": [
            (1, plain.prose(2, 20)),
            (1, plain.prose(2, 20)),
            (None, "one"),
            (2, None),
        ],
        "labels": [(7, 1), (7, 0), (9, None), (None, 1), (1, 0), (2, 1), (99, 1)],
    }


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def source(request, tmp_path_factory, sample_books):
    if request.param == "sample":
        return sample_books
    tables = edge_case_tables() if request.param == "awkward" else {}
    return write_source(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def result_of(spark, source):
    """Look up a query's rows as tuples. Queries run concurrently, as planning dominates on small tables."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            q: pool.submit(lambda job: job(spark, source).collect(), q) for q in QUERIES
        }
        yield lambda query: list(map(tuple, futures[query].result()))


def read(source: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(Path(source, f"{table}.parquet")).to_pylist()
    return [tuple(row[name] for name in columns or COLUMNS[table]) for row in rows]


@pytest.fixture(scope="module")
def documents(source):
    return read(source, "documents", "doc_id", "text")


def test_repeated_passages(result_of, documents):
    assert Counter(result_of(queries.repeated_passages)) == Counter(
        (doc_id, size, size - len(deduplicated), len(spans), plain.sha256(deduplicated))
        for doc_id, size, spans, deduplicated in plain.remove_repeated_spans(documents)
    )


@pytest.mark.parametrize(
    ("query", "formats"),
    [
        (queries.personal_data_spans, plain.PII_FORMATS),
        (queries.secret_spans, plain.SECRET_FORMATS),
    ],
)
def test_span_reports(result_of, documents, query, formats):
    expected = Counter()
    for doc_id, text in documents:
        spans = plain.find_pattern_spans(text, formats)
        counts = [sum(span[0] == kind for span in spans) for kind in formats]
        expected[
            doc_id, *counts, plain.sha256(",".join("%s:%d:%d" % s for s in spans))
        ] += 1
    rows = result_of(query)
    assert Counter(row[:-1] for row in rows) == expected
    assert all(row[-1].count(":") >= 2 * sum(row[1:-2]) for row in rows)
    # Ordinary prose should produce almost no false positives.
    assert sum(bool(row[-1]) and not any(row[1:-2]) for row in rows) <= 0.01 * len(rows)


def test_toxicity_scores(result_of, documents, source, sample_books):
    rows = result_of(queries.toxicity_scores)
    assert Counter(row[0] for row in rows) == Counter(doc_id for doc_id, _ in documents)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    if source == sample_books:
        labels = dict(read(source, "labels"))
        confusion_matrix = Counter(
            (labels.get(row[0]), row[3]) for row in rows if row[1]
        )
        assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def test_benchmark_contamination(result_of, documents, source):
    expected = plain.find_contamination(documents, read(source, "benchmark"))
    assert Counter(result_of(queries.benchmark_contamination)) == Counter(
        (*counts, len(item_ids), plain.sha256(",".join(item_ids)), is_contaminated)
        for *counts, _, item_ids, is_contaminated in expected
    )


def test_near_duplicate_groups(result_of, documents):
    assert Counter(result_of(queries.near_copy_groups)) == Counter(
        (doc_id, f"{simhash:016x}", canonical_id)
        for doc_id, simhash, canonical_id in plain.find_near_duplicates(documents)
    )


def test_language_detection(result_of, documents, source, sample_books):
    rows = result_of(queries.text_languages)
    pages = read(source, "pages")
    assert Counter(row[:2] for row in rows) == Counter(
        [*((row[0], None) for row in documents), *((None, row[0]) for row in pages)]
    )
    if source == sample_books:
        # Sample pages have their language in the URL path, which the detector does not use.
        labels = {(None, page_id): url.split("/")[3] for page_id, url, _ in pages}
        labels |= {
            (doc_id, None): lang
            for doc_id, lang in read(source, "documents", "doc_id", "lang")
        }
        assert sum(labels[row[:2]] == row[2] and row[-1] for row in rows) > 0.99 * len(
            rows
        )


def test_exact_duplicate_groups(result_of, documents):
    assert Counter(result_of(queries.exact_copy_groups)) == Counter(
        (*group_fields, plain.sha256(text))
        for *group_fields, text in plain.find_exact_duplicates(documents)
    )


def test_token_round_trip(result_of, documents):
    encode = plain.build_bpe_encoder(bpe.load_vocabulary().tokens, bpe.SPLIT_PATTERN)
    assert Counter(result_of(queries.token_round_trip)) == Counter(
        (
            doc_id,
            len(token_ids),
            plain.sha256(",".join(map(str, token_ids))),
            plain.sha256(text or ""),
        )
        for doc_id, text in documents
        for token_ids in [encode(text or "")]
    )


def test_page_texts(result_of, source):
    expected = Counter()
    for page_id, url, page in read(source, "pages"):
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert Counter(result_of(queries.page_texts)) == expected


def test_each_pipeline_stage_operates_on_previous_stage_output(spark, source):
    encode = plain.build_bpe_encoder(bpe.load_vocabulary().tokens, bpe.SPLIT_PATTERN)
    benchmark_items = read(source, "benchmark")
    reference_filters = {
        "exact_dedup": lambda rows: {
            r[4]: r[1] for r in plain.find_exact_duplicates(rows)
        }.values(),
        "simhash_near_dedup": lambda rows: [
            r[0] for r in plain.find_near_duplicates(rows) if r[0] == r[2]
        ],
        "benchmark_decontamination": lambda rows: [
            r[0] for r in plain.find_contamination(rows, benchmark_items) if not r[-1]
        ],
    }
    docs_df = queries.read_table(spark, source, "documents")
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows, docs_df = docs_df.collect(), materialize(
            stage(spark, docs_df, source)
        )
        output_rows = docs_df.collect()
        assert Counter(output_rows) <= Counter(input_rows)
        if name in reference_filters:
            expected_ids = reference_filters[name](
                [(row.doc_id, row.text) for row in input_rows]
            )
            assert Counter(row.doc_id for row in output_rows) == Counter(expected_ids)
        else:
            prose_rows = [
                row for row in input_rows if len((row.text or "").split()) >= 10
            ]
            assert Counter(prose_rows) <= Counter(output_rows) and all(
                row.text.strip() for row in output_rows
            )
    assert plain.collect_rows(
        tokenize_stage(spark, docs_df, source), "doc_id", "ids"
    ) == Counter((row.doc_id, tuple(encode(row.text))) for row in output_rows)
