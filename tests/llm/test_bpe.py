"""Tests that prefix-table encoding matches reference BPE, including after appends and edits."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from duebook.llm import bpe
from duebook.llm.bpe_prefixes import PrefixTable, Vocabulary
from tests.llm import plain

TEXT_FRAGMENTS = [
    *" \n\t\x00\x1c\x85\u3000'ée語😀9²-.",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def by_merging(vocabulary):
    return plain.build_bpe_encoder(vocabulary.tokens, bpe.SPLIT_PATTERN)


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return plain.build_bpe_encoder(vocabulary.tokens, r"[\s\S]+")


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))


@settings(deadline=None)
@given(st.lists(st.text("aeth -=.\x00", max_size=30), max_size=4))
def test_prefix_table_encodes_every_prefix(vocabulary, unsplit, texts):
    table = PrefixTable(vocabulary)
    for text in texts:
        table.rewrite(text.encode())
        assert all(
            table.tokens(end) == unsplit(text[:end]) for end in range(len(text) + 1)
        )


def test_encoding_matches_reference_and_round_trips(corpus, vocabulary, by_merging):
    rng = random.Random(0)
    rows = [*plain.edge_case_rows(), (20, "ab" * 20_000), (21, plain.prose(0, 100_000))]
    rows += [(100 + i, random_text(rng)) for i in range(2_000)]
    encoded_df = bpe.encode_documents(corpus(rows), vocabulary, verify=True)
    result = encoded_df.select(
        "text", "ids", "n_tokens", bpe.decode("ids", vocabulary)
    ).collect()
    assert len(result) == len(rows)
    for text, ids, n_tokens, decoded in result:
        assert ids == by_merging(text or "") and n_tokens == len(ids)
        assert decoded == (text or "").encode()


def test_edit_and_append_match_full_reencoding(spark, vocabulary, by_merging):
    rng, rows = random.Random(1), []
    for _ in range(1_000):
        prefix, old, suffix, new = (random_text(rng) for _ in range(4))
        start = len(prefix.encode())
        end = len((prefix + old).encode())
        edited = prefix + new + suffix
        appended = prefix + old + suffix + new
        rows.append(
            (by_merging(prefix + old + suffix), start, end, new, edited, appended)
        )
    edits_df = spark.createDataFrame(
        [*rows, (None, None, 5, None, "", "")],
        "ids array<int>, start int, end int, new string, edited string, appended string",
    ).coalesce(2)
    ids, start, end, new = map(col, edits_df.columns[:4])
    result_columns = bpe.edit(ids, start, end, new, vocabulary), bpe.append(
        ids, new, vocabulary
    )
    for edited, appended, *actual in edits_df.select(
        "edited", "appended", *result_columns
    ).collect():
        assert actual == [by_merging(edited), by_merging(appended)]


def test_vocabulary_rejects_unreachable_tokens_and_missing_bytes():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary({**byte_ranks, b"abc": 256})
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary({b"a": 0})
