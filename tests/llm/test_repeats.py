"""Test prefix-free parsing suffix order and substring deduplication against brute force."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import repeats
from duebook.llm.arrays import sizes_to_offsets
from duebook.llm.prefix_free import Parser
from tests.llm import plain

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"abcabcabc", b"a" * 15, b"a common line"]
)
TEXTS = st.lists(
    st.lists(BYTE_FRAGMENTS, max_size=20).map(b"".join), min_size=1, max_size=4
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([12, 13, 20, 50]))
def test_prefix_free_parse_builds_complete_sorted_suffix_array(texts, length):
    texts = [*texts, b"ab" * length]
    parser = Parser(length)
    concatenated = b"".join(texts)
    data = np.frombuffer(concatenated, np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    phrases = parser.phrases(data, offsets)
    suffixes = parser.suffix_array(parser.entries(data, phrases))

    starts = (phrases.trigger[suffixes.entry] - suffixes.distance).tolist()
    substrings = [concatenated[start : start + length] for start in starts]
    assert sorted(starts) == [
        i for a, b in pairwise(offsets) for i in range(a, b - length + 1)
    ]
    assert substrings == sorted(substrings)
    assert suffixes.differs.tolist() == [
        a != b for a, b in zip([None, *substrings], substrings)
    ]


def test_duplicate_requires_50_byte_match_in_single_earlier_document(corpus):
    line = "".join(map(chr, range(65, 115)))
    rows = [
        (1, line[:25]),
        (2, line[25:]),
        (3, line * 2),
        (4, f"<{line}>"),
        (5, f"({line[1:]})"),
    ]
    assert plain.collect_rows(
        repeats.remove_duplicate_substrings(corpus(rows)), "doc_id", "removed"
    ) == Counter([(1, ()), (2, ()), (3, ()), (4, ((1, 51),)), (5, ())])


@pytest.mark.parametrize("shard_bytes, passes", [(repeats.SHARD_BYTES, 1), (12_000, 2)])
def test_matches_brute_force_on_edge_case_and_skewed_texts(
    corpus, configure, monkeypatch, shard_bytes, passes
):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(repeats, "PHRASES_AT_ONCE", 150)
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 3_000)
    shared_line = "a line that most of the documents have in common, word for word"
    skewed_rows = [
        (100 + i, f"{plain.prose(i, 3)} {shared_line} {plain.prose(-i, 3)}")
        for i in range(500)
    ]
    rows = [
        *plain.edge_case_rows(),
        *skewed_rows,
        (20, plain.prose(5, 3_000)),
        (21, plain.prose(5, 4_000)),
    ]
    deduplicated_df = repeats.remove_duplicate_substrings(
        corpus(rows), shard_bytes=shard_bytes, passes=passes
    )
    assert plain.collect_rows(deduplicated_df) == Counter(
        plain.remove_repeated_spans(rows)
    )
