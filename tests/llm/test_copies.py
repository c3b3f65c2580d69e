"""Tests for exact and near-duplicate detection against brute-force references."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import exact_copies, hamming, near_copies
from tests.llm import plain

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_fingerprint_is_independent_of_chunk_size(corpus):
    text = plain.prose(0, 300)
    data = text.replace(" ", "").encode()
    expected = tuple(
        (
            sum(
                byte * pow(exact_copies.HASH_BASE, i, prime)
                for i, byte in enumerate(data)
            )
            % prime,
            pow(exact_copies.HASH_BASE, len(data), prime),
        )
        for prime in exact_copies.PRIMES
    )
    for chunk_bytes in (7, 10_000):
        fingerprints_df = exact_copies.fingerprint_documents(
            corpus([(1, text)]), chunk_bytes
        )
        assert plain.collect_rows(fingerprints_df, "fingerprint") == Counter(
            [(expected,)]
        )


def test_exact_dedup_keeps_longest_text_then_lowest_id(corpus):
    long_text = plain.prose(8, 60_000)
    rows = [
        *plain.edge_case_rows(),
        (30, long_text),
        (31, long_text + "\n"),
        (32, long_text + "!"),
        (33, " " + long_text),
    ]
    marked_df = exact_copies.mark_exact_copies(corpus(rows))
    assert plain.collect_rows(marked_df, *DEDUP_COLUMNS) == Counter(
        row[:4] for row in plain.find_exact_duplicates(rows)
    )


def test_exact_dedup_handles_fingerprint_collisions(corpus):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("ab ", k=7))) for i in range(200)]
    marked_df = exact_copies.mark_exact_copies(corpus(rows), chunk_bytes=2, primes=[3])
    assert plain.collect_rows(marked_df, *DEDUP_COLUMNS) == Counter(
        row[:4] for row in plain.find_exact_duplicates(rows)
    )


def test_near_duplicates_match_brute_force(corpus):
    words = plain.prose(4, 600).split()
    truncated_rows = [(100 - i, " ".join(words[2 * i :])) for i in range(40)]
    rows = [
        *plain.edge_case_rows(),
        *truncated_rows,
        (12, "One  TWO"),
        (13, "one two"),
        (14, "a b " * 40_000),
    ]
    actual = near_copies.mark_near_copies(corpus(rows)).collect()
    expected = plain.find_near_duplicates(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(expected)


def skewed_fingerprints() -> set[int]:
    """Generate a dense cluster varying only in the low 20 bits, plus pairs at Hamming distance 1 to 5."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {centre ^ rng.getrandbits(20) for _ in range(900)}
    for _ in range(200):
        value, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.randint(1, 5)
        )
        fingerprints |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    return fingerprints


def make_fingerprint_df(spark, fingerprints: set[int]):
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed})).coalesce(2)


@pytest.mark.parametrize("distance, partitions", [(3, None), (3, 2), (4, 3), (0, None)])
def test_hamming_components_are_independent_of_partitioning(
    spark, distance, partitions
):
    fingerprints = skewed_fingerprints()
    edges_df = hamming.find_hamming_edges(
        make_fingerprint_df(spark, fingerprints), distance, partitions, tile_side=100
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert plain.connected_components(
        fingerprints, edges
    ) == plain.cluster_fingerprints(fingerprints, distance)


def test_dense_cluster_skips_partitions_with_shared_bits(spark):
    fingerprints = skewed_fingerprints()
    plan = hamming.plan_search(
        make_fingerprint_df(spark, fingerprints), distance=3, partitions=8
    )
    hot_prefix = Counter(value >> 20 for value in fingerprints).most_common(1)[0][0]
    cluster = np.array(
        [value for value in fingerprints if value >> 20 == hot_prefix], np.uint64
    )
    shared_mask = [min(partition.bits) >= 20 for partition in plan.partitions]
    thresholds = plan.thresholds(cluster)
    assert sum(shared_mask) == 5 and (thresholds[shared_mask] == -1).all()
    assert ((thresholds + 1).sum(axis=0) == 4).all()


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    thresholds, totals = hamming.allocate_thresholds(costs)

    def compute_cost(allocation, query_index: int) -> float:
        return sum(costs[p, t, query_index] for p, t in enumerate(allocation) if t >= 0)

    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) + 3 == 4
    ]
    for query_index in range(50):
        assert tuple(thresholds[:, query_index]) == min(
            valid_allocations, key=lambda a: compute_cost(a, query_index)
        )
        assert totals[query_index] == pytest.approx(
            compute_cost(thresholds[:, query_index], query_index)
        )
