"""Hamming similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity search in Hamming space" (2018). The bits are split into
partitions, each with a threshold of at least -1. If the sum of ``threshold + 1`` over all
partitions exceeds the distance, any two fingerprints within that distance are within the threshold
in at least one partition. Thresholds are chosen per fingerprint: -1 skips a partition where it has
many candidates, at the cost of a larger probe radius in another. Grouping correlated bits confines
skew to a few partitions, which makes skipping them worthwhile.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import expand_counts, hash_columns, batch_slices
from duebook.session import rows_per_task, get_shuffle_partitions

BITS = 64

# Each bit partition has a histogram of 2**16 cells, regardless of the number of fingerprints.
CELL_BITS = 16

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 50

# Larger buckets are split into square tiles of this side length and verified by separate tasks.
TILE_SIDE = 1024

_VERIFY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Partition:
    """A subset of fingerprint ``bits``. Fingerprints that match on these bits share a bucket."""

    bits: tuple[int, ...]

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's bucket key by packing the bits in this partition."""
        keys = np.zeros(len(fingerprints), np.uint64)
        for position, bit in enumerate(self.bits):
            keys |= (fingerprints >> np.uint64(bit) & np.uint64(1)) << np.uint64(
                position
            )
        return keys

    def flips(self, threshold: int) -> np.ndarray:
        """Return the XOR masks that generate all keys within ``threshold`` bits of a key."""
        bit_masks = [1 << position for position in range(len(self.bits))]
        masks = [
            sum(subset)
            for n in range(threshold + 1)
            for subset in combinations(bit_masks, n)
        ]
        return np.array(masks, np.uint64)

    def candidate_counts(self, cell_counts: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the number of candidates for a key, indexed by threshold and histogram cell."""
        # When keys share a cell, assign each its share of the background count plus all the excess.
        keys_per_cell = 2.0 ** max(0, len(self.bits) - CELL_BITS)
        median_count = np.median(cell_counts)
        background = np.minimum(cell_counts, median_count + 4 * math.sqrt(median_count))
        counts_by_distance = np.zeros((distance + 1, len(cell_counts)), np.float32)
        counts_by_distance[0] = cell_counts - background + background / keys_per_cell
        for position in range(len(self.bits)):
            flipped = np.arange(len(cell_counts)) ^ (1 << position % CELL_BITS)
            counts_by_distance[1:] += counts_by_distance[:-1, flipped]
        return counts_by_distance.cumsum(axis=0)


@dataclass(frozen=True)
class SearchPlan:
    """The bit ``partitions`` and their ``candidate_counts`` for a search within ``distance``."""

    distance: int
    partitions: Sequence[Partition]
    candidate_counts: Sequence[np.ndarray]
    tile_side: int = TILE_SIDE

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by partition and fingerprint."""
        costs = [
            PROBE_COST * _ball_sizes(len(partition.bits), self.distance)[:, None]
            + counts[:, _hash_to_cells(partition.keys(fingerprints))]
            for partition, counts in zip(self.partitions, self.candidate_counts)
        ]
        return allocate_thresholds(costs)[0]

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield tiled postings for each fingerprint's own buckets and the buckets it probes."""
        for batch in batches:
            fingerprints = _as_uint64(batch["fingerprint"])
            for partition_id, thresholds in enumerate(self.thresholds(fingerprints)):
                keys = self.partitions[partition_id].keys(fingerprints)
                yield from self._tiled(partition_id, keys, fingerprints, is_probe=False)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    masks = self.partitions[partition_id].flips(threshold)
                    rows = np.flatnonzero(thresholds == threshold)
                    for chunk in batch_slices(
                        np.full(len(rows), len(masks)), _VERIFY_BATCH_SIZE
                    ):
                        probe_keys = (keys[rows[chunk], None] ^ masks).ravel()
                        probes = np.repeat(fingerprints[rows[chunk]], len(masks))
                        yield from self._tiled(
                            partition_id, probe_keys, probes, is_probe=True
                        )

    def _tiled(
        self,
        partition_id: int,
        keys: np.ndarray,
        fingerprints: np.ndarray,
        is_probe: bool,
    ) -> Iterator[pa.RecordBatch]:
        """Replicate members across one row of a bucket's tile grid and probes down one column."""
        bucket_sizes = self.candidate_counts[partition_id][0, _hash_to_cells(keys)]
        grid_sizes = (bucket_sizes // self.tile_side).astype(np.int64) + 1
        salts = hash_columns(fingerprints) % grid_sizes.astype(np.uint64)
        for chunk in batch_slices(grid_sizes, _VERIFY_BATCH_SIZE):
            rows, replica_ids = expand_counts(grid_sizes[chunk])
            rows += chunk.start
            coords = (
                (replica_ids, salts[rows]) if is_probe else (salts[rows], replica_ids)
            )
            tiles = hash_columns(np.full(len(rows), partition_id), keys[rows], *coords)
            yield pa.record_batch(
                {
                    "tile": tiles.view(np.int64),
                    "fingerprint": fingerprints[rows].view(np.int64),
                    "is_probe": np.full(len(rows), is_probe),
                }
            )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    distance: int,
    partitions: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``distance``.

    ``fingerprints_df`` must be a materialized table of distinct ``fingerprint`` values. Each task
    emits only a spanning forest of its verified pairs, so dense clusters produce few edges. The
    number of bit ``partitions`` defaults to the cheapest for the row count and never affects recall.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1} bits")
    count = fingerprints_df.count()
    partitions = partitions or min(
        range(1, distance + 2),
        key=lambda n: _estimate_uniform_search(count, n, distance)[1],
    )
    plan = plan_search(fingerprints_df, distance, partitions, tile_side)

    spark = fingerprints_df.sparkSession
    estimated_rows = count * (
        partitions + _estimate_uniform_search(count, partitions, distance)[0]
    )
    num_tasks = max(
        get_shuffle_partitions(spark), estimated_rows // (8 * rows_per_task(spark))
    )
    postings_df = fingerprints_df.select("fingerprint").mapInArrow(
        plan.postings, "tile long, fingerprint long, is_probe boolean"
    )
    return postings_df.repartition(num_tasks, "tile").mapInArrow(
        lambda batches: _verify_candidates(batches, distance), "a long, b long"
    )


def plan_search(
    fingerprints_df: DataFrame,
    distance: int,
    partitions: int,
    tile_side: int = TILE_SIDE,
) -> SearchPlan:
    """Partition the bits and estimate candidate counts. Both passes collect fixed-size results."""

    def compute_moments(values: np.ndarray) -> np.ndarray:
        bits = np.ones((len(values), BITS + 1))
        bits[:, :BITS] = values[:, None] >> np.arange(
            BITS, dtype=np.uint64
        ) & np.uint64(1)
        return (bits.T @ bits).astype(np.int64)

    bit_partitions = group_bits(
        _sum_over_batches(fingerprints_df, compute_moments), partitions
    )

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        partition_cells = (
            _hash_to_cells(partition.keys(values)) for partition in bit_partitions
        )
        return np.array(
            [np.bincount(cells, minlength=1 << CELL_BITS) for cells in partition_cells]
        )

    counts = [
        partition.candidate_counts(histogram, distance)
        for partition, histogram in zip(
            bit_partitions, _sum_over_batches(fingerprints_df, compute_histograms)
        )
    ]
    return SearchPlan(distance, bit_partitions, counts, tile_side)


def group_bits(moments: np.ndarray, partitions: int) -> list[Partition]:
    """Build equal-width partitions by greedily adding the most correlated unassigned bit.

    ``moments`` holds pairwise bit co-occurrence counts, with an extra last bit that is always set.
    """
    joint_probs = moments / max(1, moments[BITS, BITS])
    means = joint_probs[BITS, :BITS]
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    abs_corr = np.abs(joint_probs[:BITS, :BITS] - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_corr, 0)

    unassigned, bit_partitions = list(range(BITS)), []
    for remaining_partitions in range(partitions, 0, -1):
        width = len(unassigned) // remaining_partitions
        bits = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        bit_partitions.append(Partition(tuple(bits)))
    return bit_partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest full-recall thresholds by partition and query, and their total cost.

    ``costs[p][t, q]`` is the cost of threshold ``t`` (0 to the distance) for query ``q`` in
    partition ``p``. A threshold ``t`` covers ``t + 1`` of the ``distance + 1`` required units.
    """
    num_units, num_queries = costs[0].shape
    min_costs = np.full((num_units + 1, num_queries), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        options = np.full((num_units + 1, *min_costs.shape), np.inf)
        options[0] = min_costs
        for allocated in range(1, num_units + 1):
            options[allocated, allocated:] = (
                min_costs[:-allocated] + cost[allocated - 1]
            )
        choices.append(options.argmin(axis=0))
        min_costs = options.min(axis=0)

    remaining = np.full(num_queries, num_units)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[remaining, np.arange(num_queries)]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.array(thresholds[::-1]), min_costs[num_units]


def _estimate_uniform_search(
    count: int, partitions: int, distance: int
) -> tuple[int, float]:
    """Estimate the probes and cost per query for ``count`` uniformly distributed fingerprints."""
    width = BITS // partitions
    probe_counts = _ball_sizes(width, distance)
    costs = [(probe_counts * (PROBE_COST + count / 2**width))[:, None]] * partitions
    thresholds, cost = allocate_thresholds(costs)
    return int(probe_counts[thresholds[thresholds >= 0]].sum()), cost[0]


def _ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, num_flips)) for num_flips in range(distance + 1)]
    )


def _hash_to_cells(keys: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        keys.view(np.uint16).reshape(-1, BITS // CELL_BITS), axis=1
    )


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _sum_over_batches(
    fingerprints_df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic`` over all batches. It must return a fixed-shape integer array."""
    shape = statistic(np.zeros(0, np.uint64)).shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            sums += statistic(_as_uint64(batch["fingerprint"]))
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_df = fingerprints_df.select("fingerprint").mapInArrow(
        compute_partial_sums, "cell long, value long"
    )
    cell_sums = partial_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's members and yield a spanning forest of the matches."""
    if not (batches := list(batches)):
        return
    postings = pa.Table.from_batches(batches).sort_by("tile")
    tiles = postings["tile"].to_numpy()
    is_probe = postings["is_probe"].to_numpy()
    values, nodes = np.unique(_as_uint64(postings["fingerprint"]), return_inverse=True)
    probes = nodes[is_probe]
    members = nodes[~is_probe]
    starts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "left")
    counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts

    roots = np.arange(len(values))
    for chunk in batch_slices(counts, _VERIFY_BATCH_SIZE):
        probe_indices, offsets = expand_counts(counts[chunk])
        a = probes[chunk][probe_indices]
        b = members[starts[chunk][probe_indices] + offsets]
        is_match = np.bitwise_count(values[a] ^ values[b]) <= distance
        roots = _union_components(roots, a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    signed = values.view(np.int64)
    yield pa.record_batch({"a": signed[roots[non_roots]], "b": signed[non_roots]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after merging the nodes in ``a`` and ``b`` pairwise."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
