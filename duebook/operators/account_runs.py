"""Match payments to contiguous runs of open documents across an entire account of any size.

A run matches when two prefix sums differ by the payment amount. Documents are packed once into
blocks in due-date order, and distinct payment amounts are bucketed by value. Document blocks are
paired when their prefix sum ranges are close enough to allow a match. Adjacent pairs and one amount
bucket form a tile, which is searched in a single task, so block size only affects how the work is
distributed. Only candidate runs and their payments are collected into one task per account.
"""

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    some,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from duebook.operators.equal_totals import (
    POSSIBLE_TOTAL_RULE,
    distance,
    get_contiguous_match_rule,
    max_candidate_subsets,
)
from duebook.operators.joins import stack
from duebook.operators.ordered import SkewAwareGroups, running_count, running_sum
from duebook.operators.settlement import DOCUMENT, PAYMENT, is_document
from duebook.session import rows_per_task, run_concurrently
from duebook.sources.workspace import materialize

_RUNS_SCHEMA = (
    "account_id string, cents long, day long, length long, first long, last long"
)
_MATCHES_SCHEMA = "account_id string, match_id long, rule string, first long, last long"
_TILE_KEY = ("account_id", "amounts_block", "starts_stretch", "ends_stretch")

_PAIR_BATCH_SIZE = 2**16

# For amounts this many documents apart, separate lookups are cheaper than one range scan.
_SKIPPED_DOCUMENTS = 4

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def signed_cents() -> Column:
    """Return the entry amount in cents, negated for credit notes."""
    sign = when(col("is_debt") | ~is_document(), 1).otherwise(-1)
    return sign * (100 * col("amount")).cast("long")


def match_account_runs(entries: DataFrame, block_size: int) -> DataFrame:
    """Set ``match_id`` and ``rule`` on the open ``entries`` where a payment equals a run's total.

    Removing a matched run makes the documents on either side adjacent, so the search repeats
    around the gaps until no open payment in the account matches a run of its open documents.
    """
    documents, payments = _split_documents_and_payments(
        entries.drop("match_id", "rule")
    )
    blocks, open_payments = run_concurrently(
        entries.sparkSession,
        lambda: materialize(_build_blocks(documents, block_size)),
        lambda: materialize(_bucket_by_amount(payments)),
    )
    all_matches = []
    while True:
        runs = materialize(_find_candidate_runs(blocks, open_payments, block_size))
        totals = blocks.groupBy("account_id").agg(
            F.sum("documents").alias("documents"),
            F.sum(col("charged").cast("double") - col("credited")).alias("billed"),
        )
        candidate_payments = open_payments.join(
            runs, ["account_id", "cents"], "left_semi"
        )
        by_account = candidate_payments.join(totals, "account_id").groupBy("account_id")
        matches = materialize(
            by_account.cogroup(runs.groupBy("account_id")).applyInArrow(
                _assign_nearest_runs, _MATCHES_SCHEMA
            )
        )
        all_matches.append(matches)
        if matches.isEmpty():
            break
        changed_accounts = matches.select("account_id").distinct()
        blocks = blocks.join(changed_accounts, "account_id", "left_semi")
        blocks = materialize(_remaining_blocks(blocks, matches, block_size))
        open_payments = open_payments.join(changed_accounts, "account_id", "left_semi")
        open_payments = materialize(_unmatched_payments(open_payments, matches, blocks))

    join_keys = ["account_id", "entry_kind", "place"]
    labeled = stack(documents, payments).join(
        _matched_entries(stack(*all_matches)), join_keys, "left"
    )
    return materialize(labeled.select(entries.columns))


def _split_documents_and_payments(entries: DataFrame) -> list[DataFrame]:
    """Split ``entries`` into documents and payments, adding a ``place`` column to each.

    ``place`` is a document's zero-based index in due-date order, or a payment's entry ID.
    Payments also get ``rivals``, the number of documents whose amount does not exceed theirs.
    """
    accounts = SkewAwareGroups.of(entries, ["account_id"], "entry_id")
    entries = entries.withColumns(
        {"cents": signed_cents(), "day": unix_date("entry_date")}
    )

    def build_documents() -> DataFrame:
        order_by = ("due_on", "entry_id")
        numbered = accounts.accumulate(
            entries.filter(is_document()), order_by, place=running_count()
        )
        return materialize(numbered.withColumn("place", col("place") - 1))

    def build_payments() -> DataFrame:
        candidate_count = running_sum(is_document().cast("int"))
        with_counts = accounts.accumulate(entries, ("cents",), rivals=candidate_count)
        return materialize(
            with_counts.filter(~is_document()).withColumn("place", col("entry_id"))
        )

    return run_concurrently(entries.sparkSession, build_documents, build_payments)


def _block_id(block_size: int) -> Column:
    """Return the block ID, which is the first ``place`` in the block."""
    return (col("place") - col("place") % block_size).alias("block")


def _build_blocks(documents: DataFrame, block_size: int) -> DataFrame:
    """Build one row per block, with arrays of ``cents``, ``days`` and ``open`` document indexes."""
    packed = documents.groupBy("account_id", _block_id(block_size)).agg(
        sort_array(collect_list(struct("place", "cents", "day"))).alias("rows")
    )
    return _with_sums(
        packed.select(
            "account_id",
            "block",
            col("rows.cents").alias("cents"),
            col("rows.day").alias("days"),
            sequence(lit(0), size("rows") - 1).alias("open"),
            lit(1).alias("changes"),
        )
    )


def _with_sums(blocks: DataFrame) -> DataFrame:
    """Add the count of open ``documents`` and the sums of their positive and negative amounts."""
    cents = col("cents")
    zero = lit(0).cast("long")
    return blocks.withColumns(
        {
            "documents": size("open"),
            "charged": aggregate(
                "open", zero, lambda acc, i: acc + greatest(cents[i], zero)
            ),
            "credited": aggregate(
                "open", zero, lambda acc, i: acc + least(cents[i], zero)
            ),
        }
    )


def _bucket_by_amount(payments: DataFrame) -> DataFrame:
    """Assign each payment an ``amounts_block``, a bucket of distinct amounts sized for one task."""
    amounts = payments.select("account_id", "cents").distinct()
    accounts = SkewAwareGroups.of(amounts, ["account_id"], "cents")
    ranked = accounts.accumulate(amounts, ("cents",), rank=running_count())
    bucket = floor((col("rank") - 1) / rows_per_task(payments.sparkSession))
    return payments.join(ranked, amounts.columns).select(
        "account_id", "place", "day", "cents", "rivals", bucket.alias("amounts_block")
    )


def _explode_match_positions(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per ``place`` in its range, including any matched earlier."""
    return matches.withColumn("place", explode(sequence("first", "last")))


def _matched_entries(matches: DataFrame) -> DataFrame:
    """Return all matched entries, assigning each document to the innermost run containing it."""
    innermost_match = min_by(struct("match_id", "rule"), col("last") - col("first"))
    documents = (
        _explode_match_positions(matches)
        .groupBy("account_id", "place")
        .agg(innermost_match.alias("match"))
    )
    return stack(
        documents.select(
            "account_id", "place", "match.*", lit(DOCUMENT).alias("entry_kind")
        ),
        matches.withColumns({"place": col("match_id"), "entry_kind": lit(PAYMENT)}),
    )


def _remaining_blocks(
    blocks: DataFrame, matches: DataFrame, block_size: int
) -> DataFrame:
    """Move each block's newly matched indexes from ``open`` to ``taken`` and recompute its sums."""
    index = (col("place") % block_size).cast("int")
    matched_indexes = (
        _explode_match_positions(matches)
        .groupBy("account_id", _block_id(block_size))
        .agg(collect_list(index).alias("covered"))
    )
    updated_blocks = blocks.join(
        matched_indexes, ["account_id", "block"], "left"
    ).withColumns(
        {
            "taken": array_intersect("open", "covered"),
            "open": coalesce(array_except("open", "covered"), "open"),
            "changes": col("covered").isNotNull().cast("int"),
        }
    )
    return _with_sums(updated_blocks.drop("covered"))


def _unmatched_payments(
    payments: DataFrame, matches: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the unmatched payments, subtracting newly matched documents from ``rivals``."""
    matched_payments = matches.select("account_id", col("match_id").alias("place"))
    matched_documents = blocks.select(
        "account_id",
        inline(
            transform(
                "taken",
                lambda i: struct(
                    (col("block") + i).alias("place"),
                    col("cents")[i].alias("cents"),
                    lit(1).alias("gone"),
                ),
            )
        ),
    )
    combined = stack(payments, matched_documents)
    accounts = SkewAwareGroups.of(combined, ["account_id"], "place")
    return (
        accounts.accumulate(combined, ("cents",), fewer=running_sum(zeroifnull("gone")))
        .filter(col("gone").isNull())
        .join(matched_payments, matched_payments.columns, "left_anti")
        .withColumn("rivals", col("rivals") - col("fewer"))
        .select(payments.columns)
    )


def _find_candidate_runs(
    blocks: DataFrame, payments: DataFrame, block_size: int
) -> DataFrame:
    """Find all runs that sum to a payment, with their last ``day``, ``length`` and bounds."""
    amounts = payments.groupBy("account_id", "amounts_block").agg(
        F.min("cents").alias("smallest"),
        F.max("cents").alias("largest"),
        sort_array(collect_set("cents")).alias("amounts"),
    )
    tile_size = max(block_size, rows_per_task(blocks.sparkSession) // 4)
    tiles = materialize(_tiles(blocks, amounts.drop("amounts"), tile_size))
    documents = tiles.join(
        blocks.select("account_id", "block", "cents", "days", "open"),
        ["account_id", "block"],
    )
    targets = amounts.join(
        tiles.select(*_TILE_KEY).distinct(), ["account_id", "amounts_block"]
    )
    targets = targets.select(*(col(name).alias(name) for name in _TILE_KEY), "amounts")
    by_tile = documents.groupBy(*_TILE_KEY).cogroup(targets.groupBy(*_TILE_KEY))
    return by_tile.applyInArrow(_search_tile, _RUNS_SCHEMA)


def _tiles(blocks: DataFrame, amounts: DataFrame, stretch: int) -> DataFrame:
    """Assign blocks to tiles, with each block's starting ``prefix`` sum and ``position``.

    Two blocks are paired only if either of them, or a block between them, has changed; all other
    runs have already been considered. Prefix sums are binned into zones wider than a block's range
    plus a payment, so the range join only compares blocks in the same or adjacent zones.
    """
    account_window = Window.partitionBy("account_id")

    def preceding_sum(value: Column) -> Column:
        return F.sum(value).over(account_window.orderBy("block")) - value

    charged = col("charged")
    credited = col("credited")
    prefix = preceding_sum(charged + credited)
    zone_width = 2 * (
        F.max(charged.cast("double") - credited).over(account_window) + col("reach")
    )
    spans = blocks.join(
        amounts.groupBy("account_id").agg(F.max("largest").alias("reach")), "account_id"
    ).select(
        "account_id",
        floor((prefix + credited) / zone_width).alias("zone"),
        struct(
            "block",
            prefix.alias("prefix"),
            preceding_sum(col("documents")).alias("position"),
            (prefix + credited).alias("low"),
            (prefix + charged).alias("high"),
            preceding_sum(col("changes")).alias("earlier_changes"),
            "changes",
        ).alias("span"),
    )
    start = col("start")
    end = col("end")
    zone = col("zone")
    start_spans = spans.withColumn("zone", explode(sequence(zone - 1, zone + 1)))
    block_pairs = (
        start_spans.withColumnRenamed("span", "start")
        .join(spans.withColumnRenamed("span", "end"), ["account_id", "zone"])
        .filter(start["block"] <= end["block"])
        .filter(start["earlier_changes"] < end["earlier_changes"] + end["changes"])
        .join(amounts, "account_id")
        .filter(end["low"] - start["high"] <= col("largest"))
        .filter(end["high"] - start["low"] >= col("smallest"))
    )
    return (
        block_pairs.select(
            "account_id",
            "amounts_block",
            floor(start["block"] / stretch).alias("starts_stretch"),
            floor(end["block"] / stretch).alias("ends_stretch"),
            posexplode(array(start, end)).alias("side", "span"),
        )
        .groupBy(*_TILE_KEY, "span.block", "span.prefix", "span.position")
        .agg(
            some(col("side") == 0).alias("starts"), some(col("side") == 1).alias("ends")
        )
    )


def _search_tile(blocks: pa.Table, sought: pa.Table) -> pa.Table:
    """Find the runs in one tile whose total equals a payment amount in ``sought``."""
    start_sums, _, first_indexes, first_positions = _open_prefix_sums(
        blocks.filter(blocks["starts"]), before=True
    )
    end_sums, days, last_indexes, last_positions = _open_prefix_sums(
        blocks.filter(blocks["ends"]), before=False
    )
    pairs = [np.empty((2, 0), np.int64)]
    if len(start_sums) and len(end_sums):
        amounts = sought["amounts"][0].values.to_numpy()
        amounts = amounts[
            (amounts >= end_sums[0] - start_sums[-1])
            & (amounts <= end_sums[-1] - start_sums[0])
        ]
        max_gap = (end_sums[-1] - end_sums[0]) / len(end_sums) * _SKIPPED_DOCUMENTS
        for cluster in filter(
            len, np.split(amounts, np.flatnonzero(np.diff(amounts) > max_gap) + 1)
        ):
            pairs += _find_pairs_with_difference(cluster, start_sums, end_sums)
    start, end = np.concatenate(pairs, axis=1)
    is_run = first_indexes[start] <= last_indexes[end]
    start, end = start[is_run], end[is_run]
    return pa.table(
        {
            "account_id": pa.repeat(blocks["account_id"][0], len(start)),
            "cents": end_sums[end] - start_sums[start],
            "day": days[end],
            "length": last_positions[end] - first_positions[start] + 1,
            "first": first_indexes[start],
            "last": last_indexes[end],
        }
    )


def _open_prefix_sums(blocks: pa.Table, before: bool) -> np.ndarray:
    """Return each open document's prefix sum, day, ``place`` and position among open documents.

    The result is sorted by prefix sum, which excludes the document itself if ``before`` is true.
    """
    block_arrays = []
    for row in range(len(blocks)):
        block_start, prefix, position = (
            blocks[name][row].as_py() for name in ("block", "prefix", "position")
        )
        indexes, cents, days = (
            blocks[name][row].values.to_numpy().astype(np.int64)
            for name in ("open", "cents", "days")
        )
        sums = prefix + cents[indexes].cumsum() - (cents[indexes] if before else 0)
        block_arrays.append(
            [
                sums,
                days[indexes],
                block_start + indexes,
                position + np.arange(len(indexes)),
            ]
        )
    columns = np.concatenate(block_arrays, axis=1)
    return columns.take(columns[0].argsort(kind="stable"), axis=1)


def _find_pairs_with_difference(
    amounts: np.ndarray, start_sums: np.ndarray, end_sums: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of (start, end) indexes whose sums differ by one of ``amounts``.

    All inputs must be sorted.
    """
    lower_bounds = end_sums.searchsorted(start_sums + amounts[0])
    candidate_counts = (
        end_sums.searchsorted(start_sums + amounts[-1], "right") - lower_bounds
    )
    boundaries = (
        np.flatnonzero(np.diff(candidate_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(start_sums)), boundaries):
        counts = candidate_counts[batch]
        start = np.repeat(batch, counts)
        end = np.arange(len(start)) + np.repeat(
            lower_bounds[batch] + counts - counts.cumsum(), counts
        )
        cents = end_sums[end] - start_sums[start]
        is_match = amounts[amounts.searchsorted(cents)] == cents
        yield np.stack([start[is_match], end[is_match]])


def _assign_nearest_runs(payments: pa.Table, runs: pa.Table) -> pa.Table:
    """Greedily match an account's payments, in date order, to the nearest non-overlapping runs."""

    def to_sorted_rows(table: pa.Table, *column_names: str) -> list[tuple]:
        return sorted(zip(*(table[name].to_numpy().tolist() for name in column_names)))

    runs_by_total = defaultdict(list)
    for run in to_sorted_rows(runs, "cents", "day", "length", "first", "last"):
        runs_by_total[run[0]].append(run[1:])
    document_count, total_billed = (
        payments[name][0].as_py() for name in ("documents", "billed")
    )
    matched_mask = bytearray(int(runs["last"].to_numpy().max()) + 1)
    matches = []
    for day, payment_id, cents, candidate_count in to_sorted_rows(
        payments, "day", "place", "cents", "rivals"
    ):
        while runs_by_total[cents]:
            _, length, first, last = _pop_nearest(runs_by_total[cents], day)
            if matched_mask.find(1, first, last + 1) < 0:
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                is_confident = candidate_count <= max_candidate_subsets(
                    total_billed / document_count
                )
                rule = (
                    get_contiguous_match_rule(length + 1)
                    if is_confident
                    else POSSIBLE_TOTAL_RULE
                )
                matches.append((payment_id, rule, first, last))
                break
    columns = dict(zip(("match_id", "rule", "first", "last"), zip(*matches)))
    return pa.table(
        {"account_id": pa.repeat(payments["account_id"][0], len(matches)), **columns}
    )


def _pop_nearest(runs: list[tuple[int, ...]], day: int) -> tuple[int, ...]:
    """Remove and return the run nearest to ``day``, breaking ties by shortest length.

    ``runs`` must be sorted by day, length and first index.
    """
    next_index = bisect_left(runs, (day + 1,))
    candidates = [
        bisect_left(runs, run[:1])
        for run in runs[max(next_index - 1, 0) : next_index + 1]
    ]
    return runs.pop(
        min(candidates, key=lambda i: (distance(runs[i][0], day), *runs[i][1:]))
    )
