"""Connected components and shortest paths for graphs of any size.

A graph is a DataFrame of undirected edges between the string nodes ``a`` and ``b``. Label
propagation would cost one shuffle per hop of the longest path. Instead, edges are partitioned into
blocks of bounded size, each task fully traverses its block, and shuffles propagate the results
between blocks. Blocks are range partitions of the edges, so high-degree nodes are split too.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from duebook.operators.joins import stack
from duebook.session import rows_per_task, run_concurrently
from duebook.sources.workspace import materialize, materialize_result

# Cost of one edge in rows when sizing blocks: each is traversed in both directions, in Python.
ROWS_PER_EDGE = 5

# Compact the search results into one table after this many passes to keep the query plan small.
PASSES_PER_COMPACTION = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by an arbitrary member node.

    Each pass merges neighbours into a leader and keeps only the edges between leaders. This shrinks
    the graph by a constant factor, so the number of passes is logarithmic in its size. ``trail``
    holds a node's traversal position in each pass; sorting by it keeps neighbours close together.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        edges = materialize(edges)
        num_blocks = _block_count(edges)
        traversed = _traverse_blocks(
            _symmetrize_edges(edges).repartitionByRange(num_blocks, "a", "b")
        )
        if num_blocks == 1:
            break
        # A node in several blocks picks its leader by hash; by name, a path could contract slowly.
        chosen = min_by(
            struct("leader", "place"), xxhash64("leader", lit(len(leader_mappings)))
        )
        mapping = (
            traversed.groupBy("node")
            .agg(chosen.alias("chosen"))
            .select("node", "chosen.*")
        )
        leader_mappings.append(materialize(mapping))
        edges = _contract_edges(edges, leader_mappings[-1].drop("place"))

    components = materialize(
        traversed.select(
            "node", col("leader").alias("component"), array("place").alias("trail")
        )
    )
    component = coalesce("component", "leader").alias("component")
    trail = coalesce(array_append("trail", col("place")), array("place")).alias("trail")
    for mapping in reversed(leader_mappings):
        joined = mapping.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = materialize(joined.select("node", component, trail))
    return components


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``origin`` of its nearest source and its ``hops``.

    ``sources`` has a ``node`` and a string ``origin``. Ties are broken by the smallest ``origin``.
    An extra pass is needed only each time a shortest path crosses a block boundary.
    """
    return materialize_result(
        lambda: _select_shortest_paths(*_compute_path_updates(edges, sources))
    )


def _compute_path_updates(edges: DataFrame, sources: DataFrame) -> list[DataFrame]:
    """Return materialized path updates. Each pass writes only the nodes whose path it improves."""
    num_blocks = _block_count(edges)
    partitioned_edges, frontier = run_concurrently(
        edges.sparkSession,
        lambda: _partition_edges(edges, num_blocks),
        lambda: materialize(sources.withColumn("hops", lit(0))),
    )
    endpoints = explode(array("a", "b")).alias("node")
    node_blocks = materialize(partitioned_edges.select(endpoints, "block").distinct())
    updates = [frontier]
    while not frontier.isEmpty():
        candidates = _select_shortest_paths(
            _search_blocks(partitioned_edges, node_blocks.join(frontier, "node"))
        )
        if num_blocks == 1:
            return [*updates, candidates]
        known_paths = stack(*updates).select(
            col("node").alias("known_node"), _path_struct().alias("known_way")
        )
        is_no_better = (col("node") == col("known_node")) & (
            col("known_way") <= _path_struct()
        )
        frontier = materialize(candidates.join(known_paths, is_no_better, "left_anti"))
        updates.append(frontier)
        if len(updates) > PASSES_PER_COMPACTION:
            updates = [materialize(_select_shortest_paths(*updates))]
    return updates


def _path_struct() -> Column:
    return struct("hops", "origin")


def _select_shortest_paths(*paths: DataFrame) -> DataFrame:
    return (
        stack(*paths)
        .groupBy("node")
        .agg(F.min(_path_struct()).alias("best"))
        .select("node", "best.*")
    )


def _block_count(edges: DataFrame) -> int:
    return ROWS_PER_EDGE * edges.count() // rows_per_task(edges.sparkSession) + 1


def _partition_edges(edges: DataFrame, num_blocks: int) -> DataFrame:
    return materialize(
        edges.join(connected_components(edges).withColumnRenamed("node", "a"), "a")
        .repartitionByRange(num_blocks, "component", "trail", "a", "b")
        .select("a", "b", spark_partition_id().alias("block"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.stack(lit(2), "a", "b", "b", "a").alias("a", "b"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.where(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _traverse_blocks(directed_edges: DataFrame) -> DataFrame:
    """Run BFS per partition, giving each ``node`` its root (``leader``) and index (``place``)."""

    def traverse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unvisited = defaultdict(list)
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                unvisited[a].append(b)
                unvisited[b].append(a)
        visited = []
        for leader in sorted(unvisited):
            queue = [leader]
            for node in queue:
                if node in unvisited:
                    visited.append((node, leader, len(visited)))
                    queue += unvisited.pop(node)
        if visited:
            yield pd.DataFrame(visited, columns=["node", "leader", "place"])

    return directed_edges.mapInPandas(
        traverse_partition, "node string, leader string, place int"
    )


def _search_blocks(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the best ``hops`` and ``origin`` per ``node`` from the ``frontier`` in its block."""
    columns = ["hops", "origin", "node"]

    def search_block(
        block_edges: pd.DataFrame, block_frontier: pd.DataFrame
    ) -> pd.DataFrame:
        unvisited = defaultdict(list)
        for a, b in zip(block_edges["a"], block_edges["b"]):
            unvisited[a].append(b)
            unvisited[b].append(a)
        queue = sorted(block_frontier[columns].itertuples(index=False, name=None))
        visited = []
        while queue:
            hops, origin, node = heapq.heappop(queue)
            if node in unvisited:
                visited.append((hops, origin, node))
                for neighbour in unvisited.pop(node):
                    heapq.heappush(queue, (hops + 1, origin, neighbour))
        return pd.DataFrame(visited, columns=columns)

    frontier = frontier.withColumnRenamed("block", "entered")
    active_blocks = frontier.select("entered").distinct()
    return (
        edges.join(active_blocks, col("block") == col("entered"), "left_semi")
        .groupBy(col("block"))
        .cogroup(frontier.groupBy(col("entered")))
        .applyInPandas(search_block, "hops int, origin string, node string")
    )
