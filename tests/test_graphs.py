"""Test connected components and shortest paths against breadth-first search."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from duebook.operators import graphs
from duebook.operators.graphs import connected_components, find_nearest_sources
from duebook.session import TASK_ROWS_SETTING
from duebook.sources.workspace import materialize
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def edges():
    """Build a long shuffled path, a star, a sparse random graph, a self-loop and duplicate edges."""
    rng = Random(5)
    path_nodes = ["start", *(f"link{i}" for i in rng.sample(range(1500), 1500))]
    star_edges = [("hub", f"spoke{i}") for i in range(900)]
    random_edges = [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(300)
    ]
    corner_cases = [
        ("loop", "loop"),
        ("", "😀"),
        ("😀", ""),
        ("a\0b", "x"),
        ("a\0c", "y"),
    ]
    return [
        *pairwise(path_nodes),
        *star_edges,
        *random_edges,
        *random_edges[:20],
        *corner_cases,
    ]


@pytest.fixture(autouse=True)
def few_passes(monkeypatch):
    """Assert that iterations, counted by materialize calls, stay far below the longest path length."""
    monkeypatch.setattr(graphs, "materialize", Mock(wraps=graphs.materialize))
    yield
    assert graphs.materialize.call_count < 25


def compute_hop_counts(edges, source):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.mark.parametrize("task_rows", [500, 100_000])
def test_connected_components_match_bfs(spark, configure, edges, task_rows):
    configure(TASK_ROWS_SETTING, task_rows)
    components_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    actual = collect_rows(components_df, "node", "component")
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    nodes_by_component = defaultdict(set)
    for node, component in actual:
        nodes_by_component[component].add(node)
    for component, nodes in nodes_by_component.items():
        assert nodes == compute_hop_counts(edges, component).keys()


@pytest.mark.parametrize("task_rows", [3_000, 100_000])
def test_nearest_sources_match_bfs(spark, configure, edges, task_rows):
    configure(TASK_ROWS_SETTING, task_rows)
    sources = ["start", "spoke7", "spoke3", "alone", "", *(f"n{i}" for i in range(12))]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in compute_hop_counts(edges, source).items():
            candidates_by_node[node].append((hops, source))

    sources_df = spark.createDataFrame(
        [(source, source) for source in sources], ["node", "origin"]
    )
    result_df = find_nearest_sources(
        spark.createDataFrame(edges, ["a", "b"]), sources_df
    )
    expected = sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )
    assert collect_rows(result_df, "node", "hops", "origin") == expected


def test_search_materializes_only_improved_paths_and_deletes_intermediate_files(
    spark, configure
):
    configure(TASK_ROWS_SETTING, 1_000)
    edges_df = spark.createDataFrame(
        list(pairwise(f"{n:03}" for n in range(800))), ["a", "b"]
    )
    sources_df = spark.createDataFrame([("000", "000")], ["node", "origin"])
    writes = []

    def materialize_and_record(df):
        materialized_df = materialize(df)
        writes.append(
            (
                materialized_df.inputFiles()[0],
                materialized_df.count() if "hops" in df.columns else 0,
            )
        )
        return materialized_df

    graphs.materialize.side_effect = materialize_and_record
    assert find_nearest_sources(edges_df, sources_df).count() == 800
    assert (
        sum(count for _, count in writes) == 800 > 2 * max(count for _, count in writes)
    )
    assert not any(Path(urlparse(file_uri).path).exists() for file_uri, _ in writes)
