"""Test graph algorithms on graphs with known expected results."""

import random
from itertools import combinations, pairwise

import pytest

from tagreel.operators.graphs import (
    add_reverse_edges,
    detect_communities,
    connected_components,
    page_rank,
)
from tagreel.operators.tiles import find_best_moves, build_tiles
from tests.loops import exact_page_rank, modularity
from tests.support import group_rows, listed

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def group_nodes_by_label(labels_df) -> list[list[int]]:
    groups = group_rows(listed(labels_df, "node", "label"), lambda row: row[1])
    return sorted([node for node, _ in members] for members in groups.values())


def test_connected_components_of_path_star_and_pair(spark):
    path = list(range(300))
    star = list(range(1000, 1100))
    pair = [-5, -4]
    edges = [*pairwise(path), *((star[-1], leaf) for leaf in star[:-1]), tuple(pair)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert group_nodes_by_label(labels_df) == [pair, path, star]


def test_page_rank_with_disconnected_bipartite_component(spark):
    rng = random.Random(1)
    edges = [
        (src, dst, rng.choice([1, 50, 9000]))
        for src, dst in combinations(range(30), 2)
        if rng.random() < 0.15
    ]
    edges += [(100, leaf, 7) for leaf in range(101, 110)]
    ranks = page_rank(spark.createDataFrame(edges, EDGE_SCHEMA)).toArrow()
    assert dict(listed(ranks, "node", "score")) == pytest.approx(
        exact_page_rank(edges), rel=1e-6
    )
    assert dict(listed(ranks, "node", "neighbours"))[100] == 9


def test_community_detection_recovers_planted_partition(spark):
    rng = random.Random(2)
    edges = [
        (src, dst, rng.randint(1, 9))
        for src, dst in combinations(range(120), 2)
        if rng.random() < (0.6 if src // 20 == dst // 20 else 0.02)
    ]
    labels_df = detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert group_nodes_by_label(labels_df) == [
        list(range(start, start + 20)) for start in range(0, 120, 20)
    ]


def test_no_single_node_move_improves_modularity(spark):
    rng = random.Random(3)
    edges = [
        (src, dst, rng.randint(1, 9))
        for src, dst in combinations(range(90), 2)
        if rng.random() < 0.1
    ]
    labels = dict(listed(detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA))))
    candidate_assignments = (
        labels | {node: label} for node in labels for label in set(labels.values())
    )
    assert max(
        modularity(edges, assignment) for assignment in candidate_assignments
    ) == pytest.approx(modularity(edges, labels))


@pytest.mark.parametrize("links_per_tile", [25, 1000])
def test_best_moves_maximize_modularity_gain_with_one_row_per_tile(
    spark, links_per_tile
):
    rng = random.Random(4)
    edges = [
        (src, dst, rng.randint(1, 9))
        for src, dst in combinations(range(-20, 20), 2)
        if rng.random() < 0.1
    ]
    graph = build_tiles(
        add_reverse_edges(spark.createDataFrame(edges, EDGE_SCHEMA)), links_per_tile
    )
    assert graph.links.count() <= 2 * len(edges) // links_per_tile + 1
    state_df = graph.nodes.selectExpr("node", "pmod(node, 7) AS label", "mass")
    moves = listed(
        find_best_moves(state_df, graph, 2 * sum(edge[2] for edge in edges)),
        "node",
        "best",
        "gain",
    )

    labels = {node: node % 7 for edge in edges for node in edge[:2]}
    assert [node for node, _, _ in moves] == sorted(labels)
    for node, best_label, gain in moves:
        candidate_labels = {
            labels[endpoint]
            for edge in edges
            if node in edge[:2]
            for endpoint in edge[:2]
        }
        gains = {
            label: modularity(edges, labels | {node: label}) - modularity(edges, labels)
            for label in candidate_labels
        }
        assert [2 * gain, gains[best_label]] == pytest.approx([max(gains.values())] * 2)
