"""Algorithms on undirected graphs, given as edge lists with ``src``, ``dst`` and, where needed, ``weight``.

Each edge is listed once. State is materialized in shared storage every few iterations, which truncates
lineage and limits recomputation after an executor failure to those iterations.

``connected_components`` operates on individual edges and supports any graph. The other two algorithms store
each node's adjacency list in one row, and are meant for graphs whose nodes come from a bounded vocabulary.
"""

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagreel.operators.joins import join_lookup
from tagreel.operators.tiles import Tiles, find_best_moves, build_tiles
from tagreel.sources.storage import materialize

ENDPOINT_COLUMNS = ("src", "dst")
# Modularity gains below this threshold may be floating-point error.
MIN_GAIN = 1e-12


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = struct(*ENDPOINT_COLUMNS)
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        inline(array(forward, reverse)),
        *(name for name in edges.columns if name not in ENDPOINT_COLUMNS),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a representative node of its connected component as ``label``.

    Each iteration draws a new pseudo-random order, labels every node with the minimum of itself and its neighbours,
    and contracts nodes that share a label. The graph shrinks by a constant factor each time, regardless of its
    diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    labels = None
    for iteration in count():
        endpoints = (
            struct(
                xxhash64(lit(iteration), name).alias("turn"), col(name).alias("node")
            )
            for name in ENDPOINT_COLUMNS
        )
        min_node = F.min(least(*endpoints))["node"]
        new_labels = materialize(
            add_reverse_edges(edges)
            .groupBy(col("src").alias("node"))
            .agg(min_node.alias("label"))
        )
        labels = _compose_labels(labels, new_labels)
        edges = materialize(
            _relabel_edges(edges, new_labels)
            .filter(col("src") != col("dst"))
            .distinct()
        )
        if edges.isEmpty():
            return labels


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    steps_per_check: int = 9,
) -> DataFrame:
    """Return each ``node`` with its number of ``neighbours`` and weighted PageRank ``score``. Scores sum to 1.

    Iterates until no score's relative change exceeds ``tolerance``. An undirected graph has real
    eigenvalues, which allows over-relaxation by a fixed factor (Golub and Varga, 1961). This takes
    less than a third of the iterations of plain power iteration.
    """
    nodes = materialize(_build_adjacency_lists(add_reverse_edges(edges)))
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    power_step = (
        1 - damping + damping * F.sum(col("score") * col("weight") / col("degree"))
    )
    next_score = relaxation * power_step + (1 - relaxation) * _self_message_value(
        "previous"
    )
    exceeds_tolerance = F.abs(col("score") - col("previous")) > tolerance * col("score")

    state = nodes.select("node", lit(1.0).alias("score"), lit(1.0).alias("previous"))
    while True:
        for _ in range(steps_per_check):
            messages = _build_messages(state, nodes).groupBy(col("dst").alias("node"))
            state = messages.agg(
                next_score.alias("score"),
                _self_message_value("score").alias("previous"),
            )
        state = materialize(state)
        if state.filter(exceeds_tolerance).isEmpty():
            break
    return nodes.join(state, "node").select(
        "node",
        (array_size("links") - 1).cast("bigint").alias("neighbours"),
        (col("score") / state.select(F.sum("score")).scalar()).alias("score"),
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a community ``label`` by optimizing modularity.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves: nodes move to the community with the
    largest modularity gain, then each community is contracted to a node, repeating until a level merges
    nothing. A final refinement pass over the original nodes ensures that no single move improves modularity.
    """
    directed_edges = add_reverse_edges(edges)
    original_graph = graph = build_tiles(directed_edges)
    total_degree = graph.nodes.select(F.sum("mass")).first()[0] or 1
    labels = graph.nodes.select("node", col("node").alias("label"))
    while new_labels := _move_nodes(
        graph.nodes.select("node", col("node").alias("label")), graph, total_degree
    ):
        labels = materialize(_compose_labels(labels, new_labels))
        graph = build_tiles(
            materialize(
                _relabel_edges(directed_edges, labels)
                .groupBy(*ENDPOINT_COLUMNS)
                .agg(F.sum("weight").alias("weight"))
            )
        )
    return _move_nodes(labels, original_graph, total_degree) or labels


class _CommunityState(NamedTuple):
    """A community assignment with each node's best move, its modularity up to a constant, and the best overall move."""

    nodes: DataFrame
    modularity: float
    best_gain: float
    best_node: object


def _move_nodes(
    labels: DataFrame, graph: Tiles, total_degree: float
) -> DataFrame | None:
    """Move nodes between neighbouring communities until no move improves modularity. Return None if none moved.

    Parallel moves can conflict. An iteration that doesn't improve modularity is rolled back and retried
    with fewer nodes. Applying only the best move always improves it.
    """
    initial = current = _evaluate_moves(
        labels.join(graph.nodes, "node"), graph, total_degree
    )
    retries = 0
    for iteration in count():
        if current.best_gain <= MIN_GAIN:
            return None if current is initial else current.nodes.select("node", "label")
        random_value = pmod(xxhash64(lit(iteration), "node"), 2**30) / 2**30
        # Moving all nodes at once makes neighbours oscillate, so sample moves to smaller communities at a lower rate.
        is_sampled = (
            random_value < when(col("to_larger"), 1).otherwise(0.75) / 4**retries
        )
        is_best = col("node") == current.best_node
        label = when(
            (col("gain") > MIN_GAIN) & (is_sampled | is_best), col("best")
        ).otherwise(col("label"))
        proposed = _evaluate_moves(
            current.nodes.select("node", label.alias("label"), "mass"),
            graph,
            total_degree,
        )
        current, retries = (
            (proposed, 0)
            if proposed.modularity > current.modularity + MIN_GAIN / 2
            else (current, retries + 1)
        )


def _evaluate_moves(
    state: DataFrame, graph: Tiles, total_degree: float
) -> _CommunityState:
    """Evaluate all candidate moves, given each ``node`` with its ``label`` and its degree as ``mass``."""
    best_moves = materialize(find_best_moves(state, graph, total_degree))
    metrics = (
        zeroifnull(F.sum("fit")),
        zeroifnull(F.max("gain")),
        max_by("node", struct("gain", "node")),
    )
    return _CommunityState(best_moves, *best_moves.select(*metrics).first())


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its weighted ``degree`` and its adjacency list, ``links``.

    Each list includes a zero-weight self-loop that passes the node's own state to the next iteration.
    """
    neighbours = collect_list(when(col("dst") != col("src"), struct("dst", "weight")))
    self_loop = array(struct(col("src").alias("dst"), lit(0).alias("weight")))
    nodes = edges.repartition("src").groupBy("src")
    nodes = nodes.agg(
        F.sum("weight").alias("degree"), concat(neighbours, self_loop).alias("links")
    )
    return nodes.withColumnRenamed("src", "node")


def _build_messages(state: DataFrame, nodes: DataFrame) -> DataFrame:
    """Emit each node's state once per outgoing edge, with the edge's ``dst`` and ``weight``."""
    return nodes.join(state, "node").select("*", inline("links"))


def _self_message_value(col_name: str) -> Column:
    """Return an aggregate over a node's incoming messages that extracts ``col_name`` from its self-loop message."""
    return F.max(when(col("dst") == col("node"), col(col_name)))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint in ENDPOINT_COLUMNS:
        labelled = join_lookup(
            edges, labels.withColumnRenamed("node", endpoint), endpoint
        )
        edges = labelled.withColumn(endpoint, col("label")).drop("label")
    return edges


def _compose_labels(labels: DataFrame | None, coarse_labels: DataFrame) -> DataFrame:
    """Map each label to its label in the contracted graph, leaving unmatched labels unchanged."""
    if labels is None:
        return coarse_labels
    label_mapping = coarse_labels.select(
        col("node").alias("label"), col("label").alias("onward")
    )
    joined = join_lookup(labels, label_mapping, "label", "left")
    return joined.select("node", coalesce("onward", "label").alias("label"))
