"""Partitioning of a weighted graph into tiles, for scoring node moves between communities.

A tile holds all links of a subset of nodes, packed once into a single row. Each iteration sends it only the state
of those links' endpoints, so individual links are never grouped or shuffled again.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tagreel.sources.storage import materialize

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TILE = 400_000


class Tiles(NamedTuple):
    """A graph partitioned into tiles.

    nodes: each ``node`` with its weighted degree as ``mass``.
    links: each ``tile`` with its packed links.
    routes: the routing table of which nodes each tile needs.
    count: the number of tiles.
    """

    nodes: DataFrame
    links: DataFrame
    routes: DataFrame
    count: int


def build_tiles(links: DataFrame, links_per_tile: int = LINKS_PER_TILE) -> Tiles:
    """Hash-partition ``links`` into tiles by ``src``. The input must include both directions and is read several times."""
    num_tiles = links.count() // links_per_tile + 1
    tiled_links = links.withColumn(
        "tile", pmod(xxhash64("src"), lit(num_tiles)).cast("int")
    )
    packed_links = _group_by_tile(tiled_links, num_tiles).applyInArrow(
        _pack_tile, "tile int, src binary, dst binary, weight binary"
    )
    return Tiles(
        materialize(
            links.groupBy(col("src").alias("node")).agg(F.sum("weight").alias("mass"))
        ),
        materialize(packed_links),
        materialize(
            tiled_links.select(
                "tile", explode(array("src", "dst")).alias("node")
            ).distinct()
        ),
        num_tiles,
    )


def find_best_moves(state: DataFrame, tiles: Tiles, total_degree: float) -> DataFrame:
    """Find the best community for each ``node``, given its current ``label`` and weighted degree ``mass``.

    ``total_degree`` is the sum of ``mass`` over all nodes. Adds these columns:

    fit: the node's contribution to modularity in its current community.
    best, gain: the label, its own or a neighbour's, with the highest fit (largest label on ties), and the improvement.
    to_larger: whether that community has a larger volume than the current one.
    """
    state_with_volume = state.withColumn(
        "volume", F.sum("mass").over(Window.partitionBy("label"))
    )
    tile_state = tiles.routes.join(state_with_volume, "node")
    score_cols = (
        lit(0.0).alias("fit"),
        col("label").alias("best"),
        lit(0.0).alias("gain"),
    )
    schema = state.select(
        "node", "label", "mass", *score_cols, lit(True).alias("to_larger")
    ).schema.toNullable()
    cogrouped = _group_by_tile(tiles.links, tiles.count).cogroup(
        _group_by_tile(tile_state, tiles.count)
    )
    return cogrouped.applyInArrow(
        lambda links, nodes: _score_moves(links, nodes, float(total_degree)), schema
    )


def _group_by_tile(df: DataFrame, num_tiles: int) -> GroupedData:
    return df.repartitionById(num_tiles, "tile").groupBy("tile")


def _pack_tile(links: pa.Table) -> pa.Table:
    """Pack a tile's links into one row, encoding nodes by sorted index. Each source node gets a zero-weight self-loop."""
    nodes = (
        pa.chunked_array([*links["src"].chunks, *links["dst"].chunks]).unique().sort()
    )
    src, dst = (
        pc.index_in(links[endpoint], nodes).to_numpy() for endpoint in ("src", "dst")
    )
    weight = np.where(src == dst, 0, _to_float_array(links["weight"]))
    src_nodes = np.unique(src)
    columns = {
        "src": np.r_[src, src_nodes],
        "dst": np.r_[dst, src_nodes],
        "weight": np.r_[weight, np.zeros(len(src_nodes))],
    }
    order = np.lexsort((columns["dst"], columns["src"]))
    return pa.table(
        {
            "tile": links["tile"][:1],
            **{name: [values[order].tobytes()] for name, values in columns.items()},
        }
    )


def _score_moves(links: pa.Table, nodes: pa.Table, total_degree: float) -> pa.Table:
    nodes = nodes.sort_by("node")
    src, dst = (
        np.frombuffer(links[endpoint][0].as_buffer(), np.int32)
        for endpoint in ("src", "dst")
    )
    labels = nodes["label"].unique().sort()
    node_labels = pc.index_in(nodes["label"], labels).to_numpy()
    degree = _to_float_array(nodes["mass"])
    volume = np.zeros(len(labels))
    volume[node_labels] = _to_float_array(nodes["volume"])

    # A candidate move pairs a node with the label of a node it links to. Moves are sorted by node, then label.
    moves, move_indices = np.unique(
        src.astype(np.int64) * len(labels) + node_labels[dst], return_inverse=True
    )
    node, label = np.divmod(moves, len(labels))
    weight = np.bincount(
        move_indices, np.frombuffer(links["weight"][0].as_buffer(), np.float64)
    )
    is_current = label == node_labels[node]
    scores = (
        weight
        - degree[node] / total_degree * (volume[label] - is_current * degree[node])
    ) / total_degree

    _, starts, counts = np.unique(node, return_index=True, return_counts=True)
    is_best = scores == np.repeat(np.maximum.reduceat(scores, starts), counts)
    best_indices = np.maximum.reduceat(np.arange(len(scores)) * is_best, starts)
    return pa.table(
        {
            **{
                name: nodes[name].take(node[is_current])
                for name in ("node", "label", "mass")
            },
            "fit": scores[is_current],
            "best": labels.take(label[best_indices]),
            "gain": scores[best_indices] - scores[is_current],
            "to_larger": volume[label[best_indices]] > volume[label[is_current]],
        }
    )


def _to_float_array(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.float64)
