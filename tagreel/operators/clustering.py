"""K-means for sets of integers, each encoded as an L2-normalized binary vector.

Sparse unit vectors are nearly equidistant, so Euclidean k-means initialized from single rows, as in
MLlib, produces a few huge clusters and many singletons. Here the first iterations use cosine distance,
which doesn't favour large clusters, and the Euclidean iterations continue from the resulting centroids.

Centroids store one value per cluster and distinct item, so items should come from a bounded vocabulary.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, xxhash64

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANGULAR_STEPS = 5
# Per-cluster aggregates of each iteration: component sums by item, member count and newly assigned member count.
COMPONENT, MEMBERS, MOVED = range(3)
# A set within this distance of a centroid equals it up to floating-point error.
DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids. ``values`` has one row per item, in ascending order, and one column per cluster."""

    items: np.ndarray
    values: np.ndarray
    by_angle: bool

    def distances(self, sets: pa.ListArray) -> np.ndarray:
        """Return each non-empty set's squared distance to each centroid, normalizing centroids if ``by_angle``."""
        items, rows, components = _to_sparse_entries(sets)
        indices = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        components = np.where(self.items[indices] == items, components, 0)
        dot_products = np.column_stack(
            [
                np.bincount(rows, centroid[indices] * components)
                for centroid in self.values.T
            ]
        )
        squared_norms = (self.values**2).sum(axis=0)
        return (
            2 - 2 * dot_products / np.sqrt(squared_norms)
            if self.by_angle
            else 1 - 2 * dot_products + squared_norms
        )

    def nearest(self, sets: pa.ListArray) -> np.ndarray:
        """Return the index of the nearest centroid for each set."""
        return self.distances(sets).argmin(axis=1)


def cluster_sets(
    df: DataFrame,
    items_col: str,
    num_clusters: int,
    seed: int = 0,
    min_stable_ratio: float = 0.98,
) -> DataFrame:
    """Cluster the sets in ``items_col`` and add a zero-based ``cluster_no`` column.

    Iterates until at least ``min_stable_ratio`` of the rows are nearest to their own cluster's mean.
    Empty clusters are reinitialized from the sets furthest from their nearest centroid. Each iteration
    scans the input and shuffles only partial sums, so materialize ``df`` first.
    """
    vectors = df.select(items_col)
    initial_sets = _first_sets(vectors, xxhash64(lit(seed), items_col), num_clusters)
    if not len(initial_sets):
        return df.withColumn("cluster_no", lit(0))
    previous = current = _compute_centroids(
        _init_singleton_clusters(initial_sets, 0), by_angle=True
    )
    can_converge = False
    for iteration in count(1):
        sums = _run_kmeans_step(vectors, previous, current)
        reassigned, sizes = (
            sums.filter(pc.field("kind") == kind)["total"].to_numpy()
            for kind in (MOVED, MEMBERS)
        )
        if (
            can_converge
            and not current.by_angle
            and reassigned.sum() <= (1 - min_stable_ratio) * sizes.sum()
        ):
            break
        furthest = _find_furthest_sets(
            vectors,
            _compute_centroids(sums, by_angle=False),
            len(initial_sets) - len(sizes),
        )
        can_converge = not len(furthest)
        sums = (
            sums
            if can_converge
            else pa.concat_tables(
                [sums, _init_singleton_clusters(furthest, num_clusters)]
            )
        )
        previous, current = current, _compute_centroids(
            sums, by_angle=iteration < ANGULAR_STEPS
        )

    @arrow_udf("int")
    def assign_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(previous.nearest(batch), pa.int32())

    return df.withColumn("cluster_no", assign_cluster(items_col))


def _first_sets(vectors: DataFrame, order: Column, wanted: int) -> pa.ListArray:
    return (
        vectors.distinct()
        .orderBy(order, vectors[0])
        .limit(wanted)
        .toArrow()[0]
        .combine_chunks()
    )


def _find_furthest_sets(
    vectors: DataFrame, centroids: Centroids, wanted: int
) -> pa.Array:
    if not wanted:
        return pa.array([])

    @arrow_udf("double")
    def min_distance(batch: pa.Array) -> pa.Array:
        return pa.array(centroids.distances(batch).min(axis=1))

    candidates = vectors.withColumn("distance", min_distance(vectors[0])).filter(
        col("distance") > DISTANCE_TOLERANCE
    )
    return _first_sets(candidates, desc("distance"), wanted)


def _run_kmeans_step(
    vectors: DataFrame, previous: Centroids, current: Centroids
) -> pa.Table:
    """Assign each set to its nearest current centroid and aggregate per cluster."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old_assignments = previous.nearest(batch[0])
            new_assignments = current.nearest(batch[0])
            yield from _compute_cluster_sums(
                batch[0], new_assignments, old_assignments != new_assignments
            ).to_batches()

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "cluster bigint, kind bigint, item bigint, total double"
    )
    return (
        partial_sums.groupBy("cluster", "kind", "item")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )


def _to_sparse_entries(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the sets into parallel arrays of items, row indices and vector components."""
    sizes = sets.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sets)), sizes)
    return sets.flatten().to_numpy(), rows, 1 / np.sqrt(sizes)[rows]


def _compute_cluster_sums(
    sets: pa.ListArray, assignments: np.ndarray, is_reassigned: np.ndarray
) -> pa.Table:
    """Compute the ``total`` per ``cluster``, ``kind`` and, for components, ``item``."""
    items, rows, components = _to_sparse_entries(sets)
    columns = {
        "cluster": np.concatenate([assignments[rows], assignments, assignments]),
        "kind": np.repeat(
            [COMPONENT, MEMBERS, MOVED], [len(items), len(sets), len(sets)]
        ),
        "item": np.concatenate([items, np.zeros(2 * len(sets), np.int64)]),
        "total": np.concatenate([components, np.ones(len(sets)), is_reassigned]),
    }
    grouped = pa.table(columns).group_by(["cluster", "kind", "item"], use_threads=False)
    return grouped.aggregate([("total", "sum")]).rename_columns({"total_sum": "total"})


def _init_singleton_clusters(sets: pa.ListArray, first_cluster: int) -> pa.Table:
    """Create one cluster per set, numbered from ``first_cluster``, and return their sums."""
    return _compute_cluster_sums(
        sets, first_cluster + np.arange(len(sets)), np.zeros(len(sets))
    )


def _compute_centroids(sums: pa.Table, by_angle: bool) -> Centroids:
    """Compute the centroids of the non-empty clusters."""
    components, sizes = (
        sums.filter(pc.field("kind") == kind).sort_by("cluster")
        for kind in (COMPONENT, MEMBERS)
    )
    items, rows = np.unique(components["item"], return_inverse=True)
    totals = np.zeros((len(items), len(sizes)))
    totals[rows, np.searchsorted(sizes["cluster"], components["cluster"])] = components[
        "total"
    ]
    return Centroids(items, totals / sizes["total"].to_numpy(), by_angle)
