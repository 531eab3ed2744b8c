"""Connected components for duplicate graphs, which have many small components and a few huge star-shaped ones."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the (``src``, ``dst``) edges, with the smallest node in its component as ``label``.

    Each batch of edges is contracted to its local components, so star subgraphs collapse before any shuffle. A node
    that appears in several batches produces edges between its roots, which are contracted in the next iteration.
    These are partitioned by a pseudo-random endpoint, so even a path graph shrinks by a constant factor each time.
    """
    levels = []
    for iteration in count():
        # A retried task may use different batch boundaries, so materialize the roots to keep them stable.
        roots = materialize(
            edges.select("src", "dst").mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        )
        levels.append(roots.groupBy("node").agg(F.min("root").alias("label")))
        edges = join_lookup(roots, levels[-1], "node").select(
            col("label").alias("src"), col("root").alias("dst")
        )
        edges = materialize(edges.filter(col("src") != col("dst")).distinct())
        if edges.isEmpty():
            return materialize(
                reduce(lambda acc, level: relabel(level, acc), reversed(levels))
            )
        partition_key = least(
            xxhash64(lit(iteration), "src"), xxhash64(lit(iteration), "dst")
        )
        edges = edges.repartition(partition_key).sortWithinPartitions(partition_key)


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap each row's ``label`` by looking it up as a ``node`` in ``labels``. Unmatched labels are unchanged."""
    label_mapping = labels.select(
        col("node").alias("label"), col("label").alias("onward")
    )
    joined = join_lookup(df, label_mapping, "label", "left")
    return joined.withColumn("label", coalesce("onward", "label")).select(*df.columns)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy().astype(np.int64) for column in batch.columns],
            return_inverse=True,
        )
        root = np.arange(len(nodes))
        while (
            (edge_roots := root[endpoints.reshape(2, -1)])[0] != edge_roots[1]
        ).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], ["node", "root"])
