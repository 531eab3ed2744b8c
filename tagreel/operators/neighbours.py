"""Exact nearest-neighbour search for vectors whose count is bounded by the size of a lookup table."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence

from tagreel.operators.ordered import top_n_per_key


def nearest_by_cosine(
    vectors: DataFrame, places: int, tile_size: int = 2000
) -> DataFrame:
    """Return the top ``places`` neighbours of each vector by cosine similarity.

    The input has a string ``name`` and a ``vector``. The output has ``name``, the rank ``place``, the neighbour
    ``other`` and ``similarity``. Each task multiplies two tiles of vectors and emits only its top matches per
    name, so the full cross product is never materialized as rows.
    """
    num_tiles = max(math.ceil(vectors.count() / tile_size), 1)
    tile_id = pmod(F.hash("name"), num_tiles)
    all_tile_ids = explode(sequence(lit(0), lit(num_tiles - 1)))
    queries = vectors.select(tile_id, all_tile_ids, "name", "vector").toDF(
        "row", "column", "name", "vector"
    )
    candidates = vectors.select(all_tile_ids, tile_id, "name", "vector").toDF(
        "row", "column", "other", "other_vector"
    )

    def find_top_matches(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame()
        a = np.stack(left["vector"])
        b = np.stack(right["other_vector"])
        similarities = (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        )
        # Keep one extra match, since a vector may match itself.
        k = min(places + 1, len(right))
        top_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
        return pd.DataFrame(
            {
                "name": left["name"].to_numpy().repeat(k),
                "other": right["other"].to_numpy()[top_indices.ravel()],
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    paired_tiles = queries.groupBy("row", "column").cogroup(
        candidates.groupBy("row", "column")
    )
    matches = paired_tiles.applyInPandas(
        find_top_matches, "name string, other string, similarity double"
    )
    ranked = top_n_per_key(
        matches.where(col("name") != col("other")),
        ["name"],
        [desc("similarity"), "other"],
        places,
    )
    return ranked.select("name", "place", "other", "similarity")
