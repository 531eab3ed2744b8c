"""Item recommendations for baskets: rows with a key and distinct ``items``, bounded in number by a lookup table."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
)
from pyspark.sql.types import StructType

from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import top_n_per_key

# Approximate number of matrix cells that a task multiplies per batch.
CELLS_PER_BATCH = 2**23
# Weights are rounded to multiples of this, so that their sums are exact regardless of order.
WEIGHT_UNIT = 2.0**-30


def recommend(
    baskets: DataFrame,
    key: str,
    links: DataFrame,
    places: int,
    tile_baskets: int = 20_000,
    tile_items: int = 256,
) -> DataFrame:
    """Return the top ``places`` items not already in each basket, as ``item``, ``score`` and the rank ``place``.

    Each link has a source item ``voter``, a target ``item``, a ``weight`` and the target's ``popularity``, which
    breaks ties. Every link counts towards the scores, but joining them to the baskets would produce many times
    more rows than the input. Instead, each task multiplies a tile of baskets by the weight matrix of a tile of
    items, and emits only the top candidates per basket. Both inputs should be materialized.
    """
    num_basket_tiles = max(math.ceil(baskets.count() / tile_baskets), 1)
    num_item_tiles = max(
        math.ceil(links.select("item").distinct().count() / tile_items), 1
    )

    def assign_tile(col_name: str, num_tiles: int) -> Column:
        return pmod(F.hash(col_name), num_tiles)

    def explode_tiles(num_tiles: int) -> Column:
        return explode(sequence(lit(0), lit(num_tiles - 1)))

    def find_top_candidates(basket_tile: pa.Table, link_tile: pa.Table) -> pa.Table:
        if not len(basket_tile) or not len(link_tile):
            return pa.table({})
        ranked = link_tile.group_by(["item", "popularity"]).aggregate([])
        ranked = ranked.sort_by([("popularity", "descending"), ("item", "ascending")])
        items = ranked["item"].to_numpy()
        vocab = np.union1d(link_tile["voter"], items)
        item_order = np.argsort(items)
        weights = np.zeros((len(vocab), len(items)))
        cells = (
            np.searchsorted(vocab, link_tile["voter"]),
            item_order[np.searchsorted(items, link_tile["item"], sorter=item_order)],
        )
        np.add.at(
            weights,
            cells,
            np.round(link_tile["weight"].to_numpy() / WEIGHT_UNIT) * WEIGHT_UNIT,
        )

        results = []
        for batch in basket_tile.to_batches(max(CELLS_PER_BATCH // len(vocab), 1)):
            flat_items = batch["items"].flatten().to_numpy()
            parent_indices = batch["items"].value_parent_indices().to_numpy()
            membership = np.zeros((len(batch), len(vocab)))
            in_vocab = np.isin(flat_items, vocab)
            membership[
                parent_indices[in_vocab], np.searchsorted(vocab, flat_items[in_vocab])
            ] = 1
            scores = np.where(
                membership[:, np.searchsorted(vocab, items)],
                -np.inf,
                membership @ weights,
            )
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :places]
            basket_idx, rank = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_k, axis=1))
            )
            top_items = ranked.take(top_k[basket_idx, rank]).append_column(
                "score", [scores[basket_idx, top_k[basket_idx, rank]]]
            )
            results.append(top_items.add_column(0, key, batch[key].take(basket_idx)))
        return pa.concat_tables(results)

    tiled_baskets = baskets.select(
        assign_tile(key, num_basket_tiles).alias("row"),
        explode_tiles(num_item_tiles).alias("column"),
        key,
        "items",
    )
    tiled_links = links.select(
        explode_tiles(num_basket_tiles).alias("row"),
        assign_tile("item", num_item_tiles).alias("column"),
        *links.columns,
    )
    schema = StructType(
        [
            baskets.schema[key],
            *StructType.fromDDL("item bigint, popularity bigint, score double"),
        ]
    )
    paired_tiles = tiled_baskets.groupBy("row", "column").cogroup(
        tiled_links.groupBy("row", "column")
    )
    candidates = paired_tiles.applyInArrow(find_top_candidates, schema.toNullable())
    return top_n_per_key(
        candidates, [key], [desc("score"), desc("popularity"), "item"], places
    ).drop("popularity")


def recommend_popular(baskets: DataFrame, key: str, places: int) -> DataFrame:
    """Return the most popular items not already in each basket, with basket count as ``score`` and rank as ``place``."""
    basket_items = baskets.select(key, explode("items").alias("item"))
    ranked = basket_items.groupBy("item").agg(count("*").cast("double").alias("score"))
    ranked = ranked.withColumn(
        "rank", row_number().over(Window.orderBy(desc("score"), "item"))
    )
    basket_ranks = (
        join_lookup(basket_items, ranked, "item")
        .groupBy(key)
        .agg(collect_list("rank").alias("held"))
    )
    missing_ranks = array_except(sequence(lit(1), array_size("held") + places), "held")
    candidates = basket_ranks.select(
        key, posexplode(F.slice(missing_ranks, 1, places)).alias("before", "rank")
    )
    return join_lookup(candidates, ranked, "rank").select(
        key, "item", "score", (col("before") + 1).alias("place")
    )
