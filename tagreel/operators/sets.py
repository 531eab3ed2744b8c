"""Set similarity search and frequent itemset mining."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_min,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import materialize


def find_similar_sets(
    sets: DataFrame,
    threshold: float,
    num_bands: int = 24,
    rows_per_band: int = 6,
    tile_size: int = 1000,
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least ``threshold``.

    The input has an ``id`` and ``items`` sorted ascending. Returns pairs with ``id_a < id_b``, their exact
    ``shared`` count and ``similarity``. Identical sets are deduplicated for the search and always matched.
    Other candidates come from MinHash LSH: a pair with similarity s is missed with probability
    ``(1 - s ** rows_per_band) ** num_bands``, by default under 0.1% at 0.8.
    """
    digest = unhex(sha2(to_json("items"), 256))
    hashed_sets = materialize(sets.withColumn("set_id", digest))
    distinct_sets = hashed_sets.groupBy("set_id", "items").agg(
        count("*").alias("members")
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("buckets", _band_hashes(num_bands, rows_per_band))
    )

    bucketed_df = distinct_sets.select("set_id", explode("buckets").alias("bucket"))
    candidates = _find_candidate_pairs(bucketed_df, tile_size).unionByName(
        distinct_sets.filter(col("members") > 1).select(
            col("set_id").alias("set_a"), col("set_id").alias("set_b")
        )
    )
    for side in "ab":
        items = distinct_sets.select(
            col("set_id").alias(f"set_{side}"), col("items").alias(f"items_{side}")
        )
        candidates = candidates.join(items, f"set_{side}")
    union_size = array_size("items_a") + array_size("items_b") - col("shared")
    similar_sets = materialize(
        candidates.withColumn(
            "shared", array_size(array_intersect("items_a", "items_b")).cast("bigint")
        )
        .select(
            "set_a", "set_b", "shared", (col("shared") / union_size).alias("similarity")
        )
        .filter(col("similarity") >= threshold)
    )

    ids_a, ids_b = (
        hashed_sets.select(col("set_id").alias(f"set_{side}"), col("id").alias(side))
        for side in "ab"
    )
    pairs = join_lookup(join_lookup(ids_a, similar_sets, "set_a"), ids_b, "set_b")
    pairs = pairs.filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
    return pairs.select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "shared",
        "similarity",
    )


def _band_hashes(num_bands: int, rows_per_band: int) -> Column:
    def band_hash(band: Column) -> Column:
        def min_hash(row: Column) -> Column:
            return array_min(transform("items", lambda item: xxhash64(band, row, item)))

        return xxhash64(band, transform(sequence(lit(1), lit(rows_per_band)), min_hash))

    return transform(sequence(lit(1), lit(num_bands)), band_hash)


def _find_candidate_pairs(bucketed_df: DataFrame, tile_size: int) -> DataFrame:
    """Return the distinct pairs of sets that share a bucket. Large buckets are split into tiles to avoid skew."""
    shared_buckets = bucketed_df.groupBy("bucket").count().filter(col("count") > 1)
    tiled_df = bucketed_df.join(materialize(shared_buckets), "bucket").withColumn(
        "tiles", ceil(col("count") / tile_size)
    )
    tile_id = pmod(xxhash64("set_id"), "tiles")
    all_tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    left = tiled_df.select(
        "bucket",
        tile_id.alias("row"),
        all_tile_ids.alias("column"),
        col("set_id").alias("set_a"),
    )
    right = tiled_df.select(
        "bucket",
        all_tile_ids.alias("row"),
        tile_id.alias("column"),
        col("set_id").alias("set_b"),
    )
    pairs = left.join(right, ["bucket", "row", "column"]).filter(
        col("set_a") < col("set_b")
    )
    return pairs.select("set_a", "set_b").distinct()


def find_frequent_itemsets(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    ``df`` has one row per basket and item. Returns ``items`` sorted ascending and the support count ``baskets``.
    Itemsets are extended one item at a time, and only by items that were frequent with the same prefix, so a
    large basket is never expanded into all its subsets.
    """
    frequent_items = materialize(
        df.groupBy(item_col).count().filter(col("count") >= min_baskets)
    )
    baskets = (
        join_lookup(df, frequent_items, item_col, "left_semi")
        .repartition(*basket_keys)
        .groupBy(*basket_keys)
    )
    baskets = materialize(
        baskets.agg(sort_array(collect_list(item_col)).alias("rest")).select("rest")
    )

    candidates = baskets.withColumn("prefix", F.slice("rest", 1, 0))
    levels = []
    for _ in range(2, max_size + 1):
        candidates = candidates.select(
            "*", posexplode("rest").alias("position", "item")
        ).select(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("position") + 2, array_size("rest")).alias("rest"),
        )
        counts = (
            candidates.select("prefix", explode("rest").alias("item"))
            .groupBy("prefix", "item")
            .count()
        )
        levels.append(materialize(counts.filter(col("count") >= min_baskets)))
        extensions = (
            levels[-1].groupBy("prefix").agg(collect_list("item").alias("extensions"))
        )
        candidates = join_lookup(candidates, extensions, "prefix")
        candidates = candidates.select(
            "prefix", array_intersect("rest", "extensions").alias("rest")
        )
    itemsets = reduce(DataFrame.union, levels)
    return itemsets.select(
        array_append("prefix", col("item")).alias("items"),
        col("count").alias("baskets"),
    )
