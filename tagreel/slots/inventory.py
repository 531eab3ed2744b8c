"""Inventory reports on sellable tag appearances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, regexp_extract, row_number, struct

from tagreel.functions.rows import nulls_last_sort_key
from tagreel.functions.times import length_ms
from tagreel.operators.ordered import top_n_per_key
from tagreel.plans.catalogue import filter_playable, get_playable_entries
from tagreel.plans.islands import VIDEO_TAG_KEYS, compute_island_totals, islands
from tagreel.sources.tables import Source, open_tables

FACETS = ("category", "area", "release_year")


def top_slots_per_tag(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the top playable videos for each tag, ranked by the tag's longest appearance, then by video id.

    Each video is listed once per tag, with its longest appearance (the earliest on ties).
    """
    tables = open_tables(spark, source)
    longest = F.min(struct((-length_ms()).alias("minus_length"), "begin_ms", "end_ms"))
    longest_df = filter_playable(
        islands(tables).groupBy(*VIDEO_TAG_KEYS).agg(longest.alias("longest")), tables
    )
    ranked_df = top_n_per_key(
        longest_df, ["tag"], ["longest.minus_length", "video_id"], top_n
    )
    return ranked_df.select(
        "tag", "place", "video_id", "longest.begin_ms", "longest.end_ms"
    )


def slot_inventory_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count appearances in playable videos by category, area and release year, including all subtotals.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from null values. It is a bitmask of the
    rolled-up facets: 4 for category, 2 for area and 1 for release year.
    """
    tables = open_tables(spark, source)
    first_listing = F.min(nulls_last_sort_key("category", "area", "release_time"))
    facets_df = get_playable_entries(tables).groupBy("video_id")
    facets_df = facets_df.agg(
        first_listing["category"].alias("category"),
        first_listing["area"].alias("area"),
        regexp_extract(first_listing["release_time"], r"\A[0-9]{4}", 0)
        .try_cast("int")
        .alias("release_year"),
    )
    # Each video has one facet combination, so flagging its first tag turns the distinct video count into a sum.
    # Each window partition holds one row per tag, regardless of the video's length.
    is_first_tag = row_number().over(Window.partitionBy("video_id").orderBy("tag")) == 1
    sum_exprs = [F.sum(name).alias(name) for name in ("islands", "total_ms", "videos")]
    tag_totals_df = (
        compute_island_totals(tables)
        .withColumn("videos", is_first_tag.cast("int"))
        .join(facets_df, "video_id")
        .groupBy(*FACETS, "tag")
        .agg(*sum_exprs)
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube_df = tag_totals_df.cube(*FACETS).agg(
        grouping_id, *sum_exprs, count_distinct("tag").alias("tags")
    )
    return cube_df.select("rolled_up", *FACETS, "islands", "total_ms", "videos", "tags")
