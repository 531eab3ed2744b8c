"""Match advertisers' saved searches against video timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    greatest,
    struct,
)

from tagreel.functions.rows import first_matching_label
from tagreel.functions.times import length_ms
from tagreel.operators.intervals import filter_by_min_length, merge_in_blocks
from tagreel.operators.joins import join_lookup, join_overlapping
from tagreel.operators.partitions import materialize_if_large, sized_shuffles
from tagreel.operators.sweep import (
    active_before,
    stretches_where,
    sweep_points,
    time_where,
)
from tagreel.plans.catalogue import get_playable_entries
from tagreel.plans.islands import VIDEO_TAG_KEYS, get_sightings
from tagreel.plans.searches import (
    has_all_wanted,
    satisfies_search,
    get_search_terms,
    suits_search,
)
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables

SLOT_COLUMNS = ("search_id", "video_id", "begin_ms", "end_ms")
# There is one timeline per search and video. The two search settings are in the key only to pass them through.
_TIMELINE_KEY = ("search_id", "video_id", "wanted_tags", "min_length_ms")


def match_saved_searches(spark: SparkSession, source: Source) -> DataFrame:
    """Find each search's slots: the intervals in which all wanted tags and no unwanted tags are on screen.

    Only playable videos with a catalogue row matching the search's category and area are included.
    All searches share one sweep, and intervals are merged only for tags that a search references.
    """
    islands_df = _weighted_islands(open_tables(spark, source)).filter("listed")
    return materialize_if_large(
        _find_slots(sweep_points(islands_df, _TIMELINE_KEY, col("weight")))
    )


def search_competition(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overlapping screen time per pair of searches, and its share of each search's total slot time.

    Searches with a large overlap can't both be served in full, so sales should not guarantee both.
    """
    tables = open_tables(spark, source)
    with sized_shuffles(tables.detections):
        return materialize(
            _compute_search_overlap(materialize(match_saved_searches(spark, tables)))
        )


def _compute_search_overlap(slots_df: DataFrame) -> DataFrame:
    overlap_df = (
        join_overlapping(slots_df, slots_df, ["video_id"])
        .filter(col("left.search_id") < col("right.search_id"))
        .groupBy(
            col("left.search_id").alias("search_a"),
            col("right.search_id").alias("search_b"),
        )
        .agg(
            F.sum(length_ms()).alias("shared_ms"),
            count_distinct("video_id").alias("videos"),
        )
    )
    totals_df = slots_df.groupBy("search_id").agg(F.sum(length_ms()))
    for side in "ab":
        overlap_df = join_lookup(
            overlap_df, totals_df.toDF(f"search_{side}", "total_ms"), f"search_{side}"
        )
        overlap_df = overlap_df.withColumn(
            f"share_{side}", col("shared_ms") / col("total_ms")
        ).drop("total_ms")
    return overlap_df.select(
        "search_a", "search_b", "shared_ms", "videos", "share_a", "share_b"
    )


def search_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report the screen time remaining after each search condition, so advertisers know which one to relax.

    together_ms: the time in playable videos during which all wanted tags are on screen.
    clear_ms: the part of together_ms with no unwanted tag.
    listed_ms: the part of clear_ms in videos matching the search's category and area.
    sellable_ms, slots: the part of listed_ms in slots that meet the minimum length, and the number of those slots.
    costliest: the condition that filters out the most time, the earlier one on ties; null if none filters any.
    """
    tables = open_tables(spark, source)
    with sized_shuffles(tables.detections):
        return materialize(_build_funnel(tables))


def _build_funnel(tables: Tables) -> DataFrame:
    points_df = sweep_points(
        _weighted_islands(tables), [*_TIMELINE_KEY, "listed"], col("weight")
    )
    # Every condition requires all wanted tags, so it can only change where all are active just before or after.
    points_df = materialize(
        points_df.filter(
            has_all_wanted(col("active")) | has_all_wanted(active_before())
        )
    )
    durations_df = points_df.groupBy("search_id").agg(
        time_where(has_all_wanted).alias("together_ms"),
        time_where(satisfies_search).alias("clear_ms"),
        time_where(lambda weight: satisfies_search(weight) & col("listed")).alias(
            "listed_ms"
        ),
    )
    slots_df = _find_slots(points_df.filter("listed")).groupBy("search_id")
    slots_df = slots_df.agg(
        F.sum(length_ms()).alias("sellable_ms"), count("*").alias("slots")
    )
    funnel_df = (
        tables.searches.select("search_id")
        .join(durations_df, "search_id", "left")
        .join(slots_df, "search_id", "left")
    )

    losses = {
        "unwanted_tags": col("together_ms") - col("clear_ms"),
        "category_or_area": col("clear_ms") - col("listed_ms"),
        "min_length": col("listed_ms") - col("sellable_ms"),
    }
    is_largest = {
        name: (loss > 0) & (loss == greatest(*losses.values()))
        for name, loss in losses.items()
    }
    most_restrictive = first_matching_label(
        {"wanted_tags": col("together_ms") == 0, **is_largest}
    )
    return funnel_df.fillna(0).withColumn("costliest", most_restrictive)


def _weighted_islands(tables: Tables) -> DataFrame:
    """Join islands to search terms on tag. ``listed`` flags videos that match the search's category and area."""
    terms_df = get_search_terms(tables)
    islands_df = merge_in_blocks(
        join_lookup(get_sightings(tables), terms_df.select("tag"), "tag", "left_semi"),
        VIDEO_TAG_KEYS,
    )
    listings_df = get_playable_entries(tables).groupBy("video_id")
    listings_df = listings_df.agg(
        collect_set(struct("category", "area")).alias("listings")
    )
    weighted_df = join_lookup(
        join_lookup(islands_df, listings_df, "video_id"), terms_df, "tag"
    )
    return weighted_df.withColumn("listed", exists("listings", suits_search))


def _find_slots(points_df: DataFrame) -> DataFrame:
    return filter_by_min_length(
        stretches_where(points_df, _TIMELINE_KEY, satisfies_search),
        col("min_length_ms"),
    ).select(*SLOT_COLUMNS)
