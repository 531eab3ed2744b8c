"""Per-video metadata from the catalogue, which may contain several rows per video."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lower,
    sort_array,
    split,
    struct,
    trim,
)

from tagreel.functions.documents import DETAIL_MEMBERS
from tagreel.functions.rows import nulls_last_sort_key
from tagreel.operators.joins import join_lookup
from tagreel.plans.rules import UNPLAYABLE_SUFFIX
from tagreel.sources.tables import Tables

DETAIL_COLUMNS = tuple(DETAIL_MEMBERS)

# Up to this many video ids are pushed down to the scans as a filter; more are joined.
MAX_LISTED_IDS = 200

VideoIds = int | Iterable[int] | DataFrame


def has_unplayable_url() -> Column:
    """Return whether a catalogue row's URL has the unplayable suffix, or null if the URL is null."""
    return col("original_url").endswith(UNPLAYABLE_SUFFIX)


def entry_sort_key() -> Column:
    """Return a sort key that puts rows with a release time first, then orders by the five detail columns."""
    return struct(
        isnull("release_time").alias("undated"),
        nulls_last_sort_key(*DETAIL_COLUMNS).alias("details"),
    )


def get_video_genres(tables: Tables) -> DataFrame:
    """Return each video's sorted, distinct ``genres``: ``classify`` split on commas, trimmed and lowercased."""
    return (
        tables.videos.select("video_id", explode(split("classify", ",")).alias("genre"))
        .withColumn("genre", lower(trim("genre")))
        .filter(col("genre") != "")
        .groupBy("video_id")
        .agg(sort_array(collect_set("genre")).alias("genres"))
    )


def get_video_summaries(tables: Tables) -> DataFrame:
    """Aggregate the catalogue to one row per video.

    playable: whether none of its URLs has the unplayable suffix.
    entries, dated_entries: its row count, and the count of rows with a release time.
    details: the five detail columns of its first row by ``entry_sort_key``.
    title: its minimum ``video_name``.
    """
    entries = tables.videos.filter(isnotnull("video_id"))
    return entries.groupBy("video_id").agg(
        (count_if(has_unplayable_url()) == 0).alias("playable"),
        count("*").alias("entries"),
        count("release_time").alias("dated_entries"),
        F.min(entry_sort_key())["details"].alias("details"),
        F.min("video_name").alias("title"),
    )


def get_playable_videos(tables: Tables) -> DataFrame:
    """Return the summaries of playable videos."""
    return get_video_summaries(tables).filter("playable")


def get_playable_entries(tables: Tables) -> DataFrame:
    """Return all catalogue rows of playable videos, including duplicates."""
    unplayable_ids = (
        tables.videos.filter(has_unplayable_url()).select("video_id").distinct()
    )
    return join_lookup(tables.videos, unplayable_ids, "video_id", "left_anti")


def get_publishable_videos(tables: Tables) -> DataFrame:
    """Return the id and five detail columns of each playable video that has a release time."""
    videos = get_playable_videos(tables).filter(col("dated_entries") > 0)
    return videos.select("video_id", *(f"details.{name}" for name in DETAIL_COLUMNS))


def filter_playable(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep the rows whose video is in the catalogue and playable."""
    return join_lookup(
        df, get_playable_videos(tables).select("video_id"), "video_id", "left_semi"
    )


def filter_by_video_ids(tables: Tables, video_ids: VideoIds) -> Tables:
    """Return the tables with detections filtered to one video id, several ids, or a DataFrame's ``video_id`` column.

    For a few ids, the filter is pushed down, so Parquet can skip row groups and a database can use its index.
    """
    if isinstance(video_ids, DataFrame):
        ids_df = video_ids.select("video_id").dropna().distinct()
        video_ids = [row.video_id for row in ids_df.take(MAX_LISTED_IDS + 1)]
        if len(video_ids) > MAX_LISTED_IDS:
            return tables.with_detections(
                join_lookup(tables.detections, ids_df, "video_id", "left_semi")
            )
    id_list = [video_ids] if isinstance(video_ids, int) else list(video_ids)
    return tables.with_detections(
        tables.detections.filter(col("video_id").isin(id_list))
    )
