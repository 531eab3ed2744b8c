"""Reports on detections that the cut pipeline rejects or filters out."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tagreel.functions.rows import first_matching_label
from tagreel.operators.joins import join_lookup
from tagreel.plans.catalogue import has_unplayable_url, get_video_summaries
from tagreel.plans.detections import (
    has_invalid_times,
    is_standard_class,
    get_valid_detections,
)
from tagreel.plans.rejects import rejected_rows
from tagreel.sources.schemas import CUT_INPUTS
from tagreel.sources.storage import resolve_output_folder, write_table
from tagreel.sources.tables import Source, open_tables


def quarantine_annotations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every joined row that would corrupt the cuts to ``<output>/quarantine``, with its ``reason``.

    The reason is the first match among null_class_type, null_tag, null_time, end_before_start,
    negative_time and null_release_time. These are the same rows that the cut jobs reject.
    """
    tables = open_tables(spark, source).checked(*CUT_INPUTS)
    return write_table(
        rejected_rows(tables), f"{resolve_output_folder(spark, output)}/quarantine"
    )


def cut_run_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count each detector's raw rows by ``outcome``: used, or the first cut pipeline stage that dropped them.

    Each row is counted once regardless of how many lookup rows match it, so the totals reconcile with the input
    row counts. A row counts as dropped by a lookup only if it has no usable match in that table.
    """
    tables = open_tables(spark, source)
    classes = tables.classes.groupBy("class_id").agg(
        count_if(is_standard_class()).alias("standard_rows"),
        count_if(is_standard_class() & isnotnull("class2_name")).alias("tagged_rows"),
    )
    videos = get_video_summaries(tables).select("video_id", "playable", "dated_entries")
    outcome = first_matching_label(
        {
            "unknown_class": isnull("standard_rows"),
            "unknown_video": isnull("playable"),
            "custom_class": col("standard_rows") == 0,
            "ts_video": ~col("playable"),
            "null_tag": col("tagged_rows") == 0,
            "bad_time": col("bad_times"),
            "null_release_time": col("dated_entries") == 0,
            "used": lit(True),
        }
    )
    # Pre-aggregate so that the catalogue join sees only a few rows per video, regardless of detection count.
    video_counts = (
        join_lookup(tables.detections, classes, "class_id", "left")
        .groupBy(
            "detector",
            "video_id",
            "standard_rows",
            "tagged_rows",
            has_invalid_times().alias("bad_times"),
        )
        .count()
    )
    return (
        video_counts.join(videos, "video_id", "left")
        .groupBy("detector", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("detections"),
            count_distinct("video_id").alias("videos"),
        )
        .withColumn(
            "row_share",
            col("detections")
            / F.sum("detections").over(Window.partitionBy("detector")),
        )
    )


def excluded_ts_videos(spark: SparkSession, source: Source) -> DataFrame:
    """List videos excluded for an unplayable format, with the number of detections that converting them would recover.

    ``has_other_url`` flags videos that already have a playable URL and only need a catalogue fix.
    """
    tables = open_tables(spark, source)
    excluded_videos = (
        tables.videos.groupBy("video_id")
        .agg(
            F.min(when(has_unplayable_url(), col("original_url"))).alias("media_addr"),
            (count_if(~has_unplayable_url()) > 0).alias("has_other_url"),
        )
        .dropna(subset=["video_id", "media_addr"])
    )
    unplayable_ids = tables.videos.filter(has_unplayable_url()).select("video_id")
    dropped_counts = (
        join_lookup(
            get_valid_detections(tables), unplayable_ids, "video_id", "left_semi"
        )
        .groupBy("video_id")
        .agg(
            count("*").alias("detections"), count_distinct("class_id").alias("classes")
        )
    )
    return excluded_videos.join(dropped_counts, "video_id", "left").fillna(
        0, ["detections", "classes"]
    )
