"""Ad placements that need no tag: untagged gaps and natural break points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from tagreel.functions.times import SECOND_MS
from tagreel.operators.blocks import block_index
from tagreel.operators.intervals import filter_by_min_length, merge_intervals
from tagreel.operators.ordered import with_previous, with_running_totals
from tagreel.plans.detections import get_valid_detections
from tagreel.plans.islands import get_sightings
from tagreel.sources.tables import Source, open_tables


def untagged_gaps(
    spark: SparkSession, source: Source, min_length_ms: int = SECOND_MS
) -> DataFrame:
    """Find the intervals not covered by any tag, with the adjacent tag on each side (the smallest on ties).

    Gaps are candidates for untargeted ads or another recognition run. The time before a video's first island
    counts as a gap. The time after its last island does not, because the video's duration is unknown.
    """
    sightings_df = get_sightings(open_tables(spark, source)).withColumns(
        {"opener": struct("begin_ms", "tag"), "closer": struct(-col("end_ms"), "tag")}
    )
    covered_df = merge_intervals(
        sightings_df, ["video_id"], carry={"opener": F.min, "closer": F.min}
    )
    gaps_df = with_previous(
        covered_df, ["video_id"], ["begin_ms"], ["end_ms", "closer"]
    ).select(
        "video_id",
        zeroifnull("previous.end_ms").alias("begin_ms"),
        col("begin_ms").alias("end_ms"),
        col("previous.closer.tag").alias("tag_before"),
        col("opener.tag").alias("tag_after"),
    )
    return filter_by_min_length(gaps_df, min_length_ms)


def natural_break_points(spark: SparkSession, source: Source) -> DataFrame:
    """Find scene ends that don't interrupt a face or behavior detection, with the quiet time before and after.

    Scene ends and the starts of busy (face or behavior) intervals are sorted on one timeline to avoid a range
    join. A point qualifies if no busy interval that started before it ends after it.
    """
    is_scene = col("detector") == "scene"
    busy_end = when(~is_scene, col("end_ms"))
    points_df = (
        get_valid_detections(open_tables(spark, source), "scene", "face", "behavior")
        .groupBy(
            "video_id",
            when(is_scene, col("end_ms")).otherwise(col("begin_ms")).alias("point_ms"),
        )
        .agg(
            bool_or(is_scene).alias("ends_scene"),
            F.min(busy_end).alias("first_end"),
            F.max(busy_end).alias("last_end"),
        )
    )
    point = col("point_ms")
    busy_start = when(isnotnull("last_end"), point)
    single_frame = when(col("first_end") == point, point)
    points_df = with_running_totals(
        points_df,
        ["video_id"],
        ["point_ms"],
        block_index(point),
        earlier={"busy_until": ("max", "last_end")},
        later={"busy_again": ("min", busy_start)},
    )
    return points_df.filter(
        col("ends_scene") & (zeroifnull("busy_until") <= point)
    ).select(
        "video_id",
        "point_ms",
        (point - coalesce(single_frame, "busy_until")).alias("quiet_before_ms"),
        (coalesce(busy_start, "busy_again") - point).alias("quiet_after_ms"),
    )
