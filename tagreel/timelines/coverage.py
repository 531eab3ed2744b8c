"""Screen time metrics that avoid double-counting overlapping detections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tagreel.functions.times import MINUTE_MS
from tagreel.operators.blocks import BLOCK, is_first_copy, explode_into_blocks
from tagreel.operators.intervals import (
    filter_by_min_length,
    length_beyond,
    max_preceding_end,
)
from tagreel.operators.joins import join_lookup
from tagreel.operators.sweep import time_where
from tagreel.plans.detections import get_standard_classes, get_valid_detections
from tagreel.plans.islands import island_points
from tagreel.sources.tables import Source, open_tables

HIERARCHY = ("class_type", "parent", "tag")


def video_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute tag coverage, tag density and peak tag concurrency for each video.

    span_ms: the end of the last island, used as a proxy for the unknown video length.
    covered_ms, multi_tag_ms: the time with at least one active tag, and with at least two.
    peak_tags, peak_at_ms: the maximum number of concurrent tags, and when it is first reached.
    coverage, mean_tags: the covered fraction of the span, and the mean number of active tags over the covered time.
    """
    points = island_points(open_tables(spark, source))
    span_ms = F.max("point_ms")
    covered_ms = time_where(lambda tag_count: tag_count >= 1)
    total_island_ms = F.sum(col("point_ms") * (col("closed") - col("opened")))
    return points.groupBy("video_id").agg(
        span_ms.alias("span_ms"),
        covered_ms.alias("covered_ms"),
        time_where(lambda tag_count: tag_count >= 2).alias("multi_tag_ms"),
        F.max("active").alias("peak_tags"),
        max_by("point_ms", struct("active", -col("point_ms"))).alias("peak_at_ms"),
        (covered_ms / span_ms).alias("coverage"),
        (total_island_ms / covered_ms).alias("mean_tags"),
    )


def screen_time_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up screen time, without widening, by tag (depth 3), parent (2), class type (1) and grand total (0).

    Screen time is not additive across a parent's tags, so at every depth each detection contributes only
    the time not already covered by earlier detections in its group. All four depths share one shuffle.
    """
    tables = open_tables(spark, source)
    depths = range(len(HIERARCHY) + 1)

    def incremental_coverage_ms(depth: int) -> Column:
        return when(
            is_first_copy(),
            length_beyond(max_preceding_end(["video_id", BLOCK, *HIERARCHY[:depth]])),
        )

    intervals = (
        get_valid_detections(tables)
        .groupBy("video_id", "class_id", "begin_ms")
        .agg(F.max("end_ms").alias("end_ms"))
    )
    per_video = (
        explode_into_blocks(
            join_lookup(intervals, get_standard_classes(tables).distinct(), "class_id")
        )
        .repartition("video_id", BLOCK)
        .withColumns(
            {f"ms_{depth}": incremental_coverage_ms(depth) for depth in depths}
        )
        .groupBy("video_id", BLOCK, *HIERARCHY)
        .agg(*(F.sum(f"ms_{depth}").alias(f"ms_{depth}") for depth in depths))
    )
    rolled_up = per_video.rollup(*HIERARCHY).agg(
        (len(HIERARCHY) - bit_count(grouping_id())).alias("depth"),
        array(*(F.sum(f"ms_{depth}") for depth in depths)).alias("ms_by_depth"),
        count_distinct("video_id").alias("videos"),
    )
    return rolled_up.select(
        "depth", *HIERARCHY, get("ms_by_depth", "depth").alias("screen_ms"), "videos"
    )


def minute_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the class count, covered time and top class by screen time for each video, minute and detector.

    This feeds the heatmap below the player. Detections are not widened, and single-frame detections are excluded.
    """
    cell_keys = ["video_id", "minute_no", "detector"]
    minutes = sequence(
        floor(col("begin_ms") / MINUTE_MS), floor((col("end_ms") - 1) / MINUTE_MS)
    )
    minute_start = col("minute_no") * MINUTE_MS
    clipped_intervals = (
        filter_by_min_length(get_valid_detections(open_tables(spark, source)), 1)
        .withColumn("minute_no", explode(minutes))
        .groupBy(
            *cell_keys, "class_id", greatest("begin_ms", minute_start).alias("begin_ms")
        )
        .agg(F.max(least("end_ms", minute_start + MINUTE_MS)).alias("end_ms"))
    )
    per_class = (
        clipped_intervals.repartition(*cell_keys)
        .withColumn("new_to_cell", length_beyond(max_preceding_end(cell_keys)))
        .withColumn(
            "new_to_class", length_beyond(max_preceding_end([*cell_keys, "class_id"]))
        )
        .groupBy(*cell_keys, "class_id")
        .agg(
            F.sum("new_to_class").alias("class_ms"),
            F.sum("new_to_cell").alias("cell_ms"),
        )
    )
    return per_class.groupBy(*cell_keys).agg(
        count("*").alias("classes"),
        F.sum("cell_ms").alias("covered_ms"),
        min_by("class_id", struct(-col("class_ms"), "class_id")).alias("top_class_id"),
    )
