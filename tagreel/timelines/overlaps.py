"""Co-occurrence, overlap and transition analysis for tags and detections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tagreel.functions.times import SECOND_MS
from tagreel.operators.intervals import filter_by_min_length, merge_intervals
from tagreel.operators.joins import join_overlapping
from tagreel.operators.matching import with_best_overlap
from tagreel.operators.ordered import with_previous
from tagreel.plans.detections import get_valid_detections
from tagreel.plans.islands import find_tag_overlaps
from tagreel.sources.tables import Source, Tables, open_tables


def tag_cooccurrence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overlap count, overlap duration and video count for each pair of co-occurring tags.

    ``meetings`` counts overlaps between two tags' islands in the same video, excluding islands that only share an
    endpoint. Each pair of tags appears once, with ``tag_a < tag_b``.
    """
    overlaps = find_tag_overlaps(open_tables(spark, source))
    return overlaps.groupBy("tag_a", "tag_b").agg(
        count("*").alias("meetings"),
        F.sum("shared_ms").alias("together_ms"),
        F.max("shared_ms").alias("longest_ms"),
        count_distinct("video_id").alias("videos"),
    )


def face_object_overlaps(
    spark: SparkSession, source: Source, min_length_ms: int = SECOND_MS
) -> DataFrame:
    """Find the intervals in which a given face and a given object are both on screen, for product placement.

    Each class's detections are merged first, without widening, so the resulting intervals are maximal. Faces and
    objects are identified by their detector, not by the class dictionary.
    """
    tables = open_tables(spark, source)
    faces, objects = (
        filter_by_min_length(
            merge_intervals(
                get_valid_detections(tables, detector), ["video_id", "class_id"]
            ),
            min_length_ms,
        )
        for detector in ("face", "object")
    )
    return join_overlapping(faces, objects, ["video_id"], min_length_ms).select(
        "video_id",
        col("left.class_id").alias("face_class_id"),
        col("right.class_id").alias("object_class_id"),
        "begin_ms",
        "end_ms",
    )


def object_scene_context(spark: SparkSession, source: Source) -> DataFrame:
    """Match each object detection to the scene with the largest overlap, or to nulls if there is none.

    Ties are broken by the latest scene start, then by the smallest class id.
    """
    tables = open_tables(spark, source)
    objects = _distinct_intervals(tables, "object")
    scenes = _distinct_intervals(tables, "scene")
    return with_best_overlap(objects, scenes, ["video_id"], "class_id").select(
        "video_id",
        "class_id",
        col("begin_ms").alias("time_start"),
        col("end_ms").alias("time_end"),
        col("best.class_id").alias("scene_class_id"),
        col("best.begin_ms").alias("scene_start"),
        "best.overlap_ms",
    )


def scene_transitions(
    spark: SparkSession, source: Source, max_gap_ms: int = 8 * SECOND_MS
) -> DataFrame:
    """Compute counts and probabilities of transitions between scenes at most ``max_gap_ms`` apart.

    This supports placing an ad just before a target scene. Only consecutive scenes within a video are counted,
    and self-transitions are excluded.
    """
    scenes = _distinct_intervals(open_tables(spark, source), "scene")
    scene_pairs = with_previous(
        scenes, ["video_id"], ["begin_ms", "end_ms", "class_id"], ["class_id", "end_ms"]
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_class_id"))
    return (
        scene_pairs.filter(col("class_id") != col("previous.class_id"))
        .filter(col("begin_ms") - col("previous.end_ms") <= max_gap_ms)
        .groupBy(
            col("previous.class_id").alias("from_class_id"),
            col("class_id").alias("to_class_id"),
        )
        .agg(
            count("*").alias("transitions"), count_distinct("video_id").alias("videos")
        )
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def _distinct_intervals(tables: Tables, detector: str) -> DataFrame:
    return (
        get_valid_detections(tables, detector)
        .select("video_id", "class_id", "begin_ms", "end_ms")
        .distinct()
    )
