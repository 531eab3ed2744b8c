"""Validation and tagging of detections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from tagreel.operators.joins import join_lookup
from tagreel.plans.rules import STANDARD_CLASS_TYPES
from tagreel.sources.schemas import DETECTORS
from tagreel.sources.tables import Tables

# Rows that match on these columns are duplicates of one finding, regardless of image and write time.
FINDING_KEYS = ("detector", "video_id", "class_id", "time_start", "time_end")


def has_valid_times() -> Column:
    """Return whether ``0 <= time_start <= time_end``, or null if a time is missing."""
    return (col("time_start") >= 0) & (col("time_start") <= col("time_end"))


def has_invalid_times() -> Column:
    """Return whether a time is missing, negative or out of order."""
    return ~coalesce(has_valid_times(), lit(False))


def invalid_time_conditions() -> dict[str, Column]:
    """Return the condition for each kind of invalid time, keyed by name and in reporting order."""
    return {
        "null_time": isnull("time_start") | isnull("time_end"),
        "end_before_start": col("time_end") < col("time_start"),
        "negative_time": col("time_start") < 0,
    }


def has_image() -> Column:
    """Return whether ``object_img`` is neither null nor empty."""
    return isnotnull("object_img") & (col("object_img") != "")


def is_standard_class() -> Column:
    """Return whether ``class_type`` is one of the four standard types, by exact string match."""
    return col("class_type").isin(*STANDARD_CLASS_TYPES)


def detector_bit() -> Column:
    """Encode the row's detector as a bit flag, so that ``F.bit_or`` can aggregate detectors into a bitmask."""
    return coalesce(
        *(when(col("detector") == name, 1 << i) for i, name in enumerate(DETECTORS))
    )


def get_valid_detections(tables: Tables, *detectors: str) -> DataFrame:
    """Return detections with non-null ids and valid times, copying the times to ``begin_ms`` and ``end_ms``.

    If ``detectors`` are given, only their tables are scanned.
    """
    valid_df = tables.detections.filter(
        isnotnull("video_id") & isnotnull("class_id") & has_valid_times()
    )
    if detectors:
        valid_df = valid_df.filter(col("detector").isin(*detectors))
    return valid_df.withColumns(
        {"begin_ms": col("time_start"), "end_ms": col("time_end")}
    )


def get_standard_classes(tables: Tables) -> DataFrame:
    """Return class_id, class_type, parent and tag for standard classes with a non-null tag."""
    classes = tables.classes.filter(is_standard_class() & isnotnull("class2_name"))
    return classes.selectExpr(
        "class_id", "class_type", "class1_name AS parent", "class2_name AS tag"
    )


def get_tagged_detections(tables: Tables) -> DataFrame:
    """Return one row per valid detection and ``tag`` of its class, with that tag's minimum ``parent``."""
    tags = (
        get_standard_classes(tables)
        .groupBy("class_id", "tag")
        .agg(F.min("parent").alias("parent"))
    )
    return join_lookup(get_valid_detections(tables), tags, "class_id")


def get_video_classes(tables: Tables) -> DataFrame:
    """Return each video's distinct class ids as the sorted array ``class_ids``.

    The array size is bounded by the number of detector classes, regardless of video length.
    """
    pairs = (
        get_valid_detections(tables)
        .select("video_id", "class_id")
        .distinct()
        .repartition("video_id")
    )
    return pairs.groupBy("video_id").agg(
        sort_array(collect_list("class_id")).alias("class_ids")
    )
