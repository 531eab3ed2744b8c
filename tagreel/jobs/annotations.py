"""The denormalized annotation table for SQL users: detections joined with tag and video metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagreel.operators.joins import join_lookup
from tagreel.plans.catalogue import get_playable_entries
from tagreel.plans.detections import is_standard_class
from tagreel.sources.tables import Source, open_tables

# Maps each of the annotation table's twelve columns to its source column.
ANNOTATION_COLUMNS = {
    "video_id": "video_id",
    "media_name": "video_name",
    "ad_seat_b_time": "time_start",
    "ad_seat_e_time": "time_end",
    "drama_name": "category",
    "drama_type_name": "classify",
    "media_area_name": "area",
    "media_release_date": "release_time",
    "class2_name": "class1_name",
    "class_type_id": "class_type",
    "class3_name": "class2_name",
    "ad_seat_img": "object_img",
}


def annotate(detections: DataFrame, classes: DataFrame, videos: DataFrame) -> DataFrame:
    """Join detections to the class dictionary and video catalogue, returning one row per matching combination."""
    joined = join_lookup(
        join_lookup(detections, classes, "class_id"), videos, "video_id"
    )
    return joined.select(
        *(
            col(source_col).alias(name)
            for name, source_col in ANNOTATION_COLUMNS.items()
        )
    )


def all_annotations(spark: SparkSession, source: Source) -> DataFrame:
    """Build the unfiltered annotation table, including custom classes and videos awaiting conversion.

    Also registers the result as the temporary view ``all_annotations``.
    """
    tables = open_tables(spark, source)
    annotations = annotate(tables.detections, tables.classes, tables.videos)
    annotations.createOrReplaceTempView("all_annotations")
    return annotations


def playable_annotations(spark: SparkSession, source: Source) -> DataFrame:
    """Build the annotation table, excluding custom classes and unplayable videos. Times are not validated.

    Also registers the result as the temporary view ``playable_annotations``.
    """
    tables = open_tables(spark, source)
    annotations = annotate(
        tables.detections,
        tables.classes.filter(is_standard_class()),
        get_playable_entries(tables),
    )
    annotations.createOrReplaceTempView("playable_annotations")
    return annotations
