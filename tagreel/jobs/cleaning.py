"""Generate cuts after cleaning the data issues identified by the quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tagreel.functions.rows import nulls_last_sort_key
from tagreel.jobs.cutting import publish
from tagreel.operators.intervals import merge_intervals
from tagreel.operators.joins import join_lookup
from tagreel.plans.cuts import CUT_COLUMNS, cut_each_appearance, tag_document
from tagreel.plans.detections import has_image, has_valid_times
from tagreel.plans.islands import VIDEO_TAG_KEYS, get_sightings
from tagreel.plans.rules import MAX_END_RULES, MAX_VIDEOS_PER_IMAGE
from tagreel.quality.detectors import compute_length_limits
from tagreel.quality.lookups import tag_spelling_variants
from tagreel.session import run_concurrently
from tagreel.sources.schemas import CUT_INPUTS
from tagreel.sources.sinks import Sink
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables


def clean_and_cut(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    target: Sink | None = None,
) -> DataFrame:
    """Trim overlong detections, normalize tag spellings and drop placeholder images, then publish one cut per appearance.

    Unlike ``cut_per_tag``, each cut ends at the maximum end time of its detections, so no screen time is lost,
    and uses their first non-null image. ``trimmed`` flags cuts that contain a trimmed detection. The source
    is not modified; the target and the quarantine are the same as in ``cut_per_tag``.
    """
    tables = clean_tables(open_tables(spark, source).checked(*CUT_INPUTS).snapshot())
    sort_key = nulls_last_sort_key("begin_ms", "end_ms", "object_img", "parent")
    sort_cols = {
        "shown": when(isnotnull("object_img"), sort_key),
        "blank": when(isnull("object_img"), sort_key),
    }
    sightings = get_sightings(tables).withColumns(sort_cols)
    merged = merge_intervals(
        sightings, VIDEO_TAG_KEYS, {"shown": F.min, "blank": F.min, "trimmed": F.max}
    )
    parent = least(*sort_cols)["parent"].alias("parent")
    merged = merged.select(
        *VIDEO_TAG_KEYS, "begin_ms", "end_ms", parent, "shown.object_img", "trimmed"
    )
    cuts = cut_each_appearance(merged, tables, MAX_END_RULES)
    return publish(lambda: cuts, tag_document(), tables, output, target).select(
        *CUT_COLUMNS, "trimmed", "doc"
    )


def clean_tables(tables: Tables) -> Tables:
    """Apply all three cleaning steps, each evaluated on the raw rows, and add a ``trimmed`` flag to the detections."""
    limits, spellings, placeholders = run_concurrently(
        tables.spark,
        lambda: materialize(compute_length_limits(tables)),
        lambda: materialize(
            tag_spelling_variants(tables.spark, tables).select("tag", "preferred_tag")
        ),
        lambda: materialize(find_placeholder_images(tables)),
    )
    duration_ms = when(
        isnotnull("video_id") & has_valid_times(), col("time_end") - col("time_start")
    )
    is_too_long = coalesce(duration_ms > col("limit_ms"), lit(False))
    cleaned_cols = {
        "time_end": when(is_too_long, col("time_start") + col("limit_ms")).otherwise(
            col("time_end")
        ),
        "object_img": when(has_image() & isnull("videos"), col("object_img")),
        "trimmed": is_too_long,
    }
    detections = join_lookup(
        tables.detections, limits, ["detector", "class_id"], "left"
    )
    detections = join_lookup(
        detections, placeholders, "object_img", "left"
    ).withColumns(cleaned_cols)
    classes = join_lookup(
        tables.classes,
        spellings.toDF("class2_name", "preferred_tag"),
        "class2_name",
        "left",
    )
    classes = classes.withColumn(
        "class2_name", coalesce("preferred_tag", "class2_name")
    )
    # Materialize so this lookup is broadcast: the planner overestimates join sizes and would shuffle all detections.
    classes = materialize(classes.drop("preferred_tag"))
    return tables.with_detections(detections.drop("limit_ms", "videos")).with_classes(
        classes
    )


def find_placeholder_images(tables: Tables) -> DataFrame:
    """Return each ``object_img`` found in more than ``MAX_VIDEOS_PER_IMAGE`` videos, with its ``videos`` count.

    Nearly all images occur once. Counting rows by a short hash filters those out without shuffling the full
    strings; the remaining candidates are then counted exactly.
    """
    images = tables.detections.filter(has_image()).select(
        "object_img", "video_id", F.hash("object_img").alias("digest")
    )
    frequent_hashes = (
        images.groupBy("digest").count().filter(col("count") > MAX_VIDEOS_PER_IMAGE)
    )
    candidates = join_lookup(
        images, materialize(frequent_hashes.select("digest")), "digest", "left_semi"
    )
    video_counts = candidates.groupBy("object_img").agg(
        count_distinct("video_id").alias("videos")
    )
    return video_counts.filter(col("videos") > MAX_VIDEOS_PER_IMAGE)
