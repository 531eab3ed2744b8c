"""Detect videos that share footage, to avoid offering the same inventory twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    struct,
    when,
)

from tagreel.operators.blocks import BLOCK_MS
from tagreel.operators.graphs import add_reverse_edges, connected_components
from tagreel.operators.joins import join_lookup, join_overlapping
from tagreel.operators.ordered import top_n_per_key
from tagreel.operators.sets import find_similar_sets
from tagreel.plans.detections import (
    FINDING_KEYS,
    has_image,
    has_valid_times,
    get_valid_detections,
    get_video_classes,
)
from tagreel.plans.rules import MAX_VIDEOS_PER_IMAGE
from tagreel.sources.storage import materialize, resolve_output_folder, write_table
from tagreel.sources.tables import Source, Tables, open_tables


def near_duplicate_videos(
    spark: SparkSession, source: Source, threshold: float = 0.8, min_classes: int = 10
) -> DataFrame:
    """Find re-uploads: pairs of videos with nearly identical sets of detected classes.

    ``similarity`` is the Jaccard similarity of the two class sets. Videos with fewer than ``min_classes``
    classes are excluded, since small sets can match by chance. Reported values are exact, but there is a
    small chance of missing a pair; see ``find_similar_sets``.
    """
    class_sets = get_video_classes(open_tables(spark, source)).filter(
        array_size("class_ids") >= min_classes
    )
    pairs = find_similar_sets(class_sets.toDF("id", "items"), threshold)
    return pairs.toDF("video_a", "video_b", "shared_classes", "similarity")


def shared_footage_groups(
    spark: SparkSession,
    source: Source,
    max_videos_per_image: int = MAX_VIDEOS_PER_IMAGE,
) -> DataFrame:
    """Group videos into connected components linked by shared still images.

    Placeholder images are ignored. ``group_id`` is the smallest video id in the group.
    """
    image_pairs = _get_shared_image_pairs(
        open_tables(spark, source), max_videos_per_image
    )
    edges = materialize(
        image_pairs.select(
            col("a.video_id").alias("src"), col("b.video_id").alias("dst")
        ).distinct()
    )

    components = materialize(connected_components(edges))
    groups = components.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    degrees = (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(count("*").alias("neighbours"))
    )
    grouped = join_lookup(components, groups, "label").join(degrees, "node")
    return grouped.select(
        col("node").alias("video_id"), "group_id", "group_size", "neighbours"
    )


def shared_footage_spans(
    spark: SparkSession,
    source: Source,
    min_stills: int = 3,
    max_videos_per_image: int = MAX_VIDEOS_PER_IMAGE,
) -> DataFrame:
    """Locate the footage shared by each pair of videos, so its slots can be sold in only one of them.

    Reused footage keeps its timing, so its stills have a constant offset, ``shift_ms``, from ``video_a`` to
    ``video_b``. Returns one row per pair and offset with at least ``min_stills`` stills; ``begin_ms`` and ``end_ms``
    bound those stills in ``video_a``. A re-upload spans the whole video, while a preview spans a short interval.
    """
    shift = col("b.begin_ms") - col("a.begin_ms")
    return (
        _get_shared_image_pairs(open_tables(spark, source), max_videos_per_image)
        .filter(shift.isNotNull())
        .groupBy(
            col("a.video_id").alias("video_a"),
            col("b.video_id").alias("video_b"),
            shift.alias("shift_ms"),
        )
        .agg(
            F.min("a.begin_ms").alias("begin_ms"),
            F.max("a.begin_ms").alias("end_ms"),
            count("*").alias("stills"),
        )
        .filter(col("stills") >= min_stills)
    )


def fill_from_shared_footage(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Recover missed detections by propagating detections between videos that share footage.

    Each span from ``shared_footage_spans`` applies in both directions: a detection fully contained in one video's
    span is time-shifted to become a candidate for the other. A candidate is dropped if it overlaps or touches an
    existing detection with the same detector and class. The rest are written to ``<output>/borrowed``, with their
    source video count (``lenders``) and smallest source video id (``lender_id``). Propagation is not transitive.
    """
    tables = open_tables(spark, source)
    spans = materialize(shared_footage_spans(spark, tables))
    directed_spans = spans.selectExpr(
        "video_a AS video_id", "video_b AS borrower", "shift_ms", "begin_ms", "end_ms"
    ).union(
        spans.selectExpr(
            "video_b",
            "video_a",
            "-shift_ms",
            "begin_ms + shift_ms",
            "end_ms + shift_ms",
        )
    )
    join_keys = ["detector", "video_id", "class_id"]
    detections = join_lookup(
        get_valid_detections(tables),
        directed_spans.select("video_id").distinct(),
        "video_id",
        "left_semi",
    )
    detections = materialize(
        detections.select(*join_keys, "begin_ms", "end_ms").distinct()
    )

    is_within_span = (col("begin_ms") == col("left.begin_ms")) & (
        col("end_ms") == col("left.end_ms")
    )
    shifted_bounds = (
        (col(bound) + col("right.shift_ms")).alias(bound)
        for bound in ("begin_ms", "end_ms")
    )
    candidates = materialize(
        join_overlapping(detections, directed_spans, ["video_id"], 0, BLOCK_MS)
        .filter(is_within_span)
        .withColumnRenamed("video_id", "lender")
        .groupBy(
            "left.detector",
            col("right.borrower").alias("video_id"),
            "left.class_id",
            *shifted_bounds,
        )
        .agg(
            count_distinct("lender").alias("lenders"),
            F.min("lender").alias("lender_id"),
        )
    )
    conflicts = join_overlapping(candidates, detections, join_keys, 0, BLOCK_MS).select(
        *join_keys, "left.begin_ms", "left.end_ms"
    )
    propagated = candidates.join(conflicts, conflicts.columns, "left_anti").toDF(
        *FINDING_KEYS, "lenders", "lender_id"
    )
    return write_table(propagated, f"{resolve_output_folder(spark, output)}/borrowed")


def _get_shared_image_pairs(tables: Tables, max_videos: int) -> DataFrame:
    """Return one row per image and pair of videos sharing it, skipping images in more than ``max_videos`` videos.

    Structs ``a`` and ``b`` each hold a ``video_id`` and the ``begin_ms`` of the image's first occurrence, if known.
    """
    first_occurrences = (
        tables.detections.filter(isnotnull("video_id") & has_image())
        .groupBy("object_img", "video_id")
        .agg(F.min(when(has_valid_times(), col("time_start"))).alias("begin_ms"))
    )
    # Collecting max_videos + 1 videos per image is enough to identify a placeholder.
    shared_images = (
        top_n_per_key(first_occurrences, ["object_img"], ["video_id"], max_videos + 1)
        .groupBy("object_img")
        .agg(collect_list(struct("video_id", "begin_ms")).alias("videos"))
        .filter(array_size("videos").between(2, max_videos))
    )
    pairs = shared_images.select(explode("videos").alias("a"), "videos").select(
        "a", explode("videos").alias("b")
    )
    return pairs.filter(col("a.video_id") < col("b.video_id"))
