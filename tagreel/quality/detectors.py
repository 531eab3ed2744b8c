"""Completeness, consistency and outlier checks for detector output."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from tagreel.functions.rows import first_matching_label
from tagreel.functions.times import length_ms
from tagreel.operators.blocks import BLOCK, is_first_copy, explode_into_blocks
from tagreel.operators.intervals import length_beyond, max_preceding_end
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import exact_percentiles
from tagreel.plans.detections import (
    FINDING_KEYS,
    detector_bit,
    get_tagged_detections,
    get_valid_detections,
)
from tagreel.plans.islands import VIDEO_TAG_KEYS
from tagreel.plans.rules import STANDARD_CLASS_TYPES
from tagreel.sources.schemas import DETECTORS
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables

DETECTOR_CLASS_KEY = ("detector", "class_id")
# Minimum sample size for a class's quartiles to be meaningful.
MIN_DETECTIONS = 20


def detector_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count each catalogued video's valid detections by detector, and list the detectors that have none.

    Recognition should be rerun for videos with ``missing_detectors``.
    """
    tables = open_tables(spark, source)
    count_columns = {detector: f"{detector}_rows" for detector in DETECTORS}
    video_stats = get_valid_detections(tables).groupBy("video_id")
    video_stats = video_stats.agg(
        *(
            count_if(col("detector") == detector).alias(column)
            for detector, column in count_columns.items()
        ),
        F.max("detected_at").alias("last_detected_at"),
    )
    missing = concat_ws(
        ",",
        *(
            when(col(column) == 0, detector)
            for detector, column in count_columns.items()
        ),
    )
    video_ids = tables.videos.select("video_id").dropna().distinct()
    return (
        video_ids.join(video_stats, "video_id", "left")
        .fillna(0, list(count_columns.values()))
        .select(
            "video_id",
            *count_columns.values(),
            missing.alias("missing_detectors"),
            "last_detected_at",
        )
    )


def detector_class_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find classes whose type doesn't match the detector that reports them, and count the affected detections.

    other_detector: the type belongs to another detector, so the published tag is probably wrong.
    misspelled_type: a standard type padded with whitespace or leading zeros, so it is silently treated as custom.
    no_type: the type is null, so the cut pipeline quarantines the detections.
    """
    tables = open_tables(spark, source)
    class_type = col("class_type")
    expected_detector = first_matching_label(
        {name: class_type == code for code, name in STANDARD_CLASS_TYPES.items()}
    )
    normalized_type = regexp_replace(class_type, r"\A\s*0*|\s+\z", "")
    problem = first_matching_label(
        {
            "other_detector": expected_detector != col("detector"),
            "misspelled_type": (normalized_type != class_type)
            & normalized_type.isin(*STANDARD_CLASS_TYPES),
            "no_type": class_type.isNull(),
        }
    )
    grouped = get_valid_detections(tables).groupBy("detector", "class_id")
    return (
        grouped.agg(
            count("*").alias("detections"), count_distinct("video_id").alias("videos")
        )
        .join(tables.classes.select("class_id", "class_type").distinct(), "class_id")
        .select(
            "detector",
            "class_id",
            "class_type",
            problem.alias("problem"),
            "detections",
            "videos",
        )
        .filter(isnotnull("problem"))
    )


def detector_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the temporal intersection over union (IoU) for each tag and pair of detectors.

    Only videos in which both detectors report the tag are included. A single pass computes the duration covered
    by each detector and by each pair's union; the intersection is the sum of the two durations minus the union.
    """
    pairs = list(combinations(DETECTORS, 2))
    groups = {
        "_or_".join(group): group for group in (*combinations(DETECTORS, 1), *pairs)
    }

    def incremental_coverage(group: tuple[str, ...]) -> Column:
        in_group = col("detector").isin(*group)
        return when(
            in_group & is_first_copy(),
            length_beyond(max_preceding_end([*VIDEO_TAG_KEYS, BLOCK], among=in_group)),
        )

    def compare_detectors(a: str, b: str) -> Column:
        union_ms = col(f"{a}_or_{b}")
        intersection_ms = col(a) + col(b) - union_ms
        detector_columns = lit(a).alias("detector_a"), lit(b).alias("detector_b")
        return struct(
            *detector_columns, intersection_ms.alias("both"), union_ms.alias("either")
        )

    detections = get_tagged_detections(open_tables(spark, source))
    detector_counts = detections.groupBy(*VIDEO_TAG_KEYS).agg(
        bit_count(bit_or(detector_bit())).alias("detectors")
    )
    shared = join_lookup(
        detections,
        materialize(detector_counts.filter(col("detectors") > 1)),
        VIDEO_TAG_KEYS,
        "left_semi",
    )
    intervals = shared.groupBy(*VIDEO_TAG_KEYS, "detector", "begin_ms").agg(
        F.max("end_ms").alias("end_ms")
    )
    coverage = (
        explode_into_blocks(intervals)
        .withColumns(
            {name: incremental_coverage(group) for name, group in groups.items()}
        )
        .groupBy(*VIDEO_TAG_KEYS)
        .agg(*(F.sum(name).alias(name) for name in groups))
    )
    return (
        coverage.select(
            "tag", inline(array(*(compare_detectors(a, b) for a, b in pairs)))
        )
        .filter(isnotnull("both"))
        .groupBy("tag", "detector_a", "detector_b")
        .agg(
            count("*").alias("videos"),
            F.sum("both").alias("both_ms"),
            F.sum("either").alias("either_ms"),
        )
        .withColumn("agreement", try_divide("both_ms", "either_ms"))
    )


def detection_length_outliers(
    spark: SparkSession, source: Source, min_findings: int = MIN_DETECTIONS
) -> DataFrame:
    """Return distinct detections longer than Q3 + 3 * IQR, which suggests a stuck tracker.

    Exact quartiles are computed per detector and class. Groups with fewer than ``min_findings`` distinct
    detections are skipped.
    """
    tables = open_tables(spark, source)
    limits = materialize(compute_length_limits(tables, min_findings))
    outliers = join_lookup(
        _detection_lengths(tables), limits, DETECTOR_CLASS_KEY
    ).filter(col("length_ms") > col("limit_ms"))
    return outliers.select(*FINDING_KEYS, "length_ms", "limit_ms").distinct()


def compute_length_limits(
    tables: Tables, min_findings: int = MIN_DETECTIONS
) -> DataFrame:
    """Compute the outlier threshold ``limit_ms`` for each detector and class with enough distinct detections."""
    return (
        exact_percentiles(
            _detection_lengths(tables).distinct(),
            DETECTOR_CLASS_KEY,
            "length_ms",
            {"q1": 25, "q3": 75},
        )
        .filter(col("n") >= min_findings)
        .select(
            *DETECTOR_CLASS_KEY,
            (col("q3") + 3 * (col("q3") - col("q1"))).alias("limit_ms"),
        )
    )


def _detection_lengths(tables: Tables) -> DataFrame:
    return get_valid_detections(tables).select(
        *FINDING_KEYS, length_ms().alias("length_ms")
    )
