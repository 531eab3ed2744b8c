"""Approximate aggregations using bounded-size sketches, for frequently monitored metrics."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from tagreel.functions.times import length_ms, utc_date
from tagreel.plans.detections import get_tagged_detections, get_valid_detections
from tagreel.sources.storage import materialize, resolve_output_folder, write_table
from tagreel.sources.tables import Source, open_tables

# HyperLogLog sketches with 2 ** 13 registers use at most 8 KB and have a standard error of about 1.2%.
REACH_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Per-partition frequent-item sketches are merged in this many groups, so that no single task merges them all.
SKETCH_GROUPS = 1024


def approx_tag_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each tag's distinct video count, per UTC month and cumulatively.

    The monthly sketches are written to ``<output>/reach_sketches``; see ``estimate_reach_from_sketches``.
    """
    monthly = (
        get_tagged_detections(open_tables(spark, source))
        .groupBy("tag", trunc(utc_date("detected_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("detections"),
            hll_sketch_agg("video_id", REACH_SKETCH_BITS).alias("sketch"),
        )
    )
    return estimate_reach_from_sketches(
        write_table(monthly, f"{resolve_output_folder(spark, output)}/reach_sketches")
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative reach from stored sketches (one per tag and month) without reading detections."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("tag").orderBy("month_start")
    )
    return sketches.select(
        "tag",
        "month_start",
        "detections",
        hll_sketch_estimate("sketch").alias("videos"),
        hll_sketch_estimate(cumulative_sketch).alias("videos_to_date"),
    )


def approx_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 detection length per detector and UTC week, to monitor drift.

    Weeks start on Monday. ``detections`` and ``max_ms`` are exact, and each estimate is an observed length.
    """
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantiles = percentile_approx(
        length_ms(), list(probabilities.values()), QUANTILE_ACCURACY
    )
    detections = get_valid_detections(open_tables(spark, source))
    return detections.groupBy(
        "detector", trunc(utc_date("detected_at"), "week").alias("week_start")
    ).agg(
        count("*").alias("detections"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max(length_ms()).alias("max_ms"),
    )


def approx_placeholder_images(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find images that account for at least ``min_share`` of the non-null image values, in a single scan.

    Nearly all values are unique, so exact counts would shuffle the whole column. Frequent-item sketches
    shuffle far less. The error in their summed counts is under a quarter of ``min_share``, so every value
    that meets the threshold is returned, and none below half the threshold is.
    """
    max_items = math.ceil(20 / min_share)
    images = open_tables(spark, source).detections.filter(isnotnull("object_img"))
    sketches = materialize(
        images.select(
            "object_img", (spark_partition_id() % SKETCH_GROUPS).alias("sketch_group")
        )
        .groupBy("sketch_group")
        .agg(
            count("*").alias("images"),
            expr(f"approx_top_k(object_img, {max_items}, {max_items})").alias(
                "frequent"
            ),
        )
    )
    return (
        sketches.select(inline("frequent"))
        .groupBy(col("item").alias("object_img"))
        .agg(F.sum("count").alias("uses"))
        .filter(
            col("uses") >= 0.75 * min_share * sketches.select(F.sum("images")).scalar()
        )
    )
