"""Jobs that aggregate tag appearances in videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    count,
    getbit,
    isnotnull,
    lit,
    struct,
    when,
)

from tagreel.functions.rows import nulls_last_sort_key
from tagreel.functions.times import DAY_MS, SECOND_MS, length_ms
from tagreel.operators.blocks import block_index
from tagreel.operators.intervals import merge_intervals
from tagreel.operators.ordered import exact_percentiles, with_row_numbers
from tagreel.plans.detections import detector_bit, has_image, get_tagged_detections
from tagreel.plans.islands import VIDEO_TAG_KEYS, islands, get_sightings
from tagreel.sources.schemas import DETECTORS
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, open_tables


def video_tag_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate unwidened detections per video and tag, taking the cover from the longest one with an image.

    ``detections`` includes duplicates, while ``intervals`` is a distinct count. Ties for the cover are broken by
    earliest start, then smallest image path.
    """
    intervals = (
        get_tagged_detections(open_tables(spark, source))
        .groupBy(*VIDEO_TAG_KEYS, "begin_ms", "end_ms")
        .agg(
            count("*").alias("detections"),
            bit_or(detector_bit()).alias("detectors"),
            F.min(when(has_image(), col("object_img"))).alias("image"),
        )
    )
    detectors = (
        when(getbit(bit_or("detectors"), lit(bit)) == 1, name)
        for bit, name in enumerate(DETECTORS)
    )
    cover = F.min(when(isnotnull("image"), struct(-length_ms(), "begin_ms", "image")))
    return intervals.groupBy(*VIDEO_TAG_KEYS).agg(
        F.sum("detections").alias("detections"),
        count("*").alias("intervals"),
        concat_ws(",", *detectors).alias("detectors"),
        F.min("begin_ms").alias("first_ms"),
        F.max("end_ms").alias("last_ms"),
        cover["image"].alias("cover_img"),
    )


def tag_islands(spark: SparkSession, source: Source) -> DataFrame:
    """Merge intermittent detections into numbered, continuous appearances, each with its first image.

    Detections up to 8 seconds apart form one island, with widened but unpadded bounds. There is no join to the
    catalogue, so unknown and unplayable videos are included.
    """
    sightings = get_sightings(open_tables(spark, source)).withColumns(
        {
            "detections": lit(1),
            "first": nulls_last_sort_key("begin_ms", "end_ms", "object_img"),
        }
    )
    merged = merge_intervals(
        sightings, VIDEO_TAG_KEYS, carry={"detections": F.sum, "first": F.min}
    )
    merged = materialize(
        merged.withColumn("first_img", col("first.object_img")).drop("first")
    )
    numbered = with_row_numbers(
        merged,
        VIDEO_TAG_KEYS,
        ["begin_ms"],
        block_index("begin_ms", DAY_MS),
        "island_no",
    )
    return numbered.select(
        *VIDEO_TAG_KEYS, "island_no", "begin_ms", "end_ms", "detections", "first_img"
    )


def island_length_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact appearance length percentiles per tag, and count appearances that can fit a 15 or 30 second ad.

    Percentiles are discrete: each is an observed length, with no interpolation.
    """
    lengths = islands(open_tables(spark, source)).select(
        "tag", length_ms().alias("length")
    )
    mean = (F.sum(col("length") * col("frequency")) / F.sum("frequency")).alias(
        "mean_ms"
    )
    ad_fit_counts = (
        F.sum(
            (col("length") >= seconds * SECOND_MS).cast("int") * col("frequency")
        ).alias(f"fit_{seconds}s")
        for seconds in (15, 30)
    )
    percentiles = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}
    summary = exact_percentiles(
        lengths, ["tag"], "length", percentiles, mean, *ad_fit_counts
    )
    return summary.select(
        "tag", col("n").alias("islands"), "mean_ms", *percentiles, "fit_15s", "fit_30s"
    )
