"""Split each video into slices wherever a tag appears or disappears."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagreel.functions.documents import format_time_label
from tagreel.functions.times import length_ms
from tagreel.operators.intervals import filter_by_min_length, pad_intervals
from tagreel.operators.sweep import slices_between, with_next_point
from tagreel.plans.islands import island_points
from tagreel.plans.rules import LAST_END_RULES, CutRules
from tagreel.sources.tables import Source, open_tables


def timeline_points(spark: SparkSession, source: Source) -> DataFrame:
    """List each video's island boundary points, each with the active tag count after it and the next point.

    ``opened`` and ``closed`` count the islands that begin and end at a point. These are the boundaries at which
    ``cut_per_video`` slices, in a form that a player can render.
    """
    return with_next_point(island_points(open_tables(spark, source)), ["video_id"])


def slices_min_length(
    spark: SparkSession, source: Source, rules: CutRules = LAST_END_RULES
) -> DataFrame:
    """Slice each video and filter by minimum length before padding, since padded slices would always pass.

    Slices that are too short are dropped, not merged into an adjacent slice. ``slice_begin`` and ``slice_end``
    are unpadded; ``time_label`` and ``padded_ms`` are the values that the slice's document would contain.
    """
    slices = slices_between(
        island_points(open_tables(spark, source), rules), ["video_id"]
    )
    slices = slices.withColumns(
        {"slice_begin": col("begin_ms"), "slice_end": col("end_ms")}
    )
    return pad_intervals(
        filter_by_min_length(slices, rules.min_length_ms), rules.pad_ms
    ).select(
        "video_id",
        "slice_begin",
        "slice_end",
        col("active").alias("tag_count"),
        format_time_label().alias("time_label"),
        length_ms().alias("padded_ms"),
    )
