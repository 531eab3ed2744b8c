"""Islands: the continuous intervals during which a tag appears in a video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagreel.functions.times import length_ms
from tagreel.operators.blocks import explode_into_blocks
from tagreel.operators.intervals import (
    chain_intervals,
    island_count,
    island_duration,
    merge_in_blocks,
    merge_intervals,
    pad_intervals,
)
from tagreel.operators.joins import join_overlapping
from tagreel.operators.partitions import materialize_if_large
from tagreel.operators.sweep import sweep_points
from tagreel.plans.detections import get_tagged_detections
from tagreel.plans.rules import MAX_END_RULES, CutRules
from tagreel.sources.tables import Tables

VIDEO_TAG_KEYS = ("video_id", "tag")


def get_sightings(tables: Tables, rules: CutRules = MAX_END_RULES) -> DataFrame:
    """Return tagged detections with ``begin_ms`` and ``end_ms`` padded by ``rules.widen_ms``, ready for merging."""
    return pad_intervals(get_tagged_detections(tables), rules.widen_ms)


def islands(tables: Tables, rules: CutRules = MAX_END_RULES) -> DataFrame:
    """The merged sightings: video_id, tag, begin_ms and end_ms. Islands of one video and tag never touch."""
    merge_func = merge_intervals if rules.end_rule == "max" else chain_intervals
    return merge_func(get_sightings(tables, rules), VIDEO_TAG_KEYS)


def compute_island_totals(tables: Tables, rules: CutRules = MAX_END_RULES) -> DataFrame:
    """Compute the number of ``islands`` and their total duration ``total_ms`` per video and tag."""
    if rules.end_rule == "max":
        intervals = merge_in_blocks(get_sightings(tables, rules), VIDEO_TAG_KEYS)
        count = island_count()
        duration = island_duration()
    else:
        intervals = islands(tables, rules)
        count = F.count("*")
        duration = F.sum(length_ms())
    return intervals.groupBy(*VIDEO_TAG_KEYS).agg(
        count.alias("islands"), duration.alias("total_ms")
    )


def island_points(tables: Tables, rules: CutRules = MAX_END_RULES) -> DataFrame:
    """Return the positions in each video where an island begins or ends, in the format of ``sweep_points``."""
    if rules.end_rule == "max":
        return sweep_points(
            materialize_if_large(
                merge_in_blocks(get_sightings(tables, rules), VIDEO_TAG_KEYS)
            ),
            ["video_id"],
        )
    return sweep_points(
        explode_into_blocks(materialize_if_large(islands(tables, rules))), ["video_id"]
    )


def find_tag_overlaps(tables: Tables) -> DataFrame:
    """One row per two islands of a video that overlap: video_id, tag_a before tag_b, and shared_ms."""
    islands_df = islands(tables)
    pairs = join_overlapping(islands_df, islands_df, ["video_id"]).filter(
        col("left.tag") < col("right.tag")
    )
    return pairs.select(
        "video_id",
        col("left.tag").alias("tag_a"),
        col("right.tag").alias("tag_b"),
        length_ms().alias("shared_ms"),
    )
