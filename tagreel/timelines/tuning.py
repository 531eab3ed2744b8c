"""What-if analysis for evaluating alternative merge rules before adopting them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tagreel.functions.times import SECOND_MS, length_ms
from tagreel.operators.blocks import (
    BLOCK,
    block_index,
    spans_blocks,
    explode_into_blocks,
)
from tagreel.operators.intervals import (
    merge_equal_begins,
    merge_intervals,
    max_preceding_end,
    pad_intervals,
)
from tagreel.plans.detections import get_tagged_detections
from tagreel.plans.islands import VIDEO_TAG_KEYS, compute_island_totals
from tagreel.plans.rules import LAST_END_RULES, MAX_END_RULES
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables

TRIAL_MARGINS_MS = (0, 1000, 2000, 4000, 8000, 16000)


def end_rule_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Find the video and tag pairs that lose screen time when merging keeps the last end instead of the maximum.

    Each row has the island count and total duration under both rules, and the difference in duration as ``lost_ms``.
    """
    tables = open_tables(spark, source)
    max_end_totals = compute_island_totals(tables, MAX_END_RULES).toDF(
        *VIDEO_TAG_KEYS, "islands_max", "covered_max_ms"
    )
    last_end_totals = compute_island_totals(tables, LAST_END_RULES).toDF(
        *VIDEO_TAG_KEYS, "islands_last", "covered_last_ms"
    )
    return (
        max_end_totals.join(last_end_totals, list(VIDEO_TAG_KEYS))
        .withColumn("lost_ms", col("covered_max_ms") - col("covered_last_ms"))
        .filter(col("lost_ms") > 0)
        .select(
            *VIDEO_TAG_KEYS,
            "islands_max",
            "islands_last",
            "covered_max_ms",
            "covered_last_ms",
            "lost_ms"
        )
    )


def widening_sweep(
    spark: SparkSession, source: Source, margins_ms: Sequence[int] = TRIAL_MARGINS_MS
) -> DataFrame:
    """Compare island counts and durations per tag across widening margins.

    All margins share the same shuffles. Islands contained in one block are pre-aggregated locally;
    only the few that span blocks remain as individual rows, to be merged across block boundaries.
    """
    group_keys = ["margin_ms", "tag"]
    metrics = {
        "islands": lit(1),
        "covered_ms": length_ms(),
        "longest_ms": length_ms(),
        "short_islands": (length_ms() < SECOND_MS).cast("int"),
    }
    agg_exprs = [
        (F.max if name == "longest_ms" else F.sum)(name).alias(name) for name in metrics
    ]

    block_islands = _islands_in_blocks(
        open_tables(spark, source), sorted(set(margins_ms))
    )
    cross_block_interval = when(
        spans_blocks(), struct("video_id", "begin_ms", "end_ms")
    ).alias("unfinished")
    partial_aggs = materialize(
        block_islands.withColumns(metrics)
        .groupBy(*group_keys, cross_block_interval)
        .agg(*agg_exprs)
    )
    single_block = partial_aggs.filter(isnull("unfinished")).select(
        *group_keys, *metrics
    )
    cross_block = partial_aggs.filter(isnotnull("unfinished")).select(
        *group_keys, "unfinished.*"
    )
    cross_block = (
        merge_intervals(cross_block, [*group_keys, "video_id"])
        .withColumns(metrics)
        .select(*group_keys, *metrics)
    )
    return single_block.union(cross_block).groupBy(*group_keys).agg(*agg_exprs)


def _islands_in_blocks(tables: Tables, margins_ms: Sequence[int]) -> DataFrame:
    """Compute the equivalent of ``merge_in_blocks`` for every ``margin_ms`` in one pass over each block's detections."""
    block_window = Window.partitionBy(*VIDEO_TAG_KEYS, BLOCK).orderBy("begin_ms")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    window_columns = {
        "reach_before": max_preceding_end([*VIDEO_TAG_KEYS, BLOCK]),
        "reach": F.max("end_ms").over(running_window),
        "next_begin": lead("begin_ms").over(block_window),
    }

    def is_island_boundary(gap: Column, margin_ms: int) -> Column:
        return gap.isNull() | (gap > 2 * margin_ms)

    def build_island_state(margin_ms: int) -> Column:
        is_island_start = is_island_boundary(
            col("begin_ms") - col("reach_before"), margin_ms
        )
        return struct(
            lit(margin_ms).alias("margin_ms"),
            F.max(when(is_island_start, col("begin_ms")))
            .over(running_window)
            .alias("begin_ms"),
            is_island_boundary(col("next_begin") - col("reach"), margin_ms).alias(
                "closes"
            ),
        )

    block_detections = explode_into_blocks(
        get_tagged_detections(tables), margin_ms=max(margins_ms)
    )
    islands = (
        merge_equal_begins(block_detections, VIDEO_TAG_KEYS)
        .withColumns(window_columns)
        .withColumn("by_margin", array(*map(build_island_state, margins_ms)))
        .select(
            *VIDEO_TAG_KEYS, BLOCK, inline("by_margin"), col("reach").alias("end_ms")
        )
        .filter("closes")
    )
    return pad_intervals(islands, col("margin_ms")).filter(
        col(BLOCK).between(block_index("begin_ms"), block_index("end_ms"))
    )
