"""Ad schedules that enforce a minimum gap between consecutive ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tagreel.functions.times import MINUTE_MS, length_ms
from tagreel.operators.spacing import (
    first_that_fit,
    longest_in_total,
    select_spaced_intervals,
)
from tagreel.plans.catalogue import filter_playable
from tagreel.plans.islands import islands
from tagreel.sources.storage import materialize, resolve_output_folder, write_table
from tagreel.sources.tables import Source, open_tables


def spaced_ad_slots(
    spark: SparkSession, source: Source, gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Greedily select each playable video's appearances in playback order, keeping a minimum gap between them.

    Ties on start time go to the longest appearance, then the smallest tag. Skipped appearances don't block
    later ones. See ``best_slot_schedule`` for the ad time that an optimal schedule achieves.
    """
    tables = open_tables(spark, source)
    return _as_slots(
        select_spaced_intervals(
            filter_playable(islands(tables), tables),
            ["video_id"],
            gap_ms,
            first_that_fit,
        )
    )


def best_slot_schedule(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    gap_ms: int = MINUTE_MS,
) -> DataFrame:
    """Compute the maximum total ad time per playable video and the fewest slots that achieve it.

    One optimal schedule per video is written to ``<output>/schedules``.
    """
    tables = open_tables(spark, source)
    candidates_df = materialize(filter_playable(islands(tables), tables))
    selected_df = _as_slots(
        select_spaced_intervals(candidates_df, ["video_id"], gap_ms, longest_in_total)
    )
    schedules_df = write_table(
        selected_df, f"{resolve_output_folder(spark, output)}/schedules"
    )
    totals_df = schedules_df.groupBy("video_id").agg(
        F.sum(length_ms()).alias("best_ms"), count("*").alias("slots")
    )
    return (
        candidates_df.groupBy("video_id")
        .agg(count("*").alias("islands"))
        .join(totals_df, "video_id")
    )


def _as_slots(selected_df: DataFrame) -> DataFrame:
    return selected_df.select(
        "video_id", col("pick_no").alias("slot_no"), "tag", "begin_ms", "end_ms"
    )
