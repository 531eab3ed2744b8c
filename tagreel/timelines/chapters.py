"""Segment videos into chapters: time ranges with a mostly stable set of faces and scenes.

The optimal segmentation is found by dynamic programming, which is sequential. To parallelize it, a long video is
first partitioned into passages that are segmented independently. The approximation error is bounded:

- Consecutive minutes with the same classes are collapsed into a *run*, since no optimal segmentation splits them.
- Two adjacent runs differ, so they cost at least 1/2 if they share a chapter. Any segmentation of n runs
  therefore costs at least n / 4.
- A forced boundary adds at most one chapter's penalty. With one after every ``4 * penalty / tolerance`` runs,
  the relative error of the total cost is at most that tolerance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    when,
)

from tagreel.functions.times import MINUTE_MS
from tagreel.operators.blocks import block_index
from tagreel.operators.ordered import (
    with_previous,
    with_row_numbers,
    with_running_totals,
)
from tagreel.plans.detections import get_valid_detections
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, open_tables

BLOCK_MINUTES = 4096
_CHAPTER_SCHEMA = "video_id bigint, first_minute bigint, last_minute bigint, minute_count bigint, cost double"


def video_chapters(
    spark: SparkSession, source: Source, penalty: float = 4.0, tolerance: float = 0.01
) -> DataFrame:
    """Split each video into chapters with stable faces and scenes, so that a sponsor can buy a whole chapter.

    Only minutes in which a detection starts are included. A chapter of n minutes has a ``cost`` of ``penalty`` plus
    ``c * (1 - c / n)`` for each class present in c of those minutes. Each video's total cost is within a relative
    ``tolerance`` of the optimum.
    """
    if penalty < 0.5 or tolerance <= 0:
        raise ValueError(
            "The penalty must be at least 0.5, and the tolerance positive."
        )

    def split_into_chapters(passage: pa.Table) -> pa.Table:
        runs = passage.sort_by("first_minute").combine_chunks()
        lengths = runs["minute_count"].to_numpy()
        classes = runs["classes"].chunk(0)
        encoded_classes = classes.flatten().dictionary_encode()
        run_indices = classes.value_parent_indices().to_numpy()
        # Prefix sums: row i holds, per class, the number of minutes before run i that contain it.
        counts = np.zeros((len(runs) + 1, len(encoded_classes.dictionary)))
        counts[run_indices + 1, encoded_classes.indices] = lengths[run_indices]
        counts = counts.cumsum(axis=0)
        cum_minutes = np.append(0, lengths.cumsum())
        totals = counts.sum(axis=1)
        gram = counts @ counts.T

        min_cost = np.zeros(len(counts))
        chapter_cost = np.zeros(len(counts))
        best_start = np.zeros(len(counts), int)
        for stop in range(1, len(counts)):
            sum_squares = (
                gram[stop, stop] - 2 * gram[stop, :stop] + gram.diagonal()[:stop]
            )
            costs = (
                penalty
                + totals[stop]
                - totals[:stop]
                - sum_squares / (cum_minutes[stop] - cum_minutes[:stop])
            )
            best_start[stop] = np.argmin(min_cost[:stop] + costs)
            chapter_cost[stop] = costs[best_start[stop]]
            min_cost[stop] = min_cost[best_start[stop]] + chapter_cost[stop]
        stops = [len(runs)]
        while best_start[stops[-1]]:
            stops.append(best_start[stops[-1]])
        first_runs = runs.take(best_start[stops])
        last_runs = runs.take(np.array(stops) - 1)
        return pa.table(
            {
                "video_id": first_runs["video_id"],
                "first_minute": first_runs["first_minute"],
                "last_minute": last_runs["last_minute"],
                "minute_count": cum_minutes[stops] - cum_minutes[best_start[stops]],
                "cost": chapter_cost[stops],
            }
        )

    runs = _build_minute_runs(
        get_valid_detections(open_tables(spark, source), "face", "scene")
    )
    passages = runs.withColumn(
        "passage", floor(col("run_no") / math.ceil(4 * penalty / tolerance))
    )
    chapters = materialize(
        passages.groupBy("video_id", "passage").applyInArrow(
            split_into_chapters, _CHAPTER_SCHEMA
        )
    )
    block = block_index("first_minute", BLOCK_MINUTES)
    numbered = with_row_numbers(
        chapters, ["video_id"], ["first_minute"], block, "chapter_no"
    )
    return numbered.select("video_id", "chapter_no", *chapters.columns[1:])


def _build_minute_runs(detections: DataFrame) -> DataFrame:
    """Run-length encode each video's detection start minutes by ``classes``, numbering the runs from 0."""
    minute = call_function("div", "begin_ms", lit(MINUTE_MS)).alias("minute")
    minute_classes = (
        detections.select("video_id", minute, "class_id")
        .distinct()
        .repartition("video_id", "minute")
    )
    minutes = minute_classes.groupBy("video_id", "minute").agg(
        sort_array(collect_list("class_id")).alias("classes")
    )
    minutes = with_previous(
        minutes, ["video_id"], ["minute"], ["classes"], BLOCK_MINUTES
    )
    change_flag = when(col("classes") != col("previous.classes"), 1).otherwise(0)
    minutes = materialize(minutes.withColumn("changes", change_flag).drop("previous"))
    block = block_index("minute", BLOCK_MINUTES)
    minutes = with_running_totals(
        minutes,
        ["video_id"],
        ["minute"],
        block,
        earlier={"earlier": ("sum", "changes")},
    )
    return minutes.groupBy(
        "video_id", (col("earlier") + col("changes")).alias("run_no"), "classes"
    ).agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        count("*").alias("minute_count"),
    )
