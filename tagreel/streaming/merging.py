"""Incrementally maintained tables of merged intervals that tolerate out-of-order data.

Merging is associative, so the output table is the only state required: each batch's intervals are
merged with the stored intervals that overlap or touch its spans, and the result replaces those rows.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tagreel.functions.times import to_micros
from tagreel.operators.blocks import BLOCK_MS
from tagreel.operators.intervals import Combine, merge_intervals
from tagreel.plans.detections import detector_bit
from tagreel.plans.islands import VIDEO_TAG_KEYS, get_sightings
from tagreel.sources.bucketed import BucketedTable
from tagreel.sources.storage import materialize
from tagreel.streaming.runtime import CATCH_UP_TRIGGER, TriggerConfig, StreamJob
from tagreel.streaming.spans import compute_spans, filter_touching_spans

ISLAND_SCHEMA = "video_id bigint, tag string, begin_ms bigint, end_ms bigint, detections bigint, last_detected_at timestamp"
RUN_SCHEMA = "video_id bigint, begin_ms bigint, end_ms bigint, detections bigint, detector_bits int"
RUN_BLOCK = timedelta(hours=6)


def stream_tag_islands(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each video's merged tag appearances in ``<output>/islands``. A late row can merge two islands."""
    job = StreamJob(spark, source, output, pace)
    table = job.bucketed_table(
        "islands", ISLAND_SCHEMA, key=[*VIDEO_TAG_KEYS, "begin_ms"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_intervals = get_sightings(job.tables.with_detections(batch_df)).select(
            *VIDEO_TAG_KEYS,
            "begin_ms",
            "end_ms",
            lit(1).alias("detections"),
            col("detected_at").alias("last_detected_at"),
        )
        _merge_into(
            table,
            new_intervals,
            VIDEO_TAG_KEYS,
            {"detections": F.sum, "last_detected_at": F.max},
            label,
        )

    job.for_each_batch(job.detections(), process_batch)
    return table.read()


def stream_recognition_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    session_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each video's detections into recognition runs.

    Inactivity longer than ``session_gap`` ends a run, at which point the video is ready to cut. ``<output>/runs``
    stores each run as an interval in epoch microseconds that extends ``session_gap`` past its last detection.
    """
    job = StreamJob(spark, source, output, pace)
    table = job.bucketed_table("runs", RUN_SCHEMA, key=["video_id", "begin_ms"])
    aggregations = {"detections": F.sum, "detector_bits": bit_or}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_intervals = batch_df.filter(isnotnull("video_id")).select(
            "video_id",
            unix_micros("detected_at").alias("begin_ms"),
            (unix_micros("detected_at") + to_micros(session_gap)).alias("end_ms"),
            lit(1).alias("detections"),
            detector_bit().alias("detector_bits"),
        )
        _merge_into(
            table,
            new_intervals,
            ["video_id"],
            aggregations,
            label,
            to_micros(RUN_BLOCK),
        )

    job.for_each_batch(job.detections(), process_batch)
    return table.read().select(
        "video_id",
        timestamp_micros("begin_ms").alias("first_at"),
        timestamp_micros(col("end_ms") - to_micros(session_gap)).alias("last_at"),
        "detections",
        bit_count("detector_bits").alias("detectors"),
    )


def _merge_into(
    table: BucketedTable,
    new_intervals: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Combine],
    label: str,
    block_ms: int = BLOCK_MS,
) -> None:
    existing = (
        materialize(
            filter_touching_spans(table, compute_spans(new_intervals, keys), keys)
        )
        if table.revisions()
        else table.read()
    )
    table.replace(
        merge_intervals(
            existing.unionByName(new_intervals), keys, aggregations, block_ms
        ),
        label,
        keys=existing,
    )
