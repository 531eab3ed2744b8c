"""Streaming jobs that ingest detections into append-only tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tagreel.functions.rows import first_matching_label
from tagreel.operators.joins import join_lookup
from tagreel.plans.catalogue import get_playable_videos
from tagreel.plans.detections import (
    FINDING_KEYS,
    get_tagged_detections,
    invalid_time_conditions,
    get_valid_detections,
)
from tagreel.streaming.runtime import CATCH_UP_TRIGGER, TriggerConfig, StreamJob


def stream_annotations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each detection in a playable video, once per tag, to ``<output>/annotations``.

    Rows with a null ID or invalid times go to ``<output>/quarantine`` with a rejection reason.
    """
    job = StreamJob(spark, source, output, pace)
    tables = job.tables.with_detections(job.detections())
    titles = get_playable_videos(tables).select(
        "video_id", col("title").alias("video_name")
    )
    annotations = join_lookup(get_tagged_detections(tables), titles, "video_id").select(
        "detector",
        "video_id",
        "video_name",
        "class_id",
        "tag",
        "time_start",
        "time_end",
        "object_img",
        "detected_at",
    )
    reason = first_matching_label(
        {
            "null_id": isnull("video_id") | isnull("class_id"),
            **invalid_time_conditions(),
        }
    )
    invalid_detections = tables.detections.withColumn("reason", reason).where(
        isnotnull("reason")
    )
    return job.append_to_files(
        {"annotations": annotations, "quarantine": invalid_detections}
    )[0]


def stream_dedupe_detections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append deduplicated findings to ``<output>/findings``, dropping duplicates no matter how late they arrive.

    A finding is identified by detector, video, class and interval. Its image and detection timestamp
    come from the first row processed.
    """
    job = StreamJob(spark, source, output, pace)
    tables = job.tables.with_detections(job.detections())
    detections = get_valid_detections(tables).select(
        *FINDING_KEYS, "object_img", "detected_at"
    )
    findings = _deduplicate_before_shuffle(detections).dropDuplicates(
        list(FINDING_KEYS)
    )
    return job.append_to_files({"findings": findings}, stateful=True)[0]


def _deduplicate_before_shuffle(detections: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle, since stateful deduplication has no map-side step.

    This limits skew: a detector stuck repeating one finding would otherwise send all its rows to a single task.
    """
    key_columns = list(FINDING_KEYS)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns)
                .to_pandas(strings_to_categorical=True)
                .duplicated()
                .to_numpy()
            )

    return detections.mapInArrow(deduplicate_batches, detections.schema)
