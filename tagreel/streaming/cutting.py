"""Streaming versions of the main cut job, driven by incoming detections or requests.

Both streams maintain ``<output>/catalogue``, a copy of the catalogue bucketed by video, so each batch reads only
the buckets it needs. The copy is rebuilt on startup if the source has changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from tagreel.functions.rows import first_matching_label
from tagreel.operators.joins import join_lookup
from tagreel.plans.catalogue import filter_by_video_ids, get_video_summaries
from tagreel.plans.cuts import (
    CUT_COLUMNS,
    CUT_TABLE,
    SIGHTING_TABLE,
    appearances,
    cut_each_appearance,
    tag_cuts,
    tag_document,
)
from tagreel.plans.islands import VIDEO_TAG_KEYS, get_sightings
from tagreel.plans.rejects import REJECT_TABLE, rejected_rows
from tagreel.plans.rules import LAST_END_RULES, CutRules
from tagreel.session import run_concurrently
from tagreel.sources.bucketed import BucketedTable
from tagreel.sources.schemas import DETECTION_TABLES, VIDEOS
from tagreel.sources.storage import get_path_fingerprint, materialize
from tagreel.sources.tables import Tables, table_path
from tagreel.streaming.runtime import CATCH_UP_TRIGGER, TriggerConfig, StreamJob
from tagreel.streaming.spans import (
    filter_starting_in_spans,
    compute_spans,
    filter_touching_spans,
)

CUT_KEY = ("video_id", "cut_key")
RECEIPT_SCHEMA = "request_id bigint, video_id bigint, status string, cuts bigint"


def stream_cut_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: CutRules = LAST_END_RULES,
) -> DataFrame:
    """Incrementally maintain the per-tag cuts of all detections received so far in ``<output>/cuts``.

    Under the last-end rule a late detection can shorten or split a cut, so updates can't be derived from existing
    cuts alone. The job stores every sighting and recomputes only the cuts that overlap or touch a batch's spans.
    """
    if rules.min_length_ms > rules.widen_ms + rules.pad_ms:
        raise ValueError(
            "A stream can't drop short cuts, which later rows may lengthen. Lower min_length_ms."
        )
    job = StreamJob(spark, source, output, pace)
    catalogue = _copy_by_video(job, "catalogue", job.tables.videos, VIDEOS)
    history = job.bucketed_table("sightings", SIGHTING_TABLE)
    quarantine = job.log("quarantine", REJECT_TABLE)
    schema = f"{CUT_TABLE}, unpadded struct<begin_ms bigint, end_ms bigint>"
    cuts = job.bucketed_table("cuts", schema, CUT_KEY, derived={"doc": tag_document()})

    def recompute_cuts(tables: Tables, label: str) -> None:
        affected_sightings = history.rows_of(
            history.append(get_sightings(tables, rules), label)
        )
        stale_cuts = None
        if cuts.revisions():
            stale_cuts = filter_touching_spans(
                cuts, compute_spans(affected_sightings, VIDEO_TAG_KEYS), VIDEO_TAG_KEYS
            )
            stale_cuts = materialize(
                stale_cuts.select("cut_key", *VIDEO_TAG_KEYS, "unpadded.*")
            )
            # Every sighting starts within its cut, so these spans cover all sightings that produced the stale cuts.
            spans = compute_spans(
                affected_sightings.unionByName(stale_cuts, allowMissingColumns=True),
                VIDEO_TAG_KEYS,
            )
            affected_sightings = filter_starting_in_spans(
                history, spans, VIDEO_TAG_KEYS
            )
        merged = appearances(affected_sightings, rules).withColumn(
            "unpadded", struct("begin_ms", "end_ms")
        )
        cuts.replace(
            cut_each_appearance(merged, tables, rules).drop("doc"),
            label,
            keys=stale_cuts,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        tables = job.tables.with_detections(batch_df).with_videos(
            catalogue.near(batch_df)
        )
        run_concurrently(
            spark,
            lambda: recompute_cuts(tables, label),
            lambda: quarantine.append(rejected_rows(tables), label),
        )

    job.for_each_batch(job.detections(), process_batch)
    return cuts.read().select(*CUT_COLUMNS)


def stream_requested_cuts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    rules: CutRules = LAST_END_RULES,
) -> DataFrame:
    """Process the request queue, append each video's cuts to ``<output>/cuts`` once, and return the receipts.

    ``<output>/videos`` stores each processed video's status, so repeat requests only need a receipt.
    ``<output>/detections`` is a bucketed copy, like the catalogue. Rejected rows go to ``<output>/quarantine``.
    """
    job = StreamJob(spark, source, output, pace)
    cuts = job.log("cuts", "cut_key string, doc string, video_id bigint")
    quarantine = job.log("quarantine", REJECT_TABLE)
    catalogue = _copy_by_video(job, "catalogue", job.tables.videos, VIDEOS)
    detections = _copy_by_video(
        job, "detections", job.tables.detections, *DETECTION_TABLES.values()
    )
    processed_videos = job.bucketed_table(
        "videos", "video_id bigint, status string, cuts bigint"
    )
    receipts = job.bucketed_table(
        "receipts", RECEIPT_SCHEMA, id_column="request_id", ids_together=2**16
    )
    status = first_matching_label(
        {
            "unknown_video": isnull("playable"),
            "ts_video": ~col("playable"),
            "nothing_to_cut": isnull("cuts"),
            "done": lit(True),
        }
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_videos = materialize(
            _filter_new_rows(processed_videos, batch_df.select("video_id").dropna())
        )
        if not new_videos.isEmpty():
            pruned_tables = job.tables.with_detections(
                detections.near(new_videos)
            ).with_videos(catalogue.near(new_videos))
            tables = filter_by_video_ids(pruned_tables, new_videos)
            cuts_revision, _ = run_concurrently(
                spark,
                lambda: cuts.append(tag_cuts(tables, rules), label),
                lambda: quarantine.append(rejected_rows(tables), label),
            )
            cut_counts = (
                cuts.rows_of(cuts_revision)
                .groupBy("video_id")
                .agg(count("*").alias("cuts"))
            )
            known_videos = get_video_summaries(tables).select("video_id", "playable")
            outcomes = new_videos.join(cut_counts, "video_id", "left").join(
                known_videos, "video_id", "left"
            )
            processed_videos.append(
                outcomes.withColumn("status", status).fillna({"cuts": 0}), label
            )
        new_receipts = join_lookup(
            _filter_new_rows(receipts, batch_df),
            processed_videos.near(batch_df),
            "video_id",
            "left",
        )
        receipts.append(new_receipts.fillna({"status": "no_id", "cuts": 0}), label)

    job.for_each_batch(job.requests(), process_batch)
    return receipts.read()


def _copy_by_video(
    job: StreamJob, name: str, df: DataFrame, *source_tables: str
) -> BucketedTable:
    table = job.bucketed_table(name, df.schema.toNullable().toDDL())
    fingerprints = (
        get_path_fingerprint(job.spark, table_path(job.folder, source))
        for source in source_tables
    )
    table.rewrite(df.filter(isnotnull("video_id")), " ".join(fingerprints))
    return table


def _filter_new_rows(table: BucketedTable, df: DataFrame) -> DataFrame:
    """Return the distinct rows whose ID is not yet in the table."""
    return df.distinct().join(table.near(df), table.id_column, "left_anti")
