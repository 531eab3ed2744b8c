"""Incremental cut updates that reprocess only the videos with new detections."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tagreel.functions.rows import first_matching_label
from tagreel.operators.joins import fits_broadcast, join_lookup
from tagreel.plans.catalogue import filter_by_video_ids
from tagreel.plans.cuts import (
    CUT_COLUMNS,
    CUT_TABLE,
    appearances,
    key_and_pad,
    tag_cuts,
    with_documents,
)
from tagreel.plans.islands import VIDEO_TAG_KEYS, get_sightings
from tagreel.plans.rejects import quarantine_table, rejected_rows
from tagreel.plans.rules import LAST_END_RULES, CutRules
from tagreel.session import run_concurrently
from tagreel.sources.schemas import CUT_INPUTS
from tagreel.sources.storage import (
    TEXT_CODEC,
    materialize,
    resolve_output_folder,
    write_table,
)
from tagreel.sources.tables import Source, Tables, open_tables
from tagreel.sources.versioned import VersionedTable

# Default timestamp of the previous run.
PREVIOUS_RUN_TIME = datetime(2024, 6, 1, tzinfo=UTC)
PROGRESS_SCHEMA = "video_id bigint, seen struct<detections bigint, newest timestamp>"


def as_of(tables: Tables, cutoff: datetime) -> Tables:
    """Return the tables with detections filtered to those written before ``cutoff``."""
    return tables.with_detections(
        tables.detections.filter(col("detected_at") < lit(cutoff))
    )


class IncrementalCuts:
    """Maintain the ``<output>/cuts``, ``<output>/quarantine`` and ``<output>/progress`` tables.

    Progress is tracked per video as the detection count and latest detection timestamp, so both late-arriving
    and deleted rows are detected. Progress is written last: if a run fails before that, its videos are
    reprocessed on the next run.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: CutRules = LAST_END_RULES
    ):
        self.rules = rules
        self.table = VersionedTable(
            spark, f"{output}/cuts", f"{CUT_TABLE}, recut boolean", key=["video_id"]
        )
        self.quarantine = quarantine_table(spark, output)
        self.progress = VersionedTable(
            spark, f"{output}/progress", PROGRESS_SCHEMA, key=["video_id"]
        )

    def is_filled(self) -> bool:
        """Return whether the initial load has completed."""
        return bool(self.progress.revisions())

    def fill(self, tables: Tables, before: datetime) -> None:
        """Run a full load of cuts for all videos, using detections written earlier than ``before``."""
        historical_tables = as_of(tables, before)
        run_concurrently(
            tables.spark,
            lambda: self.table.rewrite(
                tag_cuts(historical_tables, self.rules).withColumn("recut", lit(False))
            ),
            lambda: self.quarantine.rewrite(rejected_rows(historical_tables)),
        )
        self.progress.rewrite(_compute_progress(historical_tables))

    def update(self, tables: Tables) -> None:
        """Reprocess videos whose detections changed, using their full detection history, and replace their rows."""
        if not self.is_filled():
            raise ValueError(
                f"{self.table.path} must be filled before it can be updated."
            )
        comparison_df = _compute_progress(tables).join(
            self.progress.read().toDF("video_id", "processed"), "video_id", "full"
        )
        changed_videos_df = materialize(
            comparison_df.filter(~equal_null("seen", "processed"))
        )
        if changed_videos_df.isEmpty():
            return
        filtered_tables = filter_by_video_ids(tables, changed_videos_df).snapshot()
        run_concurrently(
            tables.spark,
            lambda: self.table.replace(
                tag_cuts(filtered_tables, self.rules).withColumn("recut", lit(True)),
                keys=changed_videos_df,
            ),
            lambda: self.quarantine.replace(
                rejected_rows(filtered_tables), keys=changed_videos_df
            ),
        )
        self.progress.replace(changed_videos_df)


def _compute_progress(tables: Tables) -> DataFrame:
    detection_stats = struct(
        count("*").alias("detections"), F.max("detected_at").alias("newest")
    )
    return (
        tables.detections.filter(isnotnull("video_id"))
        .groupBy("video_id")
        .agg(detection_stats.alias("seen"))
    )


def recut_changed_videos(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    earlier_run: datetime = PREVIOUS_RUN_TIME,
    rules: CutRules = LAST_END_RULES,
) -> DataFrame:
    """Update the cuts in ``output`` and return them; ``recut`` marks the videos that an update has replaced.

    A new table first gets an initial load as of ``earlier_run``.
    """
    tables = open_tables(spark, source).checked(*CUT_INPUTS)
    cuts = IncrementalCuts(spark, resolve_output_folder(spark, output), rules)
    if not cuts.is_filled():
        cuts.fill(tables, earlier_run)
    cuts.update(tables)
    return cuts.table.read().select(*CUT_COLUMNS, "recut")


def cut_change_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    earlier_run: datetime = PREVIOUS_RUN_TIME,
    rules: CutRules = LAST_END_RULES,
) -> DataFrame:
    """Return the inserts, updates and deletes between the cuts as of ``earlier_run`` and the current cuts.

    Only (video, tag) pairs with newer detections can differ, so only those are recomputed. The table
    ``<output>/changes`` also stores the new document for each insert and update.
    """
    tables = open_tables(spark, source).checked(*CUT_INPUTS).snapshot()
    sightings_df = get_sightings(tables, rules)
    is_newer = col("detected_at") >= lit(earlier_run)
    changed_keys_df = materialize(
        sightings_df.filter(is_newer).select(*VIDEO_TAG_KEYS).distinct()
    )
    affected_df = materialize(
        _filter_changed_sightings(sightings_df, changed_keys_df), TEXT_CODEC
    )
    old_cuts_df, new_cuts_df = (
        key_and_pad(appearances(df, rules), rules)
        for df in (affected_df.filter(~is_newer), affected_df)
    )

    join_keys = ["cut_key", "video_id", "tag", "begin_ms"]
    payload = struct("end_ms", "class1_name", "object_img")
    change_type = first_matching_label(
        {
            "insert": isnull("old"),
            "delete": isnull("end_ms"),
            "update": col("old") != payload,
        }
    )
    comparison_df = new_cuts_df.join(
        old_cuts_df.select(*join_keys, payload.alias("old")), join_keys, "full"
    ).withColumn("change_type", change_type)
    change_feed_df = with_documents(
        comparison_df.filter(isnotnull("change_type")), tables
    ).select(
        "cut_key",
        "change_type",
        "video_id",
        "tag",
        "begin_ms",
        col("old.end_ms").alias("old_end_ms"),
        col("end_ms").alias("new_end_ms"),
        col("old.object_img").alias("old_img"),
        col("object_img").alias("new_img"),
        when(col("change_type") != "delete", col("doc")).alias("doc"),
    )
    return write_table(
        change_feed_df, f"{resolve_output_folder(spark, output)}/changes", TEXT_CODEC
    ).drop("doc")


def _filter_changed_sightings(seen: DataFrame, changed_keys_df: DataFrame) -> DataFrame:
    """Filter sightings to the changed (video, tag) pairs. If the video IDs fit in a broadcast, other videos are not shuffled."""
    if not fits_broadcast(changed_keys_df):
        video_ids_df = materialize(changed_keys_df.select("video_id").distinct())
        if fits_broadcast(video_ids_df):
            seen = join_lookup(seen, video_ids_df, "video_id", "left_semi")
    affected_df = join_lookup(seen, changed_keys_df, VIDEO_TAG_KEYS, "left_semi")
    return affected_df.select(
        *VIDEO_TAG_KEYS, "begin_ms", "end_ms", "parent", "object_img", "detected_at"
    )
