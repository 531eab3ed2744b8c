"""Compaction, merge and sync jobs for the published table. Each writes a copy and leaves its input unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tagreel.functions.documents import DETAIL_MEMBERS, TAGS, TIME
from tagreel.operators.joins import join_lookup
from tagreel.plans.catalogue import get_playable_videos
from tagreel.plans.cuts import tag_cuts
from tagreel.plans.rejects import quarantine_table, rejected_rows
from tagreel.plans.stored import (
    parse_documents,
    readable_documents,
    unreadable_documents,
    with_members_set,
)
from tagreel.session import run_concurrently
from tagreel.sources.schemas import CUT_INPUTS, STORED_CUTS, VIDEOS
from tagreel.sources.storage import materialize, resolve_output_folder, write_table
from tagreel.sources.tables import Source, open_tables
from tagreel.sources.versioned import VersionedTable


def compact_stored_cuts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate cuts that reruns appended under different keys, and return each cut's number of ``copies``.

    Rows with the same video, time label and tag set are duplicates. The row with the smallest key is written
    to ``<output>/compacted``; unreadable rows are written to ``<output>/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    stored_cuts = open_tables(spark, source).checked(STORED_CUTS).stored_cuts
    tag_set = concat_ws("|", sort_array(array_distinct(TAGS)))
    grouped = (
        readable_documents(stored_cuts, [TIME, TAGS])
        .groupBy("video_id", TIME, tag_set.alias("tag_set"))
        .agg(F.min(struct("cut_key", "doc")).alias("kept"), count("*").alias("copies"))
    )
    cuts, _ = run_concurrently(
        spark,
        lambda: materialize(grouped),
        lambda: write_table(unreadable_documents(stored_cuts), f"{output}/quarantine"),
    )
    write_table(cuts.select("kept.*"), f"{output}/compacted")
    return cuts.select("video_id", TIME, "tag_set", "kept.cut_key", "copies")


def get_merged_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table ``<output>/merged`` of keys and documents. Unreadable rows have a null ``video_id``."""
    return VersionedTable(
        spark,
        f"{output}/merged",
        "cut_key string, doc string, video_id bigint",
        key=["video_id"],
    )


def merge_into_stored_cuts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert by video: replace all published rows of every video that has new cuts, in a single atomic commit.

    The first merge into ``output`` starts from a copy of the published table. Detections rejected by the cut
    pipeline are written to ``<output>/quarantine``. Returns each video's ``outcome`` (replaced, inserted or kept)
    and its row counts before and after the merge.
    """
    tables = open_tables(spark, source).checked(*CUT_INPUTS, STORED_CUTS)
    output = resolve_output_folder(spark, output)
    quarantine_table(spark, output).rewrite(rejected_rows(tables))
    table = get_merged_table(spark, output)
    table.append(parse_documents(tables.stored_cuts), "copy")
    previous_rows = table.read()
    new_rows = table.rows_of(table.replace(tag_cuts(tables)))

    def count_by_video(rows: DataFrame, count_column: str) -> DataFrame:
        return (
            rows.filter(isnotnull("video_id"))
            .groupBy("video_id")
            .agg(count("*").alias(count_column))
        )

    outcome = (
        when(isnull("fresh"), "kept")
        .when(isnull("rows_before"), "inserted")
        .otherwise("replaced")
    )
    return (
        count_by_video(table.read(), "rows_after")
        .join(count_by_video(previous_rows, "rows_before"), "video_id", "left")
        .join(count_by_video(new_rows, "fresh"), "video_id", "left")
        .select(
            "video_id",
            outcome.alias("outcome"),
            zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
        )
    )


def sync_stored_cuts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply catalogue changes to the documents without recomputing cuts, and write them to ``<output>/synced``.

    Cuts of removed or unplayable videos are deleted, stale metadata is updated, and unreadable rows are
    preserved. Returns the action counts per video, along with the title in its synced documents.
    """
    tables = open_tables(spark, source).checked(STORED_CUTS, VIDEOS)
    fields = list(DETAIL_MEMBERS.values())
    details = struct(
        *(
            col("details")[column].alias(field)
            for column, field in DETAIL_MEMBERS.items()
        )
    )
    catalogue = get_playable_videos(tables).select("video_id", details.alias("current"))
    action = (
        when(isnull("video_id"), "unreadable")
        .when(isnull("current"), "deleted")
        .when(struct(*fields) == col("current"), "unchanged")
        .otherwise("updated")
    )
    rows = join_lookup(
        parse_documents(tables.stored_cuts, fields), catalogue, "video_id", "left"
    )
    rows = rows.withColumn("action", action)

    updated_document = with_members_set(
        "doc", {field: col("current")[field] for field in fields}
    )
    document = when(col("action") == "updated", updated_document).otherwise(col("doc"))
    synced_rows = rows.filter(col("action") != "deleted").select(
        "cut_key", document.alias("doc")
    )
    written = write_table(synced_rows, f"{resolve_output_folder(spark, output)}/synced")

    title_field = DETAIL_MEMBERS["video_name"]
    titles = (
        readable_documents(written, [title_field])
        .groupBy("video_id")
        .agg(F.min(title_field).alias(title_field))
    )
    counts = (
        count_if(col("action") == name).alias(name)
        for name in ("deleted", "updated", "unchanged")
    )
    return (
        rows.filter(isnotnull("video_id"))
        .groupBy("video_id")
        .agg(*counts)
        .join(titles, "video_id", "left")
    )
