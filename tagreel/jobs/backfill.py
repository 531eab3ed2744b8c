"""Backfill cuts for the whole archive in batches, so that an interrupted run can resume."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tagreel.operators.partitions import sized_shuffles
from tagreel.plans.cuts import (
    CUT_COLUMNS,
    CUT_TABLE,
    SIGHTING_TABLE,
    appearances,
    cut_each_appearance,
)
from tagreel.plans.islands import get_sightings
from tagreel.plans.rejects import REJECT_TABLE, rejected_rows
from tagreel.plans.rules import LAST_END_RULES, CutRules
from tagreel.session import run_concurrently
from tagreel.sources.schemas import CUT_INPUTS
from tagreel.sources.storage import resolve_output_folder
from tagreel.sources.tables import Source, open_tables
from tagreel.sources.versioned import Revision, VersionedTable

BATCHED_SIGHTING_SCHEMA = f"{SIGHTING_TABLE}, batch int"
_COMPLETED_BATCH_PATTERN = re.compile(r"batch-(\d+)-run-(\d+)")


class Backfill:
    """A single backfill run. All state from earlier runs is read from ``output``.

    The first run partitions the sightings by video into batches, one folder per batch. The source is therefore
    scanned once regardless of the batch count, and a resumed run sees the same detections. A single atomic
    commit publishes a batch's cuts and marks the batch as completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        batches: int,
        rules: CutRules = LAST_END_RULES,
    ):
        self.tables = open_tables(spark, source)
        self.batches = batches
        self.rules = rules
        self.dealt = VersionedTable(
            spark,
            f"{output}/sightings",
            BATCHED_SIGHTING_SCHEMA,
            partition_by=["batch"],
        )
        self.quarantine = VersionedTable(spark, f"{output}/quarantine", REJECT_TABLE)
        self.cuts = VersionedTable(spark, f"{output}/cuts", f"{CUT_TABLE}, run_no int")
        self.run_no = max(self.finished().values(), default=0) + 1

    def run(self) -> DataFrame:
        """Process all pending batches and return the cuts table."""
        self.deal()
        for batch in sorted(set(range(self.batches)) - set(self.finished())):
            self.record(self.write(batch))
        return self.cuts.read()

    def finished(self) -> dict[int, int]:
        """Map each completed batch to the number of the run that committed it."""
        matches = (
            _COMPLETED_BATCH_PATTERN.fullmatch(revision.label)
            for revision in self.cuts.revisions()
        )
        return {int(match[1]): int(match[2]) for match in matches if match}

    def deal(self) -> None:
        """Partition the input into batches and quarantine invalid rows, unless an earlier run already did."""
        label = f"batches-{self.batches}"
        if any(revision.label != label for revision in self.dealt.revisions()):
            raise ValueError(
                "A backfill must resume with the number of batches that it began with."
            )
        self.tables.checked(*CUT_INPUTS)
        batch = pmod(xxhash64("video_id"), self.batches).cast("int")
        run_concurrently(
            self.tables.spark,
            lambda: self.dealt.append(
                get_sightings(self.tables, self.rules).withColumn("batch", batch), label
            ),
            lambda: self.quarantine.append(rejected_rows(self.tables), "rejects"),
        )

    def write(self, batch: int) -> Revision:
        """Compute one batch's cuts and stage them as an uncommitted revision."""
        batch_sightings = self.dealt.read().filter(col("batch") == batch)
        merged = appearances(batch_sightings, self.rules)
        cuts = cut_each_appearance(merged, self.tables, self.rules, by_video=True)
        cuts = cuts.withColumn("run_no", lit(self.run_no))
        with sized_shuffles(batch_sightings):
            return self.cuts.stage(cuts, label=f"batch-{batch}-run-{self.run_no}")

    def record(self, revision: Revision) -> None:
        """Commit a staged revision, marking its batch as completed."""
        self.cuts.commit(revision)


def cut_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = 8,
    rules: CutRules = LAST_END_RULES,
) -> DataFrame:
    """Backfill per-tag cuts for the whole archive into ``<output>/cuts``, in batches partitioned by video.

    To resume, rerun with the same ``output``: completed batches are skipped, and a completed backfill is
    left unchanged. Returns each cut once, with the ``run_no`` of the run that committed its batch.
    """
    return (
        Backfill(spark, source, resolve_output_folder(spark, output), batches, rules)
        .run()
        .select(*CUT_COLUMNS, "run_no")
    )


def cut_backfill_restart(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Simulate a backfill failure and restart, to verify recovery on new storage before a long run.

    The first run stops at the worst-case point, between staging and committing its second batch.
    ``cut_backfill`` then resumes from the stored state, and its result is returned.
    """
    output = resolve_output_folder(spark, output)
    interrupted_run = Backfill(spark, source, output, batches)
    interrupted_run.deal()
    if not interrupted_run.finished():
        interrupted_run.record(interrupted_run.write(0))
        interrupted_run.write(1)
    return cut_backfill(spark, source, output, batches)
