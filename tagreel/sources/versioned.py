"""A Parquet table that supports atomic upserts by key.

Plain Parquet only supports append and overwrite, and neither is safe if a job fails midway.
Here each revision consists of two ordinary Spark writes to new folders (added rows and deleted keys),
and becomes visible only once its numbered commit marker exists. Files are never modified or deleted,
so a revision costs only what it writes and readers are unaffected. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import (
    TEXT_CODEC,
    exists,
    glob_file_names,
    empty_dataframe,
    create_file_atomically,
    read_file,
)

logger = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"
ADDED = "rows"
REMOVED = "removed_keys"
COMMITS = "_commits"


@dataclass(frozen=True, order=True)
class Revision:
    """A single change to a table. Its commit marker is named after the revision number and stores all four fields."""

    number: int
    attempt: str
    kind: str
    label: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, defined by the DDL string ``schema``. Rows with a null key are never replaced.

    A write can have a label, such as a micro-batch ID. If a revision with that label already exists,
    the write is skipped and the existing revision is returned, which makes replays idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    _seen: dict[int, Revision] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def revisions(self) -> list[Revision]:
        """Return the committed revisions, oldest first. Results are cached, so later calls only read new markers."""
        while exists(self.spark, marker_path := self._marker(len(self._seen) + 1)):
            revision = Revision(**json.loads(read_file(self.spark, marker_path)))
            self._seen[revision.number] = revision
        if not self._seen and glob_file_names(self.spark, f"{self._marker(1)}.*.*.*"):
            raise RuntimeError(
                f"{self.path} has markers of an older format. Start from a new output folder."
            )
        return list(self._seen.values())

    def live_revisions(self) -> list[Revision]:
        """Return the revisions from the latest full rewrite onward."""
        revisions = self.revisions()
        start = max(
            (
                index
                for index, revision in enumerate(revisions)
                if revision.kind == REWRITE
            ),
            default=0,
        )
        return revisions[start:]

    def expired_folders(self) -> list[str]:
        """Return the folders of revisions superseded by a rewrite. Deleting them is left to the table's owner."""
        expired = self.revisions()[: -len(self.live_revisions())]
        tombstone_paths = [
            self.folder_of(revision, REMOVED)
            for revision in expired
            if revision.kind == REPLACE
        ]
        return [*map(self.folder_of, expired), *tombstone_paths]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits don't affect the returned DataFrame."""
        live = self.live_revisions()
        tombstone_paths = [
            self.folder_of(revision, REMOVED)
            for revision in live
            if revision.kind == REPLACE
        ]
        return self._remaining(list(map(self.folder_of, live)), tombstone_paths)

    def rows_of(self, revision: Revision) -> DataFrame:
        """Return the rows added by a revision."""
        return self._remaining([self.folder_of(revision)], [])

    def folder_of(self, revision: Revision, subdir: str = ADDED) -> str:
        """Return the path to a revision's added rows or deleted keys."""
        return f"{self.path}/{subdir}/revision={revision.number}/attempt={revision.attempt}"

    def append(self, rows: DataFrame, label: str = "") -> Revision:
        """Append rows to the table."""
        return self._labelled(label) or self.commit(self.stage(rows, APPEND, label))

    def replace(
        self, rows: DataFrame, label: str = "", keys: DataFrame | None = None
    ) -> Revision:
        """Delete existing rows matching ``keys`` and insert ``rows``. Without ``keys``, upsert on the table's key."""
        if self._labelled(label) or not self.revisions():
            return self.append(rows, label)
        staged = self.stage(rows, REPLACE, label)
        keys = self.rows_of(staged) if keys is None else keys
        self._write(keys.select(*self.key).distinct(), self.key, staged, REMOVED)
        return self.commit(staged)

    def rewrite(self, rows: DataFrame, label: str = "") -> Revision:
        """Overwrite the entire table with ``rows``."""
        return self._labelled(label) or self.commit(self.stage(rows, REWRITE, label))

    def compact(self, max_revisions: int = 1) -> None:
        """Compact the live revisions into one if there are more than ``max_revisions``, to keep reads fast."""
        if len(self.live_revisions()) > max_revisions:
            compacted = self.rewrite(self.read())
            logger.info(
                "Compacted %s. Its revisions below %d have expired.",
                self.path,
                compacted.number,
            )

    def stage(self, rows: DataFrame, kind: str = APPEND, label: str = "") -> Revision:
        """Write a revision's rows without committing them."""
        revision = Revision(len(self.revisions()) + 1, uuid.uuid4().hex, kind, label)
        self._write(rows, self._columns(), revision, ADDED)
        return revision

    def commit(self, staged: Revision) -> Revision:
        """Commit a staged revision, making it visible to readers."""
        try:
            create_file_atomically(
                self.spark, self._marker(staged.number), json.dumps(asdict(staged))
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"{self.path} got its revision {staged.number} from another writer."
            ) from error
        return staged

    def _marker(self, number: int) -> str:
        return f"{self.path}/{COMMITS}/{number}"

    def _labelled(self, label: str) -> Revision | None:
        return next(
            (
                revision
                for revision in self.revisions()
                if label and revision.label == label
            ),
            None,
        )

    def _write(
        self, rows: DataFrame, columns: Sequence[str], revision: Revision, subdir: str
    ) -> None:
        writer = rows.select(*columns).write.partitionBy(
            *(self.partition_by if subdir == ADDED else ())
        )
        writer.parquet(self.folder_of(revision, subdir), compression=TEXT_CODEC)

    def _remaining(
        self, data_paths: Sequence[str], tombstone_paths: Sequence[str]
    ) -> DataFrame:
        """Read ``data_paths``, excluding rows whose key was deleted by a later revision in ``tombstone_paths``."""
        if not data_paths:
            return empty_dataframe(self.spark, self.schema)
        rows = self._scan(ADDED, data_paths)
        if tombstone_paths:
            tombstones = (
                self._scan(REMOVED, tombstone_paths)
                .groupBy(*self.key)
                .agg(F.max("revision").alias("removed_in"))
            )
            rows = join_lookup(rows, tombstones, self.key, "left").filter(
                col("revision") >= zeroifnull("removed_in")
            )
        return rows.select(*self._columns())

    def _scan(self, subdir: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, revision int, attempt string")
        return reader.option("basePath", f"{self.path}/{subdir}").parquet(*paths)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
