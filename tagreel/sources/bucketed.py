"""A versioned table bucketed by id range, for streams in which each batch touches only a few ids.

New rows mostly have new ids, so a batch touches few buckets regardless of the length of the table's history.
Only those buckets are read, and a bucket is compacted only once it has accumulated enough revisions.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit, pmod

from tagreel.sources.storage import TEXT_CODEC, glob_file_names
from tagreel.sources.versioned import ADDED, REMOVED, REPLACE, Revision, VersionedTable

NUM_BUCKETS = 4096
# Revision kind that replaces the buckets listed in its label.
COMPACT = "compact"


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A table that assigns ranges of ``ids_together`` consecutive ``id_column`` values to buckets round-robin.

    The id must be non-null and part of the table's key, if it has one. ``derived`` holds expressions for columns
    missing from new rows. They are evaluated after repartitioning to keep large values out of the shuffle.
    """

    id_column: str = "video_id"
    ids_together: int = 1024
    derived: Mapping[str, Column] = field(default_factory=dict, compare=False)
    _listed: dict[str, list[int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._read_buckets(range(NUM_BUCKETS))

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the ids in ``df`` map to."""
        return self._read_buckets(
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        )

    def compact(self, max_revisions: int = 1) -> None:
        """Compact each bucket with more than ``max_revisions`` live revisions to keep reads fast."""
        live_parts = self._live_parts()
        to_compact = sorted(
            bucket
            for bucket in live_parts
            if len({revision for revision, _ in live_parts[bucket]}) > max_revisions
        )
        if to_compact:
            self.commit(
                self.stage(
                    self._read_buckets(to_compact),
                    COMPACT,
                    ",".join(map(str, to_compact)),
                )
            )

    def expired_folders(self) -> list[str]:
        """Return the bucket folders superseded by compaction. The table's owner may delete them."""
        live_parts = self._live_parts()
        return [
            self._bucket_folder(revision, part, bucket)
            for revision in self.revisions()
            for part, bucket in self._parts_of(revision)
            if (revision, part) not in live_parts[bucket]
        ]

    def _bucket(self) -> Column:
        return pmod(
            call_function("div", self.id_column, lit(self.ids_together)), NUM_BUCKETS
        ).alias("bucket")

    def _write(
        self, df: DataFrame, columns: Sequence[str], revision: Revision, part: str
    ) -> None:
        # Rebalancing writes one file per small bucket and splits skewed buckets across tasks.
        rebalanced_df = df.select("*", self._bucket()).hint("rebalance", "bucket")
        derived_columns = {
            name: self.derived[name]
            for name in columns
            if name in self.derived and name not in df.columns
        }
        output_df = (
            rebalanced_df.sortWithinPartitions("bucket", self.id_column)
            .withColumns(derived_columns)
            .select(*columns, "bucket")
        )
        output_df.write.partitionBy("bucket").parquet(
            self.folder_of(revision, part), compression=TEXT_CODEC
        )

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        live_parts = self._live_parts()
        folders = {ADDED: [], REMOVED: []}
        for bucket in buckets:
            for revision, part in live_parts[bucket]:
                folders[part].append(self._bucket_folder(revision, part, bucket))
        return self._remaining(folders[ADDED], folders[REMOVED])

    def _live_parts(self) -> dict[int, list[tuple[Revision, str]]]:
        """Map each bucket to its additions and removals since it was last compacted."""
        live_parts = defaultdict(list)
        for revision in self.live_revisions():
            if revision.kind == COMPACT:
                live_parts.update(
                    {int(bucket): [] for bucket in revision.label.split(",")}
                )
            for part, bucket in self._parts_of(revision):
                live_parts[bucket].append((revision, part))
        return live_parts

    def _parts_of(self, revision: Revision) -> Iterable[tuple[str, int]]:
        for part in (ADDED, REMOVED) if revision.kind == REPLACE else (ADDED,):
            if (folder := self.folder_of(revision, part)) not in self._listed:
                names = glob_file_names(self.spark, f"{folder}/bucket=*")
                self._listed[folder] = [
                    int(name.removeprefix("bucket=")) for name in names
                ]
            yield from ((part, bucket) for bucket in self._listed[folder])

    def _bucket_folder(self, revision: Revision, part: str, bucket: int) -> str:
        return f"{self.folder_of(revision, part)}/bucket={bucket}"
