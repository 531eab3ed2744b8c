"""Utilities for reading input tables as streams and writing streaming queries to their sinks."""

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagreel.functions.rows import first_matching_label
from tagreel.session import session_settings
from tagreel.sources import schemas
from tagreel.sources.bucketed import BucketedTable
from tagreel.sources.storage import (
    get_path_fingerprint,
    is_file,
    materialize,
    resolve_output_folder,
    scratch_space,
    size_in_bytes,
)
from tagreel.sources.tables import open_tables, table_path
from tagreel.sources.versioned import ADDED, VersionedTable

# State is unbounded without a watermark, so keep it on disk and checkpoint only each batch's changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
INPUT_BYTES_PER_STATE_PARTITION = 2**30
# Hourly and daily aggregates stay small, and each partition writes a file in every batch.
MAX_AGGREGATE_PARTITIONS = 64

# Limit catch-up batches to under half of the backlog, so an interruption never loses most of the work.
BACKLOG_SHARE = 0.45
EXPORT_PARTS = 3


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size, compaction and state settings for a streaming job.

    batch_bytes: maximum input size per batch. A batch always reads at least one file.
    every: trigger interval, such as ``"5 minutes"``, to run continuously. If empty, the job stops once caught up.
    compact_every: number of batches that modify a table or bucket before it is compacted.
    state_partitions: number of state store partitions, permanently fixed on the job's first run. 0 means one per
        core or one per GB of initial input, whichever is greater. Set it if the input will grow far beyond that.
    """

    batch_bytes: int = 256 * 2**30
    every: str = ""
    compact_every: int = 100
    state_partitions: int = 0


CATCH_UP_TRIGGER = TriggerConfig()


class StreamJob:
    """Manages the sources, output tables and checkpoints of a streaming job."""

    def __init__(
        self, spark: SparkSession, folder: str, output: str | None, pace: TriggerConfig
    ):
        if not isinstance(folder, str | os.PathLike):
            raise TypeError(
                "A stream reads a folder of Parquet tables, not a database or DataFrames."
            )
        self.spark = spark
        self.folder = folder
        self.pace = pace
        self.output = resolve_output_folder(spark, output)
        self.tables = open_tables(spark, folder)
        self._own_tables: list[VersionedTable] = []
        self._input_bytes = 0

    def detections(self) -> DataFrame:
        """Read the four detection tables as a single stream with the schema of ``Tables.detections``."""
        table_names = schemas.DETECTION_TABLES
        pattern = table_path(self.folder, "{" + ",".join(table_names.values()) + "}")
        source_schema = (
            self.tables.detections.drop("detector")
            .withColumnRenamed("video_id", "media_id")
            .schema
        )
        df = self._read(
            pattern,
            source_schema,
            (table_path(self.folder, name) for name in table_names.values()),
        )
        path = col("_metadata.file_path")
        detector = first_matching_label(
            {
                detector: path.contains(table_path("", name))
                for detector, name in table_names.items()
            }
        )
        return df.select(detector.alias("detector"), "*").withColumnRenamed(
            "media_id", "video_id"
        )

    def requests(self) -> DataFrame:
        """Read the request log as a stream.

        A batch can't read part of a file, so a single-file export is first split in arrival order, once per
        export. A new export redelivers earlier requests, and the log itself may also contain duplicates.
        """
        path = table_path(self.folder, schemas.REQUESTS)
        schema = self.tables.requests.schema
        if not is_file(self.spark, path):
            return self._read(path, schema, [path])
        parts = self.log("request_parts", schema.toDDL())
        indexed = (
            self.spark.read.schema(schema)
            .parquet(path)
            .select("*", "_metadata.row_index")
        )
        revision = parts.append(
            indexed.repartitionByRange(EXPORT_PARTS, "row_index"),
            get_path_fingerprint(self.spark, path),
        )
        return self._read(
            f"{parts.path}/{ADDED}/*/*/*.parquet", schema, [parts.folder_of(revision)]
        )

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        """Open the versioned table ``<output>/<name>`` and register it for compaction."""
        self._own_tables.append(
            VersionedTable(self.spark, f"{self.output}/{name}", schema, key)
        )
        return self._own_tables[-1]

    def bucketed_table(
        self, name: str, schema: str, key: Sequence[str] = (), **options
    ) -> BucketedTable:
        """Open and register the bucketed table ``<output>/<name>``. Batches read only the buckets they need."""
        self._own_tables.append(
            table := BucketedTable(
                self.spark, f"{self.output}/{name}", schema, key, **options
            )
        )
        return table

    def log(self, name: str, schema: str) -> VersionedTable:
        """Open the append-only table ``<output>/<name>``. Batches never search it, so it needs no compaction."""
        return VersionedTable(self.spark, f"{self.output}/{name}", schema)

    def append_to_files(
        self, streams: Mapping[str, DataFrame], stateful: bool = False
    ) -> list[DataFrame]:
        """Append each stream, exactly once, to the Parquet table ``<output>/<name>``, and return the tables."""
        writers = {
            name: df.writeStream.option("path", f"{self.output}/{name}")
            for name, df in streams.items()
        }
        self._run(
            writers, _state_settings(self._state_partitions()) if stateful else {}
        )
        return [
            self.spark.read.schema(df.schema).parquet(f"{self.output}/{name}")
            for name, df in streams.items()
        ]

    def for_each_change(
        self, aggregate: DataFrame, handler: Callable[[DataFrame, str], object]
    ) -> None:
        """Call ``handler`` with the rows that each batch updates in a streaming aggregate, like ``for_each_batch``."""
        settings = _state_settings(
            min(self._state_partitions(), MAX_AGGREGATE_PARTITIONS)
        )
        # State is only committed when a batch is evaluated, so materialize it even if the handler skips it as a replay.
        self.for_each_batch(
            aggregate,
            lambda updates, label: handler(materialize(updates), label),
            settings,
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``handler`` with each batch's new or updated rows and a label that is stable across replays."""

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                handler(batch_df, f"batch-{batch_id}")
            for table in self._own_tables:
                table.compact(self.pace.compact_every)

        self._run(
            {
                "batches": stream.writeStream.outputMode("update").foreachBatch(
                    process_and_compact
                )
            },
            settings or {},
        )

    def _read(
        self, pattern: str, schema: StructType, paths: Iterable[str]
    ) -> DataFrame:
        source_bytes = sum(size_in_bytes(self.spark, path) for path in paths)
        self._input_bytes += source_bytes
        batch_bytes = self.pace.batch_bytes
        if not self.pace.every:
            batch_bytes = min(batch_bytes, int(BACKLOG_SHARE * source_bytes) + 1)
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
        )
        return reader.parquet(pattern)

    def _state_partitions(self) -> int:
        partitions_by_size = self._input_bytes // INPUT_BYTES_PER_STATE_PARTITION
        return self.pace.state_partitions or max(
            self.spark.sparkContext.defaultParallelism, partitions_by_size
        )

    def _run(
        self, writers: Mapping[str, DataStreamWriter], settings: Mapping[str, str]
    ) -> None:
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        queries = []
        try:
            with session_settings(self.spark, settings):
                for name, writer in writers.items():
                    checkpoint = f"{self.output}/checkpoints/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            # Poll the queries in turn so that a failure in any of them is raised.
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()


def _state_settings(num_partitions: int) -> dict[str, str]:
    return {**ROCKSDB_STATE_CONFIG, "spark.sql.shuffle.partitions": str(num_partitions)}
