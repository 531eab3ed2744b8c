"""Load the input tables as DataFrames from a Parquet folder or a database."""

import copy
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from tagreel.operators.joins import join_lookup
from tagreel.plans.rules import UNPLAYABLE_SUFFIX
from tagreel.session import run_concurrently
from tagreel.sources import schemas
from tagreel.sources.jdbc import Database
from tagreel.sources.storage import materialize


class Tables:
    """A job's input tables. Each is loaded and validated lazily, so unused tables may be absent.

    ``read`` loads a table by name, and ``live`` indicates that the source can change while a job runs.
    """

    def __init__(
        self, spark: SparkSession, read: Callable[[str], DataFrame], live: bool = False
    ):
        self.spark = spark
        self.read = cache(read)
        self.live = live

    @cached_property
    def detections(self) -> DataFrame:
        """The union of the four detection tables, with ``detector`` added and ``media_id`` renamed to ``video_id``."""
        self.checked(*schemas.DETECTION_TABLES.values())
        tables = {
            detector: self.read(table)
            for detector, table in schemas.DETECTION_TABLES.items()
        }
        columns = [
            name
            for name in schemas.DETECTION.names
            if all(name in df.columns for df in tables.values())
        ]
        labelled_dfs = (
            df.select(lit(detector).alias("detector"), *columns)
            for detector, df in tables.items()
        )
        return reduce(DataFrame.union, labelled_dfs).withColumnRenamed(
            "media_id", "video_id"
        )

    @cached_property
    def classes(self) -> DataFrame:
        """The tag lookup table."""
        return self.read(schemas.CLASSES)

    @cached_property
    def videos(self) -> DataFrame:
        """The video catalogue."""
        return self.read(schemas.VIDEOS)

    @cached_property
    def stored_cuts(self) -> DataFrame:
        """The documents published by earlier runs."""
        return self.read(schemas.STORED_CUTS)

    @cached_property
    def requests(self) -> DataFrame:
        """The log of single-video cut requests."""
        return self.read(schemas.REQUESTS)

    @cached_property
    def searches(self) -> DataFrame:
        """The advertisers' saved searches."""
        return self.read(schemas.SEARCHES)

    def checked(self, *tables: str) -> "Tables":
        """Validate the given tables eagerly, so that a ``SchemaError`` is raised before anything is written."""
        run_concurrently(self.spark, *(partial(self.read, table) for table in tables))
        return self

    def with_detections(self, detections_df: DataFrame) -> "Tables":
        """Return a copy with the detections replaced, e.g. by those of one batch."""
        updated = copy.copy(self)
        updated.detections = detections_df
        return updated

    def with_classes(self, classes_df: DataFrame) -> "Tables":
        """Return a copy with the tag lookup table replaced."""
        updated = copy.copy(self)
        updated.classes = classes_df
        return updated

    def with_videos(self, videos_df: DataFrame) -> "Tables":
        """Return a copy with the catalogue replaced, e.g. by the subset that one batch needs."""
        updated = copy.copy(self)
        updated.videos = videos_df
        return updated

    def snapshot(self) -> "Tables":
        """Return a stable snapshot of the cut job's inputs. A live source is materialized to shared storage."""
        if not self.live:
            return self
        snapshot = copy.copy(self)
        snapshot.live = False
        snapshot.detections, snapshot.classes, snapshot.videos = run_concurrently(
            self.spark,
            lambda: materialize(self.detections),
            lambda: materialize(self.classes),
            lambda: materialize(self.videos),
        )
        return snapshot

    def register_views(self, *tables: str) -> None:
        """Register the given tables as temporary views for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)


@dataclass(frozen=True)
class Folder:
    """A folder with one ``<table>.parquet`` per table.

    ``table_names`` and ``column_names`` work as in ``Database``, and ``options`` are passed to Spark's reader.
    """

    path: str | os.PathLike
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a declared table and validate its schema."""
        path = table_path(
            self.path, schemas.resolve_table_name(table, self.table_names)
        )
        source_schema = spark.read.options(**self.options).parquet(path).schema
        matched = schemas.match_columns(table, source_schema, self.column_names)
        read_schema = StructType(
            [
                StructField(source_name, declared.dataType)
                for source_name, declared in matched.items()
            ]
        )
        df = spark.read.options(**self.options).schema(read_schema).parquet(path)
        return df.toDF(*(declared.name for declared in matched.values()))


@dataclass(frozen=True)
class SplitSource:
    """A source with per-table overrides in ``access``.

    If ``video_addresses`` is overridden, the catalogue is read in two parts and joined. Only videos in that
    table are included, and its URLs alone determine which are playable.
    """

    default: Folder | Database
    access: Mapping[str, Folder | Database] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a declared table and validate its schema."""
        if table != schemas.VIDEOS or schemas.VIDEO_ADDRESSES not in self.access:
            return (schemas.get_table_setting(table, self.access) or self.default).read(
                spark, table
            )
        # Deduplicate to one URL per video, preferring an unplayable one, to avoid join fan-out.
        url = max_by(
            "original_url",
            struct(col("original_url").endswith(UNPLAYABLE_SUFFIX), "original_url"),
        )
        urls_df = (
            self.read(spark, schemas.VIDEO_ADDRESSES)
            .groupBy("video_id")
            .agg(url.alias("original_url"))
        )
        return join_lookup(self.read(spark, schemas.VIDEO_DETAILS), urls_df, "video_id")


Source = (
    str
    | os.PathLike
    | Folder
    | Database
    | SplitSource
    | Mapping[str, DataFrame]
    | Tables
)


def table_path(folder: str | os.PathLike, table: str) -> str:
    """Return a table's path in a Parquet folder. It may be a single file or a folder of files."""
    return f"{os.fspath(folder)}/{table}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a Parquet folder, a database, a combination of those, or DataFrames keyed by table name."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(
            spark,
            lambda table: source[table].select(
                *schemas.match_columns(table, source[table].schema)
            ),
        )
    if isinstance(source, str | os.PathLike):
        source = Folder(source)
    backends = (
        [source.default, *source.access.values()]
        if isinstance(source, SplitSource)
        else [source]
    )
    return Tables(
        spark,
        partial(source.read, spark),
        live=any(isinstance(backend, Database) for backend in backends),
    )
