"""Ingest detections into a single landing table, partitioned by detector and day."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tagreel.functions.times import utc_date
from tagreel.sources.schemas import DETECTION, DETECTION_TABLES, DETECTORS
from tagreel.sources.storage import materialize, resolve_output_folder
from tagreel.sources.tables import Source, open_tables
from tagreel.sources.versioned import VersionedTable

PARTITION_COLUMNS = ["detector", "detected_day"]
_PARTITION_SCHEMA = "detector string, detected_day date"


def get_landing_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the ``<output>/detections`` table, which supports partition pruning on detector and day."""
    schema = f"{DETECTION.toDDL()}, {_PARTITION_SCHEMA}"
    return VersionedTable(
        spark,
        f"{output}/detections",
        schema,
        key=PARTITION_COLUMNS,
        partition_by=PARTITION_COLUMNS,
    )


def land_detections(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Ingest all detections, or only the given UTC days, and reconcile each partition's row count with the source.

    Exact duplicates are removed; nothing else is dropped or changed. Reloading a day overwrites only
    that day's partitions.
    """
    tables = open_tables(spark, source).checked(*DETECTION_TABLES.values())
    df = tables.detections.withColumnRenamed("video_id", "media_id")
    df = df.withColumn("detected_day", utc_date("detected_at"))
    partitions = None
    if days:
        df = df.filter(_is_written_on(days))
        partitions = spark.createDataFrame(
            list(product(DETECTORS, days)), _PARTITION_SCHEMA
        )
    if tables.live:
        df = materialize(df)
    table = get_landing_table(spark, resolve_output_folder(spark, output))
    # Rebalance so that a small partition is written as one file and a large one is split across tasks.
    landed = table.rows_of(
        table.replace(
            df.distinct().hint("rebalance", *PARTITION_COLUMNS), keys=partitions
        )
    )

    source_counts = df.groupBy(PARTITION_COLUMNS).agg(count("*").alias("rows_read"))
    landed_counts = landed.groupBy(PARTITION_COLUMNS).agg(
        count("*").alias("rows_landed"),
        count_distinct("media_id").alias("videos"),
        count("object_img").alias("with_image"),
    )
    return source_counts.join(landed_counts, PARTITION_COLUMNS, "left")


def _is_written_on(days: Sequence[date]) -> Column:
    """Build a filter for rows detected on any of ``days``. The timestamp bounds enable predicate pushdown."""
    start, end = (
        lit(datetime.combine(day, time(), UTC))
        for day in (min(days), max(days) + timedelta(days=1))
    )
    return (
        (col("detected_at") >= start)
        & (col("detected_at") < end)
        & col("detected_day").isin(*days)
    )
