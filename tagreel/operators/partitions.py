"""Shuffle partitioning that scales with the input size.

Adaptive query execution sizes tasks by compressed bytes read, and never creates more tasks than the session has
shuffle partitions. Narrow numeric rows take dozens of times more space once they are grouped and sorted, so
steps that do both set their own partition count.

``deal`` repartitions explicitly. Shuffles that Spark plans itself, for a join or after a partial aggregate, can be
sized only through the session configuration at execution time, which ``sized_shuffles`` overrides.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tagreel.session import session_settings
from tagreel.sources.storage import materialize

INPUT_BYTES_PER_TASK = "spark.tagreel.inputBytesPerTask"
DEFAULT_INPUT_BYTES_PER_TASK = 4 * 2**20
# Approximate ratio of a column's shuffle size to its size in Parquet.
SHUFFLE_GROWTH = 4

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SKEWED_BYTES = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_IS_SIZED = "spark.tagreel.shufflesAreSized"
_sizing_lock = Lock()


def is_large(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` need more tasks than the session's default parallelism."""
    return (
        _estimate_task_count(rows) > rows.sparkSession.sparkContext.defaultParallelism
    )


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition for every few megabytes of the source tables.

    Inputs that are small or of unknown size use the session's shuffle settings.
    """
    return (
        rows.repartition(_estimate_task_count(rows), *keys)
        if is_large(rows)
        else rows.repartition(*keys)
    )


@contextmanager
def sized_shuffles(rows: DataFrame) -> Iterator[None]:
    """Size all shuffles run inside the ``with`` block for the source tables of ``rows``, if those are large.

    The settings are session-wide. When contexts overlap, the first one sets them and restores the original values.
    """
    spark = rows.sparkSession
    needs_sizing = is_large(rows)
    with ExitStack() as stack:
        with _sizing_lock:
            if needs_sizing and not spark.conf.get(_IS_SIZED, None):
                default_partitions = int(
                    spark.conf.get(_INITIAL_PARTITIONS, None)
                    or spark.conf.get("spark.sql.shuffle.partitions")
                )
                settings = {
                    _INITIAL_PARTITIONS: str(
                        max(default_partitions, _estimate_task_count(rows))
                    ),
                    _PARTITION_BYTES: str(SHUFFLE_GROWTH * _get_bytes_per_task(spark)),
                    _SKEWED_BYTES: str(2 * SHUFFLE_GROWTH * _get_bytes_per_task(spark)),
                    _IS_SIZED: "true",
                }
                stack.enter_context(session_settings(spark, settings))
        yield


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage with sized shuffles if its sources are large; otherwise leave it lazy."""
    if not is_large(rows):
        return rows
    with sized_shuffles(rows):
        materialized_df = materialize(rows)
    # The empty branch never runs. It keeps the source tables in the plan, so their size still drives downstream partitioning.
    return materialized_df.union(rows.limit(0))


def _get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(INPUT_BYTES_PER_TASK, str(DEFAULT_INPUT_BYTES_PER_TASK)))


def _estimate_task_count(rows: DataFrame) -> int:
    return _input_bytes(rows) // _get_bytes_per_task(rows.sparkSession)


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the scanned tables. The whole-plan estimate is unusable, as every join multiplies it."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown_size)
