"""Find the stored rows that a batch can affect, so that cost scales with batch size rather than table size.

A live recording receives rows in every batch, but only near its end. A batch's *span* for a key runs from
its minimum ``begin_ms`` to its maximum ``end_ms``. Stored intervals outside it are neither shuffled nor rewritten,
and those in other video buckets are not read at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagreel.operators.joins import join_lookup
from tagreel.sources.bucketed import BucketedTable
from tagreel.sources.storage import materialize


def compute_spans(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's span, materializing the result so that its size is known for join planning."""
    bounds = F.min("begin_ms").alias("span_begin"), F.max("end_ms").alias("span_end")
    return materialize(intervals.groupBy(*keys).agg(*bounds))


def filter_touching_spans(
    table: BucketedTable, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the intervals that overlap or touch their key's span."""
    touches_span = (col("begin_ms") <= col("span_end")) & (
        col("span_begin") <= col("end_ms")
    )
    return _filter_by_spans(table, spans, keys, touches_span)


def filter_starting_in_spans(
    table: BucketedTable, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the intervals that start within their key's span."""
    starts_in_span = col("begin_ms").between(col("span_begin"), col("span_end"))
    return _filter_by_spans(table, spans, keys, starts_in_span)


def _filter_by_spans(
    table: BucketedTable, spans: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    # Literal bounds enable predicate pushdown, skipping files for other videos and a live recording's earlier days.
    bounds = spans.select(
        F.min("video_id"), F.max("video_id"), F.min("span_begin")
    ).first()
    candidates = table.near(spans).filter(
        col("video_id").between(*bounds[:2]) & (col("end_ms") >= bounds[2])
    )
    return (
        join_lookup(candidates, spans, keys)
        .filter(condition)
        .select(*candidates.columns)
    )
