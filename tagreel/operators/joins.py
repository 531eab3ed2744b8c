"""Skew-resistant lookup and interval joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tagreel.functions.times import MINUTE_MS
from tagreel.operators.blocks import BLOCK, is_first_copy, explode_into_blocks


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table. ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if it fits the threshold. Otherwise it is shuffled, and adaptive query execution
    (AQE) splits skewed partitions, replicating only the matching lookup partitions. AQE only does this when the
    join shares no shuffle with an upstream or downstream operator, so the key's hash is added as a join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    df, lookup = (
        side.withColumn("key_hash", xxhash64(*keys))
        for side in (df, _align_key_types(df, lookup, keys))
    )
    return df.join(lookup, [*keys, "key_hash"], how).drop("key_hash")


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    min_overlap_ms: int = 1,
    block_ms: int = MINUTE_MS,
) -> DataFrame:
    """Join intervals with the same key that overlap by at least ``min_overlap_ms``; 0 includes touching intervals.

    Returns the keys, both rows as the structs ``left`` and ``right``, and their intersection as
    ``begin_ms`` and ``end_ms``.
    """
    begin = greatest("left.begin_ms", "right.begin_ms")
    end = least("left.end_ms", "right.end_ms")
    pairs = join_on_shared_block(left, right, keys, block_ms).filter(
        end - begin >= min_overlap_ms
    )
    return pairs.select(
        *keys, "left", "right", begin.alias("begin_ms"), end.alias("end_ms")
    )


def join_on_shared_block(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_ms: int = MINUTE_MS
) -> DataFrame:
    """Return one row per pair of intervals that share a block, with the keys and the structs ``left`` and ``right``.

    At least one of two intervals starts in the first block they share. The ``meeting`` join key identifies
    the side that starts there, so a pair is never matched again in later blocks, where neither starts.
    """
    starts_in_block = is_first_copy(block_ms)
    left_marker = lit("left")
    right_marker = lit("right")
    markers = {
        "left": when(starts_in_block, left_marker).otherwise(right_marker),
        "right": explode(
            when(starts_in_block, array(left_marker, right_marker)).otherwise(
                array(left_marker)
            )
        ),
    }

    def prepare_side(intervals: DataFrame, side: str) -> DataFrame:
        row = struct(*(column for column in intervals.columns if column not in keys))
        exploded = explode_into_blocks(intervals, block_ms)
        return exploded.select(
            *keys, BLOCK, markers[side].alias("meeting"), row.alias(side)
        )

    return (
        prepare_side(left, "left")
        .join(prepare_side(right, "right"), [*keys, BLOCK, "meeting"])
        .select(*keys, "left", "right")
    )


def _align_key_types(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join keys to their types in ``df``, since equal numbers of different types hash differently."""
    return lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
