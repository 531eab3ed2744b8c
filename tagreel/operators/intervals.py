"""Pad, merge and measure intervals."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    make_interval,
    session_window,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from tagreel.functions.times import length_ms
from tagreel.operators.blocks import (
    BLOCK,
    BLOCK_MS,
    BOUNDARY_BLOCK,
    block_index,
    is_first_copy,
    move_to_boundary_block,
    spans_blocks,
    explode_into_blocks,
)
from tagreel.operators.partitions import is_large

Combine = Callable[[Column | str], Column]


def pad_intervals(intervals: DataFrame, margin_ms: int | Column) -> DataFrame:
    """Extend each interval by ``margin_ms`` on both sides, clamping the start at 0."""
    return intervals.withColumns(
        {
            "begin_ms": greatest(col("begin_ms") - margin_ms, lit(0)),
            "end_ms": col("end_ms") + margin_ms,
        }
    )


def filter_by_min_length(
    intervals: DataFrame, min_length_ms: int | Column
) -> DataFrame:
    """Return the intervals that are at least ``min_length_ms`` long."""
    return intervals.filter(length_ms() >= min_length_ms)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    carry: Mapping[str, Combine] | None = None,
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Merge each key's overlapping or touching intervals into islands (gaps and islands).

    ``carry`` maps additional columns to the functions that aggregate them per island. These are
    reapplied to partial results, so use functions such as ``F.sum``, ``F.min``, ``F.max`` or ``F.bit_or``.

    Intervals are first merged per block. At most two islands cross a block's boundaries, and only
    those are merged across blocks. ``carry`` columns make rows wide, so when they are present the
    other islands skip the second shuffle, at the cost of reading the first shuffle's output twice.
    """
    islands = move_to_boundary_block(
        merge_in_blocks(intervals, keys, carry, block_ms), spans_blocks(block_ms)
    )
    if not carry:
        return _merge_sessions(islands, keys, {}).drop(BLOCK)
    boundary_islands = _merge_sessions(
        islands.filter(spans_blocks(block_ms)), keys, carry
    )
    return (
        islands.filter(~spans_blocks(block_ms))
        .drop(BLOCK)
        .unionByName(boundary_islands.drop(BLOCK))
    )


def merge_in_blocks(
    intervals: DataFrame,
    keys: Sequence[str],
    carry: Mapping[str, Combine] | None = None,
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Merge intervals within each block. This is the first of the two shuffles in ``merge_intervals``.

    An endpoint inside the block is also an endpoint of the fully merged island, which is enough for a sweep line.
    """
    carry = carry or {}
    exploded = explode_into_blocks(intervals, block_ms)
    exploded = exploded.withColumns(
        {name: when(is_first_copy(block_ms), col(name)) for name in carry}
    )
    return _merge_sessions(exploded, keys, carry)


def island_count(block_ms: int = BLOCK_MS) -> Column:
    """Return an aggregate over ``merge_in_blocks`` output that counts the fully merged islands."""
    return count_if(is_first_copy(block_ms))


def island_duration(block_ms: int = BLOCK_MS) -> Column:
    """Return an aggregate over ``merge_in_blocks`` output that sums island durations as end times minus start times."""
    begin, end = (
        when(block_index(bound, block_ms) == col(BLOCK), col(bound)).otherwise(0)
        for bound in ("begin_ms", "end_ms")
    )
    return F.sum(end - begin)


def merge_equal_begins(
    intervals: DataFrame,
    keys: Sequence[str],
    carry: Mapping[str, Combine] | None = None,
) -> DataFrame:
    """Deduplicate by key, block and start time, keeping the latest end time.

    This limits a block to one row per key and millisecond. Unlike a plain ``groupBy`` on the start time, it
    leaves rows partitioned by key and block, so a subsequent window needs no extra shuffle. The session
    window already encodes the start time, so only the length is shuffled with it.
    """
    carry = carry or {}
    merged = intervals.groupBy(*keys, BLOCK, _session_window(lit(0)))
    merged = merged.agg(
        F.max(length_ms()).alias("longest_ms"),
        *(agg_fn(name).alias(name) for name, agg_fn in carry.items())
    )
    begin = shiftright(unix_micros("session_window.start"), 1)
    return merged.select(
        *keys,
        BLOCK,
        begin.alias("begin_ms"),
        (begin + col("longest_ms")).alias("end_ms"),
        *carry
    )


def _merge_sessions(
    intervals: DataFrame, keys: Sequence[str], carry: Mapping[str, Combine]
) -> DataFrame:
    """Merge overlapping or touching intervals within each key and block."""
    aggregations = {"begin_ms": F.min, "end_ms": F.max, **carry}
    sessions = intervals.groupBy(*keys, BLOCK, _session_window(length_ms()))
    return sessions.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    ).select(*keys, BLOCK, *aggregations)


def _session_window(duration_ms: Column) -> Column:
    """Build a session window that groups rows whose ranges ``[begin_ms, begin_ms + duration_ms]`` overlap or touch.

    Spark's session windows also pre-aggregate duplicate intervals before the shuffle, but require
    a positive length. Mapping ``[b, e]`` to ``[2b, 2e + 1]`` microseconds gives single-frame
    intervals a positive length without changing which intervals are merged.
    """
    gap_seconds = (duration_ms * 2 + 1).cast("decimal(18, 0)") * lit(
        Decimal("0.000001")
    )
    return session_window(
        timestamp_micros(col("begin_ms") * 2), make_interval(secs=gap_seconds)
    )


def chain_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    first: Sequence[str] = (),
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Chain each interval to its predecessor, ordered by start then end time, unless there is a gap between them.

    Unlike in ``merge_intervals``, a chain ends where its *last* interval ends, so a nested interval
    shortens it. Each column in ``first`` takes its minimum value among the intervals at the start
    of the chain.

    Intervals with the same start time always share a chain, so they are merged first. Only a block's first
    chain (except in block 0) and a chain that extends past the block can link to other blocks. For large inputs
    with ``first`` columns, the other chains skip the second shuffle, and the first shuffle's output is read twice.
    """
    with_block = intervals.withColumn(BLOCK, block_index("begin_ms", block_ms))
    chains = _chain_within_blocks(
        merge_equal_begins(with_block, keys, dict.fromkeys(first, F.min)), keys
    )
    is_boundary = (isnull("previous_end") & (col(BLOCK) > 0)) | (
        block_index("end_ms", block_ms) > col(BLOCK)
    )
    columns = [*keys, "begin_ms", "end_ms", *first]
    if not (first and is_large(intervals)):
        return _chain_within_blocks(
            move_to_boundary_block(chains, is_boundary), keys
        ).select(columns)
    boundary_chains = _chain_within_blocks(
        chains.filter(is_boundary).withColumn(BLOCK, lit(BOUNDARY_BLOCK)), keys
    )
    return (
        chains.filter(~is_boundary)
        .select(columns)
        .unionByName(boundary_chains.select(columns))
    )


def _chain_within_blocks(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each chain to its first row, with ``end_ms`` taken from its last row."""
    window = Window.partitionBy(*keys, BLOCK).orderBy("begin_ms")
    is_chain_start = isnull("previous_end") | (col("begin_ms") > col("previous_end"))
    is_chain_end = isnull("next_begin") | (col("next_begin") > col("end_ms"))
    adjacent_bounds = {
        "previous_end": lag("end_ms").over(window),
        "next_begin": lead("begin_ms").over(window),
    }
    return (
        intervals.withColumns(adjacent_bounds)
        .filter(is_chain_start | is_chain_end)
        .withColumn(
            "end_ms",
            when(is_chain_end, col("end_ms")).otherwise(lead("end_ms").over(window)),
        )
        .filter(is_chain_start)
    )


def max_preceding_end(
    partition_cols: Sequence[str], among: Column | None = None
) -> Column:
    """Return the maximum ``end_ms`` of the partition's preceding rows, optionally only those matching ``among``.

    Window partitions must be bounded in size, which holds if ``partition_cols`` includes a block column.
    """
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("begin_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(col("end_ms") if among is None else when(among, col("end_ms"))).over(
        window
    )


def length_beyond(position: Column) -> Column:
    """Return the length of the row's interval after ``position``, or its full length if ``position`` is null.

    Summing the lengths beyond ``max_preceding_end`` gives the time a group covers without double-counting overlaps.
    """
    return greatest(col("end_ms") - greatest("begin_ms", position), lit(0))
