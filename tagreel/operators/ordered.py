"""Window functions over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tagreel.functions.times import HOUR_MS
from tagreel.operators.blocks import (
    BLOCK,
    BLOCK_MS,
    BOUNDARY_BLOCK,
    block_index,
    move_to_boundary_block,
)
from tagreel.operators.partitions import deal

# An aggregate function name ("sum", "min" or "max") and its input column.
AggregateSpec = tuple[str, Column | str]

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_PAIRWISE_COMBINERS = {
    "sum": lambda a, b: zeroifnull(a) + zeroifnull(b),
    "min": least,
    "max": greatest,
}


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with their 1-based rank as ``place``.

    Spark applies a limit of up to 1000 in every task before the shuffle, so hot keys cost nothing extra.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    ``order_by`` must start with a position column and uniquely order the rows of each key.
    """
    blocked_df = df.withColumn(BLOCK, block_index(order_by[0], block_ms))
    return with_adjacent(blocked_df, keys, order_by, "previous", struct(*columns), -1)


def with_adjacent(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    offset: int,
) -> DataFrame:
    """Add the non-null ``value`` of the next (offset 1) or previous (offset -1) row, and drop the block column.

    Only the first and last row of each block need values from other blocks.
    """
    window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    adjacent = lead(value, offset).over(window)
    opposite = lag(value, offset).over(window)
    df = blocked_df.withColumns({name: adjacent, "has_opposite": opposite.isNotNull()})
    df = deal(
        move_to_boundary_block(df, isnull(name) | ~col("has_opposite")), *keys, BLOCK
    )
    return df.withColumn(name, coalesce(name, adjacent)).drop(BLOCK, "has_opposite")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    earlier: Mapping[str, AggregateSpec] | None = None,
    later: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add per-key aggregates over the rows strictly before (``earlier``) and strictly after (``later``) each row.

    ``order_by`` must uniquely order the rows of each key, and ``block`` must be non-decreasing in that order.
    Each block is pre-aggregated to one row. A window over those rows is then combined with a window within
    the block. Over an empty frame, a sum is 0 and a minimum or maximum is null.
    """
    agg_specs = [
        (name, func_name, value, direction)
        for direction, specs in ((asc, earlier), (desc, later))
        for name, (func_name, value) in (specs or {}).items()
    ]

    def preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str], direction
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, sort_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_aggs, across_blocks, combined = [], {}, {}
    for name, func_name, value, direction in agg_specs:
        agg_func = _AGGREGATES[func_name]
        block_aggs.append(agg_func(value).alias(name))
        across_blocks[name] = agg_func(name).over(
            preceding_window(keys, [BLOCK], direction)
        )
        within_block = agg_func(value).over(
            preceding_window([*keys, BLOCK], order_by, direction)
        )
        combined[name] = _PAIRWISE_COMBINERS[func_name](col(name), within_block)

    blocked_df = df.withColumn(BLOCK, block)
    carryover_df = (
        blocked_df.groupBy(*keys, BLOCK).agg(*block_aggs).withColumns(across_blocks)
    )
    # Most keys have a single block, so they have no totals to carry over.
    carryover_df = carryover_df.dropna(how="all", subset=list(across_blocks))
    return (
        deal(blocked_df, *keys, BLOCK)
        .join(carryover_df, [*keys, BLOCK], "left")
        .withColumns(combined)
        .drop(BLOCK)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    name: str,
) -> DataFrame:
    """Add a 1-based row number per key. See ``with_running_totals`` for the arguments."""
    counted_df = with_running_totals(
        df, keys, order_by, block, earlier={name: ("sum", lit(1))}
    )
    return counted_df.withColumn(name, col(name) + 1)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute the row count ``n`` and exact nearest-rank percentiles per key.

    Values must be non-negative integers. They are aggregated into a histogram before the shuffle, so
    ``extra_aggs`` are evaluated on the histogram's columns, ``value_col`` and ``frequency``.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    frequency_sum = ("sum", "frequency")
    cumulative_df = with_running_totals(
        histogram,
        keys,
        [value_col],
        block_index(value_col),
        earlier={"below": frequency_sum},
        later={"above": frequency_sum},
    )
    running_count = col("below") + col("frequency")
    percentiles = (
        F.min(
            when(
                running_count * 100 >= (running_count + col("above")) * percent,
                col(value_col),
            )
        ).alias(name)
        for name, percent in percents.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("frequency").alias("n"), *percentiles, *extra_aggs
    )


def with_context(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item_col: str,
    width: int,
    block_ms: int = 3 * HOUR_MS,
) -> DataFrame:
    """Add an ordered ``context`` array with the non-null items of the key's ``width`` preceding and following rows.

    ``order_by`` must start with a position column and uniquely order the rows of each key. Only the ``width``
    rows at each end of a block have an incomplete context, and their missing neighbours are boundary rows of
    other blocks, so only boundary rows are shuffled a second time.
    """
    window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    offsets = {"before": range(-width, 0), "after": range(1, width + 1)}
    sides = {
        name: array(*(lead(item_col, offset).over(window) for offset in offsets[name]))
        for name in offsets
    }
    is_complete = {
        "before": isnotnull(col("before")[0]),
        "after": isnotnull(col("after")[width - 1]),
    }
    df = df.withColumn(BLOCK, block_index(order_by[0], block_ms)).withColumns(sides)
    is_interior = is_complete["before"] & is_complete["after"]
    boundary_df = df.filter(~is_interior).withColumn(BLOCK, lit(BOUNDARY_BLOCK))
    boundary_df = boundary_df.withColumns(
        {
            name: when(is_complete[name], col(name)).otherwise(sides[name])
            for name in sides
        }
    )
    df = df.filter(is_interior).drop(BLOCK).unionByName(boundary_df.drop(BLOCK))
    return df.withColumn("context", array_compact(concat(*sides))).drop(*sides)
