"""Split long timelines into time blocks that can be processed in parallel.

A single recording can hold a third of all rows, so no operator partitions by the timeline's key
alone. Rows are processed per key and block, and only the one or two rows at each block boundary
are combined in a second pass. Results never depend on the block size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    when,
)

from tagreel.functions.times import MINUTE_MS

BLOCK = "block"
BLOCK_MS = 10 * MINUTE_MS
BOUNDARY_BLOCK = -1

# Beyond this many blocks, block size grows with position, so that even an interval with a
# corrupt, extremely large end time spans a bounded number of blocks.
UNIFORM_BLOCK_COUNT = 2**18


def block_index(position: Column | str, block_ms: int = BLOCK_MS) -> Column:
    """Return the index of the block containing ``position``. The mapping is monotonically non-decreasing."""
    scaled = (col(position) if isinstance(position, str) else position) / block_ms
    index = when(scaled < UNIFORM_BLOCK_COUNT, scaled).otherwise(
        UNIFORM_BLOCK_COUNT * (1 + log(scaled / UNIFORM_BLOCK_COUNT))
    )
    # Make the index non-nullable, or the planner would recompute it for a null filter before every join.
    return coalesce(floor(index), lit(0))


def spans_blocks(block_ms: int = BLOCK_MS) -> Column:
    """Return whether the row's interval spans more than one block."""
    return block_index("begin_ms", block_ms) != block_index("end_ms", block_ms)


def explode_into_blocks(
    intervals: DataFrame, block_ms: int = BLOCK_MS, margin_ms: int = 0
) -> DataFrame:
    """Replicate each interval, unclipped, to every block that it touches or comes within ``margin_ms`` of."""
    begin = greatest(col("begin_ms") - margin_ms, lit(0))
    end = col("end_ms") + margin_ms
    return intervals.withColumn(
        BLOCK,
        explode(sequence(block_index(begin, block_ms), block_index(end, block_ms))),
    )


def is_first_copy(block_ms: int = BLOCK_MS) -> Column:
    """Return whether an exploded row belongs to the block where its interval begins."""
    return block_index("begin_ms", block_ms) == col(BLOCK)


def move_to_boundary_block(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Reassign the boundary rows of all blocks to the shared ``BOUNDARY_BLOCK``."""
    return df.withColumn(BLOCK, when(is_boundary, BOUNDARY_BLOCK).otherwise(col(BLOCK)))
