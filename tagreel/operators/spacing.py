"""Distributed interval scheduling with a minimum gap between selected intervals.

Each selection depends on the previous ones, but a timeline may be too long for one task. However, the only state
passed from one block to the next is the *release* time: the end of the last selected interval plus the gap.

Each block is therefore reduced to its *chains*: the intervals it would select for each possible incoming release
time (*entry*). Like an interval, a chain has a begin, a release and a length, so the chains of adjacent blocks are
reduced in the same way, level by level, until each timeline has one. Joins then expand that chain back into
intervals. The result is exact, and no task or row holds more than one block of any level.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    shiftright,
)
from pyspark.sql.types import ArrayType

from tagreel.functions.times import HOUR_MS, length_ms
from tagreel.operators.blocks import BLOCK, block_index
from tagreel.sources.storage import materialize

# Pickle the selection rules by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each block spans 2 ** LEVEL_BITS blocks of the level below.
LEVEL_BITS = 5
# Number of entries solved per vectorized batch, which bounds memory usage for large blocks.
ENTRIES_PER_BATCH = 32

_METRIC_COLUMNS = ("begin_ms", "release", "length", "picks")

# Takes a block's sorted intervals and its incoming release times, and yields chains as ascending row indices.
SelectionRule = Callable[[pa.Table, np.ndarray], Iterator[Sequence[int]]]


def first_that_fit(pieces: pa.Table, entries: np.ndarray) -> Iterator[list[int]]:
    """Greedily select each interval that begins at or after the release time of the previous selection."""
    next_compatible = np.searchsorted(pieces["begin_ms"], pieces["release"]).tolist()
    for row in np.searchsorted(pieces["begin_ms"], entries).tolist():
        chain = [row]
        while next_compatible[chain[-1]] < len(pieces):
            chain.append(next_compatible[chain[-1]])
        yield chain


def longest_in_total(pieces: pa.Table, entries: np.ndarray) -> Iterator[np.ndarray]:
    """Select the intervals that maximize total length, breaking ties by fewest selections.

    This is weighted interval scheduling: row n of ``dp`` holds, for each entry, the best score over the first n
    intervals by release time. A chain that extends past the block is kept only if it outscores all chains with an
    earlier release time.
    """
    order = np.argsort(pieces["release"], kind="stable")
    begins, releases, lengths, pick_counts, exits_block = (
        pieces[name].to_numpy()[order] for name in (*_METRIC_COLUMNS, "leaves")
    )
    scores = lengths * (pick_counts.sum() + 1) - pick_counts
    prev_compatible = np.searchsorted(releases, begins, "right")
    num_in_block = np.count_nonzero(~exits_block)
    for batch in np.split(
        entries, range(ENTRIES_PER_BATCH, len(entries), ENTRIES_PER_BATCH)
    ):
        dp = np.zeros((len(order) + 1, len(batch)), np.int64)
        is_eligible = begins[:, None] >= batch
        for row in range(len(order)):
            np.maximum(
                dp[row],
                (dp[prev_compatible[row]] + scores[row]) * is_eligible[row],
                out=dp[row + 1],
            )
        for entry_scores in dp.T:
            last_selected = np.searchsorted(entry_scores, entry_scores) - 1
            for row in np.unique(last_selected[num_in_block:]):
                chain = []
                while row >= 0:
                    chain.append(row)
                    row = last_selected[prev_compatible[row]]
                if chain:
                    yield order[chain[::-1]]


def select_spaced_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_ms: int,
    rule: SelectionRule,
    block_ms: int = 2 * HOUR_MS,
) -> DataFrame:
    """Select intervals per key so that each begins at least ``gap_ms`` after the previous one ends.

    Intervals are ordered by begin, then end descending, then their other columns. Selected intervals keep
    their columns and are numbered from 1 as ``pick_no``.
    """
    if gap_ms < 1:
        raise ValueError("The gap must be positive.")
    metrics = {
        "release": col("end_ms") + gap_ms,
        "length": length_ms(),
        "picks": lit(1).cast("bigint"),
    }
    pieces = intervals.withColumns(metrics)
    levels = []
    while not levels or not pieces.isEmpty():
        levels.append(
            materialize(
                _build_chains(pieces, keys, rule, block_ms, LEVEL_BITS * len(levels))
            )
        )
        unresolved_keys = levels[-1].groupBy(*keys).count().filter(col("count") > 1)
        pieces = levels[-1].join(unresolved_keys, list(keys), "left_semi").drop("parts")

    selected_parts = None
    for chains in reversed(levels):
        resolved_keys = chains.groupBy(*keys).count().filter(col("count") == 1)
        selected_chains = chains.join(
            resolved_keys, list(keys), "left_semi"
        ).withColumn("earlier", lit(0).cast("bigint"))
        if selected_parts is not None:
            join_keys = [*keys, "begin_ms", "release"]
            selected_chains = selected_chains.unionByName(
                chains.join(selected_parts.select(*join_keys, "earlier"), join_keys)
            )
        parts = selected_chains.select(*keys, "earlier", inline("parts"))
        selected_parts = parts.withColumn(
            "earlier", col("earlier") + col("earlier_in_chain")
        )
    return selected_parts.select(
        *intervals.columns, (col("earlier") + 1).alias("pick_no")
    )


def _build_chains(
    pieces: DataFrame,
    keys: Sequence[str],
    rule: SelectionRule,
    block_ms: int,
    shift: int,
) -> DataFrame:
    """Build the chains for each group of ``2 ** shift`` time blocks, with their component intervals as ``parts``."""
    begin_block, release_block = (
        shiftright(block_index(bound, block_ms), shift)
        for bound in ("begin_ms", "release")
    )
    exploded_df = pieces.withColumn(
        BLOCK, explode(array_distinct(array(begin_block, release_block)))
    )
    exploded_df = exploded_df.withColumns(
        {"is_home": col(BLOCK) == begin_block, "leaves": release_block > begin_block}
    )
    part_schema = pieces.drop(*keys).schema.toNullable()
    part_cols = part_schema.names[:]
    sort_keys = [
        ("begin_ms", "ascending"),
        ("release", "descending"),
        *((name, "ascending") for name in part_cols),
    ]

    def reduce_block(block: pa.Table) -> pa.Table:
        begins_in_block = block["is_home"].to_numpy()
        local_pieces = block.filter(begins_in_block).sort_by(sort_keys)
        begins, releases, lengths, pick_counts = (
            local_pieces[name].to_numpy() for name in _METRIC_COLUMNS
        )
        # Deduplicate incoming release times that leave the same intervals eligible.
        entry_indices = np.unique(
            np.searchsorted(
                begins, np.append(block["release"].to_numpy()[~begins_in_block], 0)
            )
        )
        candidate_chains = rule(
            local_pieces, begins[entry_indices[entry_indices < len(local_pieces)]]
        )
        chains = list(
            {
                (begins[chain[0]], releases[chain[-1]]): chain
                for chain in candidate_chains
            }.values()
        )
        if not chains:
            return pa.table({})
        indices = np.concatenate(chains)
        offsets = np.cumsum([0, *map(len, chains)])
        chain_starts = offsets[:-1]
        prior_picks = np.cumsum(pick_counts[indices]) - pick_counts[indices]
        parts = local_pieces.select(part_cols).take(indices)
        parts = parts.append_column(
            "earlier_in_chain",
            [prior_picks - np.repeat(prior_picks[chain_starts], np.diff(offsets))],
        )
        columns = [
            *local_pieces.select([*keys, "begin_ms"])
            .take(indices[chain_starts])
            .columns,
            releases[indices[offsets[1:] - 1]],
            *(
                np.add.reduceat(values[indices], chain_starts)
                for values in (lengths, pick_counts)
            ),
            pa.ListArray.from_arrays(offsets, parts.to_struct_array().combine_chunks()),
        ]
        return pa.table(columns, [*keys, *_METRIC_COLUMNS, "parts"])

    schema = pieces.select(*keys, *_METRIC_COLUMNS).schema.toNullable()
    schema = schema.add("parts", ArrayType(part_schema.add("earlier_in_chain", "long")))
    return exploded_df.groupBy(*keys, BLOCK).applyInArrow(reduce_block, schema)
