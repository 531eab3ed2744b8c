"""Allocate matched slots among competing searches."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, struct, xxhash64, zeroifnull

from tagreel.operators.joins import join_lookup, join_overlapping
from tagreel.operators.ordered import with_row_numbers
from tagreel.operators.partitions import sized_shuffles
from tagreel.slots.searches import SLOT_COLUMNS, match_saved_searches
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, open_tables

# Each search's slots are ordered by a 64-bit hash and split into 2 ** SAMPLING_HASH_BITS blocks for parallel ranking.
SAMPLING_HASH_BITS = 12


def allocate_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate non-overlapping matched slots up to each search's demand, giving priority to lower search ids.

    A search's demand is unmet only if all its other slots overlap slots allocated to higher-priority searches.
    Slots are never split, and a null or negative demand is treated as zero.
    """
    tables = open_tables(spark, source)
    demand = tables.searches.select(
        "search_id", col("wanted_slots").cast("bigint").alias("demand")
    )
    with sized_shuffles(tables.detections):
        return allocate(
            join_lookup(match_saved_searches(spark, tables), demand, "search_id")
        )


def allocate(candidates: DataFrame) -> DataFrame:
    """Allocate slots from candidates that each include their search's ``demand``.

    All searches are processed in parallel. In each iteration, a search is allocated, up to its demand, the slots
    that overlap no pending slot of a lower search id. Candidates that overlap an allocated slot or whose search's
    demand is met are then dropped. The lowest pending search id always completes, and usually many more do,
    so the iteration count depends on the longest conflict chain rather than the number of searches.
    """
    pending = materialize(candidates.filter(col("demand") > 0))
    conflicts = materialize(_find_conflicts(pending))
    allocations = [pending.select(*SLOT_COLUMNS).limit(0)]
    while not pending.isEmpty():
        allocations.append(
            materialize(
                _limit_to_demand(_drop_conflicting_slots(pending, pending, conflicts))
            )
        )
        pending = materialize(
            _drop_conflicting_slots(
                _remaining_candidates(pending, allocations[-1]),
                allocations[-1],
                conflicts,
            )
        )
    return reduce(DataFrame.unionByName, allocations)


def _find_conflicts(slots: DataFrame) -> DataFrame:
    """Pair each ``slot`` with every overlapping slot (``rival``) of a lower search id. Computed once for all iterations."""
    pairs = join_overlapping(slots, slots, ["video_id"]).filter(
        col("right.search_id") < col("left.search_id")
    )
    return pairs.select(
        _slot_id("left.").alias("slot"), _slot_id("right.").alias("rival")
    )


def _slot_id(prefix: str = "") -> Column:
    return struct("video_id", f"{prefix}search_id", f"{prefix}begin_ms")


def _drop_conflicting_slots(
    slots: DataFrame, competing_slots: DataFrame, conflicts: DataFrame
) -> DataFrame:
    active_conflicts = join_lookup(
        conflicts,
        competing_slots.select(_slot_id().alias("rival")),
        "rival",
        "left_semi",
    )
    return slots.join(
        active_conflicts.select("slot").distinct(),
        _slot_id() == col("slot"),
        "left_anti",
    )


def _limit_to_demand(slots: DataFrame) -> DataFrame:
    """Sample up to ``demand`` slots per search by hash, which is deterministic and spreads them across the archive."""
    hashed = slots.withColumn("lot", xxhash64(*SLOT_COLUMNS))
    block = shiftright("lot", 64 - SAMPLING_HASH_BITS)
    ranked = with_row_numbers(
        hashed, ["search_id"], ["lot", "video_id", "begin_ms"], block, "rank"
    )
    return ranked.filter(col("rank") <= col("demand")).select(*SLOT_COLUMNS)


def _remaining_candidates(pending: DataFrame, allocated: DataFrame) -> DataFrame:
    """Return the unallocated slots of searches with unmet demand, with ``demand`` reduced by the number allocated."""
    unallocated = pending.join(allocated, list(SLOT_COLUMNS), "left_anti")
    with_counts = join_lookup(
        unallocated, allocated.groupBy("search_id").count(), "search_id", "left"
    )
    remaining_demand = col("demand") - zeroifnull("count")
    return with_counts.filter(remaining_demand > 0).select(
        *SLOT_COLUMNS, remaining_demand.alias("demand")
    )
