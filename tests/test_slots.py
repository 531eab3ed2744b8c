"""Test the invariants of slot scheduling and allocation."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tagreel import slots
from tagreel.slots.allocation import allocate
from tests.loops import as_rows, best_schedule, reference_merge, random_timelines
from tests.odd_archive import SAVED_SEARCHES
from tests.support import group_rows, listed, run_sql_statement

CANDIDATE_SCHEMA = (
    "search_id bigint, video_id bigint, begin_ms bigint, end_ms bigint, demand bigint"
)


def overlap(a: tuple, b: tuple) -> bool:
    return a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])


def assert_fair(
    allocated: list[tuple], candidates: list[tuple], demand: dict[int, int]
) -> None:
    assert allocated and Counter(allocated) <= Counter(candidates)
    assert not any(overlap(a, b) for a, b in combinations(allocated, 2))
    allocated_counts = Counter(slot[0] for slot in allocated)
    assert all(
        allocated_counts[search] <= demand[search] for search in allocated_counts
    )
    for rejected in set(candidates) - set(allocated):
        if allocated_counts[rejected[0]] < demand[rejected[0]]:
            assert any(
                overlap(rejected, slot) and slot[0] < rejected[0] for slot in allocated
            )


@pytest.mark.usefixtures("no_broadcasts")
def test_allocation_of_matched_slots(spark, odd_archive):
    demand = {search.search_id: search.wanted_slots or 0 for search in SAVED_SEARCHES}
    allocated = listed(slots.allocate_slots(spark, odd_archive))
    assert_fair(
        allocated,
        listed(run_sql_statement("match_saved_searches", odd_archive)),
        demand,
    )


def test_allocation_under_high_contention_is_fair_and_deterministic(spark):
    rng = random.Random(1)
    demand = {search: rng.choice([0, 2, 10, 1000]) for search in range(8)}
    candidates = [
        (search, video, begin, end)
        for search in demand
        for video, begin, end in as_rows(
            {
                key: reference_merge(intervals[:6])
                for key, intervals in random_timelines(search, 6).items()
            }
        )
        if begin < end
    ]
    rows = [(*slot, demand[slot[0]]) for slot in candidates]
    allocated = listed(allocate(spark.createDataFrame(rows, CANDIDATE_SCHEMA)))
    assert_fair(allocated, candidates, demand)
    assert (
        listed(allocate(spark.createDataFrame(rows[::-1], CANDIDATE_SCHEMA)))
        == allocated
    )


def test_best_schedules_match_reference(spark, odd_archive, output):
    islands = listed(
        run_sql_statement("playable_islands", odd_archive),
        "video_id",
        "begin_ms",
        "end_ms",
        "tag",
    )
    assert listed(slots.best_slot_schedule(spark, odd_archive, output)) == [
        (
            video,
            len(video_islands),
            *best_schedule([island[1:3] for island in video_islands], 60_000),
        )
        for video, video_islands in group_rows(
            islands, lambda island: island[0]
        ).items()
    ]
    scheduled = listed(
        spark.read.parquet(f"{output}/schedules"),
        "video_id",
        "begin_ms",
        "end_ms",
        "tag",
    )
    assert set(scheduled) <= set(islands)
    assert all(
        slot[0] != next_slot[0] or slot[2] + 60_000 <= next_slot[1]
        for slot, next_slot in pairwise(scheduled)
    )


def test_wide_reach_package_greedily_maximizes_marginal_coverage(spark, odd_archive):
    islands = listed(run_sql_statement("playable_islands", odd_archive))

    def compute_coverage(tags: list[str]) -> int:
        by_video = group_rows(
            (island for island in islands if island[1] in tags),
            lambda island: island[0],
        )
        return sum(
            end - begin
            for group in by_video.values()
            for begin, end in reference_merge(island[2:] for island in group)
        )

    tags = sorted({island[1] for island in islands})
    selected_tags = []
    for _, tag, own_ms, added_ms, covered_ms, _ in listed(
        slots.wide_reach_tag_package(spark, odd_archive)
    ):
        assert tag == max(
            tags, key=lambda candidate: compute_coverage([*selected_tags, candidate])
        )
        assert (own_ms, covered_ms - added_ms) == (
            compute_coverage([tag]),
            compute_coverage(selected_tags),
        )
        selected_tags.append(tag)
    assert covered_ms == compute_coverage(selected_tags) == compute_coverage(tags)
