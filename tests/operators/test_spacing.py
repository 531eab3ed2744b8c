"""Tests that blockwise interval scheduling is as good as scheduling the whole timeline at once."""

from itertools import pairwise

import pytest

from tagreel.operators.spacing import (
    first_that_fit,
    longest_in_total,
    select_spaced_intervals,
)
from tests.loops import (
    INTERVAL_SCHEMA,
    as_rows,
    best_schedule,
    first_fit,
    random_timelines,
)
from tests.support import group_rows, listed

# In the last timeline, more intervals extend into a single block than the solver handles in one batch.
TIMELINES = random_timelines(seed=6, timelines=150) | {
    150: [(900 + offset % 7, 1000 + offset) for offset in range(70)]
    + [(1000 + offset, 1090) for offset in range(0, 80, 9)]
}
parametrize_gap_and_block = pytest.mark.parametrize(
    ("gap_ms", "block_ms"), [(1, 1), (3, 7), (12, 5), (2, 30), (3, 1000)]
)


@pytest.fixture
def intervals(spark):
    return spark.createDataFrame(as_rows(TIMELINES), INTERVAL_SCHEMA)


@parametrize_gap_and_block
def test_first_fit(intervals, gap_ms, block_ms):
    assert listed(
        select_spaced_intervals(intervals, ["key"], gap_ms, first_that_fit, block_ms)
    ) == [
        (key, *interval, number)
        for key, timeline in TIMELINES.items()
        for number, interval in enumerate(first_fit(timeline, gap_ms), 1)
    ]


@parametrize_gap_and_block
def test_max_total_duration(intervals, gap_ms, block_ms):
    selected = group_rows(
        listed(
            select_spaced_intervals(
                intervals, ["key"], gap_ms, longest_in_total, block_ms
            )
        ),
        lambda row: row[0],
    )
    for key, timeline in TIMELINES.items():
        schedule = [(begin, end) for _, begin, end, _ in selected.get(key, [])]
        assert (
            sum(end - begin for begin, end in schedule),
            len(schedule),
        ) == best_schedule(timeline, gap_ms)
        assert set(schedule) <= set(timeline)
        assert all(
            previous[1] + gap_ms <= current[0]
            for previous, current in pairwise(schedule)
        )
        assert [row[3] for row in selected.get(key, [])] == list(
            range(1, len(schedule) + 1)
        )


def test_gap_must_be_positive(intervals):
    with pytest.raises(ValueError, match="positive"):
        select_spaced_intervals(intervals, ["key"], 0, first_that_fit)
