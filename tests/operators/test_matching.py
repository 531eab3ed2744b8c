"""Tests for best-overlap matching against a brute-force search of all candidates."""

import random

import pytest

from tagreel.operators.matching import with_best_overlap
from tagreel.session import session_settings
from tests.loops import as_rows, random_timelines
from tests.support import listed

LABELLED_SCHEMA = "key int, label bigint, begin_ms bigint, end_ms bigint"


def make_labelled_intervals(
    seed: int, num_timelines: int, timelines_per_key: int
) -> list[tuple]:
    rng = random.Random(seed)
    rows = as_rows(random_timelines(seed, num_timelines))
    return sorted(
        {
            (key // timelines_per_key, rng.randrange(4), begin, end)
            for key, begin, end in rows
        }
    )


@pytest.mark.parametrize(
    ("block_ms", "crowding", "batch_rows"),
    [(1, 1, 50), (7, 4, 3), (1000, 1, 50), (1000, 20, 50)],
)
def test_best_overlap_matches_brute_force(spark, block_ms, crowding, batch_rows):
    intervals = make_labelled_intervals(7, 120, crowding)
    candidates = make_labelled_intervals(8, 100, crowding)

    def find_best_match(key: int, begin: int, end: int) -> tuple:
        overlaps = [
            (min(end, e) - max(begin, b), b, -label)
            for k, label, b, e in candidates
            if k == key
        ]
        overlap, start, negated_label = max(overlaps, default=(-1, 0, 0))
        return (overlap, start, -negated_label) if overlap >= 0 else (None, None, None)

    input_dfs = (
        spark.createDataFrame(rows, LABELLED_SCHEMA) for rows in (intervals, candidates)
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        matched_df = with_best_overlap(*input_dfs, ["key"], "label", block_ms)
        actual = listed(
            matched_df.selectExpr(
                "*", "best.overlap_ms", "best.begin_ms start", "best.label won"
            ).drop("best")
        )
    assert actual == [
        (key, label, begin, end, *find_best_match(key, begin, end))
        for key, label, begin, end in intervals
    ]
