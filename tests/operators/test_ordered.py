"""Tests that blockwise window functions match windows over the whole partition."""

import math
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tagreel.operators.blocks import block_index
from tagreel.operators.ordered import (
    exact_percentiles,
    top_n_per_key,
    with_context,
    with_previous,
    with_row_numbers,
    with_running_totals,
)
from tests.loops import INTERVAL_SCHEMA, as_rows, random_timelines
from tests.support import listed

TIMELINES = {
    key: sorted(set(timeline)) for key, timeline in random_timelines(seed=3).items()
}
ORDER = ["begin_ms", "end_ms"]
parametrize_block_width = pytest.mark.parametrize("block_ms", [1, 7, 1000])


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(as_rows(TIMELINES), INTERVAL_SCHEMA)


@parametrize_block_width
def test_previous_row(rows, block_ms):
    result_df = with_previous(rows, ["key"], ORDER, ["end_ms"], block_ms).withColumn(
        "previous", col("previous.end_ms")
    )
    assert listed(result_df) == [
        (key, *row, previous[1])
        for key in TIMELINES
        for previous, row in pairwise([(None, None), *TIMELINES[key]])
    ]


@parametrize_block_width
def test_running_totals(rows, block_ms):
    result_df = with_running_totals(
        rows,
        ["key"],
        ORDER,
        block_index("begin_ms", block_ms),
        earlier={"sum_before": ("sum", "end_ms"), "max_before": ("max", "end_ms")},
        later={"min_after": ("min", "end_ms")},
    )
    expected = []
    for key, timeline in TIMELINES.items():
        ends = [end for _, end in timeline]
        for i, row in enumerate(timeline):
            preceding, following = ends[:i], ends[i + 1 :]
            expected.append(
                (
                    key,
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    assert listed(result_df) == expected


def test_row_numbers(rows):
    result_df = with_row_numbers(
        rows, ["key"], ORDER, block_index("begin_ms", 7), "number"
    )
    assert listed(result_df) == [
        (key, *row, number)
        for key in TIMELINES
        for number, row in enumerate(TIMELINES[key], 1)
    ]


def test_top_n_per_key(rows):
    result_df = top_n_per_key(rows, ["key"], ORDER, 3)
    assert listed(result_df) == [
        (key, *row, rank)
        for key in TIMELINES
        for rank, row in enumerate(TIMELINES[key][:3], 1)
    ]


def test_exact_percentiles_use_nearest_rank(rows):
    percentiles = {"low": 25, "middle": 50, "high": 99}
    result_df = exact_percentiles(
        rows.withColumn("value", col("end_ms") * 100_000), ["key"], "value", percentiles
    )
    values_by_key = {
        key: sorted(end * 100_000 for _, end in timeline)
        for key, timeline in TIMELINES.items()
    }
    assert listed(result_df) == [
        (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
    ]


@parametrize_block_width
def test_context_spans_block_boundaries(rows, block_ms):
    expected = [
        (
            key,
            *row,
            tuple(
                end for _, end in timeline[max(i - 2, 0) : i] + timeline[i + 1 : i + 3]
            ),
        )
        for key, timeline in TIMELINES.items()
        for i, row in enumerate(timeline)
    ]
    assert (
        listed(
            with_context(rows, ["key"], ORDER, "end_ms", width=2, block_ms=3 * block_ms)
        )
        == expected
    )
