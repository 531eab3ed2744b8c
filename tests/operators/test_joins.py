"""Tests that lookup and overlap joins return the same rows as a regular join."""

from collections import Counter
from itertools import product

import pytest

from tagreel.functions.times import DAY_MS
from tagreel.operators.joins import (
    join_on_shared_block,
    fits_broadcast,
    join_lookup,
    join_overlapping,
)
from tagreel.session import session_settings
from tests.loops import INTERVAL_SCHEMA, as_rows, random_timelines
from tests.support import row_multiset

LEFT = random_timelines(seed=4)
RIGHT = random_timelines(seed=5, timelines=50)


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, how, threshold):
    df = spark.range(0, 300, numPartitions=20).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 11, 5)) AS key"
    )
    lookup_df = spark.range(10).selectExpr("nullif(id % 7, 6) AS key", "id AS version")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(lookup_df) == (threshold != "-1")
        assert row_multiset(join_lookup(df, lookup_df, "key", how)) == row_multiset(
            df.join(lookup_df, "key", how)
        )


def test_lookup_above_threshold_is_not_broadcast(spark):
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize(
    ("block_ms", "min_overlap_ms"), [(1, 0), (7, 0), (7, 1), (1000, 3)]
)
def test_overlap_join_returns_each_pair_once(spark, block_ms, min_overlap_ms):
    left_df, right_df = (
        spark.createDataFrame(as_rows(side), INTERVAL_SCHEMA) for side in (LEFT, RIGHT)
    )
    result_df = join_overlapping(
        left_df, right_df, ["key"], min_overlap_ms, block_ms=block_ms
    )
    overlaps = (
        (key, max(a[0], b[0]), min(a[1], b[1]))
        for key in RIGHT
        for a, b in product(LEFT[key], RIGHT[key])
    )
    expected = Counter(
        (key, begin, end)
        for key, begin, end in overlaps
        if end - begin >= min_overlap_ms
    )
    assert row_multiset(result_df, "key", "begin_ms", "end_ms") == expected


def test_intervals_sharing_many_blocks_are_paired_once(spark):
    tracks_df = spark.createDataFrame(
        [(1, 25_000 * i, 2 * DAY_MS) for i in range(100)], INTERVAL_SCHEMA
    )
    assert join_on_shared_block(tracks_df, tracks_df, ["key"]).count() == 100 * 100


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_matches_int_and_bigint_keys(spark):
    df = spark.range(5).selectExpr("int(id) AS key")
    lookup_df = spark.range(3, 2**33, 2**32).toDF("key")
    assert (
        row_multiset(join_lookup(df, lookup_df, "key"))
        == row_multiset(join_lookup(lookup_df, df, "key"))
        == {(3,): 1}
    )
