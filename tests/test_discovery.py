"""Tests that estimates stay within their error bounds and searches recover known patterns in synthetic data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from tagreel import discovery
from tagreel.discovery.sketches import estimate_reach_from_sketches
from tests.loops import exact_page_rank, modularity
from tests.support import (
    Detection,
    row_multiset,
    group_rows,
    listed,
    read_report,
    write_small_archive,
    run_sql_statement,
)
from tests.themed_archive import LONER, VIDEOS, theme_of, write_themed_archive

INVALID_DETECTIONS = [
    Detection(None, 1, 0, 1),
    Detection(1, None, 0, 1),
    Detection(1, 1, 9, 1),
    Detection(1, 1, None, None),
]


def test_monthly_and_cumulative_reach(spark, tmp_path, output):
    end_of_april = datetime(2024, 4, 30, 23, 59, 59, tzinfo=UTC)
    rows = [
        Detection(video, 1, 0, 1, None, end_of_april) for video in range(30_000)
    ] * 2
    rows += [
        Detection(video, 1, 0, 1, None, end_of_april + timedelta(seconds=1))
        for video in range(20_000, 40_000)
    ]
    rows += [Detection(video, 2, 0, 1, None, end_of_april) for video in (1, 1, 2)]
    reach_df = discovery.approx_tag_reach(
        spark, write_small_archive(tmp_path, rows + INVALID_DETECTIONS), output
    )

    def approx_count(expected: int):
        return pytest.approx(expected, rel=0.04)

    assert listed(reach_df) == [
        ("car", date(2024, 4, 1), 60_000, approx_count(30_000), approx_count(30_000)),
        ("car", date(2024, 5, 1), 20_000, approx_count(20_000), approx_count(40_000)),
        ("cup", date(2024, 4, 1), 3, 2, 2),
    ]
    sketches_df = spark.read.parquet(f"{output}/reach_sketches")
    assert max(map(len, listed(sketches_df, "sketch"))) < 9000
    assert row_multiset(estimate_reach_from_sketches(sketches_df)) == row_multiset(
        reach_df
    )


def test_quantiles_are_observed_lengths_within_rank_error(spark, tmp_path):
    rng = random.Random(1)
    sunday_night = datetime(2024, 3, 10, 23, 30, tzinfo=UTC)
    lengths = [int(rng.lognormvariate(8, 2)) for _ in range(60_000)]
    rows = [Detection(1, 1, 5, 5 + length, None, sunday_night) for length in lengths]
    (week_row,) = listed(
        discovery.approx_length_quantiles(
            spark, write_small_archive(tmp_path, rows + INVALID_DETECTIONS)
        )
    )
    lengths.sort()
    assert (*week_row[:3], week_row[-1]) == (
        "object",
        date(2024, 3, 4),
        len(lengths),
        lengths[-1],
    )
    for quantile, estimate in zip((0.5, 0.9, 0.99), week_row[3:-1], strict=True):
        assert estimate in lengths
        assert (
            bisect_left(lengths, estimate) - 30
            <= quantile * len(lengths)
            <= bisect_right(lengths, estimate) + 30
        )


def test_finds_placeholders_when_path_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    image_counts = {
        "default.jpg": 9000,
        "": 500,
        "just enough.jpg": 100,
        "too rare.jpg": 49,
    }
    images = list(Counter(image_counts).elements())
    images += [f"stills/{i}.jpg" for i in range(100_000 - len(images))] + [
        None
    ] * 50_000
    random.Random(2).shuffle(images)
    rows = [Detection(None, None, None, None, image) for image in images]
    archive = write_small_archive(
        tmp_path, rows[:90_000], recognition_face=rows[90_000:]
    )
    actual = dict(listed(discovery.approx_placeholder_images(spark, archive)))
    assert actual == pytest.approx(
        {"default.jpg": 9000, "": 500, "just enough.jpg": 100}, abs=25
    )


def test_near_duplicates(spark, tmp_path):
    classes = {
        1: range(10),
        2: range(10),
        3: range(12),
        4: range(15),
        5: range(9),
        6: range(9),
        7: range(50, 70),
    }
    rows = [
        Detection(video, class_id, 0, 1)
        for video, class_ids in classes.items()
        for class_id in class_ids
    ]
    rows += [*rows[:5], *INVALID_DETECTIONS, Detection(5, 9, 2, 1)]
    assert listed(
        discovery.near_duplicate_videos(spark, write_small_archive(tmp_path, rows))
    ) == [
        (1, 2, 10, 1.0),
        (1, 3, 10, pytest.approx(10 / 12)),
        (2, 3, 10, pytest.approx(10 / 12)),
        (3, 4, 12, 0.8),
    ]


def test_centrality_matches_exact_page_rank(spark, odd_archive):
    edges = listed(
        run_sql_statement("tag_cooccurrence", odd_archive),
        "tag_a",
        "tag_b",
        "together_ms",
    )
    centrality = discovery.tag_centrality(spark, odd_archive).toArrow()
    assert dict(listed(centrality, "tag", "score")) == pytest.approx(
        exact_page_rank(edges), rel=1e-6
    )
    assert dict(listed(centrality, "tag", "neighbours")) == Counter(
        tag for edge in edges for tag in edge[:2]
    )


def test_communities_match_ground_truth_themes(spark, tmp_path, output):
    archive = write_themed_archive(tmp_path)
    themes = dict(
        listed(discovery.tag_communities(spark, archive, output), "tag", "theme")
    )
    assert themes.pop(LONER) == LONER
    assert sorted(group_rows(themes, themes.get).values()) == sorted(
        group_rows(themes, theme_of).values()
    )
    edges = listed(
        run_sql_statement("tag_cooccurrence", archive), "tag_a", "tag_b", "together_ms"
    )
    assert read_report(output, "themes")["modularity"] == pytest.approx(
        modularity(edges, themes)
    )


def test_finds_shared_footage_and_propagates_detections_in_both_directions(
    spark, tmp_path
):
    stills = {"a.jpg": 10_000, "b.jpg": 30_000, "c.jpg": 50_000}
    offsets = {1: 0, 2: 700_000, 3: -4000}
    rows = [
        Detection(video, 1, ts + offset, ts + offset, img)
        for video, offset in offsets.items()
        for img, ts in stills.items()
    ]
    rows += [
        # Propagated from two source videos. The second detection extends past the shared span.
        Detection(1, 2, 10_000, 12_000, None),
        Detection(1, 2, 49_000, 50_001, None),
        Detection(2, 2, 710_000, 712_000, None),
        # These two touch after applying the offset, so they propagate only to the remaining video (video 1).
        Detection(2, 3, 740_000, 750_000, None),
        Detection(3, 3, 30_000, 36_000, None),
        # Two shared stills are below the minimum for a span.
        Detection(4, 1, 10_000, 10_000, "a.jpg"),
        Detection(4, 1, 30_000, 30_000, "b.jpg"),
    ]
    archive = write_small_archive(tmp_path, rows * 2)
    assert listed(discovery.shared_footage_spans(spark, archive)) == [
        (1, 2, 700_000, 10_000, 50_000, 3),
        (1, 3, -4000, 10_000, 50_000, 3),
        (2, 3, -704_000, 710_000, 750_000, 3),
    ]
    assert listed(discovery.fill_from_shared_footage(spark, archive)) == [
        ("object", 1, 3, 34_000, 40_000, 1, 3),
        ("object", 1, 3, 40_000, 50_000, 1, 2),
        ("object", 3, 2, 6000, 8000, 2, 1),
    ]


def test_frequent_tag_sets_require_min_support_of_five_minutes(spark, tmp_path):
    minutes = [[1, 2, 3]] * 4 + [[1, 2], [3], [1, 1]]
    rows = [
        Detection(1, tag, 60_000 * minute + 59_999, 10**6)
        for minute, tags in enumerate(minutes)
        for tag in tags
    ]
    result_df = discovery.frequent_tag_sets(spark, write_small_archive(tmp_path, rows))
    assert listed(result_df) == [("car|cup", 2, 5, pytest.approx(5 / 7))]


@pytest.mark.parametrize(
    ("settings", "share"), [({}, 0.999), ({"probes": 3, "circle_size": 4}, 0.9)]
)
def test_lookalikes_approximate_exact_nearest_neighbours(
    spark, tmp_path, output, settings, share
):
    archive = write_themed_archive(tmp_path)
    vectors = np.zeros((VIDEOS, 1000))
    scores = listed(
        discovery.video_keywords(spark, archive, places=1000),
        "tag",
        "video_id",
        "score",
    )
    for column, rows in enumerate(group_rows(scores, lambda row: row[0]).values()):
        vectors[[row[1] for row in rows], column] = [row[2] for row in rows]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - np.eye(VIDEOS)

    lookalikes_df = discovery.lookalike_videos(
        spark, archive, output, audited=VIDEOS, **settings
    )
    actual = listed(lookalikes_df, "video_id", "place", "similar_id", "similarity")
    assert [row[:2] for row in actual] == [
        (video, rank) for video in range(VIDEOS) for rank in range(1, 11)
    ]
    similarities = np.array([row[3] for row in actual])
    assert similarities == pytest.approx(
        [cosines[video, neighbour] for video, _, neighbour, _ in actual]
    )
    assert (np.diff(similarities.reshape(VIDEOS, 10)) <= 0).all()
    similarity_ratio = similarities.sum() / np.sort(cosines)[:, -10:].sum()
    assert similarity_ratio >= share
    assert read_report(output, "lookalikes") == {
        "audited": VIDEOS,
        "share_found": pytest.approx(similarity_ratio),
    }
