"""Tests that chapters cover each counted minute exactly once, at a cost within tolerance of the optimum."""

import random
from collections import Counter

import pytest

from tagreel.timelines import video_chapters
from tests.support import Detection, group_rows, listed, write_small_archive


def chapter_cost(minutes: list[set[int]]) -> float:
    counts = Counter(class_id for classes in minutes for class_id in classes)
    return 4 + sum(count * (1 - count / len(minutes)) for count in counts.values())


def min_segmentation_cost(minutes: list[set[int]]) -> float:
    min_costs = [0.0]
    for stop in range(1, len(minutes) + 1):
        min_costs.append(
            min(
                min_costs[start] + chapter_cost(minutes[start:stop])
                for start in range(stop)
            )
        )
    return min_costs[-1]


def test_cast_change_starts_chapter_but_transient_face_does_not(spark, tmp_path):
    casts = {0: [1, 2], 1: [1, 2, 9], 2: [1, 2], 7: [3, 4], 8: [3, 4], 9: [3, 4]}
    faces = [
        Detection(1, face, 60_000 * minute + 59_999, 10**7)
        for minute, cast in casts.items()
        for face in cast
    ]
    archive = write_small_archive(
        tmp_path, [Detection(1, 5, 240_000, 240_000)], recognition_face=faces * 2
    )
    assert listed(video_chapters(spark, archive)) == [
        (1, 1, 0, 2, 3, pytest.approx(4 + 2 / 3)),
        (1, 2, 7, 9, 3, 4),
    ]


@pytest.mark.parametrize(("tolerance", "excess"), [(0.01, 1e-9), (0.4, 0.4)])
def test_total_cost_is_within_tolerance_of_optimum(spark, tmp_path, tolerance, excess):
    rng = random.Random(1)
    videos = {
        1: [
            {minute // 9 * 5 + rng.randrange(5) for _ in range(4)}
            for minute in range(110)
        ],
        2: [{1, 2}] * 100 + [{1}] + [{1, 2}] * 30,
        3: [{1, 1 + minute % 2} for minute in range(100)],
        4: [{7}],
    }
    scenes = [
        Detection(video, class_id, 60_000 * 100 * i, 10**10)
        for video, minutes in videos.items()
        for i, classes in enumerate(minutes)
        for class_id in classes
    ]
    chapters_df = video_chapters(
        spark,
        write_small_archive(tmp_path, recognition_scene=scenes),
        tolerance=tolerance,
    )
    by_video = group_rows(listed(chapters_df), lambda row: row[0])
    for video, minutes in videos.items():
        covered = 0
        for expected_no, (_, chapter_no, first, last, count, cost) in enumerate(
            by_video[video], 1
        ):
            assert (chapter_no, first, last) == (
                expected_no,
                100 * covered,
                100 * (covered + count - 1),
            )
            assert cost == pytest.approx(
                chapter_cost(minutes[covered : covered + count])
            )
            covered += count
        assert covered == len(minutes)
        assert (
            sum(chapter[-1] for chapter in by_video[video])
            <= min_segmentation_cost(minutes) * (1 + excess) + 1e-6
        )
