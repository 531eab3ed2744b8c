"""Check each job's output against hand-computed results for a small synthetic archive.

Tag islands in the archive, in seconds:

    video 1   car 6-34, ann 14-33, cup 34-44 (adjacent to car), beach 56-74, road 74-84 (adjacent to beach)
    video 2   car 0-24, beach 6-16
    video 3   cup 6-14; the video is not playable

Under the last-end rule, a contained detection splits the first car island into 6-19 and 24-34.
"""

import json
from collections import Counter
from datetime import timedelta
from math import log

import pyarrow as pa
import pytest

from tagreel.cli import JOBS
from tests.support import (
    MARCH,
    Detection,
    Request,
    Search,
    StoredCut,
    TagClass,
    Video,
    row_multiset,
    write_small_archive,
    run_cases_concurrently,
)

CAR, CUP, ANN, BEACH, ROAD, BUS = 1, 2, 3, 4, 5, 7
SOON = MARCH + timedelta(minutes=10)
LATER = MARCH + timedelta(minutes=41)
VALID_DOCUMENT = {
    "string_vid": 1,
    "string_time": "0_9000",
    "string_time_long": "9000",
    "string_class3_list": ["car", "ann"],
    "string_class2_list": ["vehicles", None],
    "string_class_img_list": ["a.jpg", None],
}
INVALID_DOCUMENT = {
    "string_vid": 2,
    "string_time": "0_1500",
    "string_class3_list": ["gone", "car"],
    "string_class3_to_img": {"car": "c.jpg", "gone": "g.jpg"},
}
TABLES = {
    "recognition_object": [
        *[Detection(1, CAR, 10_000, 20_000, "a.jpg")] * 2,
        Detection(1, CAR, 14_000, 15_000, None),
        Detection(1, CAR, 28_000, 30_000, "b.jpg"),
        Detection(1, CUP, 38_000, 40_000, None),
        Detection(1, 99, 5000, 1000, None),
        Detection(2, CAR, 0, 10_000, "a.jpg"),
        Detection(3, CUP, 10_000, 10_000, None),
        Detection(9, BUS, 0, 1000, None),
    ],
    "recognition_face": [
        Detection(1, ANN, 18_000, 29_000, "", SOON),
        Detection(2, CAR, 5000, 20_000, None),
    ],
    "recognition_scene": [
        Detection(1, BEACH, 60_000, 70_000, None),
        Detection(1, ROAD, 78_000, 80_000, None, LATER),
        Detection(2, BEACH, 10_000, 12_000, None),
    ],
    "recognition_class": [
        *[TagClass(CAR, "car", "2", "vehicles")] * 2,
        TagClass(CUP, "cup", "2", "things"),
        TagClass(ANN, "ann", "1", "people"),
        TagClass(BEACH, "beach", "3", "places"),
        TagClass(ROAD, "road", "3", "places"),
        TagClass(BUS, "bus", "02", "vehicles"),
    ],
    "original_video": [
        Video(1),
        Video(1, "Pilot, recut"),
        Video(2, "Holiday", "film", "Comedy, crime", "south", "unknown"),
        Video(3, original_url="3.ts"),
    ],
    "slot_searches": [
        Search(1, ["car"]),
        Search(2, ["car", "ann", None, "ann"]),
        Search(3, ["car"], ["ann", "cup"], min_length_ms=8000),
        Search(4, ["car"], category="film", area="north"),
        Search(5, []),
    ],
    "cut_requests": [
        Request(1, 1),
        Request(1, 1),
        Request(2, 2),
        Request(3, 3),
        Request(4, None),
        Request(5, 8),
    ],
    "stored_cuts": [
        StoredCut("0-2", json.dumps(VALID_DOCUMENT)),
        StoredCut("0-1", json.dumps(VALID_DOCUMENT)),
        StoredCut("0-3", json.dumps(INVALID_DOCUMENT)),
        StoredCut("0-4", "{"),
    ],
}

ISLANDS = [
    (1, "car", 6000, 34_000, 4),
    (1, "ann", 14_000, 33_000, 1),
    (1, "cup", 34_000, 44_000, 1),
    (1, "beach", 56_000, 74_000, 1),
    (1, "road", 74_000, 84_000, 1),
    (2, "car", 0, 24_000, 2),
    (2, "beach", 6000, 16_000, 1),
    (3, "cup", 6000, 14_000, 1),
]
FACETS = {
    ("series", "north", 2019): (5, 85_000, 1, 5),
    ("film", "south", None): (2, 34_000, 1, 2),
}
# The car class and video 1 each have two lookup rows, so the joins fan out.
ANNOTATION_COUNTS = {
    10_000: 4,
    14_000: 2,
    18_000: 1,
    28_000: 2,
    38_000: 1,
    60_000: 1,
    78_000: 1,
}
ANNOTATIONS = [
    *(
        (1, name, start)
        for name in ("Pilot", "Pilot, recut")
        for start in Counter(ANNOTATION_COUNTS).elements()
    ),
    *((2, "Holiday", start) for start in (0, 0, 5000, 5000, 10_000)),
]

# Expected rows per job. Tuples with fewer fields than the output schema cover only its leading columns.
EXPECTED = {
    "all_annotations": [*ANNOTATIONS, (3, "Pilot", 10_000)],
    "playable_annotations": ANNOTATIONS,
    "land_detections": [
        ("object", MARCH.date(), 9, 8, 4, 3),
        ("face", MARCH.date(), 2, 2, 2, 1),
        ("scene", MARCH.date(), 3, 3, 2, 0),
    ],
    "audit_stored_cuts": [
        *(
            ("0-3", 2, "0_1500", problem)
            for problem in ("bad_time", "uneven_lists", "unknown_tag")
        ),
        ("0-4", None, None, "unreadable"),
    ],
    "compact_stored_cuts": [
        (1, "0_9000", "ann|car", "0-1", 2),
        (2, "0_1500", "car|gone", "0-3", 1),
    ],
    "index_field_census": [
        ("string_class3_list", 3, 2, 1, False),
        ("string_time", 3, 2, 2, False),
        ("string_vid", 3, 2, 3, False),
        ("string_class2_list", 2, 1, 4, False),
        ("string_class_img_list", 2, 1, 5, False),
        ("string_time_long", 2, 1, 6, False),
        ("string_class3_to_img", 1, 1, 7, False),
        ("string_class3_to_img.car", 1, 1, 8, False),
        ("string_class3_to_img.gone", 1, 1, 9, False),
    ],
    "search_stored_cuts": [
        (1, 1, 0, 9000, "0-1"),
        (1, 2, 0, 1500, "0-3"),
        (2, 1, 0, 9000, "0-1"),
    ],
    "stored_tag_postings": [
        ("car", 1, "0_9000", "vehicles", "a.jpg"),
        ("ann", 1, "0_9000", None, None),
        ("car", 2, "0_1500", None, None),
        ("gone", 2, "0_1500", None, None),
    ],
    "cut_run_accounting": [
        ("object", "used", 6, 2, 6 / 9),
        *(
            ("object", outcome, 1, 1, 1 / 9)
            for outcome in ("unknown_class", "unknown_video", "ts_video")
        ),
        ("face", "used", 2, 2, 1),
        ("scene", "used", 3, 2, 1),
    ],
    "detector_agreement": [("car", "face", "object", 1, 5000, 20_000, 0.25)],
    "detector_class_mismatches": [
        ("face", CAR, "2", "other_detector", 1, 1),
        ("object", BUS, "02", "misspelled_type", 1, 1),
    ],
    "detector_completeness": [
        (1, 0, 1, 5, 2, "behavior", LATER),
        (2, 0, 1, 1, 1, "behavior", MARCH),
        (3, 0, 0, 1, 0, "behavior,face,scene", MARCH),
    ],
    "excluded_ts_videos": [(3, "3.ts", False, 1, 1)],
    "orphan_references": [
        ("video", 9, 1, 1, MARCH, MARCH),
        ("class", 99, 1, 1, MARCH, MARCH),
    ],
    "repeated_lookup_keys": [
        ("class", CAR, 2, 1, "", 6, 6),
        ("video", 1, 2, 2, "video_name", 9, 9),
    ],
    "request_freshness": [
        (1, 1, 7, 2, MARCH, SOON, "stale"),
        (2, 2, 3, 0, MARCH, None, "fresh"),
        (3, 3, 1, 0, MARCH, None, "fresh"),
        (5, 8, 0, 0, None, None, "empty"),
    ],
    "end_rule_loss": [(1, "car", 1, 2, 28_000, 23_000, 5000)],
    "face_object_overlaps": [
        (1, ANN, CAR, 18_000, 20_000),
        (1, ANN, CAR, 28_000, 29_000),
        (2, CAR, CAR, 5000, 10_000),
    ],
    "island_length_percentiles": [
        ("ann", 1, 19_000, 19_000, 19_000, 19_000, 1, 0),
        ("beach", 2, 14_000, 10_000, 18_000, 18_000, 1, 0),
        ("car", 2, 26_000, 24_000, 28_000, 28_000, 2, 0),
        ("cup", 2, 9000, 8000, 10_000, 10_000, 0, 0),
        ("road", 1, 10_000, 10_000, 10_000, 10_000, 0, 0),
    ],
    "minute_heatmap": [
        (1, 0, "object", 2, 14_000, CAR),
        (1, 0, "face", 1, 11_000, ANN),
        (1, 1, "scene", 2, 12_000, BEACH),
        (2, 0, "object", 1, 10_000, CAR),
        (2, 0, "face", 1, 15_000, CAR),
        (2, 0, "scene", 1, 2000, BEACH),
        (9, 0, "object", 1, 1000, BUS),
    ],
    "object_scene_context": [
        (1, CAR, 10_000, 20_000, None, None, None),
        (1, CAR, 14_000, 15_000, None, None, None),
        (1, CAR, 28_000, 30_000, None, None, None),
        (1, CUP, 38_000, 40_000, None, None, None),
        (2, CAR, 0, 10_000, BEACH, 10_000, 0),
        (3, CUP, 10_000, 10_000, None, None, None),
        (9, BUS, 0, 1000, None, None, None),
    ],
    "scene_transitions": [(BEACH, ROAD, 1, 1, 1)],
    "screen_time_rollup": [
        (3, "1", "people", "ann", 11_000, 1),
        (3, "2", "things", "cup", 2000, 2),
        (3, "2", "vehicles", "car", 32_000, 2),
        (3, "3", "places", "beach", 12_000, 2),
        (3, "3", "places", "road", 2000, 1),
        (2, "1", "people", None, 11_000, 1),
        (2, "2", "things", None, 2000, 2),
        (2, "2", "vehicles", None, 32_000, 2),
        (2, "3", "places", None, 14_000, 2),
        (1, "1", None, None, 11_000, 1),
        (1, "2", None, None, 34_000, 3),
        (1, "3", None, None, 14_000, 2),
        (0, None, None, None, 54_000, 3),
    ],
    "slices_min_length": [
        (1, 6000, 14_000, 1, "3000_17000", 14_000),
        (1, 14_000, 19_000, 2, "11000_22000", 11_000),
        (1, 19_000, 24_000, 1, "16000_27000", 11_000),
        (1, 24_000, 33_000, 2, "21000_36000", 15_000),
        (1, 33_000, 34_000, 1, "30000_37000", 7000),
        (1, 34_000, 44_000, 1, "31000_47000", 16_000),
        (1, 56_000, 74_000, 1, "53000_77000", 24_000),
        (1, 74_000, 84_000, 1, "71000_87000", 16_000),
        (2, 0, 6000, 1, "0_9000", 9000),
        (2, 6000, 16_000, 2, "3000_19000", 16_000),
        (2, 16_000, 24_000, 1, "13000_27000", 14_000),
        (3, 6000, 14_000, 1, "3000_17000", 14_000),
    ],
    "tag_cooccurrence": [
        ("ann", "car", 1, 19_000, 19_000, 1),
        ("beach", "car", 1, 10_000, 10_000, 1),
    ],
    "tag_islands": [
        (video_id, tag, 1, *rest, {"car": "a.jpg", "ann": ""}.get(tag))
        for video_id, tag, *rest in ISLANDS
    ],
    "timeline_points": [
        (1, 6000, 1, 0, 1, 14_000),
        (1, 14_000, 1, 0, 2, 33_000),
        (1, 33_000, 0, 1, 1, 34_000),
        (1, 34_000, 1, 1, 1, 44_000),
        (1, 44_000, 0, 1, 0, 56_000),
        (1, 56_000, 1, 0, 1, 74_000),
        (1, 74_000, 1, 1, 1, 84_000),
        (1, 84_000, 0, 1, 0, None),
        (2, 0, 1, 0, 1, 6000),
        (2, 6000, 1, 0, 2, 16_000),
        (2, 16_000, 0, 1, 1, 24_000),
        (2, 24_000, 0, 1, 0, None),
        (3, 6000, 1, 0, 1, 14_000),
        (3, 14_000, 0, 1, 0, None),
    ],
    "video_coverage": [
        (1, 84_000, 66_000, 19_000, 2, 14_000, 66 / 84, 85 / 66),
        (2, 24_000, 24_000, 10_000, 2, 6000, 1, 34 / 24),
        (3, 14_000, 8000, 0, 1, 6000, 8 / 14, 1),
    ],
    "video_tag_rollup": [
        (1, "car", 4, 3, "object", 10_000, 30_000, "a.jpg"),
        (1, "cup", 1, 1, "object", 38_000, 40_000, None),
        (1, "ann", 1, 1, "face", 18_000, 29_000, None),
        (1, "beach", 1, 1, "scene", 60_000, 70_000, None),
        (1, "road", 1, 1, "scene", 78_000, 80_000, None),
        (2, "car", 2, 2, "face,object", 0, 20_000, "a.jpg"),
        (2, "beach", 1, 1, "scene", 10_000, 12_000, None),
        (3, "cup", 1, 1, "object", 10_000, 10_000, None),
    ],
    "match_saved_searches": [
        (1, 1, 6000, 34_000),
        (1, 2, 0, 24_000),
        (2, 1, 14_000, 33_000),
        (3, 1, 6000, 14_000),
        (3, 2, 0, 24_000),
    ],
    "natural_break_points": [(1, 70_000, 41_000, None), (1, 80_000, 51_000, None)],
    "search_competition": [
        (1, 2, 19_000, 1, 19 / 52, 1),
        (1, 3, 32_000, 2, 32 / 52, 1),
    ],
    "search_funnel": [
        (1, 52_000, 52_000, 52_000, 52_000, 2, None),
        (2, 19_000, 19_000, 19_000, 19_000, 1, None),
        (3, 52_000, 33_000, 33_000, 32_000, 2, "unwanted_tags"),
        (4, 52_000, 52_000, 0, 0, 0, "category_or_area"),
        (5, 0, 0, 0, 0, 0, "wanted_tags"),
    ],
    "slot_inventory_cube": [
        (7, None, None, None, 7, 119_000, 2, 5),
        *(
            (
                grouping_id,
                *(
                    None if grouping_id & 4 >> i else facet
                    for i, facet in enumerate(facets)
                ),
                *metrics,
            )
            for facets, metrics in FACETS.items()
            for grouping_id in range(7)
        ),
    ],
    "spaced_ad_slots": [(1, 1, "car", 6000, 34_000), (2, 1, "car", 0, 24_000)],
    "top_slots_per_tag": [
        ("ann", 1, 1, 14_000, 33_000),
        ("beach", 1, 1, 56_000, 74_000),
        ("beach", 2, 2, 6000, 16_000),
        ("car", 1, 1, 6000, 34_000),
        ("car", 2, 2, 0, 24_000),
        ("cup", 1, 1, 34_000, 44_000),
        ("road", 1, 1, 74_000, 84_000),
    ],
    "untagged_gaps": [
        (1, 0, 6000, None, "car"),
        (1, 44_000, 56_000, "cup", "beach"),
        (3, 0, 6000, None, "cup"),
    ],
    "wide_reach_tag_package": [
        (1, "car", 52_000, 52_000, 52_000, 52 / 90),
        (2, "beach", 28_000, 18_000, 70_000, 70 / 90),
        (3, "cup", 10_000, 10_000, 80_000, 80 / 90),
        (4, "road", 10_000, 10_000, 90_000, 1),
    ],
    "shared_footage_groups": [(1, 1, 2, 1), (2, 1, 2, 1)],
    "tag_genre_lift": [
        *((tag, "crime", 1, 1, 3, 1) for tag in ("ann", "road")),
        *((tag, "crime", 2, 2, 3, 1) for tag in ("beach", "car", "cup")),
        *((tag, "comedy", 1, 2, 1, 1.5) for tag in ("beach", "car")),
    ],
    "video_keywords": [
        (1, 1, "ann", 19_000, 19 / 85 * log(3)),
        (1, 2, "car", 28_000, 28 / 85 * log(3 / 2)),
        (1, 3, "road", 10_000, 10 / 85 * log(3)),
        (1, 4, "beach", 18_000, 18 / 85 * log(3 / 2)),
        (1, 5, "cup", 10_000, 10 / 85 * log(3 / 2)),
        (2, 1, "car", 24_000, 24 / 34 * log(3 / 2)),
        (2, 2, "beach", 10_000, 10 / 34 * log(3 / 2)),
        (3, 1, "cup", 8000, log(3 / 2)),
    ],
    "stream_annotations": [
        *[("object", 1, "Pilot", CAR, "car")] * 4,
        ("object", 1, "Pilot", CUP, "cup"),
        ("face", 1, "Pilot", ANN, "ann"),
        ("scene", 1, "Pilot", BEACH, "beach"),
        ("scene", 1, "Pilot", ROAD, "road"),
        ("object", 2, "Holiday", CAR, "car"),
        ("face", 2, "Holiday", CAR, "car"),
        ("scene", 2, "Holiday", BEACH, "beach"),
    ],
    "stream_detector_health": [
        ("object", MARCH, 9, 1, 1, 5, 1 / 9),
        ("face", MARCH, 2, 0, 0, 2, 0),
        ("scene", MARCH, 3, 0, 0, 3, 0),
    ],
    "stream_premature_requests": [(1, 1, 1, SOON)],
    "stream_recognition_runs": [
        (1, MARCH, SOON, 8, 3),
        (1, LATER, LATER, 1, 1),
        (2, MARCH, MARCH, 3, 3),
        (3, MARCH, MARCH, 1, 1),
        (9, MARCH, MARCH, 1, 1),
    ],
    "stream_requested_cuts": [
        (1, 1, "done", 6),
        (2, 2, "done", 2),
        (3, 3, "ts_video", 0),
        (4, None, "no_id", 0),
        (5, 8, "unknown_video", 0),
    ],
    "stream_tag_islands": ISLANDS,
    "stream_trending_tags": [
        (MARCH - timedelta(days=days), *ranked_tag)
        for ranked_tag in [
            (1, "car", 6),
            (2, "beach", 2),
            (3, "cup", 2),
            (4, "ann", 1),
            (5, "road", 1),
        ]
        for days in range(7)
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    archive = write_small_archive(tmp_path_factory.mktemp("worked"), **TABLES)
    yield from run_cases_concurrently(
        request, lambda name: JOBS[name](spark.newSession(), archive).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(request, results, name):
    actual = results[request.node].result()
    columns = list(map(list, zip(*EXPECTED[name], strict=True)))
    expected = pa.table(columns, actual.column_names[: len(columns)])
    assert row_multiset(actual, *expected.column_names) == row_multiset(expected)
