"""Tests for batch job inputs, outputs and reruns."""

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from tagreel import jobs, open_tables, streaming, timelines
from tagreel.jobs.incremental import IncrementalCuts
from tagreel.jobs.landing import get_landing_table
from tagreel.sources.schemas import VIDEOS, SchemaError
from tests.support import (
    JULY,
    MARCH,
    OBJECTS,
    Detection,
    TagClass,
    row_multiset,
    listed,
    read_report,
    write_small_archive,
    run_sql_statement,
    write_tables,
)

ONE_DETECTION_PER_VIDEO = [
    Detection(video_id, 1, 10000, 20000) for video_id in (1, 2, 3)
]


def list_paths(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


@pytest.mark.parametrize(
    "job",
    [timelines.tag_islands, streaming.stream_cut_upsert, streaming.stream_annotations],
)
def test_renamed_column_raises_schema_error_in_reports_and_streams(
    spark, tmp_path, job
):
    archive = write_small_archive(tmp_path)
    renamed_df = spark.createDataFrame(ONE_DETECTION_PER_VIDEO).withColumnRenamed(
        "time_end", "time_stop"
    )
    renamed_df.write.mode("overwrite").parquet(f"{archive}/{OBJECTS}.parquet")
    with pytest.raises(SchemaError, match="recognition_object: time_end is missing"):
        job(spark, archive)


def test_tables_and_annotations_can_be_queried_with_sql(spark, tmp_path):
    tables = open_tables(spark, write_small_archive(tmp_path, ONE_DETECTION_PER_VIDEO))
    tables.register_views(VIDEOS)
    jobs.playable_annotations(spark, tables)
    result_df = spark.sql(
        "SELECT class3_name, area FROM playable_annotations JOIN original_video USING (video_id)"
    )
    assert listed(result_df) == [("car", "north")] * 3


@pytest.mark.parametrize(("limit", "exceeded"), [(15, False), (14, True)])
def test_index_field_limit_is_reported_without_dropping_rows(
    spark, tmp_path, output, limit, exceeded
):
    archive = write_small_archive(
        tmp_path,
        [Detection(1, 1, 0, 1), Detection(1, 2, 0, 1), Detection(1, 3, 0, 1, None)],
    )
    assert listed(jobs.cut_to_search_index(spark, archive, output, limit), "tag") == [
        "car",
        "cup",
        "dog",
    ]
    assert read_report(output, "index_fields") == {
        "fields": 15,
        "limit": limit,
        "exceeded": exceeded,
    }


def test_each_export_creates_separate_index(spark, tmp_path, output):
    archive = write_small_archive(tmp_path, ONE_DETECTION_PER_VIDEO)
    for _ in range(2):
        assert listed(
            jobs.cut_to_search_index(spark, archive, output), "string_vid"
        ) == [1, 2, 3]


def test_recut_replaces_changed_videos_and_persists_progress(spark, tmp_path, output):
    archive = write_small_archive(
        tmp_path,
        [*ONE_DETECTION_PER_VIDEO, Detection(1, 1, 5000, 6000, detected_at=JULY)],
    )
    expected = [("1000-1-car", True), ("6000-2-car", False), ("6000-3-car", False)]
    assert (
        listed(jobs.recut_changed_videos(spark, archive, output), "cut_key", "recut")
        == expected
    )
    progress_df = (
        IncrementalCuts(spark, output).progress.read().select("video_id", "seen.*")
    )
    assert listed(progress_df) == [(1, 2, JULY), (2, 1, MARCH), (3, 1, MARCH)]

    paths_before = list_paths(output)
    assert (
        listed(jobs.recut_changed_videos(spark, archive, output), "cut_key", "recut")
        == expected
    )
    assert list_paths(output) == paths_before

    late_detection = Detection(2, 1, 0, 9000, detected_at=MARCH - timedelta(days=1))
    cuts_df = jobs.recut_changed_videos(
        spark, write_tables(archive, {OBJECTS: [late_detection]}), output
    )
    assert listed(cuts_df, "cut_key") == ["0-2-car", "1000-1-car", "6000-3-car"]


def test_cleaning_trims_tracks_normalizes_tags_and_drops_placeholders(
    spark, tmp_path, output
):
    baseline = [Detection(100 + i, 1, 0, 1000, "default.jpg") for i in range(20)]
    outlier = Detection(1, 1, 10_000, 900_000, "default.jpg")
    invalid = Detection(1, 1, 5, 1)
    others = [
        Detection(1, 2, 12_000, 40_000, ""),
        Detection(1, 2, 13_000, 14_000, "a.jpg"),
        Detection(2, 2, 0, 1, ""),
    ]
    classes = [TagClass(1, "car", "2", "vehicles"), TagClass(2, "Car ")]
    archive = write_small_archive(
        tmp_path,
        [*baseline, outlier, outlier, invalid, *others],
        recognition_class=classes,
    )
    cuts_df = jobs.clean_and_cut(spark, archive, output)
    assert listed(cuts_df.drop("doc")) == [
        ("0-2-car", 2, "car", 0, 7001, "things", None, False),
        ("6000-1-car", 1, "car", 3000, 47_000, "vehicles", "a.jpg", True),
    ]
    assert row_multiset(spark.read.parquet(f"{output}/cuts")) == row_multiset(
        cuts_df, "cut_key", "doc"
    )
    assert listed(spark.read.parquet(f"{output}/quarantine"), "reason") == [
        "end_before_start"
    ]


def test_applying_change_feed_to_previous_cuts_yields_current_cuts(
    spark, odd_archive, output
):
    jobs.cut_change_feed(spark, odd_archive, output)
    snapshots = {"earlier": {}, "today": {}}
    for cut in run_sql_statement("cuts_then_and_now", odd_archive).to_pylist():
        snapshots[cut["run"]][cut["cut_key"]] = (
            f"{cut['begin_ms']}_{cut['end_ms']}",
            cut["class1_name"],
            cut["object_img"],
        )

    index = snapshots["earlier"]
    changes = spark.read.parquet(f"{output}/changes").collect()
    for change in changes:
        assert (change.cut_key in index) == (change.change_type != "insert")
        if change.change_type == "delete":
            del index[change.cut_key]
        else:
            doc = json.loads(change.doc)
            index[change.cut_key] = (
                doc["string_time"],
                *doc["string_class2_list"],
                *doc["string_class_img_list"],
            )
    assert index == snapshots["today"]
    assert {change.change_type for change in changes} == {"insert", "update", "delete"}


def test_landing_rerun_overwrites_only_requested_day_partitions(
    spark, tmp_path, output
):
    first, second, third = (
        Detection(None, 1, 5, 0, None, MARCH + timedelta(hours=hours))
        for hours in (23, 24, 48)
    )
    jobs.land_detections(
        spark, write_small_archive(tmp_path, [first, first, second, third]), output
    )
    assert any(Path(output).rglob("detector=object/detected_day=2024-03-02/*.parquet"))

    corrected = [row._replace(media_id=7) for row in (first, second)]
    days = [date(2024, 3, 2), date(2024, 3, 3)]
    counts_df = jobs.land_detections(
        spark, write_small_archive(tmp_path, corrected), output, days
    )
    assert listed(counts_df) == [("object", days[0], 1, 1, 1, 0)]
    assert row_multiset(
        get_landing_table(spark, output).read(), *Detection._fields
    ) == Counter([first, corrected[1]])
