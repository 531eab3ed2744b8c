"""Test that stages that group and sort many small rows scale their task count with input size to bound task memory."""

import re
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tagreel import jobs, open_tables, quality, slots, timelines
from tagreel.operators.partitions import INPUT_BYTES_PER_TASK, sized_shuffles
from tagreel.session import session_settings
from tests.support import (
    OBJECTS,
    Detection,
    Request,
    Search,
    row_multiset,
    group_rows,
    write_small_archive,
    run_sql_statement,
)

TASKS = 12


@pytest.fixture
def archive(spark, tmp_path):
    """Yield an archive with the per-task input size lowered so that it needs at least ``TASKS`` tasks."""
    rows = [
        Detection(1 + i % 3, 1 + i % 2, i * 7001, i * 7001 + 5000, f"{i}.jpg")
        for i in range(3000)
    ]
    searches = [Search(1, ["car"]), Search(2, ["car"], ["cup"])]
    archive_path = write_small_archive(
        tmp_path,
        rows,
        slot_searches=searches,
        cut_requests=[Request(1, 1), Request(2, 9)],
    )
    input_bytes = sum(
        file.stat().st_size
        for file in Path(archive_path, f"{OBJECTS}.parquet").iterdir()
    )
    with session_settings(
        spark, {"spark.tagreel.inputBytesPerTask": str(input_bytes // TASKS)}
    ):
        yield archive_path


@pytest.fixture
def written_shuffles(monkeypatch, capsys) -> Callable[[], dict[str, int]]:
    """Return a function that reports the minimum planned partition count per shuffle key list across writes so far."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def get_min_partition_counts() -> dict[str, int]:
        plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        shuffles_by_keys = group_rows(
            re.findall(r"hashpartitioning\(([\w, ]+), (\d+)\)", plans),
            lambda shuffle: shuffle[0],
        )
        return {
            keys: min(int(count) for _, count in shuffles)
            for keys, shuffles in shuffles_by_keys.items()
        }

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_min_partition_counts


def max_stage_task_count(spark, action: Callable) -> int:
    """Run the action and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_search_funnel_tasks_scale_with_input(spark, archive):
    assert (
        max_stage_task_count(
            spark, lambda: slots.search_funnel(spark, archive).collect()
        )
        >= TASKS
    )


def test_search_matching_tasks_scale_with_input(spark, archive):
    assert (
        max_stage_task_count(
            spark, lambda: slots.match_saved_searches(spark, archive).collect()
        )
        >= TASKS
    )


def test_search_competition_tasks_scale_with_input(spark, archive):
    assert (
        max_stage_task_count(
            spark, lambda: slots.search_competition(spark, archive).collect()
        )
        >= TASKS
    )


def test_slot_allocation_tasks_scale_with_input(spark, archive):
    assert (
        max_stage_task_count(
            spark, lambda: slots.allocate_slots(spark, archive).collect()
        )
        >= TASKS
    )


def test_timeline_points_partitions_scale_with_input(spark, archive):
    df = timelines.timeline_points(spark, archive)
    assert df.rdd.getNumPartitions() >= TASKS
    assert row_multiset(df) == row_multiset(
        run_sql_statement("timeline_points", archive)
    )


def test_video_coverage_tasks_scale_with_input(spark, archive):
    assert (
        max_stage_task_count(
            spark, lambda: timelines.video_coverage(spark, archive).collect()
        )
        >= TASKS
    )


def test_request_freshness_partitions_scale_with_input(spark, archive):
    df = quality.request_freshness(spark, archive)
    assert df.rdd.getNumPartitions() >= TASKS
    assert row_multiset(df) == row_multiset(
        run_sql_statement("request_freshness", archive)
    )


def test_slice_partitions_scale_with_input(spark, archive):
    df = timelines.slices_min_length(spark, archive)
    assert df.rdd.getNumPartitions() >= TASKS
    assert row_multiset(df) == row_multiset(
        run_sql_statement("slices_min_length", archive)
    )


def test_all_search_funnel_shuffles_scale_with_input(
    spark, archive, output, written_shuffles
):
    df = slots.search_funnel(spark, archive)
    df.write.parquet(output)
    assert min(written_shuffles().values()) >= TASKS
    assert row_multiset(df) == row_multiset(run_sql_statement("search_funnel", archive))


def test_sized_shuffles_restores_config_regardless_of_exit_order(spark, archive):
    original_conf = spark.conf.getAll
    first, second = (
        sized_shuffles(open_tables(spark, archive).detections) for _ in range(2)
    )
    first.__enter__()
    with second:
        assert spark.conf.getAll != original_conf
        first.__exit__(None, None, None)
    assert spark.conf.getAll == original_conf


def test_all_search_matching_shuffles_scale_with_input(
    spark, archive, output, written_shuffles
):
    df = slots.match_saved_searches(spark, archive)
    df.write.parquet(output)
    assert min(written_shuffles().values()) >= TASKS
    assert row_multiset(df) == row_multiset(
        run_sql_statement("match_saved_searches", archive)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_search_competition_join_shuffles_scale_with_input(
    spark, archive, output, written_shuffles
):
    df = slots.search_competition(spark, archive)
    df.write.parquet(output)
    assert written_shuffles()["video_id, block, meeting"] >= TASKS
    assert row_multiset(df) == row_multiset(
        run_sql_statement("search_competition", archive)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_conflict_detection_and_resolution_shuffles_scale_with_input(
    spark, archive, written_shuffles
):
    allocated_df = slots.allocate_slots(spark, archive)
    partition_counts = written_shuffles()
    assert (
        min(partition_counts["video_id, block, meeting"], partition_counts["slot"])
        >= TASKS
    )
    assert row_multiset(allocated_df, "search_id") == {(1,): 10, (2,): 10}


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_large_export_reshuffles_only_block_boundary_chains(
    spark, odd_archive, output, written_shuffles, threshold
):
    input_bytes = sum(
        file.stat().st_size
        for file in Path(odd_archive, f"{OBJECTS}.parquet").iterdir()
    )
    settings = {
        INPUT_BYTES_PER_TASK: str(input_bytes // TASKS),
        "spark.sql.autoBroadcastJoinThreshold": threshold,
    }
    with session_settings(spark, settings):
        exported_df = jobs.cut_to_search_index(spark, odd_archive, output)
    partition_counts = written_shuffles()
    assert (
        min(partition_counts["video_id, tag, block"], partition_counts["video_id, tag"])
        >= TASKS
    )
    assert row_multiset(exported_df) == row_multiset(
        jobs.cut_to_search_index(spark, odd_archive, output)
    )


def test_coverage_interval_merge_shuffles_scale_with_input(
    spark, archive, output, written_shuffles
):
    df = timelines.video_coverage(spark, archive)
    df.write.parquet(output)
    assert written_shuffles()["video_id, tag, block"] >= TASKS
    assert row_multiset(df) == row_multiset(
        run_sql_statement("video_coverage", archive)
    )


def test_slice_interval_chaining_shuffles_scale_with_input(
    spark, archive, output, written_shuffles
):
    timelines.slices_min_length(spark, archive).write.parquet(output)
    assert written_shuffles()["video_id, tag, block"] >= TASKS
