"""Test what determines whether a job scales to a full archive: its query plan and data skew across tasks."""

import re
from pathlib import Path

import pytest

from tagreel import jobs, timelines
from tagreel.operators.intervals import merge_in_blocks
from tagreel.plans.islands import VIDEO_TAG_KEYS, island_points, islands, get_sightings
from tagreel.plans.rules import LAST_END_RULES
from tests.support import Detection, listed, write_small_archive

HOT_KEY_STEPS = {
    "merge within blocks": lambda tables: merge_in_blocks(
        get_sightings(tables), VIDEO_TAG_KEYS
    ),
    "largest-end merge": islands,
    "last-end merge": lambda tables: islands(tables, LAST_END_RULES),
    "sweep": island_points,
    "slices": lambda tables: timelines.slices_min_length(tables.spark, tables),
}
# Adaptive query execution (AQE) size thresholds, scaled down for the test tables.
TINY_PARTITION_CONFIG = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def one_long_video(tmp_path_factory) -> str:
    rows = [Detection(1, 1, begin, begin + 5000) for begin in range(0, 10**9, 47_000)]
    return write_small_archive(tmp_path_factory.mktemp("long"), rows)


def test_report_scans_only_required_tables_and_columns(spark, sample_archive, plan_of):
    plan = plan_of(timelines.scene_transitions(spark, sample_archive))
    assert [
        Path(path).stem for path in re.findall(r"Location: \w+ \[(.*)\]", plan)
    ] == ["recognition_scene"]
    assert (
        "ReadSchema: struct<media_id:bigint,class_id:bigint,time_start:bigint,time_end:bigint>"
        in plan
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_large_lookup_is_not_replicated_and_allows_predicate_pushdown(
    spark, sample_archive, plan_of
):
    plan = plan_of(
        jobs.playable_annotations(spark, sample_archive).filter("video_id = 42")
    )
    assert plan.count("EqualTo(media_id,42)") == 4
    assert "Generate" not in plan
