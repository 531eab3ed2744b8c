"""Tests that the CLI parses options and passes them to the jobs."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tagreel.cli import JOBS, build_parser, run
from tests.support import Detection, listed, write_small_archive


def parse(command_line: str):
    return build_parser().parse_args(command_line.split())


@pytest.fixture
def archive(tmp_path):
    return write_small_archive(
        tmp_path, [Detection(video_id, 1, 10_000, 20_000) for video_id in (1, 2, 3)]
    )


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_cut_with_custom_rules_and_target_cleans_up_intermediate_tables(
    spark, archive, output
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("tagreel/*"))
    options = f"--source {archive} --output {output} --target {output}/mine --widen-ms 500 --video-ids 1 3"
    run(spark, parse(f"cut_per_tag {options}"))
    assert listed(spark.read.parquet(f"{output}/mine"), "cut_key") == [
        "9500-1-car",
        "9500-3-car",
    ]
    assert set(checkpoint_dir.glob("tagreel/*")) == paths_before


def test_report_is_written_to_result_path_or_printed(spark, archive, output, capsys):
    run(
        spark,
        parse(f"widening_sweep --source {archive} --margins-ms 0 50 --result {output}"),
    )
    assert listed(spark.read.parquet(output), "margin_ms", "covered_ms") == [
        (0, 30_000),
        (50, 30_300),
    ]
    run(spark, parse(f"detector_completeness --source {archive}"))
    assert "behavior,face,scene" in capsys.readouterr().out


def test_parses_timestamps_as_utc_and_durations_as_seconds():
    options = parse(
        "recut_changed_videos --source in --output out --earlier-run 2024-02-01"
    )
    assert options.earlier_run == datetime(2024, 2, 1, tzinfo=UTC)
    assert parse(
        "stream_recognition_runs --source in --output out --quiet 90"
    ).quiet == timedelta(seconds=90)


def test_output_option_is_required_for_jobs_that_write():
    with pytest.raises(SystemExit, match="2"):
        parse("cut_per_tag --source in")
