"""Test that streaming results do not depend on how rows are split across files, micro-batches and restarts."""

import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagreel import CutRules, streaming
from tagreel.cli import JOBS
from tagreel.sources.schemas import DETECTION_TABLES, REQUESTS
from tagreel.sources.versioned import VersionedTable
from tagreel.streaming.monitoring import LEADERBOARD_SCHEMA
from tagreel.streaming.runtime import TriggerConfig, StreamJob
from tests.odd_archive import make_edge_case_detections, odd_tables
from tests.support import (
    OBJECTS,
    Detection,
    Request,
    Video,
    row_multiset,
    listed,
    write_small_archive,
    run_sql_statement,
    write_tables,
)

DETECTIONS = list(DETECTION_TABLES.values())


def delete_last_commit(output: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash after the write, so the batch is replayed."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_two_parts(
    spark, job_name: str, streamed_tables: list[str], base_dir: Path, output: str
):
    """Run a job on a random half of the edge-case archive's streamed rows, then add the other half and restart it."""
    shuffled = {
        table: random.Random(1).sample(odd_tables()[table], len(odd_tables()[table]))
        for table in streamed_tables
    }
    first_half, second_half = (
        {table: rows[offset::2] for table, rows in shuffled.items()}
        for offset in (0, 1)
    )
    trigger = TriggerConfig(compact_every=3)
    JOBS[job_name](
        spark,
        write_tables(base_dir / "arriving", odd_tables() | first_half),
        output,
        trigger,
    )
    delete_last_commit(output)
    return JOBS[job_name](
        spark, write_tables(base_dir / "arriving", second_half), output, trigger
    )


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_detector_health", DETECTIONS),
        ("stream_premature_requests", [*DETECTIONS, REQUESTS]),
        ("stream_recognition_runs", DETECTIONS),
        ("stream_tag_islands", DETECTIONS),
        ("stream_trending_tags", DETECTIONS),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_archive, tmp_path, output, name, streamed
):
    assert row_multiset(
        run_in_two_parts(spark, name, streamed, tmp_path, output)
    ) == row_multiset(run_sql_statement(name, odd_archive))
    assert len(list(Path(output).glob("checkpoints/*/commits/[0-9]*"))) > 2


def test_annotations_and_quarantine_after_restart(spark, odd_archive, tmp_path, output):
    result_df = run_in_two_parts(
        spark, "stream_annotations", DETECTIONS, tmp_path, output
    )
    assert row_multiset(result_df) == row_multiset(
        run_sql_statement("stream_annotations", odd_archive)
    )
    invalid_rows = Counter(
        (detector, *row)
        for detector, row in make_edge_case_detections()
        if not row.is_valid
    )
    assert (
        row_multiset(spark.read.parquet(f"{output}/quarantine").drop("reason"))
        == invalid_rows
    )


def test_deduplication_after_restart(spark, tmp_path, output):
    deduplicated = row_multiset(
        run_in_two_parts(
            spark, "stream_dedupe_detections", DETECTIONS, tmp_path, output
        )
    )
    valid_rows = {
        (detector, *row)
        for detector, row in make_edge_case_detections()
        if row.is_valid
    }
    assert set(deduplicated) <= valid_rows
    assert Counter(detection[:5] for detection in deduplicated.elements()) == Counter(
        {valid_row[:5] for valid_row in valid_rows}
    )


def test_reexported_request_log_produces_a_receipt_per_request(spark, tmp_path, output):
    archive = write_small_archive(tmp_path)
    shutil.rmtree(export_path := f"{archive}/{REQUESTS}.parquet")
    for request_count in (4, 5):
        pq.write_table(
            pa.Table.from_pylist(
                [
                    Request(request_id, 1)._asdict()
                    for request_id in range(request_count)
                ]
            ),
            export_path,
        )
        assert listed(
            streaming.stream_requested_cuts(spark, archive, output), "request_id"
        ) == list(range(request_count))


@pytest.mark.parametrize(
    "name",
    [
        "stream_cut_upsert",
        "stream_recognition_runs",
        "stream_requested_cuts",
        "stream_tag_islands",
    ],
)
def test_single_video_batch_reads_only_its_own_bucket(spark, tmp_path, output, name):
    distant_id = 10**6
    detections = [Detection(video, 1, 0, 1) for video in (1, distant_id)]
    videos = [Video(1), Video(distant_id)]
    archive = write_small_archive(
        tmp_path,
        detections,
        original_video=videos,
        cut_requests=[Request(distant_id, distant_id)],
    )
    JOBS[name](spark, archive, output)
    other_bucket_files = {
        path: path.read_bytes()
        for path in Path(output).rglob("bucket=[1-9]*/*.parquet")
    }
    for path, content in other_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    # Corrupt the source catalogue too, but keep its Parquet footer, which schema validation reads on every start.
    (catalogue_path,) = Path(archive, "original_video.parquet").iterdir()
    original_bytes = catalogue_path.read_bytes()
    catalogue_path.write_bytes(
        original_bytes[-pq.read_metadata(catalogue_path).serialized_size - 8 :].rjust(
            len(original_bytes), b"\0"
        )
    )

    new_rows = (
        {REQUESTS: [Request(1, 1)]}
        if name == "stream_requested_cuts"
        else {OBJECTS: [Detection(1, 1, 5, 9)]}
    )
    result_df = JOBS[name](
        spark, write_tables(archive, new_rows), output, TriggerConfig(compact_every=1)
    )
    for path, content in {**other_bucket_files, catalogue_path: original_bytes}.items():
        path.write_bytes(content)
    assert other_bucket_files and row_multiset(result_df) == row_multiset(
        run_sql_statement(name, archive)
    )


def test_restart_reloads_updated_catalogue(spark, tmp_path, output):
    archive = write_small_archive(tmp_path, [Detection(1, 1, 0, 1)])
    streaming.stream_cut_upsert(spark, archive, output)
    write_tables(
        archive, {"original_video": [Video(5000)], OBJECTS: [Detection(5000, 1, 0, 1)]}
    )
    assert listed(streaming.stream_cut_upsert(spark, archive, output), "video_id") == [
        1,
        5000,
    ]


def test_leaderboard_is_available_while_stream_is_running(
    spark, tmp_path, output, monkeypatch
):
    original_run, captured_tags = StreamJob._run, []

    def run_and_capture_leaderboard(job, *args):
        original_run(job, *args)
        captured_tags.extend(
            listed(
                VersionedTable(
                    spark, f"{output}/leaders", LEADERBOARD_SCHEMA, ["window_start"]
                ).read(),
                "tag",
            )
        )

    monkeypatch.setattr(StreamJob, "_run", run_and_capture_leaderboard)
    streaming.stream_trending_tags(
        spark, write_small_archive(tmp_path, [Detection(1, 1, 0, 1)]), output
    )
    assert captured_tags == ["car"] * 7


def test_batch_recovers_from_failure_between_table_commits(
    spark, tmp_path, output, monkeypatch
):
    archive = write_small_archive(
        tmp_path, [Detection(1, 1, 0, 1)], cut_requests=[Request(1, 1), Request(2, 1)]
    )
    original_commit = VersionedTable.commit

    def fail_on_receipts(table, staged):
        if table.path.endswith("receipts"):
            raise OSError("The disk is full.")
        return original_commit(table, staged)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patched.setattr(VersionedTable, "commit", fail_on_receipts)
        streaming.stream_requested_cuts(spark, archive, output)
    assert listed(streaming.stream_requested_cuts(spark, archive, output)) == [
        (1, 1, "done", 1),
        (2, 1, "done", 1),
    ]
    assert VersionedTable(spark, f"{output}/cuts", "cut_key string").read().count() == 1


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, output):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(output, "checkpoints/batches/commits", str(batch_id)).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    archive = write_small_archive(
        tmp_path, [Detection(1, 1, 10_000, 11_000), Detection(1, 1, 30_000, 31_000)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_tag_islands,
            spark,
            archive,
            output,
            TriggerConfig(every="1 second"),
        )
        try:
            wait_for_batch(0)
            write_tables(archive, {OBJECTS: [Detection(1, 1, 19_000, 22_000)]})
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert listed(future.result(), "begin_ms", "end_ms", "detections") == [
        (6000, 35_000, 3)
    ]


def test_rejects_rules_that_would_drop_a_growing_cut(spark, odd_archive):
    with pytest.raises(ValueError, match="short cuts"):
        streaming.stream_cut_upsert(
            spark, odd_archive, rules=CutRules(min_length_ms=30_000)
        )
