"""Tests that the cut jobs compress large documents and avoid storing or shuffling them unnecessarily."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import repeat

from tagreel import jobs, open_tables
from tagreel.jobs import incremental
from tagreel.jobs.cleaning import clean_tables, find_placeholder_images
from tagreel.operators.joins import fits_broadcast
from tagreel.session import session_settings
from tagreel.sources.bucketed import BucketedTable
from tagreel.sources.settings import target_from_file
from tests.support import (
    Detection,
    row_multiset,
    listed,
    write_small_archive,
    run_sql_statement,
)


def read_codecs(directory: str) -> set[str]:
    footers = map(pq.read_metadata, Path(directory).rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def stored_columns(df) -> set[str]:
    return {
        name
        for file in df.inputFiles()
        for name in pq.read_schema(urlparse(file).path).names
    }


def test_bucketed_table_computes_only_missing_derived_columns(spark, output):
    table = BucketedTable(
        spark, output, "video_id bigint, doc string", derived={"doc": repeat("word", 2)}
    )
    table.append(
        spark.createDataFrame([(1, "ab"), (5000, "c")], "video_id bigint, word string")
    )
    table.append(spark.createDataFrame([(2, "given")], "video_id bigint, doc string"))
    table.compact()
    assert listed(table.read()) == [(1, "abab"), (2, "given"), (5000, "cc")]
    assert read_codecs(output) == {"ZSTD"}


def test_small_class_lookup_is_still_broadcast_after_cleaning(spark, sample_archive):
    size_bytes = Path(sample_archive, "recognition_class.parquet").stat().st_size
    classes_df = clean_tables(open_tables(spark, sample_archive)).classes
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(4 * size_bytes)}
    ):
        assert fits_broadcast(classes_df)


def test_placeholder_threshold_counts_distinct_videos_not_rows(spark, tmp_path):
    rows = [
        Detection(i % num_videos, 1, i, i, f"in-{num_videos}.jpg")
        for num_videos in (1, 10, 11)
        for i in range(30)
    ]
    assert listed(
        find_placeholder_images(open_tables(spark, write_small_archive(tmp_path, rows)))
    ) == [("in-11.jpg", 11)]


@pytest.mark.parametrize(
    ("setting", "unpack"), [("", gzip.decompress), ('compression = "none"', bytes)]
)
def test_json_lines_are_compressed_unless_disabled(
    spark, tmp_path, output, setting, unpack
):
    (tmp_path / "target.toml").write_text(f'json_lines = "{output}"\n{setting}')
    index = target_from_file(tmp_path / "target.toml")
    index.append(
        spark.createDataFrame([('{"string_vid":7}',)], "doc string").coalesce(1)
    )
    assert [unpack(file.read_bytes()) for file in Path(output).glob("part-*")] == [
        b'{"string_vid":7}\n'
    ]
    assert listed(index.read(spark), "string_vid") == [7]


def test_backfill_compresses_sightings_and_cuts_with_zstd(spark, tmp_path, output):
    archive = write_small_archive(
        tmp_path, [Detection(video, 1, 0, 1) for video in (1, 2, 3)]
    )
    assert listed(jobs.cut_backfill_restart(spark, archive, output), "video_id") == [
        1,
        2,
        3,
    ]
    assert (
        read_codecs(f"{output}/sightings") == read_codecs(f"{output}/cuts") == {"ZSTD"}
    )


def test_change_feed_prefilters_by_video_when_only_video_ids_fit_broadcast(
    spark, odd_archive, output, monkeypatch
):
    monkeypatch.setattr(
        incremental, "fits_broadcast", lambda df: df.columns == ["video_id"]
    )
    assert row_multiset(
        jobs.cut_change_feed(spark, odd_archive, output)
    ) == row_multiset(run_sql_statement("cut_change_feed", odd_archive))
    assert read_codecs(f"{output}/changes") == {"ZSTD"}
