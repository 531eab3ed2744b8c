"""Test that sources and targets can be configured with settings files alone. All URLs and credentials are fake."""

import json

import pytest

from tagreel import Database, SplitSource, source_from_file
from tagreel.cli import build_parser, run
from tagreel.sources.schemas import (
    CLASSES,
    DETECTION_TABLES,
    VIDEO_ADDRESSES,
    VIDEOS,
    SchemaError,
)
from tests.support import listed


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(name: str, text: str):
        (path := tmp_path / f"{name}.toml").write_text(text)
        return path

    return write_settings


def test_credentials_are_read_from_environment_and_scoped_to_their_database(
    settings_file, monkeypatch
):
    for env_var in ("ARCHIVE_USER", "ARCHIVE_PASSWORD", "LIST_PASSWORD"):
        monkeypatch.setenv(env_var, f"made-up {env_var}")
    settings = """
        url = "jdbc:mysql://db.example/archive"
        user_variable = "ARCHIVE_USER"
        password_variable = "ARCHIVE_PASSWORD"
        table_names.original_video = "films"
    """
    url = "jdbc:mysql://db.example/archive"
    user = "made-up ARCHIVE_USER"
    table_names = {VIDEOS: "films"}
    default_db = Database(
        url, user, "made-up ARCHIVE_PASSWORD", table_names=table_names
    )
    assert source_from_file(settings_file("plain", settings)) == default_db

    settings += """
        access.video_addresses.password_variable = "LIST_PASSWORD"
        access.recognition_class.url = "jdbc:mysql://other.example/tags"
    """
    source = source_from_file(settings_file("split", settings))
    overrides = {
        VIDEO_ADDRESSES: Database(
            url, user, "made-up LIST_PASSWORD", table_names=table_names
        ),
        CLASSES: Database("jdbc:mysql://other.example/tags", table_names=table_names),
    }
    assert source == SplitSource(default_db, overrides)
    assert "PASSWORD" not in repr(source)


def test_cli_indexes_cuts_from_source_with_custom_schema(
    spark, tmp_path, settings_file, output
):
    def write_table(name: str, rows: list[tuple], schema: str | list[str]) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    for table in DETECTION_TABLES.values():
        detections = [(video, 1, 10_000, 20_000, None) for video in (1, 2, 3, 4)]
        write_table(
            f"main/{table}",
            detections,
            "media_id int, class_id int, time_start int, time_end int, object_img string",
        )
    write_table(
        f"main/{CLASSES}",
        [(1, "2", "things", "car")],
        ["class_id", "class_type", "class1_name", "class2_name"],
    )
    films = [
        (video, "Pilot", "series", "crime", "north", "2019")
        for video in (1, 1, 2, 3, 4)
    ]
    write_table(
        "main/films",
        films,
        ["filmId", "video_name", "category", "classify", "area", "RELEASE_TIME"],
    )
    # One of video 2's URLs is unplayable, and video 4 is missing from the address table.
    write_table(
        "apart/films",
        [(1, "a"), (1, "b.TS"), (2, "a.ts"), (2, "z"), (2, None), (3, None)],
        ["filmId", "url"],
    )

    settings = f"""
        path = "{tmp_path}/main"
        table_names.original_video = "films"
        column_names.original_video = {{ video_id = "filmId", original_url = "url" }}
        access.video_addresses.path = "{tmp_path}/apart"
    """
    target = settings_file("target", f'json_lines = "{output}/index"')

    def run_cut_job(source_settings: str) -> None:
        command = f"cut_per_tag --source {settings_file('source', source_settings)} --target {target} --output {output}"
        run(spark, build_parser().parse_args(command.split()))

    with pytest.raises(SchemaError, match="video_addresses: link is missing"):
        run_cut_job(settings.replace('"url"', '"link"'))
    run_cut_job(settings)
    assert [
        json.loads(line)["string_vid"]
        for line in listed(spark.read.text(f"{output}/index"), "value")
    ] == [1, 3]
