"""Tests for JDBC reads and writes, using an embedded database."""

from collections import Counter
from dataclasses import replace

import pytest

from tagreel import open_tables
from tagreel.jobs import land_detections
from tagreel.sources.jdbc import embedded_database
from tagreel.sources.schemas import CLASSES, STORED_CUTS, VIDEOS, SchemaError
from tests.support import TagClass, row_multiset, listed, write_small_archive


@pytest.fixture
def database(spark):
    with embedded_database(spark, connections=3) as empty_db:
        yield empty_db


@pytest.mark.parametrize("connections", [1, 3, 12])
def test_partitioned_read_of_output_table_returns_all_rows_for_any_key(
    spark, database, connections
):
    rows = [
        (key, "{}") for key in ["0-1", "1-1", "5-1", "5-1", "9", "-3", "x", "", None]
    ]
    database.append(
        spark.createDataFrame(rows, "cut_key string, doc string"), STORED_CUTS
    )
    assert row_multiset(
        replace(database, connections=connections).read(spark, STORED_CUTS)
    ) == Counter(rows)


def test_pushes_down_numeric_filters_but_not_string_filters(
    spark, tmp_path, database, capsys
):
    classes = [
        TagClass(1, "car", "2"),
        TagClass(1, "cup", "2 "),
        TagClass(2, "dog", "2"),
    ]
    database.append(
        open_tables(
            spark, write_small_archive(tmp_path, recognition_class=classes)
        ).classes,
        CLASSES,
    )
    filtered_df = database.read(spark, CLASSES).filter(
        "class_id = 1 AND class_type = '2'"
    )
    assert listed(filtered_df, "class2_name") == ["car"]
    filtered_df.explain("formatted")
    assert (
        "PushedFilters: [*IsNotNull(class_id), *EqualTo(class_id,1)]"
        in capsys.readouterr().out
    )


def test_column_type_mismatch_raises_schema_error(spark, database):
    database.append(spark.createDataFrame([(1.5,)], "video_id double"), VIDEOS)
    with pytest.raises(SchemaError, match="video_id is double"):
        database.read(spark, VIDEOS)
