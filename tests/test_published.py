"""Test the tables written by the maintenance jobs. All documents are synthetic."""

import json
from collections import Counter

from tagreel import published
from tagreel.published.upkeep import get_merged_table
from tagreel.sources.schemas import STORED_CUTS
from tests.odd_archive import CATALOGUE, DICTIONARY, UNREADABLE_DOCUMENTS, odd_tables
from tests.support import (
    Detection,
    StoredCut,
    Video,
    row_multiset,
    listed,
    write_small_archive,
)

UNREADABLE_ROWS = Counter(("0-0", text) for text in UNREADABLE_DOCUMENTS)


def read_stored_row_counts(spark, path: str) -> Counter:
    return Counter(StoredCut(*row) for row in spark.read.parquet(path).collect())


def test_unreadable_rows_are_quarantined_unchanged(spark, odd_archive, output):
    parsed_df = published.parse_stored_cuts(spark, odd_archive, output)
    assert read_stored_row_counts(spark, f"{output}/quarantine") == UNREADABLE_ROWS
    assert parsed_df.count() + len(UNREADABLE_ROWS) == len(odd_tables()[STORED_CUTS])


def test_parsing_tolerates_unexpected_field_types(spark, tmp_path):
    documents = [
        '{"string_class3_list": "car", "string_vid": 1}',
        '{"string_class2_list": {"a": [1]}, "string_vid": 2}',
        ' {"string_vid" : -3, "string_class_img_list": [[], 5], "media_name": {}}\n',
        '{"string_vid": 4, "string_time": "99999999999999999999_1"}',
    ]
    archive = write_small_archive(
        tmp_path, stored_cuts=[StoredCut("0-0", document) for document in documents]
    )
    assert listed(published.parse_stored_cuts(spark, archive), "video_id") == [
        -3,
        1,
        2,
        4,
    ]


def test_compaction_keeps_one_original_row_per_cut(spark, odd_archive, output):
    cuts_df = published.compact_stored_cuts(spark, odd_archive, output)
    compacted = read_stored_row_counts(spark, f"{output}/compacted")
    assert compacted <= Counter(odd_tables()[STORED_CUTS])
    assert sorted(row.cut_key for row in compacted.elements()) == listed(
        cuts_df, "cut_key"
    )
    assert read_stored_row_counts(spark, f"{output}/quarantine") == UNREADABLE_ROWS


def test_merge_replaces_whole_videos_and_is_idempotent(spark, tmp_path, output):
    stale = StoredCut("1", '{"string_vid":1}')
    unaffected = StoredCut("2", '{"string_vid":2}')
    malformed = StoredCut("3", "{")
    archive = write_small_archive(
        tmp_path,
        [Detection(1, 1, 0, 1), Detection(3, 2, 0, 1)],
        stored_cuts=[stale, stale, unaffected, unaffected, malformed],
    )
    outcomes_df = published.merge_into_stored_cuts(spark, archive, output)
    assert listed(outcomes_df) == [
        (1, "replaced", 2, 1),
        (2, "kept", 2, 2),
        (3, "inserted", 0, 1),
    ]
    merged = get_merged_table(spark, output).read().toArrow()
    assert listed(merged, "cut_key") == ["0-1-car", "0-3-cup", "2", "2", "3"]

    published.merge_into_stored_cuts(spark, archive, output)
    assert row_multiset(get_merged_table(spark, output).read()) == row_multiset(merged)


def test_sync_updates_metadata_and_preserves_other_fields(spark, tmp_path, output):
    other_fields = {
        "string_vid": 1,
        "string_class_img_list": [None, 'a "b" é'],
        "string_frame_img_list": {"$ref": "$.string_class_img_list"},
        "note": {"rating": 4.5, "seen": [True]},
    }
    stale_doc = json.dumps(
        other_fields | {"media_name": "Old", "string_media_area_name": "west"}
    )
    duplicate_key_doc = stale_doc[:-1] + ', "media_name": "Older"}'
    archive = write_small_archive(
        tmp_path,
        stored_cuts=[StoredCut("1", stale_doc), StoredCut("2", duplicate_key_doc)],
        original_video=[Video(1, area=None)],
    )
    assert listed(published.sync_stored_cuts(spark, archive, output)) == [
        (1, 0, 2, 0, "Pilot")
    ]
    metadata = {
        "media_name": "Pilot",
        "string_drama_name": "series",
        "string_drama_type_name": "crime",
        "string_media_release_date": "2019",
    }
    for row in read_stored_row_counts(spark, f"{output}/synced"):
        assert {
            name: value
            for name, value in json.loads(row.doc).items()
            if value is not None
        } == other_fields | metadata


def test_sync_is_idempotent(spark, odd_archive, tmp_path, output):
    published.sync_stored_cuts(spark, odd_archive, f"{output}/first")
    synced = read_stored_row_counts(spark, f"{output}/first/synced")
    assert UNREADABLE_ROWS <= synced

    archive = write_small_archive(
        tmp_path, stored_cuts=list(synced.elements()), original_video=CATALOGUE
    )
    assert set(
        row_multiset(
            published.sync_stored_cuts(spark, archive, f"{output}/second"),
            "deleted",
            "updated",
        )
    ) == {(0, 0)}
    assert read_stored_row_counts(spark, f"{output}/second/synced") == synced


def test_repair_fixes_recoverable_rows_and_quarantines_the_rest(
    spark, tmp_path, output
):
    corrupt_doc = {
        "string_vid": 1,
        "string_time": "0_1000",
        "string_class3_list": ["gone", "cup", None, "car"],
        "string_class2_list": ["things"],
        "string_class3_to_img": {"gone": "g.jpg", "car": "c.jpg"},
        "string_frame_img_list": {"$ref": "$.string_class_img_list"},
        "note": {"rating": 4.5},
    }
    unrecoverable = {
        "unreadable": {"string_vid": "1"},
        "bad_time": {"string_time": "0-1000"},
        "too_short": {"string_time": "1_1000"},
        "no_known_tag": {"string_class3_list": ["gone", None]},
    }
    stored = [
        StoredCut(key, json.dumps(corrupt_doc | overrides))
        for key, overrides in {"mendable": {}, **unrecoverable}.items()
    ]
    (row,) = published.repair_stored_cuts(
        spark, write_small_archive(tmp_path, stored_cuts=stored), output
    ).collect()
    tags = ["cup", "car"]
    parents = [None, None]
    images = [None, "c.jpg"]
    assert row[:-1] == (
        "mendable",
        1,
        0,
        1000,
        "1000",
        tags,
        parents,
        images,
        images,
        True,
    )
    assert json.loads(row.doc) == corrupt_doc | {
        "string_time_long": "1000",
        "string_class3_list": tags,
        "string_class2_list": parents,
        "string_class_img_list": images,
        "string_frame_img_list": images,
        "string_class3_to_img": {"car": "c.jpg"},
    }
    quarantined = spark.read.parquet(f"{output}/quarantine").collect()
    assert sorted(quarantined) == sorted((*row, row.cut_key) for row in stored[1:])


def test_repair_is_idempotent(spark, odd_archive, tmp_path, output):
    repaired_df = published.repair_stored_cuts(spark, odd_archive, output)
    rows = list(read_stored_row_counts(spark, f"{output}/repaired").elements())
    assert len(rows) + spark.read.parquet(f"{output}/quarantine").count() == len(
        odd_tables()[STORED_CUTS]
    )
    rerun_df = published.repair_stored_cuts(
        spark,
        write_small_archive(tmp_path, stored_cuts=rows, recognition_class=DICTIONARY),
    )
    assert row_multiset(rerun_df.drop("repaired")) == row_multiset(
        repaired_df.drop("repaired")
    )
    assert set(listed(repaired_df, "repaired")) == {False, True} and set(
        listed(rerun_df, "repaired")
    ) == {False}
