"""Test data quality reports that cannot be expressed in SQL against plain Python reference implementations."""

import math
import re
import unicodedata
from collections import Counter
from datetime import date
from statistics import mean

from tagreel import open_tables, quality
from tagreel.operators.joins import fits_broadcast
from tagreel.session import session_settings
from tagreel.sources.schemas import VIDEOS
from tests.odd_archive import (
    CATALOGUE,
    DICTIONARY,
    make_edge_case_detections,
    odd_tables,
)
from tests.support import (
    Detection,
    Video,
    row_multiset,
    group_rows,
    listed,
    write_small_archive,
    run_sql_statement,
    write_tables,
)


def test_quarantine_with_large_catalogue_and_few_undated_videos(spark, tmp_path):
    extra_videos = [Video(video_id) for video_id in range(1000, 60_000)]
    archive = write_tables(tmp_path, odd_tables() | {VIDEOS: CATALOGUE + extra_videos})
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        assert not fits_broadcast(open_tables(spark, archive).videos.select("video_id"))
        assert row_multiset(
            quality.quarantine_annotations(spark, archive)
        ) == row_multiset(run_sql_statement("quarantine_annotations", archive))


def test_spelling_variants(spark, odd_archive):
    def normalize_tag(tag: str) -> str:
        return re.sub(
            r"\s+", " ", unicodedata.normalize("NFKC", tag).lower(), flags=re.ASCII
        ).strip(" ")

    class_counts = Counter(
        row.class_id
        for _, row in make_edge_case_detections()
        if row.class_id is not None
    )
    tag_counts = Counter()
    for class_id, tag in {
        (row.class_id, row.class2_name)
        for row in DICTIONARY
        if row.class2_name is not None
    }:
        tag_counts[tag] += class_counts[class_id]
    expected = sorted(
        (
            tag,
            normalized,
            tag_counts[tag],
            min(tags, key=lambda variant: (-tag_counts[variant], variant)),
        )
        for normalized, tags in group_rows(tag_counts, normalize_tag).items()
        for tag in tags
        if len(tags) > 1
    )
    assert Counter(normalized for _, normalized, *_ in expected) == {
        "car": 4,
        "café": 2,
    }
    assert listed(quality.tag_spelling_variants(spark, odd_archive)) == expected


def test_sample_has_up_to_five_distinct_eligible_rows_per_stratum(spark, odd_archive):
    eligible_rows = {
        (
            detector,
            row.class_id,
            row.media_id,
            row.time_start,
            row.time_end,
            row.object_img,
        )
        for detector, row in make_edge_case_detections()
        if row.is_valid and row.object_img
    }
    stratum_sizes = Counter(row[:2] for row in eligible_rows)
    sample = listed(quality.review_sample(spark, odd_archive))
    assert Counter(row[:-1] for row in sample) <= Counter(eligible_rows)
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 5) for stratum, size in stratum_sizes.items()
    }
    assert all(row[-1] == stratum_sizes[row[:2]] for row in sample)


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order(spark, tmp_path):
    rows = [
        Detection(1, class_id, position, 100)
        for class_id in range(100)
        for position in range(40)
    ]
    archive = write_small_archive(tmp_path, rows)
    sample = quality.review_sample(spark, archive).toArrow()
    sample_mean = mean(
        (position + 0.5) / 40 for position in listed(sample, "time_start")
    )
    assert abs(sample_mean - 0.5) < 1 / math.sqrt(len(sample))
    assert row_multiset(
        quality.review_sample(
            spark, write_small_archive(tmp_path, rows[::-1] + rows[:500])
        )
    ) == row_multiset(sample)
    assert row_multiset(quality.review_sample(spark, archive, seed=1)) != row_multiset(
        sample
    )


def test_catalogue_is_consolidated_field_by_field(spark, tmp_path):
    videos = [
        Video(1, "A", "drama", None, "west", None),
        Video(1, " \t", None, "Crime, ,news", None, "unknown"),
        Video(1, " B \n side ", "FILM", "crime", "", " 2019/04/12 20:15", "1.ts"),
        *[Video(2, None, None, "", None, "2019-02-30", None)] * 2,
        Video(3, release_time="2019-04/12"),
        Video(4, release_time="１９９９"),
        Video(None),
    ]
    assert listed(
        quality.consolidate_catalogue(
            spark, write_small_archive(tmp_path, original_video=videos)
        )
    ) == [
        (
            1,
            "B side",
            "film",
            "west",
            ("crime", "news"),
            2019,
            date(2019, 4, 12),
            False,
            3,
        ),
        (2, None, None, None, (), 2019, None, True, 2),
        (3, "Pilot", "series", "north", ("crime",), 2019, None, True, 1),
        (4, "Pilot", "series", "north", ("crime",), None, None, True, 1),
    ]
