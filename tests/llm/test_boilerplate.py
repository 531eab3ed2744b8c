"""Tests that a line is removed as boilerplate if and only if it appears on enough distinct sites."""

from tagreel.llm.boilerplate import find_cross_site_lines, without_boilerplate
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import listed


def test_removes_lines_by_distinct_site_count_not_frequency(spark, no_broadcasts):
    rows = [
        (0, "Accept cookies\nnews\n\nour motto", "en", "a"),
        (1, "sport\n  Accept cookies\r\nour motto\nAccept cookies", "en", "a"),
        (2, "Accept cookies", "en", "b"),
        (3, "our motto\n\naccept cookies\nAccept cookies\n", "en", "c"),
        (4, "Accept cookies\n\nour motto", "en", None),
        (5, None, "en", "b"),
        (6, "", "en", "b"),
        (6, "other text, same id", "en", "b"),
    ]
    cleaned = without_boilerplate(
        spark.createDataFrame([*rows, rows[2]], DOCUMENT_SCHEMA), min_sites=3
    )
    assert listed(cleaned, "doc_id", "text", "n_lines", "removed_lines") == [
        (0, "news\n\nour motto", 4, (0,)),
        (1, "sport\nour motto", 4, (1, 3)),
        *[(2, "", 1, (0,))] * 2,
        (3, "our motto\n\naccept cookies\n", 5, (3,)),
        (4, "\nour motto", 3, (0,)),
        (5, None, 0, ()),
        (6, "", 0, ()),
        (6, "other text, same id", 1, ()),
    ]


def test_site_threshold_is_exact_with_low_precision_sketches(spark):
    lines = spark.range(1, 1200).selectExpr(
        "id AS line_hash", "explode(sequence(1, 2 * id)) AS page"
    )
    site_counts = find_cross_site_lines(
        lines.selectExpr("line_hash", "page % line_hash AS site"), 500, sketch_bits=8
    ).collect()
    assert sorted(row.line_hash for row in site_counts) == list(range(500, 1200))
    assert all(row.sites == row.line_hash for row in site_counts if row.is_exact)
    assert all(row.is_exact for row in site_counts if row.line_hash < 550)
    assert not any(row.is_exact for row in site_counts if row.line_hash > 900)
