"""Test that each pipeline stage processes the previous stage's output and that reports cover every document."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tagreel.llm import queries
from tagreel.sources.storage import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, make_quality_text, sort_by_doc_id
from tests.support import listed

CLEAN_DOCS = {doc_id: make_quality_text(doc_id) for doc_id in range(60)}
BAD_DOCS_BY_STAGE = {
    "quality_rules": {60: "too short", 61: "spam and eggs " * 40, 62: None},
    "near_duplicates": {
        63: make_quality_text(5),
        64: make_quality_text(6).upper() + " indeed",
    },
    # The email address is synthetic.
    "decontamination": {
        65: f"CC BY-NC, all rights reserved jo@mail.example {make_quality_text(65)} {make_quality_text(99, 12)}"
    },
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_DOCS | {
        doc_id: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for doc_id, text in bad_docs.items()
    }
    rows = [(doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(
        [(7, make_quality_text(99, 30))], "item_id int, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_filter_drops_only_expected_documents(spark, folder):
    docs = queries.read_table(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:3]:
        input_rows, docs = listed(docs), materialize(stage(spark, docs, folder))
        assert listed(docs) == [
            row for row in input_rows if row[0] not in BAD_DOCS_BY_STAGE[name]
        ]


def test_shards_contain_clean_documents_in_target_source_mix(spark, folder):
    rows = sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda row: row.start
    )
    assert {row.doc_id for row in rows} <= set(CLEAN_DOCS)
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    # The first source is capped at 40 of the 90 documents, and the other two split the remainder 2:1.
    source_counts = Counter(row.doc_id % 3 for row in rows)
    assert [source_counts[source] for source in range(3)] == pytest.approx(
        [40, 33.3, 16.7], abs=1
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            queries.token_shard_report,
            {62: {"n_tokens": 1, "ids_crc32": zlib.crc32(b"\2\0\0\0")}},
        ),
        (
            queries.source_mix_report,
            {3: {"size": 120, "taken": 240}, 62: {"size": 0, "taken": 0}},
        ),
        (
            queries.boilerplate_report,
            {60: {"n_lines": 1, "n_removed": 0, "text": "too short"}},
        ),
        (
            queries.licence_report,
            {
                62: {
                    "n_words": 0,
                    "n_base": 0,
                    "first_word": None,
                    "labels": "",
                    "score": 0,
                },
                65: {
                    "last_word": 0,
                    "base_labels": "cc-by-nc",
                    "labels": "all-rights-reserved,cc-by-nc",
                    "score": 1,
                },
            },
        ),
        (
            queries.near_duplicate_report,
            {
                61: {"n_shingles": 3, "kept": True},
                64: {"component_id": 6, "kept": False},
            },
        ),
        (
            queries.quality_report,
            {
                0: {"kept": True, "reasons": ""},
                61: {"n_repeat_words": 120, "kept": False},
            },
        ),
        (
            queries.contamination_report,
            {
                65: {"n_hit": 12, "items_sha256": sha256(b"7").hexdigest()},
                0: {"items_sha256": sha256().hexdigest()},
            },
        ),
        (
            queries.language_model_report,
            {
                doc_id: {
                    "n_tokens": 121,
                    "held_out": zlib.crc32(b"%d" % doc_id) % 7 == 2,
                }
                for doc_id in CLEAN_DOCS
            },
        ),
        (
            queries.personal_data_report,
            {
                65: {
                    "n_email": 1,
                    "n_ip": 0,
                    "spans": "email:30:45",
                    "base_sha256": sha256(b"email:30:45").hexdigest(),
                }
            },
        ),
    ],
)
def test_report_has_one_row_per_document(spark, folder, report, expected):
    rows = sort_by_doc_id(report(spark, folder))
    assert [row.doc_id for row in rows] == list(range(66))
    assert {
        doc_id: {column: rows[doc_id][column] for column in values}
        for doc_id, values in expected.items()
    } == expected
