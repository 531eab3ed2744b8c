"""Test each report against its reference SQL query on all columns that can be expressed in SQL.

The sample tables run with small lookup tables broadcast, and the edge-case tables with auto-broadcast disabled.
"""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tagreel.llm import queries
from tagreel.statements import build_statement
from tests.llm.corpus import EDGE_CASE_TEXTS, make_quality_text, make_random_text
from tests.support import row_multiset, run_cases_concurrently

BROADCAST_THRESHOLDS = {"sample": "10MB", "odd": "-1"}

# All addresses, numbers and chat turns are synthetic test data.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(
        f"{make_quality_text(seed)}\n Accept cookies\r\n\nsigned {seed % 2}\nsigned {seed % 2}"
        for seed in range(7)
    ),
    *(
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in (0, 10, 20, 40)
    ),
    "😀 jo@mail.example.al@mail.example 10.0.0.256 1.2.3.4.5 4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (555) 010-0199 or +1 23 or +4111111111119",
    "CC BY-NC; under the MIT license. Apache License, Version 2.0, cc by nc, under the MIT licence",
    "spam and eggs " * 40,
    f"{make_quality_text(20)} {make_random_text(1, 14).upper()}! {make_quality_text(21)} {make_random_text(2, 9)}",
]
EDGE_CASE_TABLES = {
    "documents": [
        {
            "doc_id": i - 3,
            "text": text,
            "lang": "en",
            "source": ["a", "B", "", "é", "c", None, "z"][i % 7],
        }
        for i, text in enumerate(TEXTS)
    ],
    "benchmark": [
        {"item_id": item_id, "text": text}
        for item_id, text in [
            (9, make_random_text(1, 30)),
            (10, make_random_text(1, 11)),
            (3, make_random_text(2, 30)),
            (3, "One?"),
            (4, None),
        ]
    ],
    "conversations": [
        {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
        for conv_id, turns in {1: [0], 2: [7, 7, None], 3: range(0, 600, 7)}.items()
        for turn in turns
        for role, text in [
            ("assistant", f"</s> 😀 {turn}"),
            ("user", None),
            (None, "[INST]"),
            ("tool", make_quality_text(0, 9)),
        ]
    ],
}


def chat_format_report(spark: SparkSession, folder: str) -> DataFrame:
    return queries.build_chat_format_report(
        queries.read_table(spark, folder, "conversations")
    )


REPORTS = {
    "conversation_contents": chat_format_report,
    "source_targets": queries.source_mix_report,
    "boilerplate_report": queries.boilerplate_report,
    "licence_phrases": queries.licence_report,
    "near_duplicate_report": queries.near_duplicate_report,
    "quality_counts": queries.quality_report,
    "benchmark_hits": queries.contamination_report,
    "unigram_scores": queries.language_model_report,
    "certain_personal_data": queries.personal_data_report,
}


def run_sql_statement(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in EDGE_CASE_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return conn.sql(build_statement(name)).to_arrow_table()


@pytest.fixture(scope="module")
def folders(sample_archive, tmp_path_factory):
    edge_case_folder = tmp_path_factory.mktemp("corpus")
    for table, rows in EDGE_CASE_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows), edge_case_folder / f"{table}.parquet"
        )
    return {"sample": sample_archive, "odd": str(edge_case_folder)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_case(name: str, corpus: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLDS[corpus]
        )
        return REPORTS[name](session, folders[corpus]).toArrow()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("corpus", BROADCAST_THRESHOLDS)
def test_report_matches_reference_sql(request, results, folders, name, corpus):
    expected = run_sql_statement(name, folders[corpus])
    assert expected.num_rows > 0
    assert row_multiset(
        results[request.node].result(), *expected.column_names
    ) == row_multiset(expected)
