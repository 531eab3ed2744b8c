"""Test operators and stages on nulls, duplicates, long texts, empty tables and conflicting column names."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

import corpus_pipeline
from tagreel.llm.boilerplate import without_boilerplate
from tagreel.llm.coded_words import encode_corpus
from tagreel.llm.decontamination import with_contamination
from tagreel.llm.language_model import LanguageModel
from tagreel.llm.licences import with_licences
from tagreel.llm.near_duplicates import duplicate_classes
from tagreel.llm.personal_data import with_personal_data
from tagreel.llm.quality import with_quality
from tagreel.llm.queries import build_source_mix, written_token_shards
from tagreel.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_quality_text,
    make_random_text,
)
from tests.support import run_cases_concurrently

ROWS = [
    *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(10, make_quality_text(0), "en", "web")] * 2,
    (10, make_quality_text(1), "en", "web"),
    (None, make_quality_text(2), None, "web"),
    (None, None, None, None),
    (-(2**63), make_random_text(0, 150_000), "en", ""),
    (2**63 - 1, "x" * 200_000, "", "web"),
]
# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key result size count kept KEY_HASH n_words spans start shard label node number cell turn a.b".split()


def make_benchmark(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame([(1, "one")], "item_id int, text string")


def with_model_scores(docs: DataFrame) -> DataFrame:
    language_model = LanguageModel(docs.sparkSession)
    unigram_model = UnigramModel(docs)
    encoded_df = encode_corpus(docs, language_model.encoder(), unigram_model.encoder())
    return unigram_model.with_scores(
        encoded_df.withColumn(
            "score", language_model.fit(encoded_df, portions=1).log10_probability()
        )
    )


OPERATORS = {
    "token shards": written_token_shards,
    "mix": lambda docs: build_source_mix(docs).with_shares(),
    "boilerplate": without_boilerplate,
    "licences": with_licences,
    "near duplicates": duplicate_classes,
    "quality": with_quality,
    "contamination": lambda docs: with_contamination(docs, make_benchmark(docs)),
    "language models": with_model_scores,
    "personal data": with_personal_data,
}
STAGES = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    make_benchmark(spark.range(0)).write.parquet(f"{folder}/benchmark.parquet")

    def run_case(name: str, rows: list[tuple]) -> tuple[DataFrame, list]:
        docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        )
        result_df = (
            STAGES[name](spark, docs, folder)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return result_df, result_df.collect()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("rows", [ROWS, ROWS[:2], []], ids=["odd", "blank", "none"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(request, results, name, rows):
    result_df, result_rows = results[request.node].result()
    assert Counter(row.doc_id for row in result_rows) == Counter(row[0] for row in rows)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if name not in ("token shards", "near duplicates"):
        assert all(
            row["a.b"] == row["row"] == row["number"] == "mine" for row in result_rows
        )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "none"])
@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_input_columns_and_values(request, results, name, rows):
    result_df, result_rows = results[request.node].result()
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[:4] in rows and set(row[4:]) == {"mine"} for row in result_rows)
    assert bool(result_rows) == bool(rows)


@pytest.mark.parametrize("rows", [ROWS[:4]])
@pytest.mark.parametrize("name", ["licences", "personal data"])
def test_scan_plan_has_no_python_udf_or_shuffle(request, results, capsys, name, rows):
    results[request.node].result()[0].explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
