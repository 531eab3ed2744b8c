"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage except the
last preserves the document schema. The last stage writes the shards and returns an index of their contents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagreel.llm.decontamination import drop_contaminated
from tagreel.llm.near_duplicates import drop_near_duplicates
from tagreel.llm.quality import drop_low_quality
from tagreel.llm.queries import read_table, build_source_mix, written_token_shards
from tagreel.session import build_session
from tagreel.sources.storage import materialize, scratch_space


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's tokenizer fertility range."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to meet each source's target. Repeated documents keep their id."""
    return build_source_mix(docs).documents(shard_column=None)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output`` (default: a new shared folder) and return each document's location in them."""
    return written_token_shards(docs, output)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mix", mix_sources),
    ("token_shards", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's result as Parquet."""
    *transform_stages, write_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir)
    for stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, output))


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    args = parser.parse_args()
    with build_session() as spark, scratch_space(spark):
        run(spark, args.corpus, args.output).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
