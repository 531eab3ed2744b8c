"""Reports that run each operator with its production settings over a full corpus table.

The corpus folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text) as Parquet. Each report has one row per document or conversation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tagreel.llm.boilerplate import without_boilerplate
from tagreel.llm.chat_windows import build_chat_windows, compute_conversation_digests
from tagreel.llm.coded_words import encode_corpus
from tagreel.llm.decontamination import with_contamination
from tagreel.llm.language_model import LanguageModel
from tagreel.llm.licence_templates import BASE_TEMPLATES
from tagreel.llm.licences import with_licences
from tagreel.llm.mixing import Mix, assign_cyclic_weights
from tagreel.llm.near_duplicates import duplicate_classes
from tagreel.llm.personal_data import with_personal_data
from tagreel.llm.quality import with_quality
from tagreel.llm.span_kinds import BASE_KINDS
from tagreel.llm.texts import use_small_batches
from tagreel.llm.token_shards import ids_checksum, read_token_shards, write_token_shards
from tagreel.llm.unigrams import UnigramModel
from tagreel.sources.storage import materialize, resolve_output_folder
from tagreel.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 7, 2


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, table))


def build_chat_format_report(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows and compute per-conversation digests from those windows."""
    return compute_conversation_digests(build_chat_windows(turns))


def token_shard_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token shards and report what was stored for each document."""
    return written_token_shards(read_table(spark, folder), output)


def written_token_shards(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token shards with language and source metadata, then read back each row's location, length and checksum."""
    spark = docs.sparkSession
    output = resolve_output_folder(spark, output)
    write_token_shards(
        docs,
        output,
        metadata=[name for name in ("lang", "source") if name in docs.columns],
    )
    stored = read_token_shards(spark, output).withColumn(
        "ids_crc32", ids_checksum("token_ids")
    )
    with use_small_batches(spark):
        return materialize(
            stored.select("doc_id", "start", "n_tokens", "ids_crc32", "shard")
        )


def build_source_mix(docs: DataFrame) -> Mix:
    """Build a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name."""
    return Mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count, along with its source's size and target."""
    shares = build_source_mix(read_table(spark, folder)).with_shares("doc_id", "source")
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")


def boilerplate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in five or more sources, and report each document's text and removed line count."""
    cleaned = without_boilerplate(
        read_table(spark, folder).select("doc_id", "text", "source")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
        "text",
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence labels, best score and base template match positions."""
    docs = with_licences(_read_texts(spark, folder))
    docs = docs.withColumn(
        "base",
        F.filter("licences", lambda match: match["template"] < len(BASE_TEMPLATES)),
    )
    return docs.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("licences.label")), ",").alias("labels"),
        coalesce(array_max("licences.score"), lit(0.0)).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using two-word shingles."""
    return duplicate_classes(_read_texts(spark, folder), shingle_words=2).drop("key")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, fertility metrics and quality filter result."""
    return with_quality(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("script", "n_tokens", "chars_per_token", "byte_share", "token_entropy"),
        array_join("reasons", ",").alias("reasons"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match position."""
    match_fields = "length", "doc_word", "item_id", "item_word"
    return with_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        *(col("longest_match")[name].alias(f"longest_{name}") for name in match_fields),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log-probability under the word unigram model and the attention model.

    Both models are trained on all folds but one, whose documents are flagged as ``held_out``.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = _read_texts(spark, folder).withColumn("held_out", is_held_out)
    unigrams = UnigramModel(docs.filter(~is_held_out))
    model = LanguageModel(spark)
    encoded = encode_corpus(docs, unigrams.encoder(), model.encoder())
    model.fit(encoded.filter(~is_held_out))
    scored = unigrams.with_scores(
        encoded.withColumn("score", model.log10_probability()).drop("subwords")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of those that are certain."""

    def format_spans(column: str) -> Column:
        formatted = transform(
            column,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = with_personal_data(_read_texts(spark, folder))
    return docs.withColumn(
        "certain", F.filter("spans", lambda span: span["is_certain"])
    ).select(
        "doc_id",
        *(count_certain_spans(kind.name) for kind in BASE_KINDS),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder).select("doc_id", "text")
