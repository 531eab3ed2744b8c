"""Validate published documents against the document format, the tag dictionary and the search index field limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    sha2,
    struct,
    substring,
    when,
)

from tagreel.functions.documents import (
    FRAME_IMAGES,
    IMAGES,
    INDEX_FIELD_LIMIT,
    LENGTH,
    PARENTS,
    TAG_IMAGES,
    TAGS,
    TIME,
    parse_time_label,
    tag_fields,
)
from tagreel.functions.rows import all_matching_labels, repeat_row
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import with_row_numbers
from tagreel.plans.rules import LAST_END_RULES
from tagreel.plans.stored import parse_documents, readable_documents
from tagreel.sources.storage import materialize
from tagreel.sources.tables import Source, Tables, open_tables

_DOCUMENT_KEY = ("cut_key", "video_id", TIME)


def audit_stored_cuts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each ``problem`` found in each published row.

    unreadable: not a complete JSON object with a video id. No other problem is reported for these rows.
    bad_time: the time label is malformed, or its duration differs from the stored length or is below the minimum.
    uneven_lists: the tag, parent and image arrays are missing or differ in length.
    list_reference: the frame list is a JSON object instead of an array.
    unknown_tag: a tag is null or no longer in the dictionary.
    """
    tables = open_tables(spark, source)
    parsed = parse_documents(
        tables.stored_cuts, [TIME, LENGTH, TAGS, PARENTS, IMAGES, FRAME_IMAGES]
    )
    problems = when(isnull("video_id"), array(lit("unreadable"))).otherwise(
        format_problems()
    )
    return parsed.select(
        *_DOCUMENT_KEY, explode(problems).alias("problem")
    ).unionByName(_unknown_tag_problems(tables))


def format_problems() -> Column:
    """Return an array of a parsed document's format problems. These checks need no dictionary lookup."""
    interval = parse_time_label(TIME, "decimal(38, 0)")
    duration_ms = interval["end_ms"] - interval["begin_ms"]
    has_valid_time = (duration_ms >= LAST_END_RULES.min_length_ms) & (
        col(LENGTH) == duration_ms.cast("string")
    )
    array_sizes_match = (array_size(TAGS) == array_size(PARENTS)) & (
        array_size(TAGS) == array_size(IMAGES)
    )
    return all_matching_labels(
        {
            "bad_time": ~has_valid_time.eqNullSafe(True),
            "uneven_lists": ~array_sizes_match.eqNullSafe(True),
            "list_reference": col(FRAME_IMAGES).startswith("{"),
        }
    )


def _unknown_tag_problems(tables: Tables) -> DataFrame:
    """Return one ``unknown_tag`` row per stored row that has a null or unknown tag.

    Stored rows have no unique id, so the number of duplicates is derived from counts: each copy
    contributes each array position exactly once.
    """
    entries = readable_documents(tables.stored_cuts, [TIME, TAGS]).withColumn(
        "digest", sha2("doc", 256)
    )
    entries = entries.select(
        *_DOCUMENT_KEY, "digest", posexplode(TAGS).alias("position", "tag")
    )
    known_tags = tables.classes.select(col("class2_name").alias("tag"))
    return (
        join_lookup(entries, known_tags, "tag", "left_anti")
        .groupBy(*_DOCUMENT_KEY, "digest")
        .agg((count("*") / count_distinct("position")).alias("copies"))
        .withColumn("copy", repeat_row(col("copies")))
        .select(*_DOCUMENT_KEY, lit("unknown_tag").alias("problem"))
    )


def index_field_census(
    spark: SparkSession, source: Source, field_limit: int = INDEX_FIELD_LIMIT
) -> DataFrame:
    """Count documents and videos for each field that a search index would create.

    Fields are ranked by descending document count, and those ranked beyond ``field_limit`` are flagged.
    """
    documents = readable_documents(open_tables(spark, source).stored_cuts, [TAG_IMAGES])
    field_names = array_union(json_object_keys("doc"), tag_fields())
    field_counts = materialize(
        documents.select("video_id", explode(field_names).alias("field_name"))
        .groupBy("field_name")
        .agg(count("*").alias("documents"), count_distinct("video_id").alias("videos"))
    )
    # Most tags share the same low count, so also partition by their first letter to reduce skew.
    block = struct("rarity", substring("field_name", 1, len(TAG_IMAGES) + 2))
    ranked = with_row_numbers(
        field_counts.withColumn("rarity", -col("documents")),
        [],
        ["rarity", "field_name"],
        block,
        "field_no",
    )
    over_limit = (col("field_no") > field_limit).alias("over_limit")
    return ranked.select("field_name", "documents", "videos", "field_no", over_limit)
