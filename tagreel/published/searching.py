"""Run saved searches against the published documents, using the search front end's matching rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from tagreel.functions.documents import DETAIL_MEMBERS, TAGS, TIME, parse_time_label
from tagreel.operators.intervals import filter_by_min_length
from tagreel.operators.joins import join_lookup
from tagreel.plans.searches import satisfies_search, get_search_terms, suits_search
from tagreel.plans.stored import readable_documents
from tagreel.sources.tables import Source, open_tables


def search_stored_cuts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the published cuts that currently match each saved search, without loading them into an index.

    A document matches if it has all required tags and no excluded tags, has the search's category and area,
    and meets the minimum length according to its time label. Matches are deduplicated, keeping the smallest
    matching ``cut_key``. Each document is joined only to searches that reference one of its tags.
    """
    tables = open_tables(spark, source)
    facets = {column: DETAIL_MEMBERS[column] for column in ("category", "area")}
    listing = struct(*(col(field).alias(column) for column, field in facets.items()))
    distinct_cuts = (
        readable_documents(tables.stored_cuts, [TIME, TAGS, *facets.values()])
        .withColumns(
            {
                "span": parse_time_label(TIME),
                "listing": listing,
                "tags": sort_array(array_distinct(TAGS)),
            }
        )
        .groupBy("video_id", "span.begin_ms", "span.end_ms", "listing", "tags")
        .agg(F.min("cut_key").alias("cut_key"))
    )
    # Replace the tag array with its hash to avoid shuffling the whole array once per tag.
    postings = distinct_cuts.withColumn(
        "digest", sha2(to_json("tags"), 256)
    ).withColumn("tag", explode("tags"))
    matches = join_lookup(
        postings.drop("tags"), get_search_terms(tables), "tag"
    ).filter(suits_search(col("listing")))
    match_keys = ["search_id", "video_id", "begin_ms", "end_ms"]
    return (
        filter_by_min_length(matches, col("min_length_ms"))
        .groupBy(*match_keys, "listing", "digest", "cut_key", "wanted_tags")
        .agg(F.sum("weight").alias("weight"))
        .filter(satisfies_search(col("weight")))
        .groupBy(*match_keys)
        .agg(F.min("cut_key").alias("cut_key"))
    )
