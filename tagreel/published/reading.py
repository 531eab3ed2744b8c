"""Parse published documents into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, isnotnull, posexplode, when

from tagreel.functions.documents import (
    DETAIL_MEMBERS,
    FRAME_IMAGES,
    IMAGES,
    PARENTS,
    TAGS,
    TIME,
    parse_time_label,
)
from tagreel.functions.rows import nulls_last_sort_key
from tagreel.plans.stored import frame_images, readable_documents, unreadable_documents
from tagreel.session import run_concurrently
from tagreel.sources.schemas import STORED_CUTS
from tagreel.sources.storage import resolve_output_folder, write_table
from tagreel.sources.tables import Source, open_tables


def parse_stored_cuts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the readable documents to the typed table ``<output>/parsed`` and return it.

    Unreadable rows are written unchanged to ``<output>/quarantine``.
    """
    output = resolve_output_folder(spark, output)
    stored_cuts = open_tables(spark, source).checked(STORED_CUTS).stored_cuts
    documents = readable_documents(
        stored_cuts,
        [*DETAIL_MEMBERS.values(), TIME, TAGS, PARENTS, IMAGES, FRAME_IMAGES],
    )
    typed_cuts = documents.withColumn("span", parse_time_label(TIME)).select(
        "cut_key",
        "video_id",
        *(col(field).alias(column) for column, field in DETAIL_MEMBERS.items()),
        "span.*",
        col(TAGS).alias("tags"),
        col(PARENTS).alias("parents"),
        col(IMAGES).alias("images"),
        frame_images().alias("frame_images"),
    )
    parsed, _ = run_concurrently(
        spark,
        lambda: write_table(typed_cuts, f"{output}/parsed"),
        lambda: write_table(unreadable_documents(stored_cuts), f"{output}/quarantine"),
    )
    return parsed


def stored_tag_postings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an inverted index to ``<output>/postings``, with one row per tag and cut that contains it.

    Unlike the documents, it needs no index field per tag. For duplicate cuts, the minimum image value
    and its parent are kept.
    """

    def get_aligned_element(field: str) -> Column:
        return when(array_size(field) == array_size(TAGS), get(field, "position"))

    stored_cuts = open_tables(spark, source).checked(STORED_CUTS).stored_cuts
    entries = (
        readable_documents(stored_cuts, [TIME, TAGS, PARENTS, IMAGES])
        .filter(isnotnull(TIME))
        .select("*", posexplode(TAGS).alias("position", "tag"))
        .filter(isnotnull("tag"))
        .withColumns(
            {
                "parent": get_aligned_element(PARENTS),
                "image": get_aligned_element(IMAGES),
            }
        )
    )
    postings = entries.groupBy("tag", "video_id", TIME).agg(
        F.min(nulls_last_sort_key("image", "parent")).alias("first")
    )
    postings = postings.select("tag", "video_id", TIME, "first.parent", "first.image")
    return write_table(postings, f"{resolve_output_folder(spark, output)}/postings")
