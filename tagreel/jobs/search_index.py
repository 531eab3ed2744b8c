"""Run the main cutting job with a search index as its sink."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, get, isnotnull, when

from tagreel.functions import documents
from tagreel.jobs.cutting import cut_per_tag
from tagreel.sources.sinks import JsonLinesSink
from tagreel.sources.storage import exists, resolve_output_folder, write_report
from tagreel.sources.tables import Source

logger = logging.getLogger(__name__)


def count_index_fields(exported: DataFrame) -> int:
    """Count the fields the index needs: one per populated document field, plus one per tag that has an image."""
    field_names = array(
        *(when(isnotnull(name), name) for name in documents.DOCUMENT_SCHEMA.names)
    )
    return (
        exported.select(explode(concat(field_names, documents.tag_fields())))
        .dropna()
        .distinct()
        .count()
    )


def export_cuts_to_index(
    spark: SparkSession, source: Source, sink: JsonLinesSink, output: str | None = None
) -> DataFrame:
    """Export per-tag cuts from any source to a JSON Lines sink, and return the sink's documents as typed rows."""
    cut_per_tag(spark, source, output, sink)
    exported = sink.read(spark).withColumn(
        "span", documents.parse_time_label(documents.TIME)
    )
    return exported.select(
        col(documents.VIDEO_ID).alias("video_id"),
        get(documents.TAGS, 0).alias("tag"),
        "span.*",
        get(documents.PARENTS, 0).alias("class1_name"),
        get(documents.IMAGES, 0).alias("object_img"),
        *(
            col(documents.DETAIL_MEMBERS[name]).alias(name)
            for name in ("video_name", "release_time")
        ),
    )


def cut_to_search_index(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    field_limit: int = documents.INDEX_FIELD_LIMIT,
) -> DataFrame:
    """Export all per-tag cuts as JSON Lines, then read the documents back and return them.

    Each run writes a full index to the next numbered folder: ``<output>/index/1``, ``2`` and so on.
    The ``index_fields`` report records whether ``field_limit`` is exceeded. No data is dropped if it is.
    """
    output = resolve_output_folder(spark, output)
    run_number = next(n for n in count(1) if not exists(spark, f"{output}/index/{n}"))
    sink = JsonLinesSink(f"{output}/index/{run_number}")
    cut_per_tag(spark, source, output, sink)
    exported = sink.read(spark)

    n_fields = count_index_fields(exported)
    exceeds_limit = n_fields > field_limit
    write_report(
        spark,
        output,
        "index_fields",
        {"fields": n_fields, "limit": field_limit, "exceeded": exceeds_limit},
    )
    if exceeds_limit:
        logger.warning(
            "The documents need %d index fields. Raise the limit of %d before loading.",
            n_fields,
            field_limit,
        )

    return exported.select(
        documents.VIDEO_ID,
        get(documents.TAGS, 0).alias("tag"),
        documents.TIME,
        documents.LENGTH,
        *documents.DETAIL_MEMBERS.values(),
        documents.TAGS,
        documents.PARENTS,
        documents.IMAGES,
        documents.FRAME_IMAGES,
        documents.TAG_IMAGES,
    )
