"""Consolidate duplicate, conflicting and free-text catalogue rows into one normalized, typed record per video."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    isnotnull,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

from tagreel.plans.catalogue import entry_sort_key, has_unplayable_url, get_video_genres
from tagreel.sources.storage import resolve_output_folder, write_table
from tagreel.sources.tables import Source, open_tables


def consolidate_catalogue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one record per video to ``<output>/catalogue`` for joins and search filters, and return the table.

    Name, category (lowercased) and area each take the first non-blank value among the video's rows, in the cut
    pipeline's priority order, with whitespace normalized. ``release_year`` comes from the first release time that
    starts with a year, as does ``release_date`` if that value starts with a valid date. ``genres`` is the union
    across all of the video's rows.
    """
    tables = open_tables(spark, source)
    release_time = when(
        _normalize_text("release_time").rlike("^[0-9]{4}"),
        _normalize_text("release_time"),
    )
    videos = tables.videos.filter(isnotnull("video_id")).groupBy("video_id")
    videos = videos.agg(
        *(
            _first_non_null(_normalize_text(column)).alias(column)
            for column in ("video_name", "category", "area")
        ),
        _first_non_null(release_time).alias("release"),
        (count_if(has_unplayable_url()) == 0).alias("playable"),
        count("*").alias("source_rows"),
    )
    date_string = regexp_extract(
        "release", r"^(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}", 0
    )
    records = videos.join(get_video_genres(tables), "video_id", "left").select(
        "video_id",
        "video_name",
        lower("category").alias("category"),
        "area",
        coalesce("genres", array()).alias("genres"),
        substring("release", 1, 4).cast("int").alias("release_year"),
        translate(date_string, "/", "-").try_cast("date").alias("release_date"),
        "playable",
        "source_rows",
    )
    return write_table(records, f"{resolve_output_folder(spark, output)}/catalogue")


def _normalize_text(column: str) -> Column:
    normalized = trim(regexp_replace(column, r"\s+", " "))
    return when(normalized != "", normalized)


def _first_non_null(value: Column) -> Column:
    return min_by(value, when(value.isNotNull(), entry_sort_key()))
