"""Data quality checks for the tag dictionary and video catalogue lookup tables."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    udf,
    when,
    zeroifnull,
)

from tagreel.plans.detections import detector_bit
from tagreel.sources.tables import Source, open_tables


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find video and class ids that are referenced by detections but missing from the lookup tables.

    The cut pipeline silently drops these detections. Each row has the id's detection and detector counts and
    its first and last seen times. Null ids are not reported.
    """
    tables = open_tables(spark, source)

    def find_orphans(id_kind: str, key: str, lookup: DataFrame) -> DataFrame:
        grouped = tables.detections.filter(isnotnull(key)).groupBy(key)
        reference_stats = grouped.agg(
            count("*").alias("detections"),
            bit_count(bit_or(detector_bit())).alias("detectors"),
            F.min("detected_at").alias("first_seen"),
            F.max("detected_at").alias("last_seen"),
        )
        orphans = reference_stats.join(
            lookup.select(key).distinct(), key, "left_anti"
        ).withColumnRenamed(key, "missing_id")
        return orphans.select(lit(id_kind).alias("id_kind"), "*")

    return find_orphans("video", "video_id", tables.videos).unionByName(
        find_orphans("class", "class_id", tables.classes)
    )


def repeated_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate lookup keys, their conflicting columns, and the extra rows they produce through join fan-out.

    ``versions`` counts a key's distinct rows, and ``differing`` is empty if all its rows are identical.
    """
    tables = open_tables(spark, source)

    def find_duplicates(id_kind: str, key: str, lookup: DataFrame) -> DataFrame:
        value_columns = sorted(set(lookup.columns) - {key})
        # Wrap each column in a struct so that nulls are compared like any other value.
        conflicts = (
            when(F.min(struct(column)) != F.max(struct(column)), column)
            for column in value_columns
        )
        versions = lookup.filter(isnotnull(key)).groupBy(*lookup.columns).count()
        key_stats = versions.groupBy(key).agg(
            F.sum("count").alias("lookup_rows"),
            count("*").alias("versions"),
            concat_ws(",", *conflicts).alias("differing"),
        )
        detection_counts = tables.detections.groupBy(key).agg(
            count("*").alias("detections")
        )
        return (
            key_stats.filter(col("lookup_rows") > 1)
            .join(detection_counts, key, "left")
            .fillna(0, ["detections"])
            .withColumn("extra_rows", col("detections") * (col("lookup_rows") - 1))
            .withColumnRenamed(key, "lookup_id")
            .select(lit(id_kind).alias("id_kind"), "*")
        )

    return find_duplicates("class", "class_id", tables.classes).unionByName(
        find_duplicates("video", "video_id", tables.videos)
    )


def tag_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find tags that differ only in case, whitespace, character width or Unicode form, and suggest the most frequent.

    The cut pipeline matches tags exactly, so these variants split one appearance into several cuts.
    """
    tables = open_tables(spark, source)
    spellings = (
        tables.classes.select("class_id", col("class2_name").alias("tag"))
        .dropna(subset="tag")
        .distinct()
    )
    counts = tables.detections.groupBy("class_id").count()
    tags = (
        spellings.join(counts, "class_id", "left")
        .groupBy("tag")
        .agg(zeroifnull(F.sum("count")).alias("detections"))
    )

    # Spark has no built-in Unicode normalization. The UDF runs once per dictionary tag, not per detection.
    normalize_tag = udf(
        lambda tag: unicodedata.normalize("NFKC", tag).lower(), "string", useArrow=True
    )
    variant_window = Window.partitionBy("normal_form")
    return (
        tags.withColumn(
            "normal_form", trim(regexp_replace(normalize_tag("tag"), r"\s+", " "))
        )
        .withColumn("spellings", count("*").over(variant_window))
        .withColumn(
            "preferred_tag",
            min_by("tag", struct(-col("detections"), "tag")).over(variant_window),
        )
        .filter(col("spellings") > 1)
        .select("tag", "normal_form", "detections", "preferred_tag")
    )
