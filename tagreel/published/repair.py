"""Repair published documents from their own fields, since the source detections are no longer available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    monotonically_increasing_id,
    struct,
    transform,
    try_element_at,
    when,
)

from tagreel.functions.documents import (
    FRAME_IMAGES,
    IMAGES,
    LENGTH,
    PARENTS,
    TAG_IMAGES,
    TAGS,
    TIME,
    parse_time_label,
)
from tagreel.functions.rows import first_matching_label
from tagreel.functions.times import length_ms
from tagreel.operators.joins import join_lookup
from tagreel.plans.rules import LAST_END_RULES
from tagreel.plans.stored import parse_documents, with_members_set
from tagreel.published.audit import audit_stored_cuts, format_problems
from tagreel.session import run_concurrently
from tagreel.sources.schemas import CLASSES, STORED_CUTS
from tagreel.sources.storage import materialize, resolve_output_folder, write_table
from tagreel.sources.tables import Source, Tables, open_tables


def repair_stored_cuts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Repair the documents, write them to ``<output>/repaired`` and return them with their array columns.

    If the image array is missing or differs in length from the tags, it is rebuilt from the tag-to-image map.
    A missing or mismatched parent array is filled with nulls. Tags not in the dictionary are dropped, along with
    their parents and images. The frame list and length are recomputed, and all other fields are preserved.
    ``repaired`` flags the rows that previously failed the audit.

    Unrepairable rows are written unchanged to ``<output>/quarantine``, with the reason ``unreadable``, ``bad_time``,
    ``too_short`` or ``no_known_tag``. Raises ``RuntimeError`` if the written table still fails the audit.
    """
    output = resolve_output_folder(spark, output)
    tables = open_tables(spark, source).checked(STORED_CUTS, CLASSES)
    rejection_rules = {
        "unreadable": isnull("video_id"),
        "bad_time": isnull("begin_ms"),
        "too_short": length_ms() < LAST_END_RULES.min_length_ms,
        "no_known_tag": isnull(TAGS) | ~exists(TAGS, _is_known_tag),
    }
    rows = _with_unknown_tags(tables).withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    unrepairable_rows = rows.filter(isnotnull("reason")).select(
        "cut_key", "doc", "reason"
    )
    repaired_rows, _ = run_concurrently(
        spark,
        lambda: materialize(_repair_rows(rows.filter(isnull("reason")))),
        lambda: write_table(unrepairable_rows, f"{output}/quarantine"),
    )
    written = write_table(repaired_rows.select("cut_key", "doc"), f"{output}/repaired")
    if problem := audit_stored_cuts(
        spark, {STORED_CUTS: written, CLASSES: tables.classes}
    ).first():
        raise RuntimeError(f"{output}/repaired still fails the audit: {problem}")
    return repaired_rows


def _with_unknown_tags(tables: Tables) -> DataFrame:
    """Parse the stored cuts and add ``unknown``, each row's distinct non-null tags that are not in the dictionary."""
    parsed = parse_documents(
        tables.stored_cuts,
        [TIME, LENGTH, TAGS, PARENTS, IMAGES, FRAME_IMAGES, TAG_IMAGES],
    )
    # Stored rows have no unique id, so add a surrogate key. It is only stable once materialized.
    parsed = parsed.withColumns(
        {"span": parse_time_label(TIME), "row_no": monotonically_increasing_id()}
    )
    parsed = materialize(parsed.select("*", "span.*").drop("span"))
    known_tags = tables.classes.select(col("class2_name").alias("tag"))
    unknown_tags = join_lookup(
        parsed.select("row_no", explode(TAGS).alias("tag")),
        known_tags,
        "tag",
        "left_anti",
    )
    unknown_tags = materialize(
        unknown_tags.groupBy("row_no").agg(collect_set("tag").alias("unknown"))
    )
    return join_lookup(parsed, unknown_tags, "row_no", "left").withColumn(
        "unknown", coalesce("unknown", array())
    )


def _is_known_tag(tag: Column) -> Column:
    return tag.isNotNull() & ~array_contains("unknown", tag)


def _repair_rows(rows: DataFrame) -> DataFrame:
    def align_to_known_tags(field: str, fallback: Column) -> Column:
        values = when(array_size(field) == array_size(TAGS), col(field)).otherwise(
            fallback
        )
        return F.filter(values, lambda _, position: _is_known_tag(get(TAGS, position)))

    images = align_to_known_tags(
        IMAGES, transform(TAGS, lambda tag: try_element_at(TAG_IMAGES, tag))
    )
    updates = {
        LENGTH: length_ms().cast("string"),
        TAGS: F.filter(TAGS, _is_known_tag),
        PARENTS: align_to_known_tags(
            PARENTS, array_repeat(lit(None), array_size(TAGS))
        ),
        IMAGES: images,
        FRAME_IMAGES: images,
        TAG_IMAGES: map_filter(TAG_IMAGES, lambda tag, _: _is_known_tag(tag)),
    }
    needs_repair = (array_size(format_problems()) > 0) | ~forall(TAGS, _is_known_tag)
    array_fields = {
        "tags": TAGS,
        "parents": PARENTS,
        "images": IMAGES,
        "frame_images": FRAME_IMAGES,
    }
    repaired_rows = rows.withColumn(
        "mended", struct(*(value.alias(field) for field, value in updates.items()))
    )
    return repaired_rows.select(
        *("cut_key", "video_id", "begin_ms", "end_ms", f"mended.{LENGTH}"),
        *(col("mended")[field].alias(column) for column, field in array_fields.items()),
        needs_repair.alias("repaired"),
        with_members_set(
            "doc", {field: col("mended")[field] for field in updates}
        ).alias("doc"),
    )
