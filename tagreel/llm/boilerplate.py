"""Remove boilerplate lines that appear on many sites, such as menus, cookie notices and footers.

Detection uses a line's distinct site count, not its frequency, so a line repeated within one site is kept.
"""

import math
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tagreel.llm.expressions import bind
from tagreel.llm.texts import document_key, pack_with_key, text_or_empty, unpack_rows
from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import materialize

# Estimates more than this many standard errors from the threshold are accepted without an exact count.
SKETCH_MARGIN_STD_ERRORS = 6


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Find the ``line_hash`` values with at least ``min_sites`` distinct non-null values of ``site``.

    Aggregates one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, so very common lines do not
    cause task skew. Only lines whose estimate is within the error margin of the threshold are counted
    exactly. The result includes the ``sites`` count and an ``is_exact`` flag.
    """
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    lines = lines.filter(isnotnull("site")).select("line_hash", "site")
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    approx_counts = materialize(
        approx_counts.filter(col("sites") >= min_sites - margin)
    )

    is_above_margin = col("sites") > min_sites + margin
    borderline = join_lookup(
        lines, approx_counts.filter(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    return (
        exact_counts.filter(col("sites") >= min_sites)
        .withColumn("is_exact", lit(True))
        .unionByName(
            approx_counts.filter(is_above_margin).withColumn("is_exact", lit(False))
        )
    )


def without_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` all occurrences of lines that appear on at least ``min_sites`` sites.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are kept. Rows with a null
    site do not contribute to site counts but are still cleaned. All rows and columns are returned, with
    ``n_lines`` (before cleaning) and ``removed_lines`` (zero-based line numbers) added or replaced. Text with
    no boilerplate is unchanged, so null stays null; text with every line removed becomes an empty string.
    """
    exploded = docs.select(
        document_key().alias("key"),
        (col(site) if isinstance(site, str) else site).alias("site"),
        posexplode(split(text_or_empty(), "\n")).alias("number", "line"),
    )
    exploded = exploded.withColumn("line", btrim("line", lit(whitespace))).filter(
        col("line") != ""
    )
    lines = materialize(
        exploded.withColumn("line_hash", unhex(md5("line"))).drop("line")
    )

    boilerplate_hashes = materialize(
        find_cross_site_lines(lines, min_sites, sketch_bits).select("line_hash")
    )
    removals = join_lookup(lines, boilerplate_hashes, "line_hash", "left_semi").groupBy(
        "key"
    )
    removals = removals.agg(sort_array(collect_set("number")).alias("removed"))

    text = col("row.text")
    removed = col("removed")
    cleaned = (
        pack_with_key(docs)
        .join(removals, "key", "left")
        .select(
            "row",
            when(isnull(removed), text)
            .otherwise(_remove_lines(text, removed))
            .alias("text"),
            when(text != "", size(split(text, "\n")))
            .otherwise(0)
            .cast("bigint")
            .alias("n_lines"),
            coalesce(removed, array()).alias("removed_lines"),
        )
    )
    return unpack_rows(cleaned, "text", "n_lines", "removed_lines")


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind(split(text, "\n"), join_remaining_lines)
