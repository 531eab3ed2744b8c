"""Advertisers' saved searches, exploded into rows that can be joined on tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    struct,
    transform,
    zeroifnull,
)

from tagreel.sources.tables import Tables

# One excluded tag outweighs any number of required tags, so a sum of weights encodes both counts.
WANTED, UNWANTED = 1, 2**32


def get_search_terms(tables: Tables) -> DataFrame:
    """Return one row per search and distinct ``tag`` in its required and excluded lists, with the list's ``weight``.

    ``wanted_tags`` is the search's number of required tags; searches without any are dropped. A set of tags
    satisfies a search if and only if their weights sum to that number.
    """

    def distinct_tags(col_name: str) -> Column:
        return array_distinct(array_compact(coalesce(col_name, array())))

    def build_terms(col_name: str, weight: int) -> Column:
        weight_col = lit(weight).cast("bigint").alias("weight")
        return transform(
            distinct_tags(col_name), lambda tag: struct(tag.alias("tag"), weight_col)
        )

    num_required_tags = array_size(distinct_tags("all_tags"))
    return tables.searches.filter(num_required_tags > 0).select(
        "search_id",
        "category",
        "area",
        zeroifnull("min_length_ms").alias("min_length_ms"),
        num_required_tags.alias("wanted_tags"),
        inline(
            concat(build_terms("all_tags", WANTED), build_terms("none_tags", UNWANTED))
        ),
    )


def satisfies_search(weight: Column) -> Column:
    """Return whether the summed ``weight`` includes all required tags and no excluded tags."""
    return weight == col("wanted_tags")


def has_all_wanted(weight: Column) -> Column:
    """Return whether the summed ``weight`` includes all required tags, ignoring excluded tags."""
    return satisfies_search(weight % UNWANTED)


def suits_search(listing: Column) -> Column:
    """Return whether the ``listing`` struct matches the search's optional ``category`` and ``area`` filters."""
    category_matches, area_matches = (
        isnull(name) | listing[name].eqNullSafe(col(name))
        for name in ("category", "area")
    )
    return category_matches & area_matches
