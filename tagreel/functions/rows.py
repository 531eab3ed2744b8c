"""Expressions for selecting, labelling and repeating rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)


def nulls_last_sort_key(*col_names: str) -> Column:
    """Build a struct that sorts by the given columns in order, nulls last.

    Its minimum is a group's first row. Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    return struct(
        *(
            field
            for name in col_names
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def repeat_row(count: Column) -> Column:
    """Return a generator expression that emits each row ``count`` times."""
    return explode(array_repeat(lit(True), count.cast("int")))
