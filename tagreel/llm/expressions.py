"""Column expression helpers for working with arrays within a row."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal column of the given DDL type from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates expressions inside a lambda for every element, and may inline a column into a lambda.
    """
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles on each pass (Hillis and Steele, 1986). Appending element by element would be quadratic.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, i: when(
                i >= stride, combine(get(totals, i - stride), total)
            ).otherwise(total),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return bind(values, scan)
