"""Match each interval to the candidate with the largest overlap, without enumerating all overlapping pairs.

On a dense timeline the number of overlapping pairs grows quadratically, but each row needs only one match.
With candidates sorted by start time, the best match is one of three, each found in logarithmic time:

- of those that start at or before the interval's start, the one that extends furthest into it;
- of those that start later, the first that extends to the interval's end;
- of those in between, which are all contained in the interval, the longest.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tagreel.functions.times import MINUTE_MS
from tagreel.operators.blocks import BLOCK, explode_into_blocks

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_best_overlap(
    intervals: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    label_col: str,
    block_ms: int = MINUTE_MS,
) -> DataFrame:
    """Add a ``best`` struct with the ``overlap_ms``, ``begin_ms`` and label of the candidate that overlaps most.

    Touching intervals match; unmatched intervals get null. Ties are broken by latest start, then smallest label.
    Both inputs must contain distinct rows of the keys, the numeric ``label_col``, ``begin_ms`` and ``end_ms``.
    """
    group_cols = [*keys, BLOCK]
    value_cols = [label_col, "begin_ms", "end_ms"]
    query_rows = intervals.select(*keys, *value_cols, lit(False).alias("is_candidate"))
    candidate_rows = candidates.select(*keys, *value_cols, lit(True))
    sorted_rows = (
        explode_into_blocks(query_rows.union(candidate_rows), block_ms)
        .repartition(*group_cols)
        .sortWithinPartitions(
            *group_cols, "begin_ms", desc("is_candidate"), desc(label_col)
        )
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, group_cols):
            begins, ends, is_candidate = (
                np.asarray(batch[name])
                for name in ("begin_ms", "end_ms", "is_candidate")
            )
            if not is_candidate.all():
                best_idx = find_best_candidates(
                    _assign_run_ids(*(batch[name] for name in group_cols)),
                    begins,
                    ends,
                    is_candidate,
                )
                matches = (
                    batch.select(value_cols)
                    .to_struct_array()
                    .take(pa.array(best_idx, mask=best_idx < 0))
                )
                yield batch.filter(~is_candidate).select(
                    [*keys, *value_cols]
                ).append_column("found", matches)

    matched_schema = sorted_rows.select(
        *keys, *value_cols, struct(*value_cols).alias("found")
    ).schema.toNullable()
    block_matches = sorted_rows.mapInArrow(match_batches, matched_schema)
    overlap = least("end_ms", "found.end_ms") - greatest("begin_ms", "found.begin_ms")
    rank_key = when(
        isnotnull("found"), struct(overlap, "found.begin_ms", -col("found")[label_col])
    )
    best = max_by(
        struct(overlap.alias("overlap_ms"), "found.begin_ms", f"found.{label_col}"),
        rank_key,
    )
    return block_matches.groupBy(*keys, *value_cols).agg(best.alias("best"))


def find_best_candidates(
    group_ids: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """For each non-candidate row, return the index of the best candidate in its group, or -1 if none matches.

    Rows must be sorted by group and start time, candidates first. Ties go to the later candidate.
    """
    query_idx = np.flatnonzero(~is_candidate)
    candidate_idx = np.flatnonzero(is_candidate)
    if not len(candidate_idx):
        return np.full(len(query_idx), -1)
    group_start, group_stop = (
        np.searchsorted(group_ids[candidate_idx], group_ids[query_idx], side)
        for side in ("left", "right")
    )
    first_after = np.searchsorted(candidate_idx, query_idx)
    query_ends = ends[query_idx]
    by_end = RangeMaxSparseTable(ends[candidate_idx])
    by_length = RangeMaxSparseTable((ends - begins)[candidate_idx])
    run_ids = _assign_run_ids(group_ids[candidate_idx], begins[candidate_idx])

    first_covering_end = np.minimum(
        by_end.first_reaching(query_ends, first_after), group_stop
    )
    best_per_case = [
        by_end.last_reaching(
            np.minimum(by_end.between(group_start, first_after), query_ends),
            first_after,
        ),
        by_end.last_reaching(
            query_ends,
            np.searchsorted(
                run_ids, run_ids.take(first_covering_end, mode="clip"), "right"
            ),
        ),
        by_length.last_reaching(
            by_length.between(first_after, first_covering_end), first_covering_end
        ),
    ]
    # If a case has no candidate, its search returns another one. This is safe because actual overlaps are compared.
    row_idx = candidate_idx.take(best_per_case, mode="clip")
    overlaps = np.minimum(ends[row_idx], query_ends) - np.maximum(
        begins[row_idx], begins[query_idx]
    )
    overlaps = np.where(group_ids[row_idx] == group_ids[query_idx], overlaps, -1)
    return np.where(
        (overlaps == overlaps.max(axis=0)) & (overlaps >= 0), row_idx, -1
    ).max(axis=0)


class RangeMaxSparseTable:
    """Sparse table for vectorized range maximum queries, built from the maxima of power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        self.widths = 2 ** np.arange(len(values).bit_length())
        self.maxima = np.tile(values, (len(self.widths), 1))
        for level, width in enumerate(self.widths[:-1]):
            previous = self.maxima[level]
            self.maxima[level + 1] = np.append(
                np.maximum(previous[:-width], previous[width:]), previous[-width:]
            )

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum in ``[start, stop)``, or an arbitrary value if the range is empty."""
        level = np.maximum(np.searchsorted(self.widths, stop - start, "right") - 1, 0)
        return np.maximum(
            self._from(start, level), self._from(stop - self.widths[level], level)
        )

    def first_reaching(self, threshold: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the first index at or after ``start`` with a value >= ``threshold``, or an index past the end if none."""
        for level in reversed(range(len(self.widths))):
            start = np.where(
                self._from(start, level) < threshold, start + self.widths[level], start
            )
        return start

    def last_reaching(self, threshold: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the last index before ``stop`` with a value >= ``threshold``, or -1 if none."""
        for level in reversed(range(len(self.widths))):
            start = stop - self.widths[level]
            stop = np.where(
                (start >= 0) & (self._from(start, level) < threshold), start, stop
            )
        return stop - 1

    def _from(self, start: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        return self.maxima[level, np.clip(start, 0, self.maxima.shape[1] - 1)]


def _assign_run_ids(*columns: pa.Array | np.ndarray) -> np.ndarray:
    """Assign a sequential id to each run of consecutive rows that are equal in all columns."""
    changes = [values[1:] != values[:-1] for values in map(np.asarray, columns)]
    return np.append(0, np.any(changes, axis=0).cumsum())


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group is split across batches."""
    pending = []
    for batch in batches:
        group_ids = _assign_run_ids(*(batch[name] for name in group_cols))
        if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
