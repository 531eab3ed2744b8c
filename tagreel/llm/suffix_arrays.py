"""A suffix array over one shard's word ids, with vectorized multi-pattern search."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

# Sentinel id that terminates every sequence. Matches never span it.
SEPARATOR_ID = 0


class Matches(NamedTuple):
    """Query suffixes whose first ``length`` words match, each with its suffix array range ``[low, high)``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, selector: np.ndarray) -> "Matches":
        """Return the matches selected by a boolean mask or an index array."""
        return Matches(
            self.length,
            self.suffixes[selector],
            self.low[selector],
            self.high[selector],
        )


class SuffixArray:
    """The start positions of all suffixes of an id sequence, sorted lexicographically up to the first separator."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def search(self, query_ids: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of ``query_ids``, yielding the remaining matches at each prefix length."""
        suffixes = np.flatnonzero(query_ids != SEPARATOR_ID)
        matches = Matches(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(self.order)),
        )
        for depth in count():
            targets = query_ids[matches.suffixes + depth]
            low = self._first_at_least(targets, depth, matches.low, matches.high)
            high = self._first_at_least(targets + 1, depth, low, matches.high)
            matches = Matches(depth + 1, matches.suffixes, low, high).only(
                (low < high) & (targets != SEPARATOR_ID)
            )
            if not matches.suffixes.size:
                return
            yield matches

    def places(self, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct start positions of the matches, and the index of the first match at each position."""
        first_indices = np.unique(matches.low, return_index=True)[1]
        sizes = matches.high[first_indices] - matches.low[first_indices]
        indices = np.arange(sizes.sum()) + np.repeat(
            matches.high[first_indices] - np.cumsum(sizes), sizes
        )
        return self.order[indices], np.repeat(first_indices, sizes)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound at offset ``depth``, in a range of suffixes sharing a prefix that long."""
        low, high = low.copy(), high.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            below = self.words[self.order[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007)."""
    order = np.argsort(words)
    indices = np.arange(len(words))
    rank = np.empty(len(words), np.int64)
    is_group_start = (np.diff(words[order], prepend=-1) != 0) | (
        words[order] == SEPARATOR_ID
    )
    for iteration in count():
        rank[order[indices]] = np.maximum.accumulate(indices * is_group_start)
        indices = indices[~(is_group_start & np.append(is_group_start[1:], True))]
        if not indices.size:
            return order
        tied = order[indices]
        keys = rank[tied] * len(words) + rank[tied + 2**iteration]
        key_order = np.argsort(keys)
        order[indices] = tied[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
