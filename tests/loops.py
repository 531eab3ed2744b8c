"""In-memory reference implementations for testing the distributed interval and graph operators."""

import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

Interval = tuple[int, int]
INTERVAL_SCHEMA = "key int, begin_ms bigint, end_ms bigint"


def random_timelines(seed: int, timelines: int = 60) -> dict[int, list[Interval]]:
    """Generate short timelines with many ties and adjacent, zero-length, duplicate and nested intervals."""
    rng = random.Random(seed)

    def make_interval() -> Interval:
        begin = rng.randrange(80)
        return begin, begin + rng.choice([0, 0, 1, 1, 2, 3, 5, 8, 40])

    return {
        key: [make_interval() for _ in range(rng.randint(1, 25))]
        for key in range(timelines)
    }


def as_rows(timelines: Mapping[int, Iterable[tuple]]) -> list[tuple]:
    """Flatten timelines into sorted (key, *entry) rows."""
    return sorted(
        (key, *entry) for key, entries in timelines.items() for entry in entries
    )


def reference_merge(
    intervals: Iterable[Interval], end_rule: str = "max"
) -> list[Interval]:
    """Merge overlapping or adjacent intervals in sorted order, using the maximum or last end per `end_rule`."""
    merged = []
    for begin, end in sorted(intervals):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (
                merged[-1][0],
                max(end, merged[-1][1]) if end_rule == "max" else end,
            )
        else:
            merged.append((begin, end))
    return merged


def first_fit(intervals: Iterable[Interval], min_gap: int) -> list[Interval]:
    """Greedily select intervals at least `min_gap` apart, ordered by start and then longest first."""
    selected = []
    for begin, end in sorted(
        intervals, key=lambda interval: (interval[0], -interval[1])
    ):
        if not selected or begin >= selected[-1][1] + min_gap:
            selected.append((begin, end))
    return selected


def best_schedule(intervals: Iterable[Interval], min_gap: int) -> tuple[int, int]:
    """Return the maximum total length of intervals at least `min_gap` apart and the minimum count to achieve it."""
    best_by_last_interval = {}
    for begin, end in sorted(intervals):
        compatible_scores = [
            score
            for (_, prev_end), score in best_by_last_interval.items()
            if prev_end + min_gap <= begin
        ]
        total_length, neg_count = max([(0, 0), *compatible_scores])
        best_by_last_interval[begin, end] = (total_length + end - begin, neg_count - 1)
    total_length, neg_count = max([(0, 0), *best_by_last_interval.values()])
    return total_length, -neg_count


def exact_page_rank(edges: Sequence[tuple]) -> dict:
    """Compute the weighted PageRank of an undirected graph by solving its linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0), teleport
    )
    return dict(zip(nodes, scores, strict=True))


def modularity(edges: Sequence[tuple], labels: Mapping) -> float:
    """Return the fraction of edge weight within communities minus the fraction expected by chance."""
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )
