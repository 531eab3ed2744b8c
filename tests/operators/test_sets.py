"""Tests for set and vector search operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tagreel.operators.neighbours import nearest_by_cosine
from tagreel.operators.recommending import recommend
from tagreel.operators.sets import find_frequent_itemsets, find_similar_sets
from tests.support import listed


def test_similar_sets(spark):
    rng, sets = random.Random(1), []
    for _ in range(25):
        base_items = rng.sample(range(200), 20)
        sets += [
            set(base_items[num_dropped:])
            for num_dropped in rng.choices([0, 0, 1, 2, 4, 5, 9], k=5)
        ]
    sets_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "id bigint, items array<bigint>"
    )
    assert listed(
        find_similar_sets(sets_df, 0.8, tile_size=2), "id_a", "id_b", "shared"
    ) == [
        (id_a, id_b, len(a & b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= 0.8
    ]


def test_frequent_itemsets(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(60)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item string"), ["basket"], "item", 8, 4
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    assert listed(result_df) == sorted(
        (itemset, count) for itemset, count in counts.items() if count >= 8
    )


@pytest.mark.parametrize(("tile_baskets", "tile_items"), [(2, 3), (1000, 1000)])
def test_recommendations_are_independent_of_tile_size(spark, tile_baskets, tile_items):
    rng, items = random.Random(4), range(-2, 10)
    popularity = {item: rng.randint(1, 3) for item in items}
    weights = {
        (a, b): float(rng.randint(1, 3))
        for a in items
        for b in items
        if a == b or rng.random() < 0.4
    }
    baskets = [sorted(rng.sample(items, size)) for size in (1, 1, 2, 3, 5, 10, 12)] + [
        [3, 99]
    ]
    edges = [(a, b, weight, popularity[b]) for (a, b), weight in weights.items()]
    result_df = recommend(
        spark.createDataFrame(
            list(enumerate(baskets)), "basket int, items array<bigint>"
        ),
        "basket",
        spark.createDataFrame(
            edges, "voter bigint, item bigint, weight double, popularity bigint"
        ),
        places=4,
        tile_baskets=tile_baskets,
        tile_items=tile_items,
    )
    expected = []
    for basket_id, basket in enumerate(baskets):
        scores = {
            item: sum(weights.get((src, item), 0) for src in basket)
            for item in items
            if item not in basket
        }
        ranked = sorted(
            (-score, -popularity[item], item) for item, score in scores.items()
        )
        expected += [
            (basket_id, rank, item, scores[item])
            for rank, (*_, item) in enumerate(ranked[:4], 1)
        ]
    assert listed(result_df, "basket", "place", "item", "score") == expected


def test_nearest_neighbours_across_tiles(spark):
    vectors = np.random.default_rng(3).normal(size=(40, 5))
    names = [f"{i:02}" for i in range(len(vectors))]
    df = spark.createDataFrame(
        list(zip(names, vectors.tolist(), strict=True)),
        "name string, vector array<double>",
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:4]
    assert listed(
        nearest_by_cosine(df, places=3, tile_size=3), "name", "place", "other"
    ) == [
        (names[i], rank, names[j])
        for i, neighbours in enumerate(nearest)
        for rank, j in enumerate(neighbours, 1)
    ]
