"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tagreel.llm import near_duplicates
from tagreel.llm.components import label_connected_components
from tagreel.llm.minmax_hashing import MinMaxHasher, hash_shingles
from tagreel.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tagreel.session import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_random_text,
    make_ngrams,
    split_words,
)
from tests.support import listed


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts by lightly editing earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(3)
    texts = [make_random_text(seed, 70) for seed in range(12)]
    for _ in range(300):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(6), rng))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        "a b c d e f",
        "x x x",
        "x x",
    ]
    rng.shuffle(texts)
    return texts


def brute_force_clusters(texts: list[str | None], width: int) -> list[tuple]:
    word_lists = [split_words(lower(text)) for text in texts]
    shingle_sets = [
        set(make_ngrams(words, min(width, len(words)))) if words else set()
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, no_broadcasts, width):
    clusters_df = duplicate_classes(
        documents(spark, make_near_duplicate_texts()), shingle_words=width
    ).drop("key")
    assert listed(clusters_df) == brute_force_clusters(
        make_near_duplicate_texts(), width
    )


def test_clusters_match_brute_force_with_single_lsh_bucket(spark, monkeypatch):
    class SingleBucketHasher(MinMaxHasher):
        def buckets(self, shingles):
            return [0]

    monkeypatch.setattr(near_duplicates, "MinMaxHasher", SingleBucketHasher)
    clusters_df = duplicate_classes(
        documents(spark, make_near_duplicate_texts()), shingle_words=2
    ).drop("key")
    assert listed(clusters_df) == brute_force_clusters(make_near_duplicate_texts(), 2)


def test_comparison_count_scales_linearly_with_group_size(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_confirm = near_duplicates._confirmed
    near_duplicate_texts = [
        apply_random_edits(make_random_text(0, 200), 2, rng) for _ in range(1500)
    ]
    shared_prefix_texts = [
        f"{make_random_text(1, 160)} {apply_random_edits(make_random_text(seed, 30), 90, rng)}"
        for seed in range(1500)
    ]

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    clusters_df = duplicate_classes(
        documents(spark, near_duplicate_texts + shared_prefix_texts), shingle_words=2
    )
    assert listed(clusters_df.filter("kept"), "doc_id") == [0, *range(1500, 3000)]
    assert sum(pair_counts) < 10 * 3000


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    shingles_a = hash_shingles(b"a b c", 1)
    shingles_b = hash_shingles(b"b c d", 1)
    hashers = [MinMaxHasher(bands=2, rows=8, seed=seed) for seed in range(3000)]
    estimates = [
        (hasher.signature(shingles_a) == hasher.signature(shingles_b)).mean()
        for hasher in hashers
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 16)


def test_labels_path_and_star_components_across_small_arrow_batches(spark):
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(200, 400)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        labels_df = label_connected_components(
            spark.createDataFrame(edges, "src bigint, dst bigint").repartition(4)
        )
    assert dict(labels_df.collect()) == {
        node: 0 if node <= 150 else 200 for edge in edges for node in edge
    }


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_random_text(0, 100)
    other_text = make_random_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, None),
    ]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], DOCUMENT_SCHEMA)
    assert listed(drop_near_duplicates(docs), "doc_id", "text") == [
        (5, text),
        (8, None),
        (9, None),
        (None, other_text),
    ]
