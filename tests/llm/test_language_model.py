"""Tests that the attention model is normalized, causal and learns from context, and that unigram scores are exact."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tagreel.llm.attention import AttentionModel, ModelShape
from tagreel.llm.coded_words import encode_corpus
from tagreel.llm.language_model import LanguageModel
from tagreel.llm.unigrams import UnigramModel
from tagreel.llm.vocabulary import PIECE_BPE, WORD_BPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_by_doc_id,
    lower,
    make_random_text,
    split_words,
)

VOCAB_SIZE = 9


@pytest.fixture(
    params=[ModelShape(4, 5, 3, 4), ModelShape(3, 7, 2, 20), ModelShape(2, 4, 4, 2)]
)
def network(request) -> AttentionModel:
    network = AttentionModel(
        np.arange(VOCAB_SIZE + 1) ** 2, range(VOCAB_SIZE)[::-1], request.param
    )
    network.weights = np.random.default_rng(0).normal(0, 0.7, network.weights.shape)
    return network


def token_log_probs(network: AttentionModel, token_ids: list[int]) -> np.ndarray:
    return network.log2_probabilities(
        network.windows([np.array(token_ids, np.int32)])[0]
    ).ravel()


@pytest.mark.parametrize("length", [0, 1, 2, 3, 11, 12])
def test_each_token_and_eos_are_scored_once(network, length):
    assert np.flatnonzero(token_log_probs(network, [1] * length)).tolist() == list(
        range(length + 1)
    )


@pytest.mark.parametrize("prefix", [[], [3], [1, 2, 3, 4, 5, 6, 7]])
def test_next_token_distribution_is_normalized_and_causal(network, prefix):
    log_probs = [
        token_log_probs(network, [*prefix, token, 8 - token % 9])
        for token in range(VOCAB_SIZE + 1)
    ]
    assert sum(2 ** scores[len(prefix)] for scores in log_probs) == pytest.approx(1)
    assert all(
        np.allclose(scores[: len(prefix)], log_probs[0][: len(prefix)])
        for scores in log_probs
    )


def test_context_carries_over_between_overlapping_windows(network):
    boundary = 2 * network.shape.stride
    score_a, score_b = (
        token_log_probs(network, [token] * (boundary - 1) + [5, 6])[boundary]
        for token in (1, 2)
    )
    assert (score_a != score_b) == (network.shape.window > network.shape.stride)


def test_gradient_matches_finite_differences(network):
    windows, _ = network.windows(
        [np.array([1, 5, 5, 2, 8, 0, 3, 1]), np.array([], int), np.array([7])]
    )
    row_indices, gradients = network.gradient(windows)
    actual, expected = np.zeros((2, *network.weights.shape))
    actual[row_indices] = gradients
    for index in np.ndindex(network.weights.shape):
        for epsilon in (1e-6, -1e-6):
            network.weights[index] += epsilon
            expected[index] -= network.log2_probabilities(windows).sum() / (2 * epsilon)
            network.weights[index] -= epsilon
    assert np.allclose(actual, expected, atol=1e-5)


def test_training_learns_dependencies_beyond_previous_token(spark):
    foods = {"cat": "milk", "dog": "bone", "bird": "seed", "horse": "hay"}

    def make_text(seed: int, is_consistent: bool) -> str:
        rng = random.Random(seed)
        pairs = [
            (animal, rng.choice(list(foods)))
            for animal in rng.choices(list(foods), k=150)
        ]
        return " ".join(
            f"{animal} wants some {foods[animal if is_consistent else other]}"
            for animal, other in pairs
        )

    model = LanguageModel(spark)
    texts = [
        make_text(-1, True),
        make_text(-1, False),
        *(make_text(seed, True) for seed in range(2, 1500)),
    ]
    encoded = encode_corpus(documents(spark, texts), model.encoder())
    model.fit(encoded.filter("doc_id >= 2"))
    consistent, randomized = sort_by_doc_id(
        encoded.filter("doc_id < 2").withColumn("score", model.log10_probability())
    )
    # Only the animal is random; it determines the food. A bigram model would have to guess the food as well.
    assert 1 < consistent.score / (150 * math.log10(1 / 4)) < 1.3
    assert randomized.score < 2 * consistent.score
    all_scores = sort_by_doc_id(
        encoded.withColumn("score", model.log10_probability()).select("doc_id", "score")
    )
    assert all_scores[0].score == pytest.approx(consistent.score)


@pytest.mark.parametrize("vocabulary", [PIECE_BPE, WORD_BPE])
def test_untrained_model_assigns_uniform_subword_probabilities(spark, vocabulary):
    model = LanguageModel(spark, vocabulary)
    encoded = encode_corpus(documents(spark, [None, "the cat"]), model.encoder())
    scores = [
        row.score
        for row in sort_by_doc_id(
            encoded.withColumn("score", model.log10_probability())
        )
    ]
    assert scores == pytest.approx(
        [-num_tokens * math.log10(model.network.end + 1) for num_tokens in (1, 3)]
    )


@pytest.mark.parametrize("common_words", [0, 100, 10**6])
def test_unigram_scores_match_reference_implementation(
    spark, no_broadcasts, common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(seed, seed)} The THE only{seed} {'long' * 20}"
            for seed in range(60)
        ),
    ]
    tokenized_docs = [[*split_words(lower(text)), None] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[:50] for token in tokens)
    docs = documents(spark, texts)
    model = UnigramModel(docs.filter("doc_id < 50"), common_words)
    rows = sort_by_doc_id(model.with_scores(encode_corpus(docs, model.encoder())))
    for row, tokens in zip(rows, tokenized_docs, strict=True):
        num_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            counts.total(),
        )
        probabilities = (
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, probabilities)))
