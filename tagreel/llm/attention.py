"""A small causal self-attention language model in NumPy, cheap enough to train on a full corpus.

A single head attends over the embeddings in a window, using a causal mask with a recency bias (ALiBi; Press,
Smith and Lewis, 2022). Its output reweights the corpus's unigram frequencies per token class (Goodman,
2001), which gives a normalized distribution without a softmax over the whole vocabulary. Both softmaxes
use base 2, which is faster and only rescales the weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BATCH_WINDOWS = 128
# Clip attention scores to this magnitude to avoid overflow when exponentiating.
SCORE_LIMIT = 30


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Of a window's ``window`` positions, the last ``stride`` predict; the rest overlap the previous window.

    ``width`` is the embedding dimension. Tokens are binned into ``classes`` of roughly equal total frequency.
    """

    width: int = 16
    window: int = 24
    stride: int = 16
    classes: int = 64

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be positive and no longer than the window."
            )


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    tilts: np.ndarray
    totals: np.ndarray


class AttentionModel:
    """Language model over a vocabulary with the given token ``counts``. The last ID is the end-of-text token.

    All weights are stacked in one matrix: the embeddings, then the query, value and output projections. An
    untrained model predicts the smoothed unigram frequencies. Context only affects class probabilities. Classes
    are contiguous slices of ``order``, which lists all IDs except end-of-text so that similarly used tokens are adjacent.
    """

    def __init__(
        self, counts: np.ndarray, order: Sequence[int], shape: ModelShape, seed: int = 0
    ):
        self.shape = shape
        self.end = len(counts) - 1
        self._pad = len(counts)
        frequencies = (counts + 1) / (counts + 1).sum()
        class_ids = _bin_by_equal_frequency(
            frequencies, np.append(order, self.end), shape.classes
        )
        self._class_priors = np.bincount(class_ids, frequencies).astype(np.float32)
        self._class_of = np.append(class_ids, 0)
        self._log_frequencies = np.append(np.log2(frequencies), 0)

        self._overlap = shape.window - shape.stride
        distances = np.arange(self._overlap, shape.window)[:, None] - np.arange(
            shape.window
        )
        self._mask = np.where(
            distances >= 0, np.exp(-8 * distances / shape.window), 0
        ).astype(np.float32)

        input_weights = np.random.default_rng(seed).normal(
            0, 0.1, (self._pad + 1 + 2 * shape.width, shape.width)
        )
        self.weights = np.vstack(
            [input_weights, np.zeros((len(self._class_priors), shape.width))],
            dtype=np.float32,
        )

    def windows(self, sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Split token sequences into sliding windows so that every token, including end-of-text, is predicted once.

        Returns the windows as rows, each with one extra ID for the last target, and each sequence's first window index.
        """
        stride = self.shape.stride
        prefix = np.array([self._pad] * self._overlap + [self.end], np.int32)
        suffix = np.array([self.end] + [self._pad] * stride, np.int32)
        stream = np.concatenate(
            [part for ids in sequences for part in (prefix, ids, suffix)]
        )
        lengths = np.fromiter(map(len, sequences), np.int64)
        n_windows = lengths // stride + 1
        sizes = len(prefix) + lengths + len(suffix)
        offsets = n_windows.cumsum() - n_windows
        starts = np.repeat(
            sizes.cumsum() - sizes - stride * offsets, n_windows
        ) + stride * np.arange(n_windows.sum())
        return sliding_window_view(stream, self.shape.window + 1)[starts], offsets

    def log2_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the base-2 log probability of each target token, or 0 for padding."""
        targets = windows[:, self._overlap + 1 :].ravel()
        state = self._forward(windows[:, :-1])
        exp_logits = state.tilts.take(self._cells(self._class_of.take(targets)))
        log_probs = self._log_frequencies.take(targets) + np.log2(
            exp_logits / state.totals
        )
        return (log_probs * (targets != self._pad)).reshape(len(windows), -1)

    def gradient(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the cross-entropy loss in bits, as weight row indices and their gradients."""
        inputs = windows[:, :-1]
        targets = windows[:, self._overlap + 1 :].ravel()
        w_query, w_value, w_output = self._matrices()
        state = self._forward(inputs)

        # The gradient of a class logit is prior * error / total. Scaling the smaller operands saves two passes.
        errors = state.tilts
        class_ids = self._class_of.take(targets)
        priors = self._class_priors[:, None]
        errors.ravel()[self._cells(class_ids)] -= (
            state.totals / self._class_priors[class_ids]
        )
        scale = np.repeat(
            (targets != self._pad) / state.totals, self.shape.width
        ).reshape(state.hidden.shape)
        scaled_hidden = state.hidden * scale
        d_output = priors * _sum_outer_products(
            errors, scaled_hidden, self.shape.stride
        )
        d_preact = (
            errors.reshape(self.shape.stride, len(windows), -1) @ (priors * w_output)
        ).reshape(scale.shape)
        d_preact *= scale - scaled_hidden * state.hidden

        d_context = (d_preact @ w_value.T.copy()).reshape(state.queries.shape)
        d_exponents = d_context * math.log(2)
        d_scores = d_exponents @ state.keys
        d_scores -= np.einsum(
            "bsd,bsd->bs", d_exponents, state.mixed.reshape(d_context.shape)
        )[..., None]
        d_scores *= state.attention
        d_queries = (d_scores @ state.embedded).reshape(d_preact.shape)
        d_embedded = state.attention.mT @ d_context
        d_embedded += d_scores.mT @ state.queries
        d_embedded[:, self._overlap :] += (
            d_preact + d_queries @ w_query.T.copy()
        ).reshape(d_context.shape)

        tokens, d_tokens = _sum_by_token(
            inputs.ravel(), d_embedded.reshape(inputs.size, -1)
        )
        row_indices = np.concatenate(
            [tokens, np.arange(self._pad + 1, len(self.weights))]
        )
        return row_indices, np.vstack(
            [d_tokens, state.own.T @ d_queries, state.mixed.T @ d_preact, d_output]
        )

    def step_sizes(self) -> np.ndarray:
        """Return per-row learning rate multipliers, reduced for the query and value matrices as all tokens share them."""
        multipliers = np.ones(len(self.weights), np.float32)
        multipliers[self._pad + 1 :][: 2 * self.shape.width] = 0.1
        return multipliers

    def _forward(self, inputs: np.ndarray) -> _Activations:
        w_query, w_value, w_output = self._matrices()
        embedded = self.weights.take(inputs, axis=0)
        residual = embedded[:, self._overlap :].reshape(-1, self.shape.width)
        queries = (residual @ w_query).reshape(len(inputs), self.shape.stride, -1)

        keys = embedded.mT.copy()
        attention = queries @ keys
        np.exp2(attention.clip(-SCORE_LIMIT, SCORE_LIMIT, out=attention), out=attention)
        attention *= self._mask
        padded_rows = np.flatnonzero(inputs[:, 0] == self._pad)
        attention[padded_rows] *= inputs[padded_rows, None, :] != self._pad
        row_sums = attention.reshape(len(residual), -1) @ np.ones(
            self.shape.window, attention.dtype
        )
        attention *= (1 / row_sums).reshape(len(inputs), -1, 1)

        context = (attention @ embedded).reshape(residual.shape)
        hidden = np.tanh(residual + context @ w_value)
        scores = (hidden.reshape(queries.shape) @ w_output.T.copy()).reshape(
            len(residual), -1
        )
        np.exp2(scores, out=scores)
        return _Activations(
            embedded,
            keys,
            residual,
            queries,
            attention,
            context,
            hidden,
            scores,
            scores @ self._class_priors,
        )

    def _matrices(self) -> list[np.ndarray]:
        projections = self.weights[self._pad + 1 :]
        width = self.shape.width
        return [
            projections[:width],
            projections[width : 2 * width],
            projections[2 * width :],
        ]

    def _cells(self, class_ids: np.ndarray) -> np.ndarray:
        """Return the flat index of each token's class in a (tokens, classes) array."""
        return (
            np.arange(
                0, len(class_ids) * len(self._class_priors), len(self._class_priors)
            )
            + class_ids
        )


def _bin_by_equal_frequency(
    frequencies: np.ndarray, order: np.ndarray, n_classes: int
) -> np.ndarray:
    """Bin the tokens in the given order, giving each class an equal share of the remaining probability mass."""
    cumulative = np.concatenate([[0], np.cumsum(frequencies[order])])
    class_ids = np.empty(len(order), np.int64)
    start = 0
    for class_id in range(n_classes):
        if start < len(order):
            class_ids[order[start:]] = class_id
            bin_edge = cumulative[start] + (cumulative[-1] - cumulative[start]) / (
                n_classes - class_id
            )
            start = max(np.searchsorted(cumulative, bin_edge, "right") - 1, start + 1)
    return class_ids


def _sum_by_token(
    tokens: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens and the sum of the vectors for each."""
    # Packing each token and its index into one integer and sorting is faster than argsort.
    packed = np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens)))
    tokens = packed >> 32
    vectors = vectors.take(packed & 0xFFFFFFFF, axis=0)
    group_starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    # reduceat sums one column at a time; viewing column pairs as complex numbers sums two at once.
    paired = (
        vectors
        if vectors.shape[1] % 2
        else vectors.view(np.result_type(vectors, np.complex64))
    )
    return tokens[group_starts], np.add.reduceat(paired, group_starts).view(
        vectors.dtype
    )


def _sum_outer_products(
    left: np.ndarray, right: np.ndarray, n_chunks: int
) -> np.ndarray:
    """Compute ``left.T @ right`` in chunks, since BLAS multiplies small matrices without copying them first."""
    return (
        left.reshape(n_chunks, -1, left.shape[1]).mT
        @ right.reshape(n_chunks, -1, right.shape[1])
    ).sum(axis=0)
