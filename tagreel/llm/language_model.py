"""Train the attention model on a corpus and score documents with it.

Training makes one pass over the tokens using iterative parameter mixing (McDonald, Hall and Mann, 2010).
In each round, every task trains on its partition of one portion of the corpus, Spark averages the updates, and
the next round starts from that average. Only the model is collected, and its size is bounded by the vocabulary.
"""

import copy
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tagreel.llm.attention import BATCH_WINDOWS, AttentionModel, ModelShape
from tagreel.llm.coded_words import CodedWords, WordEncoder
from tagreel.llm.sharing import broadcast_with_code
from tagreel.llm.texts import iter_slices
from tagreel.llm.vocabulary import PIECE_BPE, to_id_arrays, read_vocabulary

DEFAULT_SHAPE = ModelShape()


class LanguageModel:
    """An attention model over the subwords of a public vocabulary.

    Encode the corpus once with the model's ``encoder``; ``fit`` and ``log10_probability`` read its output column.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: str = PIECE_BPE,
        shape: ModelShape = DEFAULT_SHAPE,
        seed: int = 0,
    ):
        self._spark = spark
        self._vocabulary = read_vocabulary(vocabulary)
        self._seed = seed
        self._id_type = self._vocabulary.id_type
        # Context mainly predicts whether a word continues and with which letters. Sorting groups subwords by both.
        self._order = sorted(
            range(self._vocabulary.size), key=self._vocabulary.pieces.__getitem__
        )
        self.network = AttentionModel(
            np.zeros(self._vocabulary.size + 1), self._order, shape, seed
        )

    def encoder(self) -> WordEncoder:
        """Return an encoder for ``encode_corpus`` that packs each text's token ids into ``subwords``."""
        vocabulary_bc = broadcast_with_code(self._spark, self._vocabulary)

        def encode(words: CodedWords) -> list[list[bytes]]:
            return [
                [
                    ids.tobytes()
                    for ids in to_id_arrays(vocabulary_bc.value.encode_words(words))
                ]
            ]

        return WordEncoder("subwords binary", encode)

    def fit(
        self, encoded: DataFrame, portions: int = 5, learning_rate: float = 0.2
    ) -> "LanguageModel":
        """Train on all rows of ``doc_id`` and ``subwords``. Empty input gives a uniform token distribution.

        Each portion is as large as all previous ones combined, so tasks synchronize often early on and rarely later.
        The weights depend on the seed and on the input partitioning.
        """
        shape = self.network.shape
        self.network = AttentionModel(
            self._token_counts(encoded), self._order, shape, self._seed
        )
        weighted_means = [
            F.sum(col("change")[i] * col("steps")) / F.sum("steps")
            for i in range(shape.width)
        ]
        bucket = pmod(xxhash64(lit(self._seed), "doc_id"), 2 ** (portions - 1))
        for start, stop in pairwise([0, *(2**portion for portion in range(portions))]):
            network_bc = broadcast_with_code(self._spark, self.network)
            updates = _compute_local_updates(
                encoded.filter((bucket >= start) & (bucket < stop)),
                network_bc,
                self._id_type,
                learning_rate,
            )
            for row, *delta in updates.groupBy("row").agg(*weighted_means).collect():
                self.network.weights[row] += delta
            network_bc.destroy()
        return self

    def log10_probability(self, subwords: Column | str = "subwords") -> Column:
        """Return the base-10 log-probability of a text, scoring each subword and the end-of-text token once."""
        network_bc = broadcast_with_code(self._spark, self.network)
        id_type = self._id_type

        @arrow_udf("double")
        def log10_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in _unpack_token_ids(batches, id_type):
                windows, offsets = network_bc.value.windows(sequences)
                log_probs = [
                    network_bc.value.log2_probabilities(batch).sum(axis=1)
                    for batch in _iter_batches(windows)
                ]
                yield pa.array(
                    np.add.reduceat(np.concatenate(log_probs), offsets) * math.log10(2)
                )

        return log10_probabilities(subwords)

    def _token_counts(self, encoded: DataFrame) -> np.ndarray:
        id_type, eos_id = self._id_type, self.network.end

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(eos_id + 1, np.int64)
            for sequences in _unpack_token_ids(
                (batch[0] for batch in batches), id_type
            ):
                counts += np.bincount(np.concatenate(sequences), minlength=eos_id + 1)
                counts[eos_id] += len(sequences)
            yield pa.record_batch(
                [np.flatnonzero(counts), counts[counts > 0]], ["token", "count"]
            )

        totals = np.zeros(eos_id + 1, np.int64)
        partial_counts = encoded.select("subwords").mapInArrow(
            count_tokens, "token bigint, count bigint"
        )
        for token, total in partial_counts.groupBy("token").sum("count").collect():
            totals[token] = total
        return totals


def _compute_local_updates(
    encoded: DataFrame, network_bc: Broadcast, id_type: np.dtype, learning_rate: float
) -> DataFrame:
    """Run Adagrad per partition and return the ``change`` and number of ``steps`` for each updated weight ``row``."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = copy.copy(network_bc.value)
        network.weights = network.weights.copy()
        rates = learning_rate * network.step_sizes()
        sum_sq_grads = np.ones(len(network.weights), np.float32)
        steps = np.zeros(len(network.weights), np.int64)
        for sequences in _unpack_token_ids((batch[0] for batch in batches), id_type):
            windows, _ = network.windows(sequences)
            for batch in _iter_batches(
                np.random.default_rng(len(windows)).permutation(len(windows))
            ):
                rows, grads = network.gradient(windows.take(batch, axis=0))
                sum_sq_grads[rows] = row_sum_sq = (
                    sum_sq_grads[rows] + np.vecdot(grads, grads) / network.shape.width
                )
                grads *= (rates[rows] / np.sqrt(row_sum_sq))[:, None]
                network.weights[rows] = network.weights.take(rows, axis=0) - grads
                steps[rows] += 1
        rows = np.flatnonzero(steps)
        deltas = (network.weights - network_bc.value.weights)[rows].ravel()
        row_deltas = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * network.shape.width, deltas
        )
        yield pa.record_batch(
            [rows, steps[rows], row_deltas], ["row", "steps", "change"]
        )

    return encoded.select("subwords").mapInArrow(
        train, "row bigint, steps bigint, change array<float>"
    )


def _unpack_token_ids(
    columns: Iterator[pa.Array], id_type: np.dtype
) -> Iterator[list[np.ndarray]]:
    for packed in columns:
        for row_slice in iter_slices(packed):
            yield [np.frombuffer(ids, id_type) for ids in packed[row_slice].to_pylist()]


def _iter_batches(windows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        windows[start : start + BATCH_WINDOWS]
        for start in range(0, len(windows), BATCH_WINDOWS)
    )
