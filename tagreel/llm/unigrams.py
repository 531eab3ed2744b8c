"""A word unigram model with add-one smoothing, used as a baseline for evaluating language models.

Each text is tokenized into words (lowercasing A-Z) followed by an end token. The word count table grows with
the corpus, so only a bounded number of the most frequent words is broadcast. This keeps most tokens and all
hot keys out of the join that looks up the remaining words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    size,
    struct,
    zeroifnull,
)

from tagreel.llm.coded_words import CodedWords, WordEncoder
from tagreel.llm.texts import SLICE_BYTES, iter_slices, text_or_empty, unpack_rows
from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import materialize

# Words never contain whitespace, so the end token can't collide with one.
END_TOKEN = b"\n"
# Broadcast limits: the maximum number of words and the maximum bytes per word.
COMMON_WORDS, COMMON_WORD_BYTES = 2**19, 32


def count_words(docs: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``word`` (UTF-8 bytes), including one ``END_TOKEN`` per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][rows]
            for batch in batches
            for rows in iter_slices(batch[0], 2 * SLICE_BYTES)
        ):
            words = CodedWords.of(pc.ascii_lower(texts))
            yield pa.record_batch(
                [words.distinct, np.bincount(words.numbers)], ["word", "count"]
            )
            yield pa.record_batch([[END_TOKEN], [len(texts)]], ["word", "count"])

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class UnigramModel:
    """A unigram model fitted on ``docs``. ``common_words`` limits the broadcast size and doesn't affect scores."""

    def __init__(self, docs: DataFrame, common_words: int = COMMON_WORDS):
        self.counts = materialize(count_words(docs))
        frequency_bucket = floor(8 * log2("count"))
        histogram = self.counts.groupBy(frequency_bucket).agg(
            F.count("*"), F.sum("count")
        )
        self.total = 0
        self.distinct = 0
        common_buckets = []
        for bucket, n_words, n_tokens in sorted(histogram.collect(), reverse=True):
            self.total, self.distinct = self.total + n_tokens, self.distinct + n_words
            if self.distinct <= common_words:
                common_buckets.append(bucket)
        is_common = frequency_bucket.isin(common_buckets) & (
            length("word") <= COMMON_WORD_BYTES
        )
        lookup = self.counts.filter(is_common | (col("word") == lit(END_TOKEN)))
        lookup = (
            lookup.select("word", _log_count().alias("log")).toArrow().combine_chunks()
        )
        self._common = docs.sparkSession.sparkContext.broadcast(lookup)

    def encoder(self) -> WordEncoder:
        """Return an encoder for ``encode_corpus`` that counts tokens, scores common words and lists the rest."""
        lookup = self._common
        end_log_count = sum(
            lookup.value.filter(pc.field("word") == END_TOKEN)["log"].to_pylist()
        )

        def encode(words: CodedWords) -> tuple:
            indices = words.places_in(lookup.value["word"])
            log_counts = np.append(lookup.value["log"], 0)[indices][words.numbers]
            lengths = np.diff(words.bounds).astype(np.int64)
            sums = np.add.reduceat(np.append(log_counts, 0), words.bounds[:-1]) * (
                lengths > 0
            )
            misses = np.flatnonzero((indices < 0)[words.numbers])
            rare = words.distinct.take(words.numbers[misses])
            return (
                lengths + 1,
                sums + end_log_count,
                pa.ListArray.from_arrays(np.searchsorted(misses, words.bounds), rare),
            )

        return WordEncoder(
            "n_tokens bigint, common_sum double, other_words array<binary>", encode
        )

    def with_scores(self, encoded: DataFrame) -> DataFrame:
        """Replace the encoder's columns with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        The score is the sum of ``log10((c + 1) / (N + V + 1))`` over all tokens, where c is the token's count,
        N (``train_tokens``) is the total token count and V is the vocabulary size. ``n_known`` counts
        in-vocabulary tokens. An empty or null text consists of just the end token.
        """
        rare_df = join_lookup(
            encoded.select("row_no", explode("other_words").alias("word")),
            self.counts,
            "word",
        )
        rare_df = rare_df.groupBy("row_no").agg(
            F.count("*").alias("n_rare"), F.sum(_log_count()).alias("rare_sum")
        )
        packed = encoded.select(
            struct("*").dropFields("common_sum", "other_words").alias("row"),
            *("row_no", "n_tokens", "common_sum"),
            (col("n_tokens") - size("other_words") - int(not self.total)).alias(
                "n_common"
            ),
        )
        log_denominator = log10(lit(self.total + self.distinct + 1))
        scores = {
            "n_known": col("n_common") + zeroifnull("n_rare"),
            "train_tokens": lit(self.total).cast("bigint"),
            "base_score": col("common_sum")
            + zeroifnull("rare_sum")
            - col("n_tokens") * log_denominator,
        }
        return unpack_rows(
            packed.join(rare_df, "row_no", "left").withColumns(scores),
            "n_tokens",
            *scores,
        )


def _log_count() -> Column:
    return log10(col("count") + 1)
