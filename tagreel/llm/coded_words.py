"""Dictionary-encode the words of each slice so that each distinct word is processed only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tagreel.llm.texts import with_slice_results
from tagreel.sources.storage import materialize


class CodedWords(NamedTuple):
    """Dictionary-encoded words: the dictionary (``distinct``), indices (``numbers``) and text offsets (``bounds``)."""

    distinct: pa.BinaryArray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "CodedWords":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )

    def places_in(self, vocabulary: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the index of each distinct word in ``vocabulary``, or -1 if it is missing.

        The hash table is built on the distinct words, which are expected to be the smaller side.
        """
        indices = np.full(len(self.distinct) + 1, -1, np.int32)
        indices[pc.index_in(vocabulary, self.distinct).fill_null(-1).to_numpy()] = (
            np.arange(len(vocabulary), dtype=np.int32)
        )
        return indices[:-1]


class WordEncoder(NamedTuple):
    """A model's per-text features: a DDL schema (``fields``) and a function that returns one array per field."""

    fields: str
    encode: Callable[[CodedWords], Sequence]


def encode_corpus(docs: DataFrame, *encoders: WordEncoder) -> DataFrame:
    """Materialize the corpus with ``text`` replaced by the encoders' output for its ASCII-lowercased words.

    Texts are read and split once for all encoders. Each row gets a ``row_no``, which is stable once written.
    """

    def encode_all(texts: pa.StringArray) -> list:
        words = CodedWords.of(pc.ascii_lower(texts))
        return [column for encoder in encoders for column in encoder.encode(words)]

    encoded = with_slice_results(
        docs, encode_all, ", ".join(encoder.fields for encoder in encoders)
    )
    return materialize(
        encoded.drop("text").withColumn("row_no", monotonically_increasing_id())
    )
