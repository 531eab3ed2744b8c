"""A common, broadcastable interface to public subword vocabularies."""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagreel.llm.coded_words import CodedWords
from tagreel.llm.sharing import broadcast_with_code

PIECE_BPE = "piece_bpe_32k.model"
WORD_BPE = "word_bpe_49k.json"

# Per-worker memory budget for the cache of encoded words.
CACHE_BYTES = 44 << 20
# Tokenizer batch size, limited because the tokenizer's output uses a lot of memory.
TEXTS_PER_BATCH = 4096
# Uncached words are concatenated in batches of this size, delimited by a rare character that is a single token.
WORDS_PER_TEXT, DIVIDER = 256, b" ~ "


class Vocabulary(ABC):
    """Encodes texts as subword token ids without adding special tokens."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self._known_words = pa.array([], pa.binary())

    def __reduce__(self):
        return type(self), (self._definition,)

    @property
    @abstractmethod
    def size(self) -> int:
        """The number of tokens in the vocabulary."""

    @property
    @abstractmethod
    def pieces(self) -> list[str]:
        """The token string for each id, including any word boundary marker."""

    @property
    @abstractmethod
    def is_byte(self) -> np.ndarray:
        """A mask of the byte-fallback token ids, which encode raw bytes of out-of-vocabulary characters."""

    @abstractmethod
    def marker_ids(self, marker: str) -> list[int]:
        """Return the reserved id of a control token, falling back to the string's regular encoding."""

    @abstractmethod
    def _encode_all(self, texts: list[bytes]) -> list[list[int]]:
        """Encode each text with the underlying tokenizer."""

    @cached_property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if the vocabulary fits, otherwise int32."""
        return np.dtype("<u2" if self.size <= 2**16 else "<i4")

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each full text."""
        return self._tokenized(texts)

    def encode_words(self, words: CodedWords) -> pa.ListArray:
        """Encode each text word by word. Most words repeat, so only cache misses go through the tokenizer."""
        while self._known_words.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            # Evict the most recently added words, which tend to be the rarest.
            n_retained = len(self._known_words) * 7 // 8
            self._known_words, self._known_ids = (
                self._known_words[:n_retained],
                self._known_ids[:n_retained],
            )
        cache_indices = words.places_in(self._known_words)
        uncached_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenized_words(uncached_words)]
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        # Release the old cache buffers, which are too small to be reused.
        pa.default_memory_pool().release_unused()
        ids_per_word = self._known_ids.take(cache_indices).take(words.numbers)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    @cached_property
    def _known_ids(self) -> pa.ListArray:
        return pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _tokenized_words(self, words: pa.BinaryArray) -> pa.ListArray:
        return self._tokenized(words)

    def _tokenized(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts.slice(i, TEXTS_PER_BATCH).cast(pa.binary())
            for i in range(0, len(texts), TEXTS_PER_BATCH)
        )
        encoded = [
            pa.array(self._encode_all(batch.to_pylist()), self._known_ids.type)
            for batch in batches
        ]
        return pa.chunked_array(encoded, self._known_ids.type).combine_chunks()


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary loaded from a SentencePiece ``.model`` file."""

    @cached_property
    def _tokenizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @property
    def size(self) -> int:
        return self._tokenizer.vocab_size()

    @property
    def pieces(self) -> list[str]:
        return self._tokenizer.id_to_piece(list(range(self.size)))

    @cached_property
    def is_byte(self) -> np.ndarray:
        return np.array(self._tokenizer.is_byte(list(range(self.size))))

    def marker_ids(self, marker: str) -> list[int]:
        token_id = self._tokenizer.piece_to_id(marker)
        return (
            [token_id]
            if self._tokenizer.is_control(token_id)
            else self._tokenizer.encode(marker)
        )

    def _encode_all(self, texts: list[bytes]) -> list[list[int]]:
        return self._tokenizer.encode(texts, num_threads=1)


class TokenizersVocabulary(Vocabulary):
    """A vocabulary loaded from a Hugging Face tokenizers ``.json`` file."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _marks_word_ends(self) -> bool:
        """Whether the model has an end-of-word suffix. Such models drop whitespace, so per-word encoding is exact."""
        return bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))

    @property
    def size(self) -> int:
        return self._tokenizer.get_vocab_size()

    @property
    def pieces(self) -> list[str]:
        return list(map(self._tokenizer.id_to_token, range(self.size)))

    @cached_property
    def is_byte(self) -> np.ndarray:
        pieces = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self.size)]
        )
        return np.array(["\N{REPLACEMENT CHARACTER}" in piece for piece in pieces])

    def marker_ids(self, marker: str) -> list[int]:
        return self._tokenizer.encode(marker, add_special_tokens=False).ids

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return (
            self.encode_words(CodedWords.of(texts))
            if self._marks_word_ends
            else super().encode(texts)
        )

    def _tokenized_words(self, words: pa.BinaryArray) -> pa.ListArray:
        if not self._marks_word_ends:
            return self._tokenized(words)
        batches = (
            words.slice(i, WORDS_PER_TEXT) for i in range(0, len(words), WORDS_PER_TEXT)
        )
        return pa.chunked_array(
            map(self._tokenized_together, batches), self._known_ids.type
        ).combine_chunks()

    def _tokenized_together(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode the words as one delimited text, which is much faster, then split the ids on the delimiter token."""
        ids = np.array(
            self._encode_all([DIVIDER.join([*words.to_pylist(), b""])])[0], self.id_type
        )
        delimiters = np.flatnonzero(ids == ids[-1])
        if len(delimiters) != len(words):
            return self._tokenized(words)
        return pa.ListArray.from_arrays(
            np.append(0, delimiters - np.arange(len(words))), np.delete(ids, delimiters)
        )

    def _encode_all(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]


def read_vocabulary(file: str) -> Vocabulary:
    """Read a ``.model`` or ``.json`` file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    class_by_suffix = {".model": SentencePieceVocabulary, ".json": TokenizersVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"{path} is neither a sentencepiece .model nor a tokenizers .json file."
        )
    return class_by_suffix[path.suffix](path.read_bytes())


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a vocabulary to the executors. Each worker loads it once and reuses its word cache across tasks."""
    return broadcast_with_code(spark, read_vocabulary(file))


def to_id_arrays(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list of token ids."""
    ids = id_lists.values.to_numpy()
    return [ids[start:stop] for start, stop in pairwise(id_lists.offsets.to_pylist())]
