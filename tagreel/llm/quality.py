"""Quality filters based on tokenizer fertility: how well a public vocabulary fits a text.

Prose in a language covered by the vocabulary has a stable number of characters per token, rarely needs byte
fallback, and has high token entropy. Encoded data, mojibake, tables of symbols and repeated filler each
violate one of these properties.
"""

from collections.abc import Iterator, Mapping
from string import whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log2,
    size,
    struct,
    try_divide,
    try_element_at,
)

from tagreel.functions.rows import all_matching_labels
from tagreel.llm.coded_words import CodedWords
from tagreel.llm.expressions import typed_literal
from tagreel.llm.texts import unpack_rows, with_text_results
from tagreel.llm.vocabulary import PIECE_BPE, to_id_arrays, broadcast_vocabulary


class QualityThresholds(NamedTuple):
    """Accepted metric bounds for a language or script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


OTHER_SCRIPT = "Other"

# Thresholds for the default vocabulary, keyed by script, with overrides by language code where a language differs.
QUALITY_THRESHOLDS = {
    "Latin": QualityThresholds(1.5, 6.5, 0.10, 6.25),
    "Cyrillic": QualityThresholds(1.1, 5.0, 0.20, 5.0),
    "Greek": QualityThresholds(0.7, 3.0, 0.40, 3.5),
    "Hebrew": QualityThresholds(0.6, 3.0, 0.40, 3.5),
    "Arabic": QualityThresholds(0.6, 3.0, 0.40, 3.5),
    "Indic": QualityThresholds(0.25, 3.0, 1.00, 2.5),
    "Thai": QualityThresholds(0.5, 3.0, 0.60, 3.5),
    "Hangul": QualityThresholds(0.3, 2.0, 0.90, 4.0),
    "Han": QualityThresholds(0.4, 2.0, 0.85, 5.0),
    OTHER_SCRIPT: QualityThresholds(0.25, 6.5, 1.00, 2.5),
    "en": QualityThresholds(1.6, 6.5, 0.05, 6.25),
    "vi": QualityThresholds(0.8, 4.0, 0.40, 5.0),
}

# Inclusive code point ranges of each script's letters. Kana count as Han.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Han": [(0x3040, 0x30FF), (0x3400, 0x9FFF)],
    "Hangul": [(0xAC00, 0xD7AF)],
    OTHER_SCRIPT: [(0x530, 0x58F), (0x700, 0x8FF), (0xE80, 0x1DFF)],
}

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double
"""


def with_quality(
    docs: DataFrame,
    vocabulary: str = PIECE_BPE,
    bands: Mapping[str, QualityThresholds] = QUALITY_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, rejection ``reasons`` and a ``kept`` flag to each document.

    The basic counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` flags texts that are too short or too repetitive, which includes empty and null texts.

    The fertility metrics ``chars_per_token``, ``byte_share`` and ``token_entropy`` (in bits) exclude whitespace
    and are null for texts without words. They are checked against the thresholds in ``bands`` for the row's
    ``lang``. If that column is missing or null or has no entry, the text's dominant ``script`` is used instead.
    If that has no entry either, the fertility checks pass. All bounds are inclusive.
    """
    vocab_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def compute_batch_metrics(texts: list[bytes]) -> Iterator[tuple]:
        words = CodedWords.of(pa.array(texts).view(pa.string()))
        scripts = _build_script_lookup()
        word_ids = np.split(words.numbers, words.bounds[1:-1])
        token_ids = to_id_arrays(vocab_bc.value.encode_words(words))
        return (
            _compute_metrics(*doc, vocab_bc.value.is_byte, scripts)
            for doc in zip(texts, word_ids, token_ids, strict=True)
        )

    threshold_map = typed_literal(
        {name: thresholds._asdict() for name, thresholds in bands.items()},
        f"map<string, struct<{', '.join(f'{field}: double' for field in QualityThresholds._fields)}>>",
    )
    lang = col("lang") if "lang" in docs.columns else lit(None)
    thresholds = coalesce(
        try_element_at(threshold_map, lang.cast("string")),
        try_element_at(threshold_map, col("script")),
    )
    checks = {
        "short": col("n_words") < min_words,
        "repetitive": 100 * col("n_repeat_words") > max_repeat_percent * col("n_words"),
    }
    reasons = all_matching_labels(checks | _check_thresholds(thresholds))
    results = {
        "base_failed": checks["short"] | checks["repetitive"],
        "reasons": reasons,
        "kept": size(reasons) == 0,
    }
    return with_text_results(docs, compute_batch_metrics, _METRICS_SCHEMA).withColumns(
        results
    )


def drop_low_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass ``with_quality`` with the given options, unchanged."""
    packed = docs.select(
        struct("*").alias("row"),
        *(name for name in ("text", "lang") if name in docs.columns),
    )
    return unpack_rows(with_quality(packed, **kwargs).filter("kept"))


def _check_thresholds(thresholds: Column) -> dict[str, Column]:
    # The entropy threshold assumes a long text. For very short ones, relax it to that of each token occurring twice.
    min_entropy = -log2(
        F.pow(2, -thresholds["min_entropy"]) + try_divide(lit(2), "n_tokens")
    )
    return {
        "short_tokens": col("chars_per_token") < thresholds["min_chars_per_token"],
        "long_tokens": col("chars_per_token") > thresholds["max_chars_per_token"],
        "byte_fallback": col("byte_share") > thresholds["max_byte_share"],
        "low_entropy": col("token_entropy") < min_entropy,
    }


def _compute_metrics(
    text: bytes,
    word_ids: np.ndarray,
    token_ids: np.ndarray,
    is_byte: np.ndarray,
    scripts: np.ndarray,
) -> tuple:
    if not word_ids.size:
        return 0, 0, 0, 0, 0, None, 0, None, None, None
    non_whitespace = text.translate(None, whitespace.encode()).decode(errors="replace")
    code_points = np.frombuffer(non_whitespace.encode("utf-32-le"), "<u4")
    script_counts = np.bincount(
        scripts.take(code_points, mode="clip"), minlength=len(SCRIPT_RANGES)
    )[: len(SCRIPT_RANGES)]
    lines = [line for line in text.split(b"\n") if line.strip()]
    token_probs = np.unique(token_ids, return_counts=True)[1] / len(token_ids)
    return (
        len(word_ids),
        len(code_points),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        list(SCRIPT_RANGES)[script_counts.argmax()],
        len(token_ids),
        len(code_points) / max(len(token_ids), 1),
        is_byte[token_ids].sum() / max(len(token_ids), 1),
        abs(token_probs @ np.log2(token_probs)),
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words in repeated n-grams. N-grams are extended one word at a time, and equal ones share an id."""
    ngrams = word_ids.astype(np.int64)
    for offset in range(1, REPEAT_WINDOW):
        _, ngrams, counts = np.unique(
            ngrams[:-1] << 32 | word_ids[offset:],
            return_inverse=True,
            return_counts=True,
        )
    starts = np.flatnonzero(counts[ngrams] > 1)
    return np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW).sum()


def _build_script_lookup() -> np.ndarray:
    """Map each code point to its script index. Digits, punctuation and symbols map to ``len(SCRIPT_RANGES)``."""
    lookup = np.full(0x10000, len(SCRIPT_RANGES), np.uint8)
    for script_index, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            lookup[first : last + 1] = script_index
    return lookup
