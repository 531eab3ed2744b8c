"""Test quality metrics against reference implementations and check that thresholds reject low-quality text."""

import base64
import math
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tagreel.llm.quality import (
    QUALITY_THRESHOLDS,
    QualityThresholds,
    drop_low_quality,
    with_quality,
)
from tagreel.llm.vocabulary import PIECE_BPE
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    sort_by_doc_id,
    make_random_text,
    make_ngrams,
    split_words,
)
from tests.support import listed

# Translations of the same synthetic sentence.
PROSE_BY_SCRIPT = {
    "Latin": "The old ferry crossed the river twice a day, and the children waved from the bridge whenever it passed.",
    "Cyrillic": "Старый паром пересекал реку дважды в день, и дети махали с моста, когда он проходил мимо.",
    "Greek": "Το παλιό πλοίο διέσχιζε το ποτάμι δύο φορές την ημέρα και τα παιδιά χαιρετούσαν από τη γέφυρα.",
    "Arabic": "كانت العبارة القديمة تعبر النهر مرتين في اليوم وكان الأطفال يلوحون من الجسر كلما مرت.",
    "Indic": "पुरानी नाव दिन में दो बार नदी पार करती थी और बच्चे पुल से हाथ हिलाते थे।",
    "Han": "那艘旧渡船每天过河两次，每当它经过时，孩子们都会在桥上挥手。",
    "Hangul": "낡은 나룻배는 하루에 두 번 강을 건넜고 아이들은 다리 위에서 손을 흔들었다.",
}


def counts_by_loops(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = make_ngrams(words, 3)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    fragments = ["a ", "A ", "b\n", "\n", " \n", "é# ", "<c>\t", "d\r\n", "e ", "f "]
    half_repeated_texts = [
        f"{'x ' * 25}{make_random_text(0, num_words)}" for num_words in (24, 25, 26)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *half_repeated_texts,
        *("".join(random.Random(n).choices(fragments, k=n)) for n in range(130)),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = sort_by_doc_id(with_quality(documents(spark, texts)))
    assert [tuple(row[column] for column in columns) for row in rows] == list(
        map(counts_by_loops, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_token_metrics_match_reference_tokenizer(spark):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    )
    for row in with_quality(documents(spark, PROSE_BY_SCRIPT.values())).collect():
        token_ids = tokenizer.encode(row.text)
        assert row.n_tokens == len(token_ids)
        assert row.chars_per_token == pytest.approx(row.word_chars / len(token_ids))
        assert row.byte_share == pytest.approx(
            sum(map(tokenizer.is_byte, token_ids)) / len(token_ids)
        )
        probabilities = [
            count / len(token_ids) for count in Counter(token_ids).values()
        ]
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_prose_passes_script_specific_thresholds(spark):
    quality_df = with_quality(
        documents(spark, PROSE_BY_SCRIPT.values()).drop("lang"), min_words=1
    )
    assert [(row.script, row.reasons) for row in sort_by_doc_id(quality_df)] == [
        (script, []) for script in PROSE_BY_SCRIPT
    ]


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    rng = random.Random(0)
    # Synthetic low-quality text that passes the length and repetition checks.
    words_by_reason = {
        "short_tokens": [
            base64.b16encode(rng.randbytes(8)).decode() for _ in range(100)
        ],
        "long_tokens": rng.choices(
            "government international information development understanding".split(),
            k=50,
        ),
        "byte_fallback": [
            f"{word} {chr(rng.randrange(0xE000, 0xE800))}"
            for word in make_random_text(0, 80).split()
        ],
        "low_entropy": ["".join(rng.choices(["the", "and"], k=9)) for _ in range(100)],
    }
    rows = sort_by_doc_id(
        with_quality(
            documents(spark, map(" ".join, words_by_reason.values())),
            max_repeat_percent=100,
        )
    )
    assert all(
        reason in row.reasons and not row.kept
        for reason, row in zip(words_by_reason, rows, strict=True)
    )
    assert not any(row.base_failed for row in rows)


def test_language_thresholds_override_script_thresholds(spark):
    rows = [
        (doc_id, PROSE_BY_SCRIPT["Latin"], lang, "web")
        for doc_id, lang in enumerate(["strict", "unknown", None])
    ]
    thresholds = QUALITY_THRESHOLDS | {"strict": QualityThresholds(9, 9, 0, 0)}
    filtered_df = drop_low_quality(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), bands=thresholds, min_words=1
    )
    assert listed(filtered_df) == rows[1:]


def test_quality_metrics_support_byte_level_bpe(spark):
    latin_row, han_row = sort_by_doc_id(
        with_quality(
            documents(spark, [PROSE_BY_SCRIPT["Latin"], PROSE_BY_SCRIPT["Han"]]),
            "byte_bpe_50k.json",
        )
    )
    assert latin_row.byte_share == 0 and han_row.byte_share > 0.5
