"""Test PII detection: certain spans match reference regexes, and weak supervision resolves ambiguous ones.

All names, numbers, addresses and keys in this file are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagreel.llm.personal_data import (
    fit_span_classifiers,
    redact_spans,
    with_personal_data,
)
from tagreel.llm.span_kinds import KINDS
from tagreel.llm.weak_supervision import estimate_reliabilities, compute_soft_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    sort_by_doc_id,
    make_random_text,
)


def extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 12 <= len(extract_digits(span)) <= 19
        and passes_luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}
# (phrase, expected span kind) pairs. Braces mark the PII span, if any.
PHRASES = [
    ("password={d9f3929e83c8655244}", "secret"),
    ('token = "{ca66aed31166840e05a33b5fd7e3392164164ca2}"', "secret"),
    ("{ghp_x7Kq2mZp9Lw4Tb8Rn1Vc5Hs3}", "secret"),
    ("commit 4b579d3cee1dcaf48e80dfd04d785e892fc7d365", None),
    ("file 0641917ea4e9feb9cda83477", None),
    ("Dr. {Quilla Varnhagen} said", "name"),
    ("with {Maria Öztürk},", "name"),
    ("in New Harbour", None),
    ("the Grand Ballroom", None),
    ("call {(415) 555-0132}", "local_phone"),
    ("order 100-555-0132", None),
    ("SSN: {219-09-9999}", "ssn"),
    ("part 000-12-3456", None),
    ("to {GB82 WEST 1234 5698 7654 32}", "iban"),
    ("to GB83 WEST 1234 5698 7654 32", None),
    ("at {12 Larkspur Lane}", "address"),
]


def test_certain_spans_match_reference_rules(spark):
    fragments = [
        *"@..-+ _(😀é\n07",
        "a",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "1.2.3.",
        "0004",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(random.Random(n).choices(fragments, k=n % 90)) for n in range(500)),
    ]
    seen_kinds = set()
    for text, row in zip(
        texts, sort_by_doc_id(with_personal_data(documents(spark, texts))), strict=True
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        actual = [
            (span.kind, span.start, span.end) for span in row.spans if span.is_certain
        ]
        assert actual == sorted(expected, key=lambda span: span[1])
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == set(REFERENCE_RULES)


def test_scans_long_repetitive_text_without_stack_overflow(spark):
    texts = [
        "7 " * 100_000,
        "x" * 200_000,
        "1" * 200_000,
        "a1" * 100_000,
        "a@b" + ".c" * 100_000,
        "a@b.c " * 5000,
    ]
    rows = sort_by_doc_id(with_personal_data(documents(spark, texts)))
    assert [len(row.spans) for row in rows] == [0, 0, 0, 0, 1, 5000]
    assert rows[-1].spans[-1].end == len(texts[-1]) - 1


@pytest.mark.parametrize("copies", [0, 30])
def test_classifier_generalizes_to_unseen_texts(spark, copies):
    def add_random_context(phrase: str, seed: int) -> str:
        return f"{make_random_text(seed, 5)} {re.sub('[{}]', '', phrase)} {make_random_text(-seed, 5)}"

    train_texts = [
        add_random_context(phrase, seed)
        for phrase, _ in PHRASES
        for seed in range(copies)
    ]
    classifiers = fit_span_classifiers(documents(spark, train_texts))
    test_df = documents(
        spark, (add_random_context(phrase, 99) for phrase, _ in PHRASES)
    )
    rows = sort_by_doc_id(with_personal_data(test_df, classifiers))
    actual = [
        [(row.text[span.start : span.end], span.kind) for span in row.spans]
        for row in rows
    ]
    assert actual == [
        [(span, kind) for span in re.findall("{(.*)}", phrase)]
        for phrase, kind in PHRASES
    ]


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    name_texts = [f"we met Maria {word.title()} today" for word in WORDS[:150]]
    place_texts = [f"we toured Grand {word.title()} today" for word in WORDS[:150]]
    docs = documents(
        spark,
        [
            "we met Quilla Varnhagen today",
            "we toured Quilla Varnhagen today",
            *name_texts,
            *place_texts,
        ],
    )
    classifiers = fit_span_classifiers(
        docs, [kind for kind in KINDS if kind.name == "name"]
    )
    name_context_prob, place_context_prob, *_ = (
        row.spans[0].probability
        for row in sort_by_doc_id(with_personal_data(docs, classifiers, 0))
    )
    assert name_context_prob > 2 * place_context_prob


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 5)) < 0.8
    )
    reliabilities = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    weighted_vote = compute_soft_labels(votes, reliabilities) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == (labels[:, 0] > 0))
        > np.mean(majority_vote == (labels[:, 0] > 0)) + 0.03
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        None,
        "nothing",
        "😀 jo@mail.example, 10.0.0.1",
        "+378282246310005 or jo@10.0.0.1 ok",
    ]
    spans_df = with_personal_data(documents(spark, texts))
    rows = sort_by_doc_id(
        spans_df.withColumn("text", redact_spans(col("text"), col("spans")))
    )
    assert [row.text for row in rows] == [
        None,
        "nothing",
        "😀 <email>, <ip>",
        "<phone> or <email> ok",
    ]
