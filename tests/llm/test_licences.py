"""Tests that the licence index finds every notice that a brute-force search finds, as well as reworded notices."""

import random
from itertools import product

import pytest

from tagreel.llm.licence_templates import BASE_TEMPLATES, TEMPLATES, Template
from tagreel.llm.licences import compute_licence_word_idf, with_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_by_doc_id,
    make_random_text,
    extract_terms,
)

GPL = "under the terms of the GNU General Public License as published by the Free Software Foundation, either {}"


def test_base_templates_match_at_any_position(spark):
    fragments = [
        "Under the",
        "MIT",
        "license,",
        "Apache\nLicense",
        "version",
        "2.0",
        "CC",
        "by-NC",
        "é",
        "MIT license",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 2000,
        *(" ".join(random.Random(n).choices(fragments, k=n)) for n in range(150)),
    ]
    phrases = [
        (extract_terms(template.text), template.label) for template in BASE_TEMPLATES
    ]
    seen_labels = set()
    for text, row in zip(
        texts, sort_by_doc_id(with_licences(documents(spark, texts))), strict=True
    ):
        words = extract_terms(text)
        candidates = product(range(len(words)), phrases)
        expected = [
            (start, label)
            for start, (phrase, label) in candidates
            if words[start : start + len(phrase)] == phrase
        ]
        assert row.n_words == len(words)
        assert [
            (match.start, match.label)
            for match in row.licences
            if match.template < len(phrases)
        ] == expected
        seen_labels.update(label for _, label in expected)
    assert len(seen_labels) == len(phrases)


def test_document_with_all_notices_matches_all_templates(spark):
    text = " ".join(
        f"{make_random_text(seed, 20)} {template.text}"
        for seed, template in enumerate(TEMPLATES)
    )
    (row,) = with_licences(documents(spark, [text])).collect()
    assert [(match.template, match.score) for match in row.licences] == [
        (i, 1) for i in range(len(TEMPLATES))
    ]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    texts = [
        GPL.format("version 3 of the License"),
        GPL.format("(your choice) version 2 of this text").replace(
            "published", "issued"
        ),
        GPL.format("version 4 of the License"),
        GPL.format("version 3 of the License").replace(
            "General Public", "Public General"
        ),
        "GNU General Public License: a long and winding story of its version 3",
    ]
    exact, reworded, *unmatched = (
        row.licences for row in sort_by_doc_id(with_licences(documents(spark, texts)))
    )
    assert [(match.label, match.start, match.score) for match in exact] == [
        ("gpl-3", 5, 1)
    ]
    assert [match.label for match in reworded] == ["gpl-2"] and 0.7 < reworded[
        0
    ].score < 1
    assert unmatched == [[], [], []]


def test_rarer_words_have_higher_idf(spark):
    idf = compute_licence_word_idf(documents(spark, ["the the the", "The MIT", "the"]))
    assert idf["the"] == 1 < idf["mit"] < idf["apache"]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        with_licences(documents(spark, ["text"]), [Template("vague", "use it freely")])
