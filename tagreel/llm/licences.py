"""Detect licences with a positional index of rare words, using only built-in Spark functions.

One aggregation computes the inverse document frequency (IDF) of every template word in the corpus. The index
stores postings for each template's highest-IDF words and their positions. A document's words are looked up in
the index, and each hit yields a candidate template and offset. The candidate is then scored by matching the
template's words against the document, and its key phrases are verified. The index is a literal whose size scales
with the templates, so the scan is a projection with no join or shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagreel.llm.expressions import bind, typed_literal
from tagreel.llm.licence_templates import TEMPLATES, Template
from tagreel.llm.texts import split_terms, extract_terms, text_or_empty, with_fields

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string,
    words: array<struct<word: string, position: int, weight: double>>,
    phrases: array<struct<words: array<string>, position: int>>
>>"""


def with_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 4,
) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of all template matches ordered by position.

    Each match has the ``start`` of its first key phrase (a zero-based term offset), the ``template`` index, the
    ``label``, and a ``score``: the IDF-weighted fraction of template words found within ``slack`` terms of their
    expected position. A match must score at least ``min_score`` and contain every key phrase verbatim within the
    same slack. Case and punctuation are ignored. Empty or null text has no words and no matches.
    """
    index = _TemplateIndex(
        templates, compute_licence_word_idf(docs, templates), min_score, slack
    )

    def scan(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            index.matches(words).alias("licences"),
        )

    return with_fields(docs, bind(extract_terms(text_or_empty()), scan))


def compute_licence_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    matched_words = array_intersect(
        extract_terms(text_or_empty()), typed_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document to get the total document count.
    doc_freqs = dict(
        docs.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


class _TemplateIndex:
    """Parsed templates with IDF-weighted words, and a positional index of their rarest words."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[str, float],
        min_score: float,
        slack: int,
    ):
        parsed = [_parse_template(template, idf) for template in templates]
        postings = defaultdict(list)
        for template_id, template in enumerate(parsed):
            for word in _select_rarest_words(template["words"], min_score):
                postings[word["word"]].append(
                    {"template": template_id, "position": word["position"]}
                )
        self._templates = typed_literal(parsed, _TEMPLATES_SCHEMA)
        self._postings = typed_literal(postings, _POSTINGS_SCHEMA)
        self._rare_words = list(postings)
        self._size = len(parsed)
        self._min_score, self._slack = min_score, slack

    def matches(self, words: Column) -> Column:
        """Return a document's matches, deduplicated by start and template, keeping the highest score."""
        all_matches = array_compact(
            transform(
                self._alignments(words), lambda alignment: self._match(words, alignment)
            )
        )

        def deduplicate(sorted_matches: Column) -> Column:
            def dedup_key(match: Column) -> Column:
                return array(match["start"], match["template"])

            return F.filter(
                sorted_matches,
                lambda match, i: dedup_key(match)
                != dedup_key(get(sorted_matches, i + 1)),
            )

        return bind(sort_array(all_matches), deduplicate)

    def _alignments(self, words: Column) -> Column:
        """Return candidate (template, offset) pairs from rare words, encoded as integers for cheap deduplication."""

        def get_candidates(word: Column, position: Column) -> Column:
            def encode_alignment(posting: Column) -> Column:
                return (position - posting["position"]).cast(
                    "bigint"
                ) * self._size + posting["template"]

            return when(
                word.isin(self._rare_words),
                transform(self._postings[word], encode_alignment),
            )

        return array_distinct(flatten(array_compact(transform(words, get_candidates))))

    def _match(self, words: Column, alignment: Column) -> Column:
        """Return the match at an encoded alignment, or null if there is none."""
        template_id = pmod(alignment, self._size).cast("int")
        template = self._templates[template_id]
        offset = floor(alignment / self._size).cast("int")

        def slice_words(position: Column, length: Column | int) -> Column:
            start = greatest(position, lit(0))
            return F.slice(
                words, start + 1, greatest(position + length - start, lit(0))
            )

        def accumulate_score(score: Column, word: Column) -> Column:
            nearby_words = slice_words(
                offset + word["position"] - self._slack, 2 * self._slack + 1
            )
            return when(
                array_contains(nearby_words, word["word"]), score + word["weight"]
            ).otherwise(score)

        def find_nearest_position(phrase: Column) -> Column:
            shifts = typed_literal(
                sorted(range(-self._slack, self._slack + 1), key=abs), "array<int>"
            )
            positions = transform(
                shifts, lambda shift: offset + phrase["position"] + shift
            )
            expected = phrase["words"]
            return get(
                F.filter(
                    positions,
                    lambda position: slice_words(position, size(expected)) == expected,
                ),
                0,
            )

        def verify_candidate(score: Column) -> Column:
            def build_match(positions: Column) -> Column:
                match = {
                    "start": positions[0],
                    "template": template_id,
                    "label": template["label"],
                    "score": score,
                }
                fields = (value.alias(name) for name, value in match.items())
                return when(forall(positions, isnotnull), struct(*fields))

            return when(
                score >= self._min_score,
                bind(
                    transform(template["phrases"], find_nearest_position), build_match
                ),
            )

        return bind(
            F.round(aggregate(template["words"], lit(0.0), accumulate_score), 9),
            verify_candidate,
        )


def _tokenize(text: str) -> list[str]:
    return [term.decode() for term in split_terms(text.encode())]


def _parse_template(template: Template, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.text)
    phrases = [
        {
            "words": _tokenize(phrase[1]),
            "position": len(_tokenize(template.text[: phrase.start()])),
        }
        for phrase in re.finditer(r"\[(.*?)]", template.text)
    ]
    if not phrases or not all(phrase["words"] for phrase in phrases):
        raise ValueError(
            f"A template needs key phrases with words, in square brackets: {template}"
        )
    total_idf = sum(idf[word] for word in words)
    weighted_words = [
        {"word": word, "position": i, "weight": idf[word] / total_idf}
        for i, word in enumerate(words)
    ]
    return {"label": template.label, "words": weighted_words, "phrases": phrases}


def _select_rarest_words(words: Sequence[dict], min_score: float) -> list[dict]:
    """Select the highest-IDF words until the rest can't reach ``min_score``, so every match contains at least one."""
    remaining = sorted(words, key=lambda word: word["weight"])
    selected = []
    while (
        remaining and round(sum(word["weight"] for word in remaining), 9) >= min_score
    ):
        selected.append(remaining.pop())
    return selected
