"""Finding personal data by weak supervision, in built-in Spark functions only.

Patterns propose spans, and regex, gazetteer and context labelers vote on them. One aggregation over the whole
corpus counts the combinations of votes and features. From those counts, expectation-maximisation estimates
each labeler's reliability, and a span classifier is trained on the resulting soft labels. The classifier is
applied as a column expression, so finding and redacting spans needs no join and works on streams too.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    get,
    getbit,
    greatest,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tagreel.llm.expressions import bind, typed_literal, prefix_scan
from tagreel.llm.span_kinds import KINDS, LABELERS, SpanKind
from tagreel.llm.texts import text_or_empty, with_fields
from tagreel.llm.weak_supervision import (
    NO_VOTE_PRIOR,
    estimate_reliabilities,
    fit_logistic,
    logit,
    compute_soft_labels,
)

CONTEXT_CHARS = 40
# Sample weight of an extra copy of each candidate with its votes masked, so the classifier generalises beyond them.
FEATURE_DROPOUT_RATE = 0.2

# Features are packed as one bit per labeler and per trait, followed by the hash bucket of the preceding word.
# This gives at most 2 ** 16 combinations per kind.
_NUM_TRAITS = 4
_FLAGS = len(LABELERS) + _NUM_TRAITS
_WORD_BUCKETS = 64


class SpanClassifier(NamedTuple):
    """Model for one span kind: labeler ``reliabilities`` by name, and ``weights`` (bias, flags, word buckets)."""

    reliabilities: dict[str, float]
    weights: list[float]


def fit_span_classifiers(
    docs: DataFrame, kinds: Sequence[SpanKind] = KINDS
) -> dict[SpanKind, SpanClassifier]:
    """Fit a classifier per kind on all candidate spans. Kinds without candidates keep their prior reliabilities."""

    def extract_features(text: Column) -> Column:
        return array(
            *(
                _map_candidates(text, kind, lambda candidate: candidate["features"])
                for kind in kinds
            )
        )

    features = docs.select(
        posexplode(bind(text_or_empty(), extract_features)).alias("kind", "features")
    )
    counts = (
        features.select("kind", explode("features").alias("features"))
        .groupBy("kind", "features")
        .count()
    )
    table = np.array(counts.collect(), np.int64).reshape(-1, 3)
    table = table[np.argsort(table[:, 1])]
    return {
        kind: _fit_classifier(*table[table[:, 0] == kind_index, 1:].T)
        for kind_index, kind in enumerate(kinds)
    }


def with_personal_data(
    docs: DataFrame,
    classifiers: Mapping[SpanKind, SpanClassifier] | None = None,
    min_probability: float = 0.6,
) -> DataFrame:
    """Add ``spans``: all personal data in the text, ordered by start and then by the order of the kinds.

    A span has its ``start`` and exclusive ``end`` in code points, its ``kind``, the classifier's ``probability``,
    and whether it ``is_certain``: well-formed and of a certain kind, in which case it is reported whatever its
    probability. Spans of one kind never overlap, but those of two kinds can. A null or empty text has none.
    Without ``classifiers``, they are fitted on the documents themselves.
    """
    classifiers = classifiers or fit_span_classifiers(docs)
    kind_names = typed_literal([kind.name for kind in classifiers], "array<string>")

    def score_spans(text: Column, kind_index: int, kind: SpanKind) -> Column:
        def score_candidate(candidate: Column) -> Column:
            return struct(
                candidate["start"].alias("start"),
                lit(kind_index).alias("kind"),
                candidate["end"].alias("end"),
                _predict_probability(
                    candidate["features"], classifiers[kind].weights
                ).alias("probability"),
                (
                    lit(kind.certain) & (getbit(candidate["features"], lit(0)) == 1)
                ).alias("is_certain"),
            )

        return _map_candidates(text, kind, score_candidate)

    def detect_spans(text: Column) -> Column:
        scored = concat(
            *(
                score_spans(text, kind_index, kind)
                for kind_index, kind in enumerate(classifiers)
            )
        )
        accepted = F.filter(
            scored,
            lambda span: span["is_certain"] | (span["probability"] >= min_probability),
        )
        return transform(
            sort_array(accepted),
            lambda span: span.withField("kind", kind_names[span["kind"]]),
        )

    return with_fields(docs, struct(bind(text_or_empty(), detect_spans).alias("spans")))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in angle brackets. Overlapping spans are merged into one placeholder."""

    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def replace_span(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_text(previous_end, span["start"]),
                lit("<"),
                span["kind"],
                lit(">"),
            )
            return when(span["start"] >= previous_end, segment)

        return concat_ws(
            "",
            transform(spans, replace_span),
            slice_text(element_at(max_ends, -1), size(chars)),
        )

    running_max_ends = prefix_scan(spans["end"], greatest)
    redacted = bind(
        split(text, ""),
        lambda chars: bind(running_max_ends, lambda max_ends: redact(chars, max_ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _map_candidates(
    text: Column, kind: SpanKind, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to a struct of ``start``, ``end`` and ``features`` for each leftmost match of the kind.

    Spark has no function that returns all match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them. Each gap also serves as the left context of the next match.
    """

    def from_matches(matches: Column) -> Column:
        def from_gaps(gaps: Column) -> Column:
            def build_candidate(end: Column, i: Column) -> Column:
                start = end - F.length(matches[i])
                context = substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
                features = bind(
                    context,
                    lambda left_context: _encode_features(
                        kind, matches[i], left_context
                    ),
                )
                return struct(
                    start.alias("start"), end.alias("end"), features.alias("features")
                )

            lengths = transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            return transform(
                prefix_scan(lengths, lambda acc, length: acc + length), build_candidate
            )

        return bind(when(size(matches) > 0, split(text, kind.pattern)), from_gaps)

    return transform(
        bind(regexp_extract_all(text, lit(kind.pattern), 0), from_matches), func
    )


def _encode_features(kind: SpanKind, span: Column, left_context: Column) -> Column:
    """Pack all of a candidate's features into one integer. The lowest bit is set if the span is well-formed."""
    traits = (
        F.length(span) >= 8,
        F.length(span) >= 20,
        left_context.rlike(r"[:=] ?[\"']?\z"),
        left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
    )
    bucket = pmod(
        F.hash(lower(regexp_extract(left_context, r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1))),
        _WORD_BUCKETS,
    )

    def pack_bits(is_well_formed: Column) -> Column:
        flags = [*kind.votes(span, is_well_formed, left_context), *traits]
        return sum(
            (when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)),
            shiftleft(bucket, _FLAGS),
        )

    return bind(kind.is_well_formed(span), pack_bits)


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    bias = weights[0]
    flag_coefs = weights[1 : 1 + _FLAGS]
    word_coefs = typed_literal(weights[1 + _FLAGS :], "array<double>")
    flag_score = sum(
        getbit(features, lit(bit)) * coef for bit, coef in enumerate(flag_coefs)
    )
    return 1 / (
        1 + exp(-(bias + flag_score + word_coefs[shiftright(features, _FLAGS)]))
    )


def _fit_classifier(features: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    flags = features[:, None] >> np.arange(_FLAGS) & 1
    signs = np.array(list(LABELERS.values()))
    votes = flags[:, : len(signs)] * signs
    vote_patterns, pattern_indices = np.unique(votes, axis=0, return_inverse=True)
    reliabilities = estimate_reliabilities(
        vote_patterns, np.bincount(pattern_indices, counts)
    )

    # Initialise the weights to match the label model on candidates with no votes or a single positive vote.
    init = np.zeros(1 + _FLAGS + _WORD_BUCKETS)
    init[: 1 + len(signs)] = logit(NO_VOTE_PRIOR), *(
        signs * logit(reliabilities) - (signs > 0) * logit(NO_VOTE_PRIOR)
    )
    design_matrix = np.column_stack(
        [np.ones(len(features)), flags, np.eye(_WORD_BUCKETS)[features >> _FLAGS]]
    )
    masked_matrix = design_matrix.copy()
    masked_matrix[:, 1 : 1 + len(signs)] = 0
    labels = compute_soft_labels(votes, reliabilities)
    sample_weights = np.append(counts, FEATURE_DROPOUT_RATE * counts)
    weights = fit_logistic(
        np.vstack([design_matrix, masked_matrix]),
        np.tile(labels, 2),
        sample_weights,
        init,
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)), weights.tolist()
    )
