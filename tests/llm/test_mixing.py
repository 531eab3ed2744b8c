"""Tests that targets, quotas and sampling match pure-Python references and are independent of partitioning."""

import random
from collections import Counter

import pytest

from tagreel.llm.apportionment import allocate_sainte_lague_quotas, with_capped_targets
from tagreel.llm.mixing import Mix, MixRules, assign_cyclic_weights
from tagreel.session import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_text,
    split_words,
)
from tests.support import row_multiset, group_rows, listed

RULES = MixRules(block_words=8, shard_blocks=500)
SOURCES = ["big"] * 12 + ["Zed", "mid", "mid", "mid", "émigré", None]
ROWS = [
    (doc_id, text, "en", SOURCES[doc_id % len(SOURCES)])
    for doc_id, text in enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(make_random_text(seed, 1 + seed % 40) for seed in range(600)),
        ]
    )
]


def allocate_quotas_sequentially(
    targets: dict[int, float], seats: int, shard_seats: int
) -> list[tuple[int, int, int]]:
    allocated, quotas = Counter(), Counter()
    for seat in range(seats):
        party = min(
            targets,
            key=lambda party: (-targets[party] / (2 * allocated[party] + 1), party),
        )
        allocated[party] += 1
        quotas[seat // shard_seats, party] += 1
    return sorted((*key, quota) for key, quota in quotas.items())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return Mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), RULES)


@pytest.mark.parametrize(
    ("targets", "seats", "shard_seats"),
    [
        ({0: 53.0, 1: 24.0, 2: 23.0}, 7, 7),
        (dict.fromkeys(range(5), 1.0), 13, 2),
        (
            {party: random.Random(party).paretovariate(0.8) for party in range(30)}
            | {30: 0.0},
            1000,
            37,
        ),
    ],
)
def test_quotas_match_sequential_sainte_lague_allocation(
    spark, targets, seats, shard_seats
):
    quotas = allocate_sainte_lague_quotas(
        spark.createDataFrame(targets.items(), "party int, target double"),
        seats,
        shard_seats,
    )
    assert listed(quotas, "shard", "party", "quota") == allocate_quotas_sequentially(
        targets, seats, shard_seats
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(16, [10, 4, 2, 0]), (100, [10, 50, 40, 0]), (900, [10, 50, 200, 0])],
)
def test_excess_from_capped_parties_is_redistributed(spark, budget, targets):
    rows = [(0, 5.0, 10), (1, 2.0, 50), (2, 1.0, 200), (3, 0.0, 70)]
    parties = with_capped_targets(
        spark.createDataFrame(rows, "party int, weight double, cap bigint"), budget
    )
    assert listed(parties, "party", "target") == list(enumerate(targets))


def test_weights_are_assigned_in_code_point_order_with_nulls_last(docs):
    assert listed(assign_cyclic_weights(docs, (5, 2, 1))) == [
        ("Zed", 5),
        ("big", 2),
        ("mid", 1),
        ("émigré", 5),
        (None, 2),
    ]


def test_sources_meet_block_quotas_without_exceeding_document_caps(mix):
    shares = mix.with_shares().collect()
    assert sorted((row.doc_id, row.size) for row in shares) == [
        (row[0], len(split_words(row[1]))) for row in ROWS
    ]
    sources, quotas = (
        group_rows(rows, lambda row: row.source)
        for rows in (shares, mix.quotas().collect())
    )
    assert sum(rows[0].target for rows in sources.values()) == pytest.approx(
        1.5 * sum(row.size for row in shares)
    )
    for source, rows in sources.items():
        sampled_words = sum(row.taken for row in rows)
        source_size = sum(row.size for row in rows)
        assert {row.source_size for row in rows} == {source_size}
        assert sampled_words == min(
            RULES.block_words * sum(row.quota for row in quotas[source]),
            2 * source_size,
        )
        assert abs(sampled_words - rows[0].target) <= RULES.block_words
        assert all(0 <= row.taken <= 2 * row.size for row in rows)
        assert sum(row.taken not in (0, row.size, 2 * row.size) for row in rows) <= 2


def test_whole_documents_approximate_shard_quotas(mix):
    mixed = mix.documents().collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    word_counts = Counter()
    for row in mix.with_shares().collect():
        assert abs(copy_counts[row.doc_id] * row.size - row.taken) < max(row.size, 1)
    for row in mixed:
        assert row[:4] == ROWS[row.doc_id]
        word_counts[row.shard, row.source] += len(split_words(row.text))
    for shard, source, quota in mix.quotas().collect():
        assert (
            abs(word_counts.pop((shard, source), 0) - quota * RULES.block_words) <= 40
        )
    assert not word_counts


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, mix):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert row_multiset(
            Mix(docs.repartition(5), weights, RULES).documents()
        ) == row_multiset(mix.documents())
    reseeded = Mix(docs, weights, MixRules(block_words=8, shard_blocks=500, seed=1))
    assert row_multiset(reseeded.with_shares()) != row_multiset(mix.with_shares())


def test_excludes_sources_without_valid_weight(spark, docs):
    weights = spark.createDataFrame(
        [("mid", 1), ("mid", 1), ("big", None), ("Zed", -1)],
        "source string, weight int",
    )
    assert set(listed(Mix(docs, weights, RULES).documents(), "source")) == {"mid"}
