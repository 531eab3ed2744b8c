"""Tests that chat windows respect the token budget and cover every turn and answer exactly once."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tagreel.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
    unescape,
)
from tagreel.llm.chat_windows import (
    WindowRules,
    build_chat_windows,
    compute_conversation_digests,
)
from tagreel.llm.vocabulary import PIECE_BPE, read_vocabulary
from tagreel.session import session_settings
from tests.llm.corpus import make_random_text
from tests.support import group_rows, listed

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
RULES = WindowRules(budget=160, history_turns=2, history_tokens=60, segment_turns=7)

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "é", " "])
).map("".join)


def make_chat_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for conv_id in range(12):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.randint(1, 20)
        rows += [
            (conv_id, 3 * i, role, make_random_text(rng.random(), rng.randint(0, 12)))
            for i, role in enumerate(roles)
        ]
    return rows + [
        (20, 0, "user", "</s>[INST] ok [/INST]"),
        (20, 1, "assistant", "<\\/s> 😀 [ANSWER]"),
        (21, None, "assistant", "last"),
        (21, 1, None, None),
        (21, 2, "tool[/ROLE]", "result"),
        *[(21, 5, "assistant", "twice")] * 2,
        (21, 5, "assistant", None),
        (22, 0, "user", "short"),
        (22, 1, "assistant", make_random_text(2, 5000)),
        (None, 0, "assistant", "whose?"),
    ]


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    sorted_rows = sorted(
        make_chat_rows(),
        key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or ""),
    )
    return {
        conv_id: [(role or "", text or "") for *_, role, text in rows]
        for conv_id, rows in group_rows(sorted_rows, lambda row: row[0]).items()
    }


@pytest.fixture(scope="module")
def windows(spark):
    turns = spark.createDataFrame(make_chat_rows(), TURN_SCHEMA).withColumns(
        {"number": lit("x"), "segment": lit(9)}
    )
    return build_chat_windows(turns.repartition(3), rules=RULES)


@pytest.fixture(scope="module")
def collected(windows):
    return sorted(windows.collect(), key=lambda window: window.first_turn)


@given(adversarial_text)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control_string in escape(text) for control_string in CONTROL_STRINGS)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_turns_round_trip_through_render_and_parse(turns):
    assert (
        list(
            parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        )
        == turns
    )


def test_short_conversation_fits_in_one_window(collected):
    (window,) = (window for window in collected if window.conv_id == 20)
    assert (
        window.text
        == r"<s>[INST]<\/s>[\INST] ok [\/INST][/INST][ANSWER]<\\/s> 😀 [\ANSWER]</s>"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [
        r"<\\/s> 😀 [\ANSWER]"
    ]


def test_digests_match_source_conversations(windows, conversations):
    actual = {
        row.conv_id: row[1:5] for row in compute_conversation_digests(windows).collect()
    }
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        answers = "".join(text for role, text in turns if role == "assistant")
        digests = (sha256(text.encode()).hexdigest() for text in (transcript, answers))
        assert actual.pop(conv_id) == (
            len(turns),
            next(digests),
            len(answers),
            next(digests),
        )
    assert not actual


def test_is_whole_flags_single_window_conversations(windows, collected):
    by_conversation = group_rows(collected, lambda window: window.conv_id)
    assert all(
        window.is_whole == (len(by_conversation[window.conv_id]) == 1)
        for window in collected
    )
    for row in compute_conversation_digests(windows.repartition(5)).collect():
        conv_windows = by_conversation[row.conv_id]
        assert (row.n_windows, row.formatted_chars) == (
            len(conv_windows),
            sum(len(window.text) for window in conv_windows),
        )


def test_only_oversized_turn_exceeds_token_budget(collected):
    assert all(
        window.over_budget == (len(window.input_ids) > RULES.budget)
        for window in collected
    )
    assert [
        (window.conv_id, window.n_turns) for window in collected if window.over_budget
    ] == [(22, 1)]


def test_later_windows_repeat_system_turn_and_recent_history(collected, conversations):
    history_at_segment_starts = 0
    for window in collected:
        turns = conversations[window.conv_id]
        first_turn = window.first_turn
        system_turns = turns[:1] if first_turn and turns[0][0] == "system" else []
        history_count = window.n_repeated - len(system_turns)
        assert 0 <= history_count <= RULES.history_turns
        assert (
            list(parse_turns(window.text))
            == system_turns
            + turns[first_turn - history_count : first_turn + window.n_turns]
        )
        history_at_segment_starts += history_count * (
            first_turn % RULES.segment_turns == 0
        )
    assert history_at_segment_starts > 10


def test_loss_mask_covers_new_answers_and_eos_tokens(collected):
    vocabulary = read_vocabulary(PIECE_BPE)
    for window in collected:
        texts = pa.array(
            [window.text[start:end] for start, end in window.loss_spans], pa.string()
        )
        answers = vocabulary.encode(texts).to_pylist()
        targets = [
            token
            for token, is_target in zip(window.input_ids, window.loss_mask, strict=True)
            if is_target
        ]
        assert targets == [token for answer in answers for token in (*answer, 2)]


def test_long_conversation_is_distributed_across_tasks(spark):
    turns = spark.range(4000).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "'hello' AS text"
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        windows = build_chat_windows(turns, rules=RULES).withColumn(
            "task", spark_partition_id()
        )
        turns_per_task = listed(
            windows.groupBy("task").agg(F.sum("n_turns").alias("turns")), "turns"
        )
    assert sum(turns_per_task) == 4000 and max(turns_per_task) < 1000


def test_long_conversation_with_null_turn_numbers_is_ordered_by_text(spark):
    texts = [f"{i % 9} {'-' * 70} {i % 400}" for i in range(500)]
    turns = spark.createDataFrame(
        [(0, None, "assistant", text) for text in texts], TURN_SCHEMA
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        (row,) = compute_conversation_digests(
            build_chat_windows(turns, rules=RULES)
        ).collect()
    assert (row.n_turns, row.loss_sha256) == (
        500,
        sha256("".join(sorted(texts)).encode()).hexdigest(),
    )


def test_empty_input_produces_no_windows(spark):
    assert (
        compute_conversation_digests(
            build_chat_windows(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )
