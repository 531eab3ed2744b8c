"""Format conversations as training examples that fit a token budget.

Conversations are split into windows of whole turns using prefix sums of per-turn token counts. Each window
after the first repeats the leading system turn and some recent history as context. Every assistant response
is a loss target exactly once.

Long conversations are first split into segments with a fixed number of turns. The context a segment needs is
copied from the preceding one, so segments are bounded in size and can be formatted independently.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagreel.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from tagreel.llm.texts import text_or_empty
from tagreel.llm.vocabulary import (
    PIECE_BPE,
    Vocabulary,
    to_id_arrays,
    broadcast_vocabulary,
)
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import with_row_numbers
from tagreel.sources.storage import materialize

_WINDOW_SCHEMA = """
    first_turn bigint, n_turns int, n_repeated int, text string, loss_spans array<struct<start: int, end: int>>,
    input_ids array<int>, loss_mask array<boolean>, over_budget boolean, is_whole boolean
"""
_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_windows bigint, n_tokens bigint
"""
_ROWS_PER_BATCH = 128
# Length of the text prefix used to range-partition tied turns. Sorting still uses the full text.
_RANGE_CHARS = 64


@dataclass(frozen=True)
class WindowRules:
    """Window limits: ``budget`` caps total tokens; ``history_turns`` and ``history_tokens`` cap the history."""

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256


DEFAULT_RULES = WindowRules()


class _Turn(NamedTuple):
    number: int
    role: str
    parts: tuple[str, str, str]
    ids: tuple[Sequence[int], Sequence[int], Sequence[int]]


def build_chat_windows(
    turns: DataFrame, vocabulary: str = PIECE_BPE, rules: WindowRules = DEFAULT_RULES
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and return one row per window.

    A window contains ``n_repeated`` context turns followed by ``n_turns`` new turns, starting at the zero-based
    index ``first_turn``. It is returned both as ``text``, with ``loss_spans`` giving the code point offsets of the
    new assistant responses, and as ``input_ids``, with a ``loss_mask`` over those responses and their end markers.
    ``is_whole`` is true if the window is the only one in its conversation.

    Turns are never truncated: one that doesn't fit gets a window flagged ``over_budget``. Turns are ordered by
    ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns, and a null role or text
    is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    vocabulary_bc = broadcast_vocabulary(turns.sparkSession, vocabulary)
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_SCHEMA)])

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            window
            for segment in _iter_rows(batches)
            for window in _iter_segment_windows(segment, vocabulary_bc.value, rules)
        )
        return _iter_record_batches(windows, schema)

    return _segment_conversations(turns, rules).mapInArrow(format_segments, schema)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse the windows and compute per-conversation checksums and counts for validation against the source.

    ``turns_sha256`` hashes the role and text of every new turn, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans.

    Single-window conversations are hashed map-side, so most text is never shuffled. Hashing is order-dependent,
    so the windows of a longer conversation stream through one task, which holds only a few at a time.
    """
    window = struct(
        "n_repeated", "text", "loss_spans", size("input_ids").alias("n_tokens")
    )
    projected = windows.select(
        "conv_id", "first_turn", window.alias("window"), "is_whole"
    )
    digest_fields = StructType.fromDDL(_DIGEST_SCHEMA)
    intermediate_schema = (
        projected.drop("is_whole").schema.toNullable().add("digest", digest_fields)
    )
    schema = StructType([intermediate_schema["conv_id"], *digest_fields])

    def precompute_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                row | {"window": None, "digest": _compute_digest([row["window"]])}
                if row["is_whole"]
                else row
            )
            for row in _iter_rows(batches)
        )
        return _iter_record_batches(rows, intermediate_schema)

    def get_or_compute_digest(rows: Iterator[dict]) -> dict:
        first = next(rows)
        return first["digest"] or _compute_digest(
            row["window"] for row in chain([first], rows)
        )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        return _iter_record_batches(
            (
                {"conv_id": conv_id} | get_or_compute_digest(rows)
                for conv_id, rows in conversations
            ),
            schema,
        )

    by_conversation = projected.mapInArrow(
        precompute_digests, intermediate_schema
    ).repartition("conv_id")
    return by_conversation.sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        finalize_digests, schema
    )


def _segment_conversations(turns: DataFrame, rules: WindowRules) -> DataFrame:
    """Return one row per ``conv_id`` and ``segment``, with its ``turns`` including earlier context turns.

    ``is_only`` is true if the segment is the only one in its conversation.
    """
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    long_conv_keys = materialize(
        turns.groupBy("conversation").count().where(col("count") > rules.segment_turns)
    )
    short_convs, long_convs = (
        join_lookup(turns, long_conv_keys, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    single_segment = _segment_short_conversations(short_convs)
    multi_segment = _segment_long_conversations(long_convs, rules)
    segments = single_segment.withColumn("is_only", lit(True)).union(
        multi_segment.withColumn("is_only", lit(False))
    )
    return segments.select("conversation.conv_id", "segment", "is_only", "turns")


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Build one segment per short conversation (the common case), numbering turns in-row to avoid a second shuffle."""

    def with_turn_number(turn: Column, index: Column) -> Column:
        return struct(
            index.cast("bigint").alias("number"),
            turn["role"].alias("role"),
            turn["text"].alias("text"),
        )

    sorted_turns = transform(
        sort_array(collect_list(struct("turn", "role", "text"))), with_turn_number
    )
    conversations = turns.repartition("conversation").groupBy("conversation")
    return conversations.agg(lit(0).alias("segment"), sorted_turns.alias("turns"))


def _segment_long_conversations(turns: DataFrame, rules: WindowRules) -> DataFrame:
    """Split long conversations into segments.

    Range partitioning spreads the row numbering across tasks, even when ``turn`` values are sparse, tied or null.
    """
    segment_size = rules.segment_turns
    partitioned = turns.repartitionByRange(
        "conversation", "turn", "role", substring("text", 1, _RANGE_CHARS)
    )
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    turns = with_row_numbers(
        partitioned, ["conversation"], ["turn", "role", "text"], col("range"), "number"
    )
    turns = turns.select(
        "conversation", (col("number") - 1).alias("number"), "role", "text"
    )

    number = col("number")
    target_segments = sequence(
        floor(number / segment_size),
        floor((number + rules.history_turns) / segment_size),
    )
    system_turn = F.max(
        when((number == 0) & (col("role") == SYSTEM), struct("number", "role", "text"))
    )
    last_segment = floor(F.max(number) / segment_size)
    system_turns = turns.groupBy("conversation").agg(
        system_turn.alias("opening"), last_segment.alias("last")
    )
    system_turns = system_turns.where(isnotnull("opening") & (col("last") > 0))
    assigned_turns = turns.withColumn("segment", explode(target_segments)).union(
        system_turns.select(
            "conversation", "opening.*", explode(sequence(lit(1), "last"))
        )
    )
    segments = assigned_turns.repartition("conversation", "segment").groupBy(
        "conversation", "segment"
    )
    return segments.agg(
        sort_array(collect_set(struct("number", "role", "text"))).alias("turns")
    )


def _iter_segment_windows(
    segment: dict, vocabulary: Vocabulary, rules: WindowRules
) -> Iterator[tuple]:
    """Yield the windows of one segment. Turns from earlier segments are used only as context."""
    turns = _encode_turns(segment["turns"], vocabulary)
    bos_ids = vocabulary.marker_ids(BOS_TOKEN)
    offsets = np.cumsum([0, *(sum(map(len, turn.ids)) for turn in turns)])
    start = sum(
        turn.number < segment["segment"] * rules.segment_turns for turn in turns
    )
    while start < len(turns):
        n_system = int(start > 0 and turns[0][:2] == (0, SYSTEM))
        available_tokens = rules.budget - len(bos_ids) - offsets[n_system]
        history_budget = max(
            min(
                rules.history_tokens,
                available_tokens - (offsets[start + 1] - offsets[start]),
            ),
            0,
        )
        history_start = max(
            int(np.searchsorted(offsets, offsets[start] - history_budget)),
            start - rules.history_turns,
            n_system,
        )
        stop = max(
            int(
                np.searchsorted(
                    offsets, offsets[history_start] + available_tokens, "right"
                )
            )
            - 1,
            start + 1,
        )
        if stop < len(turns):
            # End on an assistant turn if possible, so a trailing prompt joins its response in the next window.
            stop = max(
                (
                    end
                    for end in range(start + 1, stop + 1)
                    if turns[end - 1].role == ASSISTANT
                ),
                default=stop,
            )
        window = _build_window(
            bos_ids,
            turns[:n_system] + turns[history_start:start],
            turns[start:stop],
            rules.budget,
        )
        yield segment["conv_id"], *window, segment["is_only"] and stop - start == len(
            turns
        )
        start = stop


def _encode_turns(rows: list[dict], vocabulary: Vocabulary) -> list[_Turn]:
    rendered = [render_turn(row["role"], row["text"]) for row in rows]
    text_ids = to_id_arrays(
        vocabulary.encode(pa.array([text for _, text, _ in rendered]))
    )
    marker_ids = {
        marker: vocabulary.marker_ids(marker)
        for marker in {marker for parts in rendered for marker in parts[::2]}
    }
    return [
        _Turn(
            row["number"],
            row["role"],
            parts,
            (marker_ids[parts[0]], ids, marker_ids[parts[2]]),
        )
        for row, parts, ids in zip(rows, rendered, text_ids, strict=True)
    ]


def _build_window(
    bos_ids: list[int], context_turns: list[_Turn], new_turns: list[_Turn], budget: int
) -> tuple:
    text = BOS_TOKEN
    spans = []
    ids = [bos_ids]
    target_flags = [False]
    for i, turn in enumerate(context_turns + new_turns):
        is_target = i >= len(context_turns) and turn.role == ASSISTANT
        if is_target:
            start = len(text) + len(turn.parts[0])
            spans.append((start, start + len(turn.parts[1])))
        text += "".join(turn.parts)
        ids += turn.ids
        target_flags += [False, is_target, is_target]
    input_ids = np.concatenate(ids).astype(np.int32)
    mask = np.repeat(target_flags, list(map(len, ids)))
    return (
        new_turns[0].number,
        len(new_turns),
        len(context_turns),
        text,
        spans,
        input_ids,
        mask,
        len(input_ids) > budget,
    )


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    totals = Counter(n_turns=0)
    for window in windows:
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        totals.update(loss_chars=len(loss_text), formatted_chars=len(window["text"]))
        totals.update(n_windows=1, n_tokens=window["n_tokens"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_record_batches(
    rows: Iterator[tuple | dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, to_arrow_type(schema)))
