"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's terms, and binary-searches it
for every suffix of every benchmark item. The corpus is read once and never shuffled. The benchmark, a table of
``item_id`` and ``text``, is broadcast in blocks of bounded size, and each additional block costs one more pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagreel.llm.sharing import broadcast_with_code
from tagreel.llm.suffix_arrays import SEPARATOR_ID, SuffixArray
from tagreel.llm.texts import (
    iter_slices,
    split_terms,
    text_or_empty,
    unpack_rows,
    with_text_results,
)
from tagreel.sources.storage import materialize

SHARD_BYTES, BLOCK_BYTES = 4 << 20, 16 << 20

_MATCH_COLUMNS = ("hit_spans", "item_ids", "longest_match")
_CONTAMINATION_SCHEMA = """
    n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>, item_ids array<string>,
    longest_match struct<length: bigint, doc_word: bigint, item_id: string, item_word: bigint>
"""
_ITEM_MATCH_SCHEMA = "item_id string, length bigint, doc_word bigint, item_word bigint"


class _ConcatenatedTexts:
    """Texts concatenated into one array of word ids, with a separator after each text."""

    def __init__(self, texts: Iterable[list[bytes]], ids: dict[bytes, int]):
        # A word that appears in no benchmark item can't be part of a match, so it also maps to the separator.
        parts = [
            np.fromiter(
                map(ids.get, [*terms, b""], repeat(SEPARATOR_ID)),
                np.int32,
                len(terms) + 1,
            )
            for terms in texts
        ]
        self.words = np.concatenate([np.empty(0, np.int32), *parts])
        self.starts = np.cumsum([0, *map(len, parts)])
        self.lengths = np.diff(self.starts) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]


class _BenchmarkBlock(_ConcatenatedTexts):
    """One block of benchmark items, sorted by item id."""

    def __init__(self, items: Sequence[tuple[str, str]]):
        terms = [split_terms(text.encode()) for _, text in items]
        self.item_ids = [item_id for item_id, _ in items]
        self.word_ids = {
            term: word_id
            for word_id, term in enumerate(
                sorted(set().union(*terms)), SEPARATOR_ID + 1
            )
        }
        super().__init__(terms, self.word_ids)

    def shard_of(self, texts: list[bytes]) -> _ConcatenatedTexts:
        """Encode training texts with this block's word ids."""
        return _ConcatenatedTexts(map(split_terms, texts), self.word_ids)

    def needed_lengths(self, min_words: int) -> np.ndarray:
        """Return the minimum match length for each suffix. Items shorter than ``min_words`` must match in full."""
        min_lengths = np.full(len(self.words), min_words)
        min_lengths[self.starts[:-1]] = np.minimum(self.lengths, min_words)
        return min_lengths


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's benchmark matches: at least ``min_words`` consecutive terms, or all of a shorter item.

    The new columns are ``n_words``; ``hit_spans``, the matched term ranges (zero-based, end-exclusive);
    ``n_hit``, their total length; ``item_ids``, distinct and sorted as strings; ``longest_match``, with its
    offset in both texts, or null; and ``contaminated``. Ties for the longest match are broken by document
    offset, then by item. An item with no terms matches nothing, and a null ``item_id`` is reported as the
    empty string. Results don't depend on ``shard_bytes`` or ``block_bytes``.
    """
    for i, block_bc in enumerate(_broadcast_benchmark_blocks(benchmark, block_bytes)):
        docs = _search_block(
            materialize(docs) if i else docs,
            block_bc,
            min_words,
            shard_bytes,
            resume=i > 0,
        )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return docs.withColumns({"n_hit": n_hit, "contaminated": size("hit_spans") > 0})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return the uncontaminated rows unchanged. Keyword arguments are passed to ``with_contamination``."""
    packed = docs.select(struct("*").alias("row"), "text")
    return unpack_rows(
        with_contamination(packed, benchmark, **kwargs).filter(~col("contaminated"))
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each benchmark item's longest exact match in the corpus, with no minimum length.

    Returns ``item_id`` as a string, ``length``, ``doc_id``, and the start offsets ``doc_word`` and ``item_word``.
    Ties are broken by the smallest ``doc_id`` (nulls first), then by the earliest offset. Items that share no
    term with any document are omitted.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    matches, *remaining = (
        _find_longest_matches_by_shard(texts, block_bc, shard_bytes)
        for block_bc in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    for block_matches in remaining:
        matches = materialize(matches).union(block_matches)
    best = F.min(struct(-col("length"), "length", "doc_id", "doc_word", "item_word"))
    matches = matches.groupBy("item_id").agg(best.alias("best"))
    return matches.select(
        "item_id", "best.length", "best.doc_id", "best.doc_word", "best.item_word"
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the items into blocks of about ``block_bytes``, then deduplicate and broadcast each block."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    total_bytes = (
        items.select(F.sum(octet_length("item_id") + octet_length("text"))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        ).distinct()
        yield broadcast_with_code(
            benchmark.sparkSession,
            _BenchmarkBlock(sorted(map(tuple, block_items.collect()))),
        )


def _search_block(
    docs: DataFrame, block_bc: Broadcast, min_words: int, shard_bytes: int, resume: bool
) -> DataFrame:
    """Add the matches for one benchmark block. If ``resume`` is set, merge them with those of earlier blocks."""

    def search(texts: list[bytes], *prev_columns: list) -> Iterator[tuple]:
        shard = block_bc.value.shard_of(texts)
        hits = _find_matches_by_document(shard, block_bc.value, min_words)
        for doc, n_words in enumerate(shard.lengths.tolist()):
            spans, item_ids, matches = hits[doc]
            if prev_columns and prev_columns[0][doc]:
                prev_spans, prev_ids, prev_match = (
                    column[doc] for column in prev_columns
                )
                spans += [tuple(span.values()) for span in prev_spans]
                item_ids.update(prev_ids)
                matches.append(tuple(prev_match.values()))
            longest = min(
                matches, key=lambda match: (-match[0], match[1:]), default=None
            )
            yield n_words, _merge_spans(spans), sorted(item_ids), longest

    return with_text_results(
        docs,
        search,
        _CONTAMINATION_SCHEMA,
        *map(col, _MATCH_COLUMNS if resume else ()),
        slice_bytes=shard_bytes
    )


def _find_matches_by_document(
    shard: _ConcatenatedTexts, block: _BenchmarkBlock, min_words: int
) -> dict[int, tuple[list, set, list]]:
    """Return each document's matched spans, matching item ids, and matches with their offsets."""
    index = SuffixArray(shard.words)
    min_lengths = block.needed_lengths(min_words)
    hits = defaultdict(lambda: ([], set(), []))
    length_at, suffix_at = np.zeros((2, len(shard.words)), np.int32)
    for matches in index.search(block.words):
        matches = matches.only(min_lengths[matches.suffixes] <= matches.length)
        positions, first_indices = index.places(matches)
        length_at[positions], suffix_at[positions] = (
            matches.length,
            matches.suffixes[first_indices],
        )
        if matches.length <= min_words:
            ids_by_range = defaultdict(set)
            for low, item in zip(
                matches.low.tolist(),
                block.locate(matches.suffixes)[0].tolist(),
                strict=True,
            ):
                ids_by_range[low].add(block.item_ids[item])
            for doc, low in set(
                zip(
                    shard.locate(positions)[0].tolist(),
                    matches.low[first_indices].tolist(),
                    strict=True,
                )
            ):
                hits[doc][1].update(ids_by_range[low])

    # Skip redundant matches that are just a suffix of the match at the previous position.
    positions = np.flatnonzero((length_at > 0) & (length_at >= np.roll(length_at, 1)))
    columns = (
        length_at[positions],
        *shard.locate(positions),
        *block.locate(suffix_at[positions]),
    )
    for length, doc, doc_word, item, item_word in np.column_stack(columns).tolist():
        hits[doc][0].append((doc_word, doc_word + length))
        hits[doc][2].append((length, doc_word, block.item_ids[item], item_word))
    return hits


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_longest_matches_by_shard(
    texts: DataFrame, block_bc: Broadcast, shard_bytes: int
) -> DataFrame:
    """Return each item's longest match in each shard."""
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_ITEM_MATCH_SCHEMA)]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = block_bc.value
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], shard_bytes)
        ):
            chunk = chunk.sort_by("doc_id", null_placement="at_start")
            shard = block.shard_of(chunk["text"].to_pylist())
            lengths, positions, suffixes = _find_longest_matches_by_item(
                SuffixArray(shard.words), block
            )
            (doc_indices, doc_words), (item_indices, item_words) = shard.locate(
                positions
            ), block.locate(suffixes)
            item_ids = pa.array(block.item_ids, pa.string()).take(item_indices)
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(doc_indices),
                    item_ids,
                    lengths,
                    doc_words,
                    item_words,
                ],
                schema.names,
            )

    return texts.mapInArrow(search, schema)


def _find_longest_matches_by_item(
    index: SuffixArray, block: _BenchmarkBlock
) -> np.ndarray:
    """Return each matching item's longest match as three rows: length, first shard position and benchmark suffix."""
    best = np.zeros((3, len(block.item_ids)), np.int64)
    order = np.append(index.order, 0)
    for matches in index.search(block.words):
        ranges, range_indices = np.unique(
            np.column_stack([matches.low, matches.high]), axis=0, return_inverse=True
        )
        positions = np.minimum.reduceat(order, ranges.ravel())[::2][range_indices]
        by_position = np.lexsort([matches.suffixes, positions])
        item_indices, first_indices = np.unique(
            block.locate(matches.suffixes[by_position])[0], return_index=True
        )
        best[0, item_indices] = matches.length
        best[1:, item_indices] = (
            positions[by_position[first_indices]],
            matches.suffixes[by_position[first_indices]],
        )
    return best[:, best[0] > 0]
