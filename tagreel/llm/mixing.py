"""Weighted source mixing, with fixed-size blocks allocated to shards by Sainte-Laguë apportionment.

Each source's documents are arranged in a seeded random order and treated as a circular sequence of words (a ring).
Blocks are read from a seeded starting block, wrapping around again if the source is oversampled. The blocks are
contiguous, so the selection is a random sample in which only the first and last document can be incomplete.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from tagreel.functions.rows import nulls_last_sort_key
from tagreel.llm.apportionment import allocate_sainte_lague_quotas, with_capped_targets
from tagreel.llm.texts import WORD_PATTERN, text_or_empty, unpack_rows
from tagreel.operators.joins import join_lookup
from tagreel.operators.ordered import with_row_numbers
from tagreel.sources.storage import materialize


@dataclass(frozen=True)
class MixRules:
    """Mix settings: sample ``total_share`` times the corpus word count, each word at most ``max_repeats`` times."""

    total_share: float = 1.5
    max_repeats: int = 2
    block_words: int = 64
    shard_blocks: int = 2**18
    seed: int = 0


DEFAULT_RULES = MixRules()


class Mix:
    """A mix of ``docs`` weighted by their ``source`` column, using a table of ``source`` and ``weight``.

    Null is treated as a regular source. Sources with a missing, null or non-positive weight are excluded, and
    multiple weights for a source are summed. Texts without words are never sampled. Duplicate rows count as
    separate documents. The result depends only on the rows and the rules, not on the input partitioning.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, rules: MixRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._rows = _assign_seeded_buckets(docs, rules.seed)
        self._cells = materialize(
            self._rows.groupBy("party", "cell").agg(F.sum("size").alias("cell_size"))
        )

        weights = weights.filter(col("weight") > 0).groupBy(_source_join_key())
        weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
        sources = self._cells.groupBy("party").agg(
            F.sum("cell_size").alias("source_size")
        )
        sources = materialize(
            sources.join(weights, "party", "left").fillna(0.0, "weight")
        )
        word_budget = rules.total_share * (
            sources.select(F.sum("source_size")).first()[0] or 0
        )
        sources = with_capped_targets(
            sources.withColumn("cap", rules.max_repeats * col("source_size")),
            word_budget,
        )

        # Sum as decimals so that the result does not depend on aggregation order.
        total_words = (
            sources.select(F.sum(col("target").cast("decimal(28, 6)"))).first()[0] or 0
        )
        num_blocks = round(total_words / rules.block_words)
        self._shards = max(math.ceil(num_blocks / rules.shard_blocks), 1)
        self._quotas = materialize(
            allocate_sainte_lague_quotas(sources, num_blocks, rules.shard_blocks)
        )
        block_counts = self._quotas.groupBy("party").agg(F.sum("quota").alias("blocks"))
        self._sources = materialize(
            sources.join(block_counts, "party", "left").fillna(0, "blocks")
        )

    def quotas(self) -> DataFrame:
        """Return the block ``quota`` per ``shard`` and ``source``. Every shard except the last is full."""
        return self._quotas.select("shard", "party.source", "quota")

    def with_shares(self, *columns: str) -> DataFrame:
        """Add each row's word count (``size``), ``source_size``, ``target`` and sampled word count (``taken``).

        If ``columns`` are given, only those input columns are kept, which avoids shuffling the text.
        """

        def count_words_before(position: Column) -> Column:
            """Count the document's words before a position, including every full pass over the ring."""
            ring_size = greatest("source_size", lit(1))
            last_pass_words = least(
                greatest(position % ring_size - col("start"), lit(0)), "size"
            )
            return _integer_divide(position, ring_size) * col("size") + last_pass_words

        sampled = count_words_before(
            col("run_start") + col("run_length")
        ) - count_words_before(col("run_start"))
        projection = (
            struct(*(col("row")[name].alias(name) for name in columns))
            if columns
            else col("row")
        )
        with_offsets = self._placed(self._rows.withColumn("row", projection))
        return unpack_rows(
            with_offsets.withColumn("taken", sampled),
            "size",
            "source_size",
            "target",
            "taken",
        )

    def documents(self, shard_column: str | None = "shard") -> DataFrame:
        """Return whole documents, once per sampled block containing their middle word, in that block's shard."""
        rules = self._rules
        rows = self._placed(self._rows).filter(col("size") > 0)
        rows = rows.withColumn(
            "round", explode(sequence(lit(0), lit(rules.max_repeats - 1)))
        )
        midpoint = col("start") + shiftright("size", 1)
        ring_size = greatest("source_size", lit(1))
        position = (
            pmod(midpoint - col("run_start"), ring_size) + col("round") * ring_size
        )
        rows = rows.filter(position < col("run_length"))
        rows = rows.withColumn(
            "block", _integer_divide(position, lit(rules.block_words))
        )

        def to_bin(block: Column) -> Column:
            """Bin blocks by mean quota for the range join. A source's quotas are similar, so bins span few shards."""
            return _integer_divide(
                block, greatest(ceil(col("blocks") / self._shards), lit(1))
            )

        first = col("earlier")
        last = col("earlier") + col("quota") - 1
        quotas = join_lookup(
            self._quotas, self._sources.select("party", "blocks"), "party"
        )
        quotas = quotas.withColumn(
            "stretch", explode(sequence(to_bin(first), to_bin(last)))
        ).drop("blocks")
        rows = rows.withColumn("stretch", to_bin(col("block")))
        rows = join_lookup(rows, materialize(quotas), ["party", "stretch"]).filter(
            col("block").between(first, last)
        )
        if shard_column is None:
            return unpack_rows(rows)
        return unpack_rows(
            rows.select("row", col("shard").alias(shard_column)), shard_column
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``start`` offset in its source's ring, and the start and length of the sampled range."""
        rules = self._rules
        offset = F.sum("cell_size").over(
            Window.partitionBy("party").orderBy("cell")
        ) - col("cell_size")
        ring_blocks = greatest(ceil(col("source_size") / rules.block_words), lit(1))
        buckets = join_lookup(
            self._cells.withColumn("cell_start", offset), self._sources, "party"
        ).withColumns(
            {
                "run_start": pmod(xxhash64(lit(rules.seed), "party"), ring_blocks)
                * rules.block_words,
                "run_length": least(col("blocks") * rules.block_words, "cap"),
            }
        )
        bucket_window = (
            Window.partitionBy("party", "cell")
            .orderBy("turn")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start = col("cell_start") + F.sum("size").over(bucket_window) - col("size")
        return rows.join(buckets, ["party", "cell"]).withColumn("start", start)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = materialize(docs.select(_source_join_key()).distinct())
    prefix_key = struct(
        "party.no_source", substring("party.source", 1, 2).alias("initials")
    )
    numbered = with_row_numbers(sources, [], ["party"], prefix_key, "number")
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("party.source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Return a null-safe join and sort key for the source.

    The key is cast to its stored type. Otherwise a join would add an implicit cast and lose the partitioning.
    """
    return (
        nulls_last_sort_key("source")
        .cast("struct<no_source: boolean, source: string>")
        .alias("party")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _assign_seeded_buckets(docs: DataFrame, seed: int) -> DataFrame:
    """Pack each row with its word count (``size``), seeded sort hash (``turn``) and hash range bucket (``cell``).

    There are more buckets than shuffle partitions, so even a single source is spread across all tasks.
    """
    bucket_bits = (
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    sort_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    rows = docs.select(
        struct("*").alias("row"),
        _source_join_key(),
        n_words.alias("size"),
        sort_hash.alias("turn"),
    )
    return rows.withColumn("cell", shiftright("turn", 64 - bucket_bits))
