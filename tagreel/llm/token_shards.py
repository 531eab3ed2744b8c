"""Parquet shard storage for a tokenized corpus, supporting single-document lookups and metadata-only reads.

``shards/`` holds one row per document in ascending ``doc_id`` order, with its token ids as an array column.
``manifest/`` holds one row per shard, with the shard's start offset in the global token stream.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tagreel.llm.texts import iter_slices, use_small_batches, text_or_empty
from tagreel.llm.vocabulary import WORD_BPE, to_id_arrays, broadcast_vocabulary
from tagreel.operators.joins import join_lookup
from tagreel.sources.storage import write_table

_ENCODED_SCHEMA = "offset bigint, n_tokens bigint, token_ids array<int>"


@dataclass(frozen=True)
class ShardLayout:
    """Parquet layout for token ids. A row group is the unit a task reads; a page is the smallest unit decoded."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self):
        if self.encoding == "delta" and self.compression.lower() in (
            "none",
            "uncompressed",
        ):
            raise ValueError(
                "Delta encoding needs compression: Spark misreads the strings of such files otherwise."
            )

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. The writer adds column and offset indexes automatically."""
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # Only the v2 format delta-encodes integers that aren't dictionary-encoded.
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # By default, size checks are at least 100 rows apart, and 100 long documents far exceed the page size.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            # Token id pages are located by row index, so their min/max statistics and histograms would go unused.
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.size.statistics.enabled": False,
        }


DEFAULT_LAYOUT = ShardLayout()


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: str = WORD_BPE,
    end_id: int = 2,
    metadata: Sequence[str] = (),
    layout: ShardLayout = DEFAULT_LAYOUT,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the shards to a new folder, and return the manifest.

    The columns listed in ``metadata`` are stored in a struct of that name. If ``shards`` is not set, adaptive
    query execution sizes the shards. A null or empty text is encoded as just ``end_id``. Rows with duplicate
    ``doc_id`` values are all written, ordered by text, and null ids sort last. Spark's commit protocol excludes
    files from failed or duplicate task attempts, and the manifest is written last.
    """
    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    df = docs.select("doc_id", *metadata_cols, text_or_empty().alias("text"))
    id_order = asc_nulls_last("doc_id")
    df = (
        df.repartitionByRange(shards, id_order)
        if shards
        else df.repartitionByRange(id_order)
    )
    df = df.sortWithinPartitions(id_order, "text").withColumn(
        "shard", spark_partition_id()
    )
    encoded = _encode_texts(
        df, broadcast_vocabulary(docs.sparkSession, vocabulary), end_id
    )
    with use_small_batches(docs.sparkSession):
        encoded.write.options(**layout.writer_options()).parquet(f"{folder}/shards")

    shards_df = docs.sparkSession.read.schema(encoded.schema).parquet(
        f"{folder}/shards"
    )
    manifest = shards_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return write_table(manifest.withColumn("start", start), f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards and add ``start``, each document's offset in the global token stream.

    A filter on ``doc_id`` prunes row groups and pages, and ``token_ids`` is decoded only if it is selected.
    """
    shard_offsets = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    df = join_lookup(spark.read.parquet(f"{folder}/shards"), shard_offsets, "shard")
    return df.withColumn("start", col("start") + col("offset")).drop("offset")


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)``, returning ``doc_id``, ``start`` and ``token_ids`` per document.

    Documents are located using the manifest and the scalar columns, so only their token id pages are read.
    """
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )

    def build_range_filter(table: DataFrame, column: str) -> Column:
        return col(column).between(
            *table.filter(overlaps).agg(F.min(column), F.max(column)).first()
        )

    df = read_token_shards(spark, folder).filter(
        build_range_filter(spark.read.parquet(f"{folder}/manifest"), "shard")
    )
    df = df.filter((build_range_filter(df, "doc_id") | isnull("doc_id")) & overlaps)
    overlap_start = greatest("start", lit(start))
    token_slice = F.slice(
        "token_ids",
        overlap_start - col("start") + 1,
        least(stop - overlap_start, "n_tokens"),
    )
    return df.select(
        "doc_id", overlap_start.alias("start"), token_slice.alias("token_ids")
    )


def ids_checksum(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of a non-null token id array, serialized as little-endian 32-bit integers."""

    @arrow_udf("bigint")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(ids.astype("<i4", copy=False))
                for ids in to_id_arrays(id_lists)
            ],
            pa.int64(),
        )

    return compute_checksums(token_ids)


def _encode_texts(df: DataFrame, vocabulary: Broadcast, end_id: int) -> DataFrame:
    """Replace ``text`` with its token ids, token count and token ``offset`` within the partition."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            ids = vocabulary.value.encode(chunk["text"])
            offsets = ids.offsets.to_numpy() + np.arange(len(chunk) + 1)
            terminated_ids = np.insert(
                ids.values.to_numpy().astype(np.int32), ids.offsets[1:], end_id
            )
            tokens = pa.ListArray.from_arrays(offsets, terminated_ids)
            yield pa.record_batch(
                [
                    *chunk.drop_columns("text").columns,
                    start + offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ],
                names=schema.names,
            )
            start += offsets[-1]

    return df.mapInArrow(encode, schema)
