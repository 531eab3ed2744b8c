"""Word tokenization, and helpers for running Python UDFs on size-limited slices of texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    split,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagreel.session import session_settings

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Terms are lowercased words that are also split on ASCII punctuation and control characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(0x80)) if not character.isalnum()
)
_FOLDED_FROM = ascii_uppercase + _SEPARATORS
_FOLDED_TO = ascii_lowercase + " " * len(_SEPARATORS)
_TERM_TRANSLATION_TABLE = bytes.maketrans(_FOLDED_FROM.encode(), _FOLDED_TO.encode())

SLICE_BYTES = 8 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_terms(text: Column) -> Column:
    """Split text into an array of terms, lowercasing only A-Z. A single-character delimiter avoids regex matching."""
    return array_remove(split(translate(text, _FOLDED_FROM, _FOLDED_TO), " "), "")


def split_terms(text: bytes) -> list[bytes]:
    """Split UTF-8 bytes into the same terms as ``extract_terms``."""
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def document_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a text hash, which distinguishes texts that share an id."""
    # A nullable hash keeps its type when written to storage, so joins need no cast and preserve partitioning.
    return F.struct(
        "doc_id", when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    )


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a join ``key`` and a ``row`` struct, avoiding name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields with the same name."""
    fields = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return packed.select(
        *(col("row")[name].alias(name) for name in fields), *result_cols
    )


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = docs.select(F.struct("*").alias("row"), struct.alias("result")).select(
        "row", "result.*"
    )
    return unpack_rows(packed, *packed.columns[1:])


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches at one slice, avoiding large buffers in the JVM and Python."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices, each holding at most ``slice_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def with_slice_results(
    docs: DataFrame,
    func: Callable[..., Sequence],
    ddl: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func``, which returns one array per column, to each slice.

    ``func`` receives Arrow arrays of the texts and of each column in ``extra_cols``. Other columns stay in the JVM.
    """
    schema = StructType.fromDDL(ddl)

    @arrow_udf(schema)
    def slice_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield pa.StructArray.from_arrays(
                    func(*(column[row_slice] for column in columns)), schema.names
                )
        # The Python worker is reused and would otherwise hold on to the memory of its largest batch.
        pa.default_memory_pool().release_unused()

    return with_fields(
        docs, slice_results(F.struct(text_or_empty().alias("text"), *extra_cols))
    )


def with_text_results(
    docs: DataFrame,
    func: Callable[..., Iterable[tuple]],
    ddl: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Like ``with_slice_results``, but ``func`` takes lists (texts as UTF-8 bytes) and returns one tuple per text."""
    row_type = to_arrow_type(StructType.fromDDL(ddl))

    def apply_to_lists(
        texts: pa.StringArray, *extra_arrays: pa.Array
    ) -> list[pa.Array]:
        lists = (
            column.to_pylist() for column in (texts.cast(pa.binary()), *extra_arrays)
        )
        return pa.array(list(func(*lists)), row_type).flatten()

    return with_slice_results(
        docs, apply_to_lists, ddl, *extra_cols, slice_bytes=slice_bytes
    )
