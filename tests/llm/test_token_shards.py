"""Test that token shards match the tokenizer output exactly and use the configured Parquet layout."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagreel.llm import vocabulary
from tagreel.llm.token_shards import (
    ShardLayout,
    ids_checksum,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from tagreel.llm.vocabulary import WORD_BPE, read_vocabulary
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    sort_by_doc_id,
    make_random_text,
)
from tests.support import listed

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b's 12",
    make_random_text(0, 30_000),
    *(make_random_text(seed, 300) for seed in range(120)),
]


def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )


def encode_texts(
    texts: list[str | None], tokenizer_file: str = WORD_BPE
) -> list[list[int]]:
    tokenizer = load_tokenizer(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory) -> tuple[str, str]:
    folder = str(tmp_path_factory.mktemp("tokens"))
    layout = ShardLayout(request.param, row_group_bytes=8 << 10, page_bytes=2 << 10)
    write_token_shards(
        documents(spark, TEXTS), folder, metadata=["source"], layout=layout, shards=3
    )
    return folder, request.param


@pytest.fixture(scope="module")
def both_encoders():
    return read_vocabulary(WORD_BPE), load_tokenizer(WORD_BPE)


@settings(max_examples=300, deadline=None)
@given(st.text(" \t\n\v\f\r\x1c 'sSΣİJé̌1.~😀") | st.text())
def test_per_word_encoding_matches_full_text_encoding(both_encoders, text):
    cached_encoder, reference_tokenizer = both_encoders
    assert cached_encoder.encode(pa.array([text])).to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHE_BYTES", 8000)
    cached_encoder = read_vocabulary(WORD_BPE)
    assert [
        [*cached_encoder.encode(pa.array([text]))[0].as_py(), 2] for text in TEXTS[-9:]
    ] == encode_texts(TEXTS[-9:])


def test_token_ids_offsets_and_checksums_round_trip(spark, written):
    rows = sort_by_doc_id(
        read_token_shards(spark, written[0]).withColumn(
            "crc", ids_checksum("token_ids")
        )
    )
    expected = encode_texts(TEXTS)
    assert [row.token_ids for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    assert [row.crc for row in rows] == [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in expected
    ]
    assert {row.metadata.source for row in rows} == {"web"}


def test_shard_files_are_sorted_encoded_and_indexed(written):
    folder, encoding = written
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(folder, "shards").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(len(TEXTS)))
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    row_group = files[0].metadata.row_group(0)
    doc_id_chunk = row_group.column(0)
    token_ids_chunk = row_group.column(row_group.num_columns - 1)
    assert any(encoding.upper() in name for name in token_ids_chunk.encodings)
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index


def test_metadata_query_pushes_down_filter_and_prunes_token_ids(spark, written, capsys):
    read_token_shards(spark, written[0]).filter("doc_id = 50").select(
        "start", "metadata.source"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,50)" in plan and "token_ids" not in plan


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 2), (40, 40), (1000, 170_000), (200_000, 10**12), (10**9, 10**10)],
)
def test_reads_arbitrary_token_range(spark, written, start, stop):
    token_stream = [token for token_ids in encode_texts(TEXTS) for token in token_ids]
    rows = sort_by_doc_id(read_token_range(spark, written[0], start, stop))
    assert [token for row in rows for token in row.token_ids] == token_stream[
        start:stop
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, output):
    texts = ["two  spaces\n\nand lines ", *EDGE_CASE_TEXTS]
    write_token_shards(documents(spark, texts), output, "byte_bpe_50k.json")
    assert [
        row.token_ids for row in sort_by_doc_id(read_token_shards(spark, output))
    ] == encode_texts(texts, "byte_bpe_50k.json")


def test_duplicate_doc_ids_sort_by_text_and_null_ids_sort_last(spark, output):
    rows = [
        (None, "a", None, None),
        (1, "b b", None, None),
        (1, "a", None, None),
        (1, "a", None, None),
    ]
    write_token_shards(spark.createDataFrame(rows, DOCUMENT_SCHEMA), output)
    actual = listed(read_token_shards(spark, output), "start", "doc_id", "n_tokens")
    assert actual == [(0, 1, 2), (2, 1, 2), (4, 1, 3), (7, None, 2)]
