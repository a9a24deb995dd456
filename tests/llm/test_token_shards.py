"""Tests for token shards: parity with the reference tokenizer, and on-disk layout."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    random_text,
    read_parquet_rows,
)
from tripmill.llm import queries, tokens
from tripmill.llm.token_shards import TokenShard, read_documents, write_token_shards


def reference_token_ids(
    texts, end_id: int, vocabulary: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary or tokens.default_vocabulary_path())
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encoded]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_query_matches_reference_encoding_in_doc_id_order(spark, sample_dir):
    doc_ids, texts, *_ = zip(*sorted(read_parquet_rows(sample_dir, "documents")))
    encoded = reference_token_ids(texts, end_id=2)
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, offset, ids in zip(doc_ids, offsets, encoded)
    ]
    assert_same_rows(
        collect_rows(queries.token_shard_round_trip(spark, sample_dir)), expected
    )


def test_edge_case_documents_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "token shards")
    layout = {"sequence_length": 16, "sequences_per_batch": 64, "shards": 4}
    write_token_shards(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), output_dir, end_id=2, **layout
    )
    rows = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )

    doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    expected = zip(doc_ids, map(as_bytes, reference_token_ids(texts, end_id=2)))
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in rows], expected)
    assert [row.doc_id for row in rows] == [None, None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


@pytest.mark.parametrize("end_id, id_type", [(2, np.uint16), (70_000, np.uint32)])
def test_sequences_are_zero_copy_views_of_memory_mapped_file(
    spark, tmp_path, end_id, id_type
):
    texts = [random_text(40, seed) for seed in range(20)]
    layout = {"sequence_length": 50, "sequences_per_batch": 7, "shards": 1}
    documents_df = make_documents_df(spark, make_documents(texts))
    [entry] = write_token_shards(
        documents_df, f"{tmp_path}/out", end_id=end_id, **layout
    ).collect()
    token_stream = sum(reference_token_ids(texts, end_id), [])
    padded = token_stream + [0] * (-len(token_stream) % 50)

    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(f"{tmp_path}/out/{entry.file}")
    assert (len(shard), entry.n_tokens) == (entry.n_sequences, len(token_stream))
    for index in reversed(range(len(shard))):
        ids, mask = shard[index]
        assert ids.dtype == id_type and not ids.flags.owndata
        assert ids.tolist() == padded[index * 50 : index * 50 + 50]
        assert mask.to_pylist() == [
            index * 50 + offset < len(token_stream) for offset in range(50)
        ]
    assert pa.total_allocated_bytes() <= allocated_before
    with pytest.raises(IndexError):
        shard[len(shard)]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_is_used_only_when_it_preserves_token_ids(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 3_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    assert encoder.by_word == by_word
    edge_cases = [None, "", "\u00a0", "\u0301a \u0301 it's  ΟΔΟΣ\x1c<|endoftext|>x\n"]
    for texts in (
        [None],
        edge_cases,
        [random_text(50, 1)],
        [random_text(80, 1), *edge_cases],
        [random_text(300, 2), random_text(9, 1)],
    ):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [[*ids.tolist(), 0] for ids in encoded] == reference_token_ids(
            texts, 0, path
        )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    documents_df = make_documents_df(spark, [])
    assert write_token_shards(documents_df, output_dir, end_id=2).isEmpty()
    assert read_documents(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, output_dir, end_id=2)
