"""Tests for the corpus pipeline stages. All texts are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    make_documents,
    random_text,
    with_extra_columns,
)
from tests.llm.test_packing import validate_sequences, reference_chunks
from tripmill.sources.workspace import materialize_as_parquet

QUESTION = random_text(25, "question")


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean = make_documents(random_text(80, seed) for seed in range(20))
    clean += [
        row
        for row in dict.fromkeys(EDGE_CASE_DOCUMENTS)
        if (row[1] or "").count(" ") >= 29
    ]
    with_pii, masked = (
        [make_document(30, f"{random_text(40, 'mail')} {email}")]
        for email in ("a@b.example", "[EMAIL]")
    )
    contaminated = [make_document(31, f"{random_text(40, 'quiz')} {QUESTION}")]
    duplicates = [
        make_document(32, random_text(80, 1)),
        make_document(33, random_text(84, 2)),
        make_document(9007, random_text(30, "repeated row")),
    ]
    low_quality = [
        make_document(-1, random_text(80, 3).upper()),
        *(row for row in EDGE_CASE_DOCUMENTS if row not in clean),
    ]
    expected_by_stage = [
        clean + with_pii + contaminated + duplicates,
        clean + with_pii + contaminated,
        clean + with_pii,
        clean + masked,
    ]

    docs = input_df = make_documents_df(spark, expected_by_stage[0] + low_quality)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(collect_rows(docs), with_extra_columns(expected))
    packed = pack(spark, docs, data_dir).collect()
    expected_chunks = [
        (*chunk, zlib.crc32(token_ids))
        for *chunk, token_ids in reference_chunks(expected_by_stage[-1], 2048)
    ]
    assert_same_rows([row[:5] for row in packed], expected_chunks)
    assert validate_sequences(packed, 2048)


def test_pipeline_handles_empty_input(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
