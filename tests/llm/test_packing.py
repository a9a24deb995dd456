"""Tests for sequence packing: exact chunking, valid sequences and gains over best-fit decreasing."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, read_parquet_rows
from tests.llm.test_token_shards import as_bytes, reference_token_ids
from tripmill.llm import packing, queries
from tripmill.llm.bin_evolution import IslandPopulation
from tripmill.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    doc_ids, texts, *_ = zip(*rows)
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk := ids[start : start + capacity]),
            as_bytes(chunk),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts, end_id=0))
        for start in range(0, len(ids), capacity)
    ]


def validate_sequences(chunks: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return sequences


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def test_query_matches_reference_chunks_and_packs_near_optimally(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).collect()
    chunks = reference_chunks(read_parquet_rows(sample_dir, "documents"), 2048)
    assert_same_rows(
        [row[:5] for row in packed],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks],
    )
    assert (
        len(validate_sequences(packed, 2048))
        <= math.ceil(sum(row.length for row in packed) / 2048) + 1
    )


def test_edge_case_documents_are_chunked_packed_and_assembled(spark):
    chunks_df = chunk_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), end_id=0, max_tokens=256
    )
    packed_df = pack_chunks(chunks_df, 256, EvolutionConfig(epochs=1))
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], reference_chunks(EDGE_CASE_DOCUMENTS, 256)
    )
    expected = [
        (
            sequence_id,
            b"".join(chunk.ids for chunk in sequence_chunks),
            [chunk.doc_id for chunk in sequence_chunks],
            [chunk.length for chunk in sequence_chunks],
        )
        for sequence_id, sequence_chunks in validate_sequences(rows, 256).items()
    ]
    assert_same_rows(collect_rows(assemble_sequences(packed_df)), expected)


def test_multi_pool_evolution_beats_best_fit_on_hard_to_pack_lengths(spark):
    rng = random.Random(1)
    lengths = [rng.randint(400, 1100) for _ in range(900)]
    chunks_df = spark.createDataFrame(pa.table({"length": lengths}))
    packed = pack_chunks(
        chunks_df, evolution=EvolutionConfig(pool_size=500, islands=3)
    ).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert len(validate_sequences(packed, 2048)) < 0.99 * best_fit_decreasing(
        lengths, 2048
    )


def test_unpackable_rows_get_their_own_sequences_and_keep_their_columns(spark):
    lengths = [None, 0, -1, 10, 11, 5, 5]
    chunks_df = spark.createDataFrame(
        [(n, "mine", "old") for n in lengths], "length long, item string, offset string"
    )
    packed = pack_chunks(chunks_df, 10, EvolutionConfig(epochs=1)).collect()
    assert len({row.sequence_id for row in packed}) == 6
    assert {row.item for row in packed} == {"mine"} and sorted(
        row.offset for row in packed
    ) == [0] * 6 + [5]


def test_crossover_preserves_all_items_and_respects_capacity():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 100, 200)
    island = IslandPopulation(lengths, 100, rng)
    parent = island.founder(is_plain=True)
    donor = island.founder(is_plain=False)
    assert parent.n_bins == best_fit_decreasing(lengths.tolist(), 100)
    for _ in range(100):
        parent, donor = island.crossover(parent, donor), parent
        assert (
            parent.loads.sum() == lengths.sum()
            and 0 < parent.loads.min() <= parent.loads.max() <= 100
        )


def test_best_packing_migrates_to_next_island_in_ring():
    row = {"pool": 0, "island": 2, "items": [1, 2, 3], "lengths": [6, 7, 4]}
    evolved = packing._evolve_island(
        pa.Table.from_pylist([row], packing._ISLAND_SCHEMA),
        0,
        10,
        EvolutionConfig(islands=3),
    )
    [migrant] = [row for row in evolved.to_pylist() if row["island"] != 2]
    assert migrant["island"] == 0 and np.frombuffer(
        migrant["bins"], np.int32
    ).tolist() == [1, 0, 1]


def test_empty_input_returns_no_chunks(spark):
    assert queries.packing_plan(make_documents_df(spark, [])).isEmpty()
