"""Pack documents into few training sequences, splitting only those that exceed the token limit.

Chunks are hash-partitioned into pools of bounded size, each a sample of the length distribution.
Each pool is bin-packed by an island-model genetic algorithm, with islands in separate tasks. After
each epoch, a shuffle migrates every island's best packing to the next island in a ring. Finally,
each pool selects the best packing across its islands. The search uses only chunk lengths; the
tokens stay in shared storage.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.bin_evolution import IslandPopulation
from tripmill.llm.tasks import (
    Batches,
    lengths_to_offsets,
    map_batches,
    map_groups,
    slice_text_batches,
)
from tripmill.llm.tokens import encode_documents, encoder_for, broadcast_vocabulary
from tripmill.sources.workspace import materialize_as_parquet

MAX_TOKENS = 2048

_CHUNK_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
# Each row holds either an island's items and their lengths, or one packing of those items.
_ISLAND_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "items": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "bins": pa.binary(),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm.

    Attributes:
        pool_size: Approximate number of chunks packed together.
        islands: Number of populations per pool.
        population: Number of packings each island retains.
        epochs: Number of evolution rounds, each followed by a migration.
        children: Number of offspring each island generates per epoch.
    """

    pool_size: int = 16_384
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children: int = 60
    seed: int = 0


def chunk_documents(
    documents: DataFrame,
    *,
    end_id: int,
    vocabulary: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Returns one row per chunk with ``doc_id``, the chunk index ``piece``, its ``start`` offset in
    the document, ``length`` and token ``ids``. Every chunk but a document's last has ``max_tokens``
    tokens. A null or empty text yields one chunk containing only the end id. Duplicate rows and
    rows with null ids are chunked like any other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocab_bc = broadcast_vocabulary(documents.sparkSession, vocabulary)
    chunk_fn = partial(
        _chunk_batches, vocabulary=vocab_bc, end_id=end_id, max_tokens=max_tokens
    )
    return map_batches(
        texts, chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _chunk_batches(
    batches: Batches, vocabulary: Broadcast, end_id: int, max_tokens: int
) -> Batches:
    for batch in slice_text_batches(batches):
        chunks = []
        for doc_id, ids in encode_documents(
            [batch], encoder_for(vocabulary.value), end_id
        ):
            for chunk_idx, start in enumerate(range(0, len(ids), max_tokens)):
                chunk = ids[start : start + max_tokens]
                chunks.append((doc_id, chunk_idx, start, len(chunk), chunk.tobytes()))
        yield pa.RecordBatch.from_struct_array(pa.array(chunks, _CHUNK_TYPE))


def pack_chunks(
    chunks: DataFrame,
    max_tokens: int = MAX_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in it.

    No pool uses more sequences than best-fit decreasing would. Rows of equal length and duplicate
    rows are treated as separate chunks. A row whose length is null, non-positive or at least
    ``max_tokens`` gets its own sequence. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all other columns are preserved. Empty input returns no rows.
    """
    row = F.struct("*").alias("row")
    indexed = chunks.drop("sequence_id", "offset").select(
        row, F.col("length").cast("long")
    )
    indexed = materialize_as_parquet(
        indexed.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )
    packable = indexed.filter(F.col("length").between(1, max_tokens - 1))
    n_pools = packable.count() // evolution.pool_size + 1

    pool_items = F.sort_array(F.collect_list(F.struct("item", "length")))
    islands = (
        packable.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_pools)).alias("pool"))
        .agg(pool_items["item"].alias("items"), pool_items["length"].alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
        )
        .withColumn("bins", F.lit(None).cast("binary"))
    )
    schema = (
        "pool long, island int, items array<long>, lengths array<long>, bins binary"
    )
    for epoch in range(evolution.epochs):
        evolve_fn = partial(
            _evolve_island, epoch=epoch, capacity=max_tokens, evolution=evolution
        )
        islands = map_groups(
            islands, ["pool", "island"], evolve_fn, schema, n_pools * evolution.islands
        )
    assign_fn = partial(_assign_sequence_offsets, capacity=max_tokens)
    assignments = map_groups(
        islands,
        ["pool"],
        assign_fn,
        "item long, sequence_id long, offset long",
        n_pools,
    )

    return indexed.join(assignments, "item", "left").select(
        "row.*",
        F.coalesce("sequence_id", "item").alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
    )


def _first_non_null_array(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].drop_null()[0].values.to_numpy()


def _decode_bin_assignments(rows: pa.Table) -> list[np.ndarray]:
    # Sort so that a retried task generates the same offspring regardless of input row order.
    return [
        np.frombuffer(bins, np.int32)
        for bins in sorted(rows["bins"].drop_null().to_pylist())
    ]


def _evolve_island(
    rows: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    pool_id, island_id = (rows[key][0].as_py() for key in ("pool", "island"))
    items = _first_non_null_array(rows, "items")
    lengths = _first_non_null_array(rows, "lengths")
    island = IslandPopulation(
        lengths,
        capacity,
        np.random.default_rng([evolution.seed, pool_id, island_id, epoch]),
    )
    population = list(map(island.packing, _decode_bin_assignments(rows))) or [
        island.founder(is_plain=island_id == i == 0)
        for i in range(evolution.population)
    ]
    population = island.evolve(population, evolution.population, evolution.children)

    island_key = {"pool": pool_id, "island": island_id}
    population_rows = [
        island_key | {"bins": packing.bins.tobytes()} for packing in population
    ]
    migrant_row = population_rows[0] | {"island": (island_id + 1) % evolution.islands}
    return pa.Table.from_pylist(
        [
            island_key | {"items": items, "lengths": lengths},
            *population_rows,
            migrant_row,
        ],
        _ISLAND_SCHEMA,
    )


def _assign_sequence_offsets(rows: pa.Table, capacity: int) -> pa.Table:
    """Return each item's sequence id and offset in the pool's best packing.

    A sequence takes the id of its first item.
    """
    items = _first_non_null_array(rows, "items")
    lengths = _first_non_null_array(rows, "lengths")
    island = IslandPopulation(lengths, capacity, np.random.default_rng(0))
    bins = min(map(island.packing, _decode_bin_assignments(rows))).bins
    order = np.argsort(bins, kind="stable")
    first_idx = np.searchsorted(bins[order], bins[order])
    starts = lengths_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "item": items[order],
            "sequence_id": items[order][first_idx],
            "offset": starts - starts[first_idx],
        }
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id``'s concatenated ``ids``, with chunk ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )
