"""Find shingle sets that share enough signatures to be near-duplicate candidates.

A corpus has about as many signatures as words, and nearly all are unique. They are therefore
hash-partitioned into blocks and shuffled as packed arrays of 12-byte entries, and only signatures
shared by multiple sets become rows. Four bytes identify the signature within its block. The other
eight encode its ``holder``: the set's tag, the band, and the number of shared signatures required
for a match in that band.

Sets with colliding tags have their signatures merged, which can add false positives but never
drops a candidate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripmill.llm.partenum import PartEnum, run_lengths, shingle_sets
from tripmill.llm.tasks import (
    Batches,
    lengths_to_offsets,
    map_batches,
    map_groups,
    expand_runs,
    slice_text_batches,
)

SHINGLES_PER_BLOCK = 1_000_000

_TAG_BYTES = 5
_BAND_BITS = 8
_NEEDED_BITS = 16
_PACKED_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "block": pa.int64(),
        "holders": pa.binary(),
        "signatures": pa.binary(),
    }
)


def shingle_set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return xxh3_128_digest(shingles)


def key_to_tag(key_col: str) -> Column:
    """Convert the leading bytes of a set's key to a numeric tag."""
    return (
        F.conv(F.hex(F.substring(key_col, 1, _TAG_BYTES)), 16, 10)
        .cast("long")
        .alias("tag")
    )


def find_shared_signatures(
    documents: DataFrame, width: int, scheme: PartEnum, total_shingles: int
) -> DataFrame:
    """Return the ``tag`` of each candidate set and the ``bands`` in which it may have a match.

    Each band lists the ``signatures`` shared with other sets, at least ``needed`` of them.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    blocks = max(total_shingles // SHINGLES_PER_BLOCK, parallelism)
    packed_df = map_batches(
        documents.select(F.col("text").cast("string")),
        partial(_pack_signatures, width=width, scheme=scheme, blocks=blocks),
        "route long, block long, holders binary, signatures binary",
    )
    holder = F.col("holder")
    band = (
        F.shiftright(holder, _NEEDED_BITS).bitwiseAND(2**_BAND_BITS - 1).alias("band")
    )
    min_shared = holder.bitwiseAND(2**_NEEDED_BITS - 1)
    return (
        map_groups(
            packed_df,
            ["route"],
            _filter_shared_signatures,
            "holder long, signatures array<long>",
            blocks,
        )
        .groupBy(holder)
        .agg(
            F.array_distinct(F.flatten(F.collect_set("signatures"))).alias("signatures")
        )
        .filter(F.size("signatures") >= min_shared)
        .groupBy(F.shiftrightunsigned(holder, _BAND_BITS + _NEEDED_BITS).alias("tag"))
        .agg(
            F.collect_list(
                F.struct(band, min_shared.alias("needed"), "signatures")
            ).alias("bands")
        )
    )


def _signed(
    sets_by_key: dict[bytes, np.ndarray], scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray]:
    """Return all signatures of the given distinct sets and the encoded holder of each."""
    sets = list(sets_by_key.values())
    sizes = np.array(list(map(len, sets)))
    tags = np.array([int.from_bytes(key[:_TAG_BYTES]) for key in sets_by_key])
    set_indices, bands = scheme.bands(sizes)
    # Capping the threshold is safe: requiring fewer shared signatures never drops a match.
    min_shared = np.minimum(
        scheme.shared_at_least(sizes[set_indices], bands), 2**_NEEDED_BITS - 1
    )
    holders = (tags[set_indices] << _BAND_BITS | bands) << _NEEDED_BITS | min_shared
    signatures, holder_indices = scheme.signatures(
        [sets[i] for i in set_indices], bands
    )
    return signatures, holders[holder_indices]


def _pack_signatures(
    batches: Batches, width: int, scheme: PartEnum, blocks: int
) -> Batches:
    for batch in slice_text_batches(batches):
        sets_by_key = {
            shingle_set_digest(shingles): shingles
            for shingles in shingle_sets(batch["text"], width)
            if len(shingles)
        }
        if not sets_by_key:
            continue
        signatures, holders = _signed(sets_by_key, scheme)
        block_ids, routes = _route_signatures(signatures, blocks)
        order = np.lexsort([block_ids, routes])
        group_keys = routes[order].astype(np.int64) * blocks + block_ids[order]
        offsets = lengths_to_offsets(run_lengths(group_keys))
        payloads = _slice_to_binary(holders[order], offsets), _slice_to_binary(
            signatures[order].astype(np.uint32), offsets
        )
        yield pa.record_batch(
            [*np.divmod(group_keys[offsets[:-1]], blocks), *payloads], _PACKED_SCHEMA
        )


def _slice_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return each slice as a binary value."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _route_signatures(
    signatures: np.ndarray, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block id and shuffle key of each signature in a batch, salted to avoid skew.

    Two holders go to the signature's own block, so it is detected as shared for all other holders
    there. If at least two more remain, they can be matched with each other, so their shuffle key
    gets a per-batch salt.
    """
    block_ids = (signatures >> 32) % np.uint64(blocks)
    order = np.argsort(signatures)
    holder_counts = run_lengths(signatures[order])
    run_ids, ranks = expand_runs(holder_counts)
    routes = block_ids.copy()
    routes[order[(ranks >= 2) & (holder_counts[run_ids] >= 4)]] += (
        signatures.sum() >> 32
    )
    block_dtype = np.min_scalar_type(blocks)
    return block_ids.astype(block_dtype), (routes % np.uint64(blocks)).astype(
        block_dtype
    )


def _filter_shared_signatures(packed: pa.Table) -> pa.Table:
    def unpack_column(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(packed[column].to_pylist()), dtype)

    sizes = [len(payload) // 4 for payload in packed["signatures"].to_pylist()]
    signatures = np.repeat(packed["block"].to_numpy() << 32, sizes)
    signatures |= unpack_column("signatures", np.uint32)
    order = np.argsort(signatures)
    signatures = signatures[order]
    holders = unpack_column("holders", np.int64)[order]

    lengths = run_lengths(signatures)
    starts = lengths_to_offsets(lengths)[:-1]
    # Duplicates of a text in different batches have the same holder, so they don't count as shared.
    is_shared = np.minimum.reduceat(holders, starts) < np.maximum.reduceat(
        holders, starts
    )
    shared_indices = np.flatnonzero(np.repeat(is_shared, lengths))
    shared_indices = shared_indices[np.argsort(holders[shared_indices], kind="stable")]
    offsets = lengths_to_offsets(run_lengths(holders[shared_indices]))
    signature_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), signatures[shared_indices]
    )
    return pa.table(
        {"holder": holders[shared_indices[offsets[:-1]]], "signatures": signature_lists}
    )
