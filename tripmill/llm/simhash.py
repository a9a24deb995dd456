"""Sliding-window SimHash fingerprints and multi-index keys for searching them.

Bit i of a fingerprint is the majority vote of bit i across the window's hashes (Charikar, 2002).
All 64 bit positions are counted in parallel: counts are stored as bit planes, one long per binary
digit, and summed with full-adder logic. This takes about five operations per hash, all in generated
code, and a larger window reuses the counts of the smaller window that forms its prefix.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Window sizes supported by the adders. All are odd, so votes never tie.
WINDOW_SIZES = (3, 5, 7, 11, 15, 23, 31, 47, 63)

BLOCKS = 4
_BLOCK_BITS = 64 // BLOCKS


class _VoteCounters:
    """Builds bit-sliced vote count columns for ranges of hashes, grouped in dependency layers."""

    def __init__(self, hashes: Column, start: Column) -> None:
        self._hashes, self._start = hashes, start
        self._counts: dict[tuple[int, int], list[Column]] = {}
        self.layers: dict[int, dict[str, Column]] = defaultdict(dict)

    def count(self, offset: int, size: int) -> list[Column]:
        """Return the count's bit planes, LSB first, for ``size`` hashes from ``start + offset``."""
        if size == 1:
            return [
                F.coalesce(
                    F.get(self._hashes, self._start + offset), F.lit(0).cast("long")
                )
            ]
        if (offset, size) not in self._counts:
            prefix_size = 2 ** (size.bit_length() - 1) - 1
            [carry], planes = self.count(offset + size - 1, 1), []
            for left, right in zip_longest(
                self.count(offset, prefix_size),
                self.count(offset + prefix_size, size - prefix_size - 1),
            ):
                partial_sum = left if right is None else left.bitwiseXOR(right)
                planes.append(partial_sum.bitwiseXOR(carry))
                carry = partial_sum.bitwiseAND(carry)
                if right is not None:
                    carry = carry.bitwiseOR(left.bitwiseAND(right))
            plane_columns = {
                f"votes_{offset}_{size}_{i}": plane
                for i, plane in enumerate([*planes, carry])
            }
            self.layers[len(plane_columns)].update(plane_columns)
            self._counts[offset, size] = list(map(F.col, plane_columns))
        return self._counts[offset, size]

    def majority(self, size: int) -> Column:
        """Return the bits that are set in more than half of the first ``size`` hashes."""
        threshold = size // 2 + 1
        mask = F.lit(-1).cast("long")
        for bit, plane in enumerate(self.count(0, size)):
            mask = (
                plane.bitwiseAND(mask)
                if threshold >> bit & 1
                else plane.bitwiseOR(mask)
            )
        return mask


def sliding_fingerprints(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per window ``start`` in ``hashes``, with a fingerprint per window size.

    Windows that extend past the last hash are zero-padded.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - min(sizes), F.lit(0)))
    windows = df.withColumn("start", F.explode(starts))
    counters = _VoteCounters(F.col("hashes"), F.col("start"))
    fingerprints = {f"fingerprint_{size}": counters.majority(size) for size in sizes}
    for depth in sorted(counters.layers):
        windows = windows.withColumns(counters.layers[depth])
    return windows.withColumns(fingerprints).select(*df.columns, "start", *fingerprints)


def fingerprint_for_size(size: Column | int, sizes: Sequence[int]) -> Column:
    """Select the ``sliding_fingerprints`` column for ``size``, which must be one of ``sizes``."""
    if isinstance(size, int):
        return F.col(f"fingerprint_{size}")
    result = fingerprint_for_size(sizes[0], sizes)
    for candidate in sizes[1:]:
        result = F.when(
            size == candidate, fingerprint_for_size(candidate, sizes)
        ).otherwise(result)
    return result


def block_keys(fingerprint: Column, size: Column | int) -> list[Column]:
    """Return one index key per fingerprint block, namespaced by block index and window size."""
    return [
        F.shiftright(fingerprint, block * _BLOCK_BITS)
        .bitwiseAND(2**_BLOCK_BITS - 1)
        .bitwiseOR((size * BLOCKS + block) * 2**_BLOCK_BITS)
        for block in range(BLOCKS)
    ]


def probe_keys_within_radius(fingerprint: Column, size: Column, radius: int) -> Column:
    """Return probe keys matching a block key of every fingerprint within a Hamming ``radius``.

    Any such fingerprint differs by at most radius / BLOCKS bits in at least one block (Norouzi,
    Punjani and Fleet, 2012).
    """
    flip_masks = F.lit(
        [mask for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS]
    )
    keys = F.array(*block_keys(fingerprint, size))
    return F.flatten(
        F.transform(
            keys, lambda key: F.transform(flip_masks, lambda mask: key.bitwiseXOR(mask))
        )
    )
