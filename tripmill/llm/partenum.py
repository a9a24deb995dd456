"""Shingling, PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and set intersection sizes.

For two sets with Jaccard similarity of at least t, the Hamming distance is at most
(1 - t) / (1 + t) of their combined size. For each size band, the shingle hash space is split into
enough partitions that some must contain few differences, and each partition is split into cells. A
signature hashes a partition with some cells omitted, and every combination of omitted cells is
enumerated. Similar sets are therefore guaranteed to share signatures, and the scheme gives a lower
bound on how many.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tripmill.llm.tasks import Words, lengths_to_offsets, expand_runs

# Multipliers from the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Number of set pairs a matrix multiplication handles in the time it takes to count one directly.
_MATMUL_SPEEDUP = 200
_PAIR_BATCH_SIZE = 2**21


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values in a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values in a sorted array."""
    return np.diff(
        np.flatnonzero(_run_start_mask(sorted_values)), append=len(sorted_values)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII case is ignored. A text shorter than ``width`` words yields one shingle, and a text with
    no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(hashes, np.repeat(words.bounds[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        shingles *= _GOLDEN
        shingles += padded[offset : offset + len(shingles)]
    shingles = _mix_bits(shingles)

    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[_run_start_mask(values)] for values in sorted_shingles]


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for one Jaccard threshold. Other settings affect cost, never results.

    Attributes:
        cells: Number of cells per partition.
        left_out: Number of cells a signature omits, and thus the differences a partition tolerates.
        spare: Fraction of extra partitions beyond the minimum. These let a set skip its most
            frequent signatures, such as those of empty cells and boilerplate.
        band_ratio: Growth factor of the maximum set size from one band to the next.
    """

    threshold: Fraction
    cells: int = 3
    left_out: int = 1
    spare: float = 0.15
    band_ratio: float = 1.5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.left_out < self.cells
            and self.band_ratio > 1
        ):
            raise ValueError(f"{self} cannot give signatures")

    @cached_property
    def _band_ends(self) -> np.ndarray:
        ends = [1]
        while ends[-1] < 2**40:
            ends.append(max(ends[-1] + 1, int(ends[-1] * self.band_ratio)))
        return np.array(ends)

    def is_similar(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, using integer arithmetic."""
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def is_central(
        self, overlaps: np.ndarray, sizes: np.ndarray, centroid_size: int
    ) -> np.ndarray:
        """Return a mask of the sets close enough to a centroid to guarantee pairwise similarity.

        The intersection of two sets is at least the centroid minus the elements each is missing,
        and their union is at most the centroid plus the extra elements of each. Each set may
        therefore use half of the slack allowed by the threshold.
        """
        n_missing = centroid_size - overlaps
        n_extra = sizes - overlaps
        return self.is_similar(
            centroid_size - 2 * n_missing, centroid_size + 2 * n_extra
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_sizes * max_diff_ratio.numerator // max_diff_ratio.denominator

    def _partitions(self, bands: np.ndarray) -> np.ndarray:
        tolerated_diffs = np.ceil(
            self._differences(2 * self._band_ends[bands]) * (1 + self.spare)
        )
        return tolerated_diffs.astype(np.int64) // (self.left_out + 1) + 1

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and bands, with one entry per band of each set.

        A pair of sets is compared in the larger set's own size band.
        """
        first_band = np.searchsorted(self._band_ends, sizes)
        last_band = np.searchsorted(self._band_ends, self._largest_partner(sizes))
        set_idx, offsets = expand_runs(last_band - first_band + 1)
        return set_idx, first_band[set_idx] + offsets

    def shared_at_least(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures a set shares with any similar set in a band."""
        max_match_sizes = np.minimum(
            self._largest_partner(sizes), self._band_ends[bands]
        )
        n_partitions = self._partitions(bands)
        # Worst case: differences are spread evenly across partitions, each in a separate cell.
        base_diffs, remainder = np.divmod(
            self._differences(sizes + max_match_sizes), n_partitions
        )
        subset_size = self.cells - self.left_out
        n_matching = np.array(
            [
                comb(self.cells - n_diffs, subset_size)
                for n_diffs in range(self.left_out + 2)
            ]
        )
        return (
            remainder * n_matching[base_diffs + 1]
            + (n_partitions - remainder) * n_matching[base_diffs]
        )

    def signatures(
        self, sets: list[np.ndarray], bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of each set in its band, and the set index of each signature."""
        n_partitions = self._partitions(bands)
        sizes = list(map(len, sets))
        n_cells = (n_partitions * self.cells).astype(np.uint64)
        shingles = np.concatenate(sets)
        cell_idx = ((shingles >> 32) * np.repeat(n_cells, sizes) >> 32).view(np.int64)
        cell_hashes = np.zeros(int(n_cells.sum()), np.uint64)
        np.add.at(
            cell_hashes,
            np.repeat(lengths_to_offsets(n_cells)[:-1], sizes) + cell_idx,
            shingles,
        )
        cell_hashes = cell_hashes.reshape(-1, self.cells)

        set_idx, partition_idx = expand_runs(n_partitions)
        partition_salt = _mix_bits(
            ((bands[set_idx] << 40) + partition_idx).view(np.uint64)
        )
        subsets = combinations(range(self.cells), self.cells - self.left_out)
        subset_hashes = [
            _mix_bits(
                partition_salt
                + np.uint64(i)
                + sum(cell_hashes[:, cell] for cell in subset)
            )
            for i, subset in enumerate(subsets)
        ]
        return np.column_stack(subset_hashes).ravel(), np.repeat(
            set_idx, len(subset_hashes)
        )


def majority_set(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles present in more than half of the sets, and each set's overlap with them.

    All sets must be non-empty.
    """
    shingles, codes, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * doc_freqs > len(sets)
    starts = lengths_to_offsets(np.array(list(map(len, sets))))[:-1]
    return shingles[is_majority], np.add.reduceat(
        is_majority[codes], starts, dtype=np.int64
    )


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two lists of sets.

    Frequent shingles are counted by matrix multiplication, and the rest by enumerating pairs.
    """
    (left_shingles, rows), (right_shingles, columns) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    match_starts = np.searchsorted(right_shingles, left_shingles, "left")
    n_matches = np.searchsorted(right_shingles, left_shingles, "right") - match_starts
    left_freqs = run_lengths(left_shingles)
    is_frequent = np.repeat(left_freqs, left_freqs) * n_matches * _MATMUL_SPEEDUP > len(
        left
    ) * len(right)

    frequent_idx = np.flatnonzero(is_frequent & _run_start_mask(left_shingles))
    left_matrix = np.zeros((len(left), len(frequent_idx)))
    right_matrix = np.zeros((len(frequent_idx), len(right)))
    left_matrix[
        rows[is_frequent],
        np.searchsorted(left_shingles[frequent_idx], left_shingles[is_frequent]),
    ] = 1
    shingle_idx, offsets = expand_runs(n_matches[frequent_idx])
    right_matrix[
        shingle_idx, columns[match_starts[frequent_idx][shingle_idx] + offsets]
    ] = 1
    counts = (left_matrix @ right_matrix).astype(np.int64)

    rare_idx = np.flatnonzero(~is_frequent & (n_matches > 0))
    for batch in np.array_split(
        rare_idx, n_matches[rare_idx].sum() // _PAIR_BATCH_SIZE + 1
    ):
        entry_idx, offsets = expand_runs(n_matches[batch])
        pair_idx = (
            rows[batch][entry_idx] * len(right)
            + columns[match_starts[batch][entry_idx] + offsets]
        )
        np.add.at(counts.ravel(), pair_idx, 1)
    return counts


def _build_inverted_index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    return shingles[order], np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
