"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing assigns a bin ID to each item. The genes are whole bins: crossover copies well-filled
bins from one parent, removes the other parent's bins that contain the same items, and reinserts
the displaced items using best fit. Each displaced item may first be swapped for a shorter one.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np

_INJECTED_BINS = 12
_EMPTIED_BINS = 6
_EXCHANGES = 2
# Relative noise (standard deviation) on the length sort key for all but one initial packing.
_ORDER_NOISE = 0.02


@dataclass(frozen=True, order=True)
class Packing:
    """A solution, ranked by fewest bins, then by most uneven loads (closer to freeing a bin)."""

    n_bins: int
    evenness: int
    bins: np.ndarray = field(compare=False)
    loads: np.ndarray = field(compare=False)


class IslandPopulation:
    """Evolves packings of items with the given ``lengths``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = -(-int(lengths.sum()) // capacity)

    def packing(self, bins: np.ndarray) -> Packing:
        """Compute the fitness of an item-to-bin assignment and renumber its bins consecutively."""
        loads = np.bincount(bins, self._lengths).astype(np.int64)
        new_bin_ids = np.cumsum(loads > 0, dtype=np.int32) - 1
        loads = loads[loads > 0]
        return Packing(len(loads), -int(loads @ loads), new_bin_ids[bins], loads)

    def founder(self, is_plain: bool) -> Packing:
        """Build an initial best-fit-decreasing packing, with a noisy order unless ``is_plain``."""
        noise = self._random.normal(
            1, 0 if is_plain else _ORDER_NOISE, len(self._lengths)
        )
        order = np.argsort(-self._lengths * noise, kind="stable")
        return self._best_fit(np.full(len(self._lengths), -1), order)

    def evolve(
        self, population: list[Packing], size: int, n_offspring: int
    ) -> list[Packing]:
        """Evolve the population with elitism and return the top ``size`` packings, best first."""
        population = sorted(population)[:size]
        for _ in range(n_offspring):
            if population[0].n_bins == self._fewest_bins:
                break
            candidate_a, candidate_b, donor_idx = self._random.integers(
                len(population), size=3
            )
            child = self.crossover(
                population[min(candidate_a, candidate_b)], population[donor_idx]
            )
            if child not in population:
                insort(population, child)
                del population[size:]
        return population

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject well-filled ``donor`` bins into ``recipient``; mutate by emptying underfilled bins."""
        well_filled_bins = np.flatnonzero(donor.loads >= np.median(donor.loads))
        is_injected = self._holds(
            donor, self._random.choice(well_filled_bins, _INJECTED_BINS)
        )
        weighted_slack = (self._capacity - recipient.loads) * self._random.random(
            recipient.n_bins
        )
        emptied_bins = np.argsort(weighted_slack)[-_EMPTIED_BINS:]
        is_displaced = self._holds(
            recipient, np.concatenate([recipient.bins[is_injected], emptied_bins])
        )

        bins = np.where(
            is_injected,
            donor.bins + recipient.n_bins,
            np.where(is_displaced, -1, recipient.bins),
        )
        self._exchange(bins)
        return self._best_fit(bins, self._displaced(bins))

    def _displaced(self, bins: np.ndarray) -> np.ndarray:
        """Return the indices of unassigned items, longest first."""
        items = np.flatnonzero(bins < 0)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _exchange(self, bins: np.ndarray) -> None:
        """Swap displaced items for shorter assigned ones, filling bins and easing reinsertion."""
        lengths = self._lengths
        assigned_items = np.flatnonzero(bins >= 0)
        slack = self._capacity - np.bincount(
            bins[assigned_items], lengths[assigned_items]
        ).astype(np.int64)
        candidates = assigned_items[slack[bins[assigned_items]] > 0]
        candidate_bins = bins[candidates]
        candidate_lengths = lengths[candidates]
        for item in self._displaced(bins) if len(candidates) else ():
            for _ in range(_EXCHANGES):
                gains = lengths[item] - candidate_lengths
                gains[gains > slack[candidate_bins]] = 0
                best_idx = gains.argmax()
                if gains[best_idx] <= 0:
                    break
                slack[candidate_bins[best_idx]] -= gains[best_idx]
                bins[item], candidate_lengths[best_idx] = (
                    candidate_bins[best_idx],
                    lengths[item],
                )
                item, candidates[best_idx] = candidates[best_idx], item
                bins[item] = -1

    @staticmethod
    def _holds(packing: Packing, bin_ids: np.ndarray) -> np.ndarray:
        is_selected = np.zeros(packing.n_bins, bool)
        is_selected[bin_ids] = True
        return is_selected[packing.bins]

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> Packing:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        is_assigned = bins >= 0
        loads = np.bincount(bins[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        # Encode each open bin as (free capacity << 32) | bin ID, so bins sort by free capacity.
        open_bins = np.sort(
            (self._capacity - loads[open_bin_ids]) << 32 | open_bin_ids
        ).tolist()
        next_bin_id, assignments = len(loads), []
        for encoded_length in (self._lengths[items] << 32).tolist():
            position = bisect_left(open_bins, encoded_length)
            if position < len(open_bins):
                encoded_bin = open_bins.pop(position)
            else:
                encoded_bin = self._capacity << 32 | next_bin_id
                next_bin_id = next_bin_id + 1
            assignments.append(encoded_bin & 0xFFFFFFFF)
            if encoded_bin - encoded_length >> 32:
                insort(open_bins, encoded_bin - encoded_length)
        bins[items] = assignments
        return self.packing(bins)
