"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin, and its genes are whole bins. Items are indexed by decreasing length, and each
bin's ID is the index of its first item, so equivalent packings have identical arrays.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_NOISE = 0.3


class Island:
    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths, self._capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._fewest = bin_count_lower_bound(lengths, capacity)

    def evolve(
        self, population: Sequence[np.ndarray], population_size: int, children: int
    ) -> list[np.ndarray]:
        """Grow the population to ``population_size``, evolve it, and return it sorted fittest first.

        Stops early if a packing reaches the lower bound on the bin count.
        """
        population = sorted(population, key=self.cost) or [self._founder(noise=0.0)]
        for _ in range(children):
            if self.cost(population[0])[0] <= self._fewest:
                break
            if len(population) < population_size:
                child = self._founder(_NOISE)
            else:
                parent_indices = self._random.choice(len(population), 2, replace=False)
                child = self.crossover(
                    population[parent_indices.min()], population[parent_indices.max()]
                )
            if not any(np.array_equal(child, other) for other in population):
                population = sorted([*population, child], key=self.cost)[
                    :population_size
                ]
        return population[:population_size]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and, as a tie-breaker, the negated sum of squared bin loads.

        Uneven loads are preferred because a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        return int(np.count_nonzero(loads)), -float(loads @ loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fuller bins, drop overlapping recipient bins, and repack the displaced items."""
        donor_loads = self._fills(donor)
        recipient_loads = self._fills(recipient)
        # A donor bin is a candidate if any of its items is in a recipient bin with a lower load.
        candidate_bins = np.unique(
            donor[donor_loads[donor] > recipient_loads[recipient]]
        )
        candidate_bins = candidate_bins[
            np.argsort(-donor_loads[candidate_bins], kind="stable")
        ][: len(candidate_bins) // 2 + 1]
        is_injected = np.isin(
            donor,
            self._random.permutation(candidate_bins)[: self._random.integers(1, 9)],
        )
        # Mutation: also drop the least loaded bin and a few random bins with spare capacity.
        open_bins = np.flatnonzero(
            (recipient_loads > 0) & (recipient_loads < self._capacity)
        )
        dropped_bins = [
            recipient[is_injected],
            open_bins[np.argsort(recipient_loads[open_bins])[:1]],
            self._random.permutation(open_bins)[:8],
        ]
        child = np.where(
            np.isin(recipient, np.concatenate(dropped_bins)), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected]
        return self._best_fit(child, _NOISE * self._random.random())

    def _founder(self, noise: float) -> np.ndarray:
        return self._best_fit(np.full(len(self._lengths), _UNPLACED), noise)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths, len(packing) + 1)[1:]

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item to the tightest bin that fits it, or to a new bin (best-fit decreasing).

        Lengths are perturbed by ``noise`` for sorting, so the same items can produce different packings.
        """
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self._lengths[items] * self._random.uniform(
            1 - noise, 1 + noise, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        num_items = len(packing)
        loads = self._fills(packing).astype(np.int64)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        # Encode each bin's remaining capacity and ID as one integer key that sorts by remaining capacity.
        bin_keys = np.sort(
            (self._capacity - loads[open_bins]) * num_items + open_bins
        ).tolist()
        assigned_bins = []
        for item, scaled_length in zip(
            items.tolist(), (self._lengths[items] * num_items).tolist()
        ):
            pos = bisect_left(bin_keys, scaled_length)
            bin_key = (
                bin_keys.pop(pos)
                if pos < len(bin_keys)
                else self._capacity * num_items + item
            ) - scaled_length
            assigned_bins.append(bin_key % num_items)
            if bin_key >= num_items:
                insort(bin_keys, bin_key)
        packing[items] = assigned_bins
        first_items = np.full(num_items, num_items)
        np.minimum.at(first_items, packing, np.arange(num_items))
        return first_items[packing]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    For each item size, the bound treats remaining capacity too small for items of that size as wasted.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    thresholds = np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0)
    small_end = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, "right")
    bounds = (
        len(sorted_lengths)
        - large_start
        - (prefix_sums[small_end] - prefix_sums[large_start]) // capacity
    )
    return int(max(bounds.max(), np.sum(2 * sorted_lengths > capacity)))
