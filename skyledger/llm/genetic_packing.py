"""A grouping genetic algorithm for bin packing (Falkenauer 1996) that evolves a single island.

A packing is an array mapping each item to its bin. Bins are numbered consecutively from 0, and items are sorted by
descending length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

UNPLACED = -1

_MOST_INJECTED, _MOST_DISSOLVED = 6, 12


class Island:
    """A population of packings of the same ``lengths``, ranked by fitness."""

    def __init__(self, lengths: np.ndarray, capacity: int, size: int, seed: list[int]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.size = size
        self.rng = np.random.default_rng(seed)
        self.ranked: dict[tuple[int, int], np.ndarray] = {}

    @property
    def population(self) -> list[np.ndarray]:
        """The packings, best first."""
        return [self.ranked[cost] for cost in sorted(self.ranked)]

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing + 1, self.lengths, 1)[1:].astype(np.int64)

    def admit(self, packings: Iterable[np.ndarray]) -> None:
        """Add packings, evicting the worst beyond ``size``. Rank by fewest bins, then highest sum of squared loads."""
        for packing in packings:
            loads = self.fills(packing)
            self.ranked[len(loads), -int(loads @ loads)] = packing
            if len(self.ranked) > self.size:
                del self.ranked[max(self.ranked)]

    def settle(self) -> None:
        """Initialize the population with best-fit decreasing and randomized exact-pair packings.

        This guarantees that the result is never worse than best-fit decreasing.
        """
        unplaced = np.full(len(self.lengths), UNPLACED)
        self.admit(
            [
                self.best_fit(unplaced),
                *(self._exact_pairs() for _ in range(self.size - 1)),
            ]
        )

    def evolve(self, n_children: int) -> None:
        """Generate children one at a time, each from a tournament-selected parent and a random donor."""
        for _ in range(n_children):
            population = self.population
            *tournament, donor_index = self.rng.integers(len(population), size=3)
            child = self.mutate(
                self.crossover(population[min(tournament)], population[donor_index])
            )
            self.admit([self.best_fit(self.trade(child))])

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Return a copy of the parent with some of the donor's well-filled bins injected intact.

        Parent bins that would hold duplicate items are removed, leaving their other items unplaced. A donor bin is
        more likely to be injected if the parent's bins holding its items have more unused capacity.
        """
        loads = self.fills(donor)
        slack = self.capacity - self.fills(parent)
        weights = (loads >= np.median(loads)) * (1 + np.bincount(donor, slack[parent]))
        is_injected = self._draw(weights, _MOST_INJECTED)[donor]
        has_duplicate = np.bincount(parent[is_injected], minlength=len(slack)) > 0
        return np.where(
            is_injected,
            len(slack) + donor,
            np.where(has_duplicate[parent], UNPLACED, parent),
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy of the packing with a few bins removed, sampled in proportion to their unused capacity."""
        loads = self.fills(packing)
        is_removed = self._draw((loads > 0) * (self.capacity - loads), _MOST_DISSOLVED)
        return np.where(is_removed[packing], UNPLACED, packing)

    def trade(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy of the packing with each unplaced item swapped for a shorter one where that makes a bin fuller."""
        packing, slack = packing.copy(), np.append(
            self.capacity - self.fills(packing), 0
        )
        candidates = np.flatnonzero(slack[packing] > 0)
        for item in np.flatnonzero(packing == UNPLACED)[: len(candidates)].tolist():
            gains = self.lengths[item] - self.lengths[candidates]
            candidate_slack = slack[packing[candidates]]
            new_slack = np.where(
                (gains > 0) & (gains <= candidate_slack),
                candidate_slack - gains,
                self.capacity,
            )
            if new_slack[best := new_slack.argmin()] < self.capacity:
                packing[item], packing[candidates[best]] = (
                    packing[candidates[best]],
                    UNPLACED,
                )
                slack[packing[item]], candidates[best] = new_slack[best], item
        return packing

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy of the packing with each unplaced item, longest first, assigned to the fullest bin it fits."""
        loads = self.fills(packing)
        packing = np.append(np.cumsum(loads > 0) - 1, UNPLACED)[packing]
        slack = self.capacity - loads[loads > 0]
        # Encode each open bin as a sortable integer: unused capacity in the high bits, bin id in the low 32 bits.
        n_bins = len(slack)
        open_bins = np.sort((slack << 32 | np.arange(len(slack)))[slack > 0]).tolist()
        unplaced_items = np.flatnonzero(packing == UNPLACED)
        chosen_bins = []
        for encoded_length in (self.lengths[unplaced_items] << 32).tolist():
            index = bisect_left(open_bins, encoded_length)
            if index == len(open_bins):
                open_bins.append(self.capacity << 32 | n_bins)
                n_bins += 1
            chosen_bins.append(open_bins.pop(index))
            insort(open_bins, chosen_bins[-1] - encoded_length)
        packing[unplaced_items] = np.array(chosen_bins, np.int64) & 0xFFFFFFFF
        return packing

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask selecting a weighted random sample of up to ``max_bins`` bins."""
        cum_weights = np.cumsum(weights)
        sampled = cum_weights.searchsorted(
            self.rng.random(self.rng.integers(1, max_bins + 1)) * cum_weights[-1],
            "right",
        )
        return np.bincount(sampled, minlength=len(weights))[: len(weights)] > 0

    def _exact_pairs(self) -> np.ndarray:
        """Fill one bin at a time with the longest item that fits, or with a pair if only a pair fills it exactly.

        This produces full bins that best-fit misses, which crossover can then propagate. It prefers pairs of common
        lengths and, with a randomized weight, pairs that avoid the shortest items, since those fit anywhere.
        """
        capacity = self.capacity
        items_by_length = [[] for _ in range(self.capacity + 1)]
        for item, length in enumerate(self.lengths.tolist()):
            items_by_length[length].append(item)
        length_weights = np.arange(capacity + 1) ** self.rng.uniform(0, 2)
        weighted_counts = length_weights * [len(items) for items in items_by_length]
        # Bit n is set while an unplaced item of length n remains.
        length_mask = sum(
            1 << length for length, items in enumerate(items_by_length) if items
        )
        packing = np.empty(len(self.lengths), np.int64)
        bin_id = 0
        slack = capacity
        while length_mask:
            length = (length_mask & (2 << slack) - 1).bit_length() - 1
            if length < 0:
                bin_id, slack = bin_id + 1, capacity
                continue
            if length < slack < capacity:
                pair_scores = weighted_counts[: slack + 1] * weighted_counts[slack::-1]
                if slack % 2 == 0 and len(items_by_length[slack // 2]) == 1:
                    pair_scores[slack // 2] = 0
                length = int(pair_scores.argmax()) or length
            packing[items_by_length[length].pop()], slack = bin_id, slack - length
            weighted_counts[length] = length_weights[length] * len(
                items_by_length[length]
            )
            length_mask ^= (not items_by_length[length]) << length
        return packing
