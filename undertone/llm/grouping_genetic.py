"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing maps each item to a bin index, and offspring inherit whole bins. See
Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing".
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 6
_ORDER_NOISE = 0.02


class Island:
    """Evolves a population of packings. Item ``lengths`` must be positive and at most ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self.lower_bound = max(
            -(-self._lengths.sum() // capacity), (2 * self._lengths > capacity).sum()
        )

    def found(self, size: int) -> list[np.ndarray]:
        """Create the initial population using best-fit decreasing and randomly perturbed item orders."""
        empty_packing = np.full(len(self._lengths), _UNASSIGNED)
        return [
            self._best_fit(empty_packing, noise=_ORDER_NOISE if i else 0)
            for i in range(size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve and return the ``size`` fittest packings, best first. Elitism ensures the best is never lost."""
        by_cost = {self.unfitness(packing): packing for packing in population}
        for _ in range(n_children):
            survivors = sorted(by_cost)[:size]
            if survivors[0][0] <= self.lower_bound:
                break
            by_cost = {cost: by_cost[cost] for cost in survivors}
            i, j, k = self._random.integers(len(survivors), size=3)
            child = self.cross(by_cost[survivors[min(i, j)]], by_cost[survivors[k]])
            by_cost[self.unfitness(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def unfitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins from ``donor`` into ``recipient``.

        Recipient bins that contain an injected item are removed, as are a few bins with high free
        capacity as a mutation. The displaced items are reinserted using best fit.
        """
        loads = self._fills(donor)
        free_space = self._capacity - self._fills(recipient)
        multi_item = np.bincount(donor) > 1
        well_filled = (
            multi_item & (loads >= np.median(loads[multi_item]))
            if multi_item.any()
            else multi_item
        )
        injected = self._some_bins(well_filled.astype(float), _MAX_INJECTED_BINS)[donor]
        removed = self._some_bins(free_space.astype(float), _MAX_DISSOLVED_BINS)
        removed[recipient[injected]] = True
        child = np.where(
            injected,
            len(free_space) + donor,
            np.where(removed[recipient], _UNASSIGNED, recipient),
        )
        return self._best_fit(self._exchange(child), noise=0)

    def _some_bins(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        selected = np.zeros(len(weights), bool)
        if weights.any():
            n_draws = self._random.integers(1, max_bins, endpoint=True)
            selected[
                self._random.choice(len(weights), n_draws, p=weights / weights.sum())
            ] = True
        return selected

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _exchange(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the shorter packed item that gives the tightest fit, if any.

        This increases bin loads and leaves shorter unassigned items, which are easier to place.
        """
        lengths = self._lengths
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        free_space = np.append(self._capacity - self._fills(packing), 0)
        movable = np.flatnonzero(free_space[packing] > 0)
        for item in unassigned[np.argsort(-lengths[unassigned], kind="stable")]:
            load_delta = lengths[item] - lengths[movable]
            remaining = free_space[packing[movable]] - load_delta
            feasible = np.flatnonzero((load_delta > 0) & (remaining >= 0))
            if len(feasible):
                best = feasible[remaining[feasible].argmin()]
                displaced, movable[best] = movable[best], item
                free_space[packing[displaced]] = remaining[best]
                packing[item], packing[displaced] = packing[displaced], _UNASSIGNED
        return packing

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place unassigned items using best-fit decreasing, then renumber the bins from 0."""
        packing, loads, unassigned = (
            packing.copy(),
            self._fills(packing),
            np.flatnonzero(packing == _UNASSIGNED),
        )
        noisy_lengths = self._lengths[unassigned] * (
            1 + noise * self._random.normal(size=len(unassigned))
        )
        order = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        open_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[open_ids]).tolist(), open_ids.tolist())
        )
        n_bins = len(loads)
        bin_ids = []
        for length in self._lengths[order].tolist():
            best_idx = bisect_left(open_bins, (length, 0))
            if best_idx < len(open_bins):
                free_space, bin_id = open_bins.pop(best_idx)
            else:
                free_space = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            bin_ids.append(bin_id)
        packing[order] = bin_ids
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)
