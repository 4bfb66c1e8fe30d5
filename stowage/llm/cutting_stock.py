"""The cutting-stock problem: which combinations of lengths fill a stock length, and how often to use each."""

from __future__ import annotations

import numpy as np

TRIED = 16


class Knapsack:
    """The most valuable combinations of sizes for every capacity, by dynamic programming.

    ``sizes`` is ascending; each may be taken any number of times.
    """

    def __init__(self, sizes: np.ndarray, worth: np.ndarray, capacity: int):
        self.sizes = sizes
        self.value = np.zeros(capacity + 1)
        self.taken = np.full(capacity + 1, -1)
        fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
        for room in range(1, capacity + 1):
            self.value[room] = self.value[room - 1]
            if fits := fitting[room]:
                with_each = worth[:fits] + self.value[room - sizes[:fits]]
                best = int(with_each.argmax())
                if with_each[best] > self.value[room]:
                    self.value[room], self.taken[room] = with_each[best], best

    def combination(self, room: int) -> np.ndarray:
        """How often each size is taken for the capacity ``room``."""
        counts = np.zeros(len(self.sizes))
        while room > 0:
            if (size := self.taken[room]) < 0:
                room -= 1
            else:
                counts[size] += 1
                room -= self.sizes[size]
        return counts


def _relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, as columns, and their fractional uses, within ``gap`` of the fewest stock lengths.

    The simplex method keeps one pattern for each size. The dual prices of the sizes
    make the search for a better pattern a knapsack problem, whose table also gives
    the best pattern that holds each single size; all that still pay are taken in.
    """
    most = capacity // sizes
    columns, inverse = np.diag(most.astype(float)), np.diag(1 / most)
    while True:
        prices = inverse.sum(axis=0)
        table = Knapsack(sizes, prices, capacity)
        if table.value[capacity] <= 1 + gap:
            return columns, inverse @ demand
        holding = prices + table.value[capacity - sizes]
        for size in np.argsort(-holding, kind="stable")[:TRIED]:
            column = table.combination(capacity - sizes[size])
            column[size] += 1
            gain = prices @ column - 1
            if gain <= (table.value[capacity] - 1) / 2:
                continue
            change, uses = inverse @ column, np.maximum(inverse @ demand, 0)
            growing = np.flatnonzero(change > 1e-9)
            leaving = growing[(uses[growing] / change[growing]).argmin()]
            row = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, row)
            inverse[leaving] = row
            columns[:, leaving] = column
            prices = prices - gain * row


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) with their numbers of uses; together they hold exactly ``demand``.

    ``sizes`` is ascending and within the capacity, ``demand`` positive. Uses come
    from the linear program for the fewest stock lengths, rounded down; what is left
    over goes into patterns filled by decreasing size.
    """
    if not len(sizes):
        return []
    left = demand.astype(np.int64)
    found = []
    columns, uses = _relaxed(sizes, demand, capacity, gap)
    for column, used in zip(columns.T.astype(np.int64), uses):
        held = column > 0
        whole = int(min(np.floor(used + 1e-6), (left[held] // column[held]).min()))
        if whole > 0:
            found.append((column, whole))
            left -= column * whole
    while left.any():
        column, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            column[i] = min(left[i], room // sizes[i])
            room -= column[i] * sizes[i]
        found.append((column, 1))
        left = left - column
    return found
