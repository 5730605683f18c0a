"""Packing many lengths into few bins by linear grouping and best fit.

Works on how many items there are of each length, so its cost depends on the
bin's capacity and not on the number of items. Large lengths are rounded up
within groups of equal cardinality, the few sizes left are packed by a linear
program over bin configurations, actual items take their places, and all
other items go where they fit best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

GROUPS = 128  # sizes that large lengths are rounded up to
# A length is large above this share of the capacity. Rounding up lengths between a third and a half pays when few
# items are small, and costs bins when many are, so both are tried.
LARGE = (1 / 3, 1 / 2)
TOLERANCE = 1e-7


class Slot(NamedTuple):
    """Items ``first_rank``... of a length, ``per_bin`` in each bin from ``first_bin`` on, placed at ``offset``."""

    length: int
    first_rank: int
    per_bin: int
    first_bin: int
    bins: int
    offset: int


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Places for ``counts[length]`` items of every length from 1 to ``capacity``, in the fewest bins found."""
    return min((_pack(counts, capacity, large) for large in LARGE), key=lambda packing: packing.bins).slots


def _pack(counts: dict[int, int], capacity: int, large: float) -> _Packing:
    packing = _Packing(capacity)
    left = dict(counts)
    groups = _equal_groups({n: c for n, c in counts.items() if n > capacity * large})
    if groups:
        sizes = np.array([max(n for n, _ in g) for g in groups])
        demand = np.array([sum(c for _, c in g) for g in groups], float)
        queues = [list(reversed(g)) for g in groups]
        for configuration, bins in _configurations(sizes, demand, capacity):
            packing.substitute(configuration, bins, queues)
        for length in left:
            left[length] -= packing.ranks[length]
    for length in sorted(left, reverse=True):
        packing.best_fit(length, left[length])
    return packing


def _equal_groups(counts: dict[int, int]) -> list[list[tuple[int, int]]]:
    """Runs of (length, count) from long to short, with equally many items in each group."""
    total = sum(counts.values())
    size = max(1, -(-total // GROUPS))
    groups: list[list[tuple[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            if not room:
                groups.append([])
                room = size
            taken = min(room, count)
            groups[-1].append((length, taken))
            room, count = room - taken, count - taken
    return groups


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Configurations (items per size) and how many whole bins to fill with each.

    Column generation: while some configuration is worth more than a bin at
    the current prices, it replaces one of the basis. Any basis is a valid
    packing, so the bound on steps only limits how near it comes to the best.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        bins = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = _most_valuable(sizes, prices, capacity)
        if prices @ entering <= 1 + TOLERANCE:
            break
        change = np.linalg.solve(basis, entering)
        ratio = np.where(change > TOLERANCE, bins / np.where(change > TOLERANCE, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = entering
    for configuration, count in zip(basis.T, np.linalg.solve(basis, demand)):
        if count >= 1 - TOLERANCE:
            yield configuration.round().astype(int), int(count + TOLERANCE)


def _most_valuable(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The configuration of the highest total price that fits into a bin."""
    best = np.zeros(capacity + 1)
    chosen = np.zeros((len(sizes), capacity + 1), int)
    for g, (size, price) in enumerate(zip(sizes, prices)):
        if price <= 0:
            continue
        before = best.copy()
        for copies in range(1, capacity // size + 1):
            with_it = before[: capacity + 1 - copies * size] + copies * price
            better = with_it > best[copies * size :] + 1e-12
            best[copies * size :][better] = with_it[better]
            chosen[g, copies * size :][better] = copies
    configuration, room = np.zeros(len(sizes)), capacity
    for g in range(len(sizes) - 1, -1, -1):
        configuration[g] = chosen[g, room]
        room -= chosen[g, room] * sizes[g]
    return configuration


class _Packing:
    """Runs of equal bins, by the room left in them."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.slots: list[Slot] = []
        self.ranks: defaultdict[int, int] = defaultdict(int)
        self.rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first bin, bins)
        self.filled = np.zeros(capacity + 1, bool)
        self.bins = 0

    def _open(self, bins: int) -> int:
        self.bins += bins
        return self.bins - bins

    def _release(self, room: int, first: int, bins: int) -> None:
        if bins:
            self.rooms[room].append((first, bins))
            self.filled[room] = True

    def _place(self, length: int, per_bin: int, first: int, bins: int, room: int) -> None:
        self.slots.append(Slot(length, self.ranks[length], per_bin, first, bins, self.capacity - room))
        self.ranks[length] += per_bin * bins

    def substitute(self, configuration: np.ndarray, bins: int, queues: list[list[tuple[int, int]]]) -> None:
        """Open ``bins`` bins and fill the places of a configuration with actual lengths of its groups."""
        runs = [(self._open(bins), bins, self.capacity)]
        for g in np.repeat(np.arange(len(configuration)), configuration):
            filled = []
            for first, count, room in runs:
                while count and queues[g]:
                    length, items = queues[g].pop()
                    taken = min(items, count)
                    if items > taken:
                        queues[g].append((length, items - taken))
                    self._place(length, 1, first, taken, room)
                    filled.append((first, taken, room - length))
                    first, count = first + taken, count - taken
                if count:
                    filled.append((first, count, room))
            runs = filled
        for first, count, room in runs:
            self._release(room, first, count)

    def best_fit(self, length: int, items: int) -> None:
        """Put items where the least room is left that holds them, opening bins only when none does."""
        while items:
            room = length + int(np.argmax(self.filled[length:]))
            if not self.filled[room]:
                room = self.capacity
                self._release(room, self._open(bins := -(-items // (room // length))), bins)
            first, bins = self.rooms[room].pop()
            self.filled[room] = bool(self.rooms[room])
            per_bin = min(items, room // length)
            used = min(bins, items // per_bin)
            self._place(length, per_bin, first, used, room)
            self._release(room - per_bin * length, first, used)
            self._release(room, first + used, bins - used)
            items -= per_bin * used
