"""Which piece lengths share a sequence, planned from the number of pieces per length.

A linear grouping scheme for bin packing. Its input has one count per length (at most
``capacity`` numbers, however large the corpus), and its output is a list of runs: equal
sequences with the lengths they hold.

1. Large lengths (over a quarter of the capacity, so at most three fit) are sorted and cut
   into groups of equal cardinality; each group is rounded up to its largest length.
2. The few rounded sizes are packed by a linear programme over all configurations.
3. Real lengths replace the rounded ones; the last of a sequence may use the room they leave.
4. Large pieces beyond the whole-number part of the solution, then small pieces in
   falling length, go where they fit best.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from itertools import combinations_with_replacement

import numpy as np

GROUPS = 64
Run = tuple[tuple[int, ...], int]


def round_up_groups(lengths: np.ndarray, counts: np.ndarray, groups: int) -> list[dict[int, int]]:
    """Groups of near-equal cardinality, largest lengths first: {length: count} each."""
    order = np.argsort(-lengths)
    total, out, filled = int(counts.sum()), [{}], 0
    size = -(-total // groups)
    for length, count in zip(lengths[order].tolist(), counts[order].tolist()):
        while count:
            if filled == size:
                out.append({})
                filled = 0
            taken = min(count, size - filled)
            out[-1][length] = out[-1].get(length, 0) + taken
            filled += taken
            count -= taken
    return out


def configurations(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Every way to put one to three sizes in a sequence, as counts per size."""
    rows = []
    for n in (1, 2, 3):
        members = np.array(list(combinations_with_replacement(range(len(sizes)), n)))
        members = members[sizes[members].sum(axis=1) <= capacity]
        table = np.zeros((len(members), len(sizes)))
        for column in members.T:
            np.add.at(table, (np.arange(len(members)), column), 1)
        rows.append(table)
    return np.concatenate(rows)


def solve(table: np.ndarray, demand: np.ndarray) -> dict[int, float]:
    """Fewest (fractional) configurations meeting the demand, by the revised simplex method.

    The first rows of ``table`` are the one-size configurations, the starting basis.
    """
    k = len(demand)
    basis = list(range(k))
    # A small, falling surplus keeps steps from having length zero.
    right = demand + np.linspace(1e-4, 1e-5, k)
    for _ in range(200 * k):
        columns = table[basis].T
        prices = np.linalg.solve(columns.T, np.ones(k))
        gains = table @ prices
        enter = int(gains.argmax())
        if gains[enter] <= 1 + 1e-9:
            break
        step = np.linalg.solve(columns, table[enter])
        amounts = np.linalg.solve(columns, right)
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        basis[int(ratios.argmin())] = enter
    amounts = np.linalg.solve(table[basis].T, demand)
    return {b: float(a) for b, a in zip(basis, amounts) if a > 0}


class OpenSequences:
    """Runs of equal sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[Run]] = {}
        self.rooms: list[int] = []

    def add(self, held: tuple[int, ...], copies: int) -> None:
        room = self.capacity - sum(held)
        if room not in self.by_room:
            self.by_room[room] = []
            insort(self.rooms, room)
        self.by_room[room].append((held, copies))

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces of one length where they leave the least room, opening more if needed."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                fit = self.capacity // length
                if count >= fit:
                    self.add((length,) * fit, count // fit)
                if count % fit:
                    self.add((length,) * (count % fit), 1)
                return
            room = self.rooms[at]
            held, copies = self.by_room[room].pop()
            if not self.by_room[room]:
                del self.by_room[room], self.rooms[at]
            # As many of the piece as each sequence takes, as single best fits would do.
            fit = min(room // length, count)
            used = min(copies, count // fit)
            self.add(held + (length,) * fit, used)
            if copies > used:
                self.add(held, copies - used)
            count -= used * fit

    def runs(self) -> list[Run]:
        return [run for runs in self.by_room.values() for run in runs]


def substitute(sequences: OpenSequences, slots: list[int], copies: int, lengths: list[int],
               large: dict[int, int]) -> None:
    """Fill copies of a configuration with real lengths, taking them out of ``large``.

    A slot takes the largest length up to its size, and the last one the largest that fits.
    """
    while copies:
        held, room = [], sequences.capacity
        for i, slot in enumerate(slots):
            at = bisect_right(lengths, room if i == len(slots) - 1 else min(slot, room))
            # A length that earlier slots use up can't be taken once more.
            while at and held.count(lengths[at - 1]) >= large[lengths[at - 1]]:
                at -= 1
            if not at:
                return
            held.append(lengths[at - 1])
            room -= held[-1]
        same = min(copies, *(large[length] // held.count(length) for length in held))
        sequences.add(tuple(held), same)
        copies -= same
        for length in held:
            large[length] -= same
        for length in set(held):
            if not large[length]:
                lengths.remove(length)


def plan_runs(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Run]:
    """Runs ``(lengths, copies)`` that together hold every counted piece exactly once."""
    sequences = OpenSequences(capacity)
    if counts.get(capacity):
        sequences.add((capacity,), counts[capacity])
    large = {n: c for n, c in counts.items() if capacity // 4 < n < capacity and c}
    left = {n: c for n, c in counts.items() if n <= capacity // 4 and c}
    if large:
        grouped = round_up_groups(np.array(list(large)), np.array(list(large.values())), groups)
        sizes = np.array([max(g) for g in grouped])
        table = configurations(sizes, capacity)
        amounts = solve(table, np.array([sum(g.values()) for g in grouped], float))
        lengths = sorted(large)
        # Configurations with the largest sizes first: their pieces fit in the fewest places.
        for row in sorted(amounts, key=lambda row: table[row].tolist(), reverse=True):
            slots = sizes[np.repeat(np.arange(len(sizes)), table[row].astype(int))].tolist()
            substitute(sequences, slots, int(amounts[row] + 1e-6), lengths, large)
        left |= {length: large[length] for length in lengths}
    for length in sorted(left, reverse=True):
        sequences.best_fit(length, left[length])
    return sequences.runs()
