"""How to fill sequences of fixed capacity from a histogram of piece lengths.

The plan comes from the configuration linear program: one variable per way to fill a sequence
(a configuration), with the lengths' counts as demands.  Its columns are never listed.
Multiplicative weights put a price on every length, a knapsack over the capacity finds for each
length the best-paying configuration that contains it, and lengths that are still short of their
demand become dearer.  The fractional solution is rounded down, and what is left is placed best
fit, longest first.  All sizes here depend on the capacity, never on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: A configuration (lengths, longest first) and how many sequences are filled by it.
Plan = list[tuple[tuple[int, ...], int]]


def _best_fills(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack with repetition: the best value for each capacity, and the index taken there (-1: none)."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            gains = value[room - lengths[:n]] + prices[:n]
            k = int(gains.argmax())
            if gains[k] > value[room]:
                value[room], taken[room] = gains[k], k
    return value, taken


def _configurations(lengths: np.ndarray, value: np.ndarray, taken: np.ndarray, first: np.ndarray) -> list[Counter]:
    """For each length index in ``first``, the best configuration that contains it."""
    out = []
    for k in first:
        items, room = Counter([int(k)]), len(value) - 1 - int(lengths[k])
        while room > 0:
            if taken[room] < 0:
                room -= 1
                continue
            items[int(taken[room])] += 1
            room -= int(lengths[taken[room]])
        out.append(items)
    return out


def fractional_solution(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 20, slack: float = 0.01
) -> dict[tuple[tuple[int, int], ...], float]:
    """Configurations (index, times) with the number of sequences each should fill.

    Each round serves every length whose best configuration pays within ``slack`` of the best
    of all, by an equal share of its demand.
    """
    prices = lengths / capacity
    covered, amounts = np.zeros(len(lengths)), defaultdict(float)
    for _ in range(rounds):
        value, taken = _best_fills(lengths, prices, capacity)
        pays = prices + value[capacity - lengths]
        short = np.flatnonzero((covered < demand) & (pays >= (1 - slack) * pays.max()))
        if not len(short):
            short = np.flatnonzero(covered < demand)
            if not len(short):
                break
        for items in _configurations(lengths, value, taken, short[::-1]):
            index = np.fromiter(items, np.int64, len(items))
            times = np.fromiter(items.values(), np.int64, len(items))
            amount = min((demand[index] - covered[index]) / times)
            if amount > 0:
                amount = min(amount, max(1.0, amount / 2))
                covered[index] += amount * times
                amounts[tuple(sorted(items.items()))] += amount
        left = 1 - covered / demand
        prices = prices * np.exp(0.1 * (left - left.mean()))
    return amounts


def best_fit(pieces: Counter, capacity: int) -> Plan:
    """Place pieces longest first, each where it leaves the least room; equal pieces move together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(pieces, reverse=True):
        left = pieces[length]
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            if groups := open_.get(room):
                items, copies = groups.pop()
                if not groups:
                    del open_[room]
                used = min(copies, left)
                if copies > used:
                    open_[room].append((items, copies - used))
            else:
                per = capacity // length
                items, used = (), max(1, left // per)
                if left >= per:
                    items, room = (length,) * (per - 1), capacity - length * (per - 1)
                    left -= used * (per - 1)
            open_[room - length].append(((*items, length), used))
            left -= used
    return [group for groups in open_.values() for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Configurations and copies that hold exactly the pieces of ``histogram`` (length to count)."""
    left = Counter({int(k): int(n) for k, n in histogram.items() if n})
    plan: Plan = []
    if full := left.pop(capacity, 0):
        plan.append(((capacity,), full))
    if left:
        lengths = np.array(sorted(left))
        demand = np.array([left[int(k)] for k in lengths], dtype=float)
        for items, amount in fractional_solution(lengths, demand, capacity).items():
            if copies := int(amount + 1e-9):
                named = tuple(int(lengths[k]) for k, times in reversed(items) for _ in range(times))
                plan.append((named, copies))
                for k, times in items:
                    left[int(lengths[k])] -= copies * times
    return plan + best_fit(+left, capacity)
