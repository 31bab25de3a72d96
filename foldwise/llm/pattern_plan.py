"""How to fill sequences of a fixed capacity, decided on the histogram of piece lengths alone.

The configuration linear program asks for the fewest patterns (multisets of
lengths that fit one sequence) that together hold every piece. Multiplicative
weights solve it: lengths that are covered least weigh most, and a knapsack
dynamic program prices the best patterns for the current weights. They are used
a whole number of times, and the pieces left over go where they fit best.
All of it depends on the number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 40
NEAR_BEST = 0.003
STEP = 0.2
RATE = 0.03


@dataclass
class Layout:
    """Where the pieces of each length go, numbered through all lengths in ascending order.

    Pieces from number `first[i]` on stand `copies[i]` to a sequence, from
    sequence `sequence[i]` and place `offset[i]` on.
    """

    lengths: np.ndarray
    length_first: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within their length."""
        number = number + self.length_first[np.searchsorted(self.lengths, length)]
        at = np.searchsorted(self.first, number, side="right") - 1
        turn, seat = np.divmod(number - self.first[at], self.copies[at])
        return self.sequence[at] + turn, self.offset[at] + seat * length


def best_patterns(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every length, the heaviest pattern that holds it: copies per length (a row each), and its weight."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(1, capacity + 1):
        value[space], choice[space] = value[space - 1], -2
        if fits[space]:
            with_piece = weights[: fits[space]] + value[space - lengths[: fits[space]]]
            best = int(np.argmax(with_piece))
            if with_piece[best] > value[space]:
                value[space], choice[space] = with_piece[best], best
    # A space whose best pattern is that of a smaller space points to the smaller one.
    same = np.where(choice == -2, 0, np.arange(capacity + 1))
    used = np.maximum.accumulate(same)
    each = np.arange(len(lengths))
    copies = np.zeros((len(lengths), len(lengths)), dtype=np.int32)
    copies[each, each] = 1
    space = used[capacity - lengths]
    while (open_ := choice[space] >= 0).any():
        piece = choice[space[open_]]
        np.add.at(copies, (each[open_], piece), 1)
        space[open_] = used[space[open_] - lengths[piece]]
    return copies, weights + value[capacity - lengths]


def priced_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with their whole numbers of uses, which together hold no more pieces than there are.

    Every round uses the patterns of the highest price on a share of the pieces
    left. Lengths that lag behind then rise in price by a factor, so that the
    next patterns take more of them.
    """
    left, price, patterns = counts.copy(), lengths / capacity, []
    for turn in range(ROUNDS):
        here = np.flatnonzero(left)
        if not len(here):
            break
        copies, value = best_patterns(lengths[here], price[here], capacity)
        good = np.argsort(-value, kind="stable")
        good = good[value[good] >= value.max() * (1 - NEAR_BEST)]
        share = max(1.0 / (ROUNDS - turn), STEP)
        goal = left[here] * (1 - share)
        for row in copies[good]:
            held = np.flatnonzero(row)
            uses = int(((left[here[held]] - goal[held]) / row[held]).min())
            if uses > 0:
                left[here[held]] -= uses * row[held]
                whole = np.zeros(len(lengths), dtype=np.int32)
                whole[here[held]] = row[held]
                patterns.append((whole, uses))
        lag = left / counts
        price = price * np.exp(RATE * (lag - lag.mean()))
        price = price / (price @ counts) * (lengths @ counts) / capacity
    return patterns


def _fit_rest(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest first, for whole groups of equal pieces and equal gaps."""
    gaps: dict[int, list[tuple[dict[int, int], int]]] = {}
    for at in np.flatnonzero(left)[::-1]:
        length, count = int(lengths[at]), int(left[at])
        for gap in sorted(g for g in gaps if g >= length):
            most, groups = gap // length, gaps.pop(gap)
            while groups:
                items, bins = groups.pop()
                for copies, take in ((most, min(bins, count // most)), (count % most, 1)):
                    if copies and take and bins and count >= copies * take and (copies == most or count < most):
                        gaps.setdefault(gap - copies * length, []).append(({**items, at: copies}, take))
                        bins, count = bins - take, count - copies * take
                if bins:
                    gaps.setdefault(gap, []).append((items, bins))
                    break
            if groups:
                gaps.setdefault(gap, []).extend(groups)
            if not count:
                break
        most = capacity // length
        for copies, take in ((most, count // most), (count % most, 1)):
            if copies and take:
                gaps.setdefault(capacity - copies * length, []).append(({at: copies}, take))
    return [group for groups in gaps.values() for group in groups]


def _rounded(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, patterns: list[tuple[dict[int, int], int]]
) -> list[tuple[dict[int, int], int]]:
    """The leading patterns, as many as give the fewest sequences once the rest goes where it fits best."""
    plans = []
    for quarters in (4, 3, 2, 1, 0):
        kept, left = patterns[: len(patterns) * quarters // 4], counts.copy()
        for items, uses in kept:
            for at, copies in items.items():
                left[at] -= copies * uses
        plans.append(kept + _fit_rest(lengths, left, capacity))
    return min(plans, key=lambda plan: sum(uses for _, uses in plan))


def plan_layout(histogram: dict[int, int], capacity: int) -> Layout:
    """Places for `histogram[length]` pieces of every length from 1 to `capacity`."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[x] for x in lengths.tolist()], dtype=np.int64)
    patterns = []
    inner = np.flatnonzero(lengths < capacity)
    if len(inner):
        for copies, uses in priced_patterns(lengths[inner], counts[inner], capacity):
            held = np.flatnonzero(copies)
            patterns.append((dict(zip(inner[held].tolist(), copies[held].tolist())), uses))
    patterns = _rounded(lengths, counts, capacity, patterns)
    taken = np.zeros(len(lengths), dtype=np.int64)
    length_first = np.cumsum(counts) - counts
    rows, sequence = [], 0
    for items, uses in patterns:
        offset = 0
        for at, copies in items.items():
            rows.append((length_first[at] + taken[at], sequence, copies, offset))
            taken[at] += copies * uses
            offset += copies * int(lengths[at])
        sequence += uses
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Layout(lengths, length_first, table[:, 0], table[:, 1], table[:, 2], table[:, 3], sequence)
