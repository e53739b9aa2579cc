"""Splitting a series where its level shifts for good.

The right split has the least cost: the squared distances of the values from their
segment's mean, plus a price for each segment. It is found exactly, by taking the
values in order and keeping only those starts of the last segment that can still
be part of the best split.
"""

from __future__ import annotations

import numpy as np

#: Successive values that make a lasting level.
SHORTEST = 12
#: Price of a segment, in variances of the series times the logarithm of its length.
PRICE = 2.0
#: Costs this close, in variances, are equal; the earlier start then wins, whatever the values' unit.
CLOSE = 1e-8
#: Useless starts are looked for after so many values, more than the shortest segment has.
LOOK_EVERY = 64


def level_shifts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where each segment of the cheapest split starts, in order; the first is 0.

    ``shortest`` is at most ``LOOK_EVERY``. A series too short for two segments, or without any variation, is one segment.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return [0]
    scaled = values / np.abs(values).max()
    scaled = (scaled - scaled.mean()) / scaled.std(ddof=1)
    sums = np.concatenate(([0.0], np.cumsum(scaled)))
    squares = np.concatenate(([0.0], np.cumsum(scaled * scaled)))
    price = PRICE * np.log(n)

    best = np.zeros(n + 1)  # cost of the best split of the values before each place
    start = np.zeros(n + 1, np.int64)
    # The starts still worth a look: their place, the sum before it, and the cost that does not depend on the end.
    places, before, fixed = np.zeros(n), np.zeros(n), np.zeros(n)
    open_starts, useless = 1, np.zeros(0, bool)
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            opened = end - shortest
            places[open_starts], before[open_starts] = opened, sums[opened]
            fixed[open_starts] = best[opened] - squares[opened]
            open_starts += 1
        costs = sums[end] - before[:open_starts]
        costs *= costs
        costs /= places[:open_starts] - end
        costs += fixed[:open_starts]
        first = int(np.argmax(costs <= costs.min() + CLOSE))
        best[end], start[end] = costs[first] + squares[end] + price, int(places[first])
        if end % LOOK_EVERY == 0:
            # Where even a split at this place is cheaper, it stays so once a segment fits in behind it.
            worse = costs + squares[end] > best[end] + CLOSE
            kept = np.ones(open_starts, bool)
            kept[: len(useless)] = ~useless
            useless, open_starts = worse[kept], int(kept.sum())
            for column in (places, before, fixed):
                column[:open_starts] = column[: len(kept)][kept]

    found, at = [], n
    while at > 0:
        at = int(start[at])
        found.append(at)
    return found[::-1]
