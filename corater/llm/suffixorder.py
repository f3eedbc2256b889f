"""Suffixes of a text in order, by a linear grouping construction.

Each suffix has a longest beginning that is smaller than all of its own ends (its Lyndon prefix).
First the suffixes are put into groups by that beginning.  They start out grouped by their first symbol.
The groups are gone through from the last to the first; each suffix of one points to the nearest smaller
suffix before it, whose own beginning thereby becomes longer, so it moves to a group of its own just
behind the one it was in.  Then the order inside the groups follows from the order of what comes after
the beginnings, which is smaller and so already known.  Nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def _grouped(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix the place where its group starts, and the nearest smaller suffix before it (-1: none)."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    new = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
    starts = np.empty(n, np.int64)
    starts[by_symbol] = np.repeat(new, np.diff(np.append(new, n)))
    order, group = by_symbol.tolist(), starts.tolist()
    place = np.argsort(by_symbol).tolist()
    size = dict(zip(new.tolist(), np.diff(np.append(new, n)).tolist()))
    smaller = list(range(-1, n - 1))
    end = n
    while end:
        start = group[order[end - 1]]
        longer = []
        for i in order[start:end]:
            j = smaller[i]
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                longer.append(j)
        moved = defaultdict(list)
        for j, times in Counter(longer).items():
            moved[group[j], times].append(j)
        for (old, _), members in sorted(moved.items(), reverse=True):  # the more repeats, the further back
            last = old + size[old]
            for j in members:
                last -= 1
                at, other = place[j], order[last]
                order[at], place[other] = other, at
                order[last], place[j] = j, last
            size[old] = last - old
            for j in members:
                group[j] = last
            size[last] = len(members)
        end = start
    return group, smaller


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (integers from 0) in order; an end comes before any symbol."""
    n = len(symbols)
    group, smaller = _grouped(np.asarray(symbols, dtype=np.int64))
    free, order = list(range(n)), [0] * n
    smaller.append(-1)
    for at in range(-1, n):
        known = order[at] if at >= 0 else n
        j, stop = known - 1, smaller[known]
        while j != stop:  # those whose beginning ends where the known suffix starts
            slot = free[group[j]]
            order[slot] = j
            free[group[j]] = slot + 1
            j = smaller[j]
    return np.array(order, dtype=np.int64)
