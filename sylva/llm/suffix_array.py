"""Linear-time suffix array by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.

    ``symbols`` are non-negative integers whose last one is smaller than all
    others.  First the suffixes are grouped by their longest Lyndon prefix:
    groups, each an interval of the array, are taken from the highest down;
    every member's previous-smaller pointer names the suffix whose own prefix
    it extends, and that suffix moves to a new group right behind its old one.
    Then one pass from the smallest suffix up puts each group in order, since a
    suffix ranks inside its group as the next smaller suffix does.  Nothing is
    renamed or sorted recursively.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    new = np.flatnonzero(np.diff(ranked, prepend=-1))
    start_of = np.repeat(new, np.diff(np.append(new, n)))
    group_array = np.empty(n, np.int64)
    group_array[order] = start_of
    ends = np.zeros(n + 1, np.int64)
    ends[new] = np.append(new[1:], n)
    place_array = np.empty(n, np.int64)
    place_array[order] = np.arange(n)
    suffixes, group, end, place = order.tolist(), group_array.tolist(), ends.tolist(), place_array.tolist()
    smaller = [-1] * n

    top = n
    while top:
        low = group[suffixes[top - 1]]
        members = suffixes[low:top]
        top = low
        if len(members) > 1:
            members.sort()
        extended: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        if not extended:
            continue
        most = max(extended.values())
        if most == 1:
            layers = [extended]
        else:
            layers = [[] for _ in range(most)]
            for j, times in extended.items():
                layers[most - times].append(j)
        for layer in layers:
            moved = {}
            for j in layer:
                old = group[j]
                last = end[old] - 1
                moved.setdefault(old, last + 1)
                at, other = place[j], suffixes[last]
                suffixes[at], suffixes[last] = other, j
                place[other], place[j] = at, last
                end[old] = last
            for old, stop in moved.items():
                first = end[old]
                end[first] = stop
                if first != old:
                    for j in suffixes[first:stop]:
                        group[j] = first

    free = list(range(n))
    done = [False] * n
    suffixes[0] = n - 1
    done[n - 1] = True
    for i in range(n):
        j = suffixes[i] - 1
        while j >= 0 and not done[j]:
            done[j] = True
            first = group[j]
            suffixes[free[first]] = j
            free[first] += 1
            j = smaller[j]
    return np.array(suffixes, np.int64)
