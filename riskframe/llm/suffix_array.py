"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of the suffixes of ``symbols`` in lexicographic order.

    Symbols are whole numbers from 0, without large gaps; the last must be 0 and the only 0.

    Suffixes start out grouped by first symbol. Groups are taken in descending order: each
    member points to the nearest suffix on its left that lies in a smaller group, and suffixes
    pointed to move up into a new group right above their own, those with more pointers
    higher. At the end a group holds the suffixes with one longest Lyndon prefix. A single
    ascending pass then orders every group from within.
    """
    n = len(symbols)
    size = [0] * (n + 1)
    counts = [0] * (max(symbols, default=0) + 1)
    for symbol in symbols:
        counts[symbol] += 1
    first = [end - count for end, count in zip(accumulate(counts), counts)]
    group = [first[symbol] for symbol in symbols]
    order, place = [0] * n, [0] * n
    for i, g in enumerate(group):
        place[i] = g + size[g]
        order[place[i]] = i
        size[g] += 1

    smaller = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        pointers: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else (order[start],):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        by_count = defaultdict(list)
        for p, count in pointers.items():
            by_count[count].append(p)
        for count in sorted(by_count, reverse=True):
            _raise(by_count[count], group, size, order, place)
        end = start
    return _emit(group, smaller)


def _raise(members: list[int], group: list[int], size: list[int], order: list[int], place: list[int]) -> None:
    """Move ``members`` to new groups, each right above the group they leave."""
    for p in members:
        g = group[p]
        size[g] -= 1
        last, at = g + size[g], place[p]
        other = order[last]
        order[at], place[other] = other, at
        order[last], place[p] = p, last
    targets = [group[p] + size[group[p]] for p in members]
    for p, target in zip(members, targets):
        group[p] = target
        size[target] += 1


def _emit(group: list[int], smaller: list[int]) -> list[int]:
    """The order within all groups: each suffix placed brings those that end just before it."""
    n = len(group)
    result, free, placed = [-1] * n, list(range(n)), [False] * n
    if n:
        result[0], placed[n - 1] = n - 1, True
    for at in range(n):
        p = result[at] - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            result[free[g]] = p
            free[g] += 1
            placed[p] = True
            p = smaller[p]
    return result
