"""Suffix arrays by grouping suffixes on their Lyndon prefixes.

Suffixes start in groups by first symbol. From the highest group down, every
suffix looks up the nearest earlier one in a lower group, whose own Lyndon
prefix it extends: that one moves up to a new group right above its old one.
The groups are then in final order, and one pass over the result so far places
each suffix at the front of its group. No names are assigned again and nothing
recurs on a shorter text, so the work is linear in the text.
"""

from __future__ import annotations

from collections.abc import Sequence


def _grouped(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix, the start of its final group in the suffix array, and the nearest earlier suffix of a lower group."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, size, earlier = [0] * n, [0] * n, [-1] * n
    group = [0] * n + [-1]  # the last stands for "no earlier suffix", which is number -1
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    end = n
    while end:
        i = order[end - 1]
        start = group[i]
        if end - start == 1:
            j = i - 1
            while group[j] >= start:
                j = earlier[j]
            earlier[i] = j
            moves = [[j]] if j >= 0 and size[group[j]] > 1 else ()
        else:
            times: dict[int, int] = {}
            for i in sorted(order[start:end]):
                j = i - 1
                while group[j] >= start:
                    j = earlier[j]
                earlier[i] = j
                times[j] = times.get(j, 0) + 1
            times.pop(-1, None)
            by_times: dict[tuple[int, int], list[int]] = {}
            for j, count in times.items():
                by_times.setdefault((-count, group[j]), []).append(j)
            moves = [by_times[key] for key in sorted(by_times)] if len(by_times) > 1 else by_times.values()
        end = start
        for moved in moves:
            old = group[moved[0]]
            top = old + size[old]
            if top - old == len(moved):
                continue
            for j in moved:
                top -= 1
                other, at = order[top], place[j]
                order[at], order[top] = other, j
                place[other], place[j] = at, top
            size[old] -= len(moved)
            size[top] = len(moved)
            for j in moved:
                group[j] = top
    return group, earlier


def suffix_order(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes in ascending order; a suffix comes before those that it begins."""
    n = len(text) + 1
    group, earlier = _grouped([*(symbol + 1 for symbol in text), 0])
    order, free, placed = [0] * n, list(range(n)), [False] * n
    order[0], placed[n - 1] = n - 1, True
    for at in range(n):
        i = order[at] - 1
        while i >= 0 and not placed[i]:
            front = group[i]
            order[free[front]], placed[i] = i, True
            free[front] += 1
            i = earlier[i]
    return order[1:]
