"""Suffix arrays by grouping suffixes under their Lyndon prefixes.

A suffix's Lyndon prefix is its longest prefix that is smaller than all of its
own proper suffixes. Suffixes with equal Lyndon prefixes form a group, and the
order of the groups is nearly the suffix array. Groups are settled from the
highest down: each of their suffixes points to the closest earlier suffix of a
lower group, and that one moves up, since its Lyndon prefix continues with
theirs. A last pass emits the order within the groups.
"""

from __future__ import annotations


def _settle_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """Each suffix's group, named by the group's first place in the suffix array, and its previous smaller suffix."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, previous = [0] * n, [0] * n, [0] * n, [-1] * n
    first = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[first]]:
            first = at
        place[suffix], group[suffix], size[first] = at, first, at - first + 1
    end = n
    while end > 0:
        settled = group[order[end - 1]]
        if end - settled == 1:
            suffix = order[settled]
            before = suffix - 1
            while before >= 0 and group[before] >= settled:
                before = previous[before]
            previous[suffix] = before
            moving = [(group[before], [before])] if before >= 0 else []
        else:
            followed: dict[int, int] = {}
            for suffix in sorted(order[settled:end]):
                before = suffix - 1
                while before >= 0 and group[before] >= settled:
                    before = previous[before]
                previous[suffix] = before
                followed[before] = followed.get(before, 0) + 1
            followed.pop(-1, None)
            # Suffixes continued by more members of the group are greater, so they leave for the upper end first.
            leaving: dict[tuple[int, int], list[int]] = {}
            for suffix, times in followed.items():
                leaving.setdefault((-times, group[suffix]), []).append(suffix)
            moving = [(old, leaving[times, old]) for times, old in (sorted(leaving) if len(leaving) > 1 else leaving)]
        for old, suffixes in moving:
            if size[old] == len(suffixes):
                continue  # the whole group goes on as it is
            size[old] -= len(suffixes)
            new = old + size[old]
            size[new] = len(suffixes)
            for at, suffix in enumerate(suffixes, new):
                other, there = order[at], place[suffix]
                order[there], place[other] = other, there
                order[at], place[suffix] = suffix, at
                group[suffix] = new
        end = settled
    return group, previous


def suffix_array(text: list[int]) -> list[int]:
    """The suffixes of ``text`` in order. The last symbol must be smaller than all others."""
    if not text:
        return []
    group, previous = _settle_groups(text)
    found, free = [-1] * len(text), list(range(len(text)))
    placed = bytearray(len(text))
    found[0] = len(text) - 1
    placed[-1] = 1
    for suffix in found:  # filled ahead of this loop, always in time
        before = suffix - 1
        while before >= 0 and not placed[before]:
            at = free[group[before]]
            free[group[before]] = at + 1
            found[at], placed[before] = before, 1
            before = previous[before]
    return found
