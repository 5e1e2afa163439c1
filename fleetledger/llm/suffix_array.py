"""Suffix arrays in linear time, by grouping suffixes under their Lyndon prefixes.

A suffix's Lyndon prefix is its longest prefix that is smaller than all its own proper
suffixes. Suffixes with equal Lyndon prefixes are neighbours in the suffix array, so
the first phase only builds those groups, in their order: it goes through the groups in
descending order and appends each group's prefix to the prefix of the nearest smaller
suffix before each member. The second phase emits the order within the groups, which is
that of what follows the prefixes. Nothing is renamed, and nothing is sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Where the suffixes of `text` start, in ascending order.

    The last symbol must be the smallest one of the text; it may occur elsewhere too.
    """
    if not text:
        return []
    group, length, previous, lowest = _lyndon_groups(text)
    return _emit(group, length, previous, lowest)


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int], list[int], list[list[int]]]:
    """Each suffix's group and previous smaller suffix (-1: none), each group's prefix length,
    and the members of the groups in ascending order."""
    symbols = sorted(set(text))
    number = {symbol: k for k, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    # The groups are a linked list, as new ones come in between.
    length = [1] * len(symbols)
    lower = list(range(-1, len(symbols) - 1))
    higher = [*range(1, len(symbols)), -1]
    previous = [-1] * len(text)
    done = bytearray(len(text))
    ordered = []
    now = len(symbols) - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        own.sort()
        followers: dict[int, int] = {}
        for i in own:
            done[i] = 1
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        # A suffix that is followed by this group's prefix once or more leaves its group for a
        # higher one: right above it, but below those that larger prefixes have made before.
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in followers.items():
            moved.setdefault((group[j], times), []).append(j)
        for old, times in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(length)
            for j in moved[old, times]:
                group[j] = new
            members.append(moved[old, times])
            length.append(length[old] + times * length[now])
            above = higher[old]
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
        if own:
            members[now] = own
            ordered.append(own)
        now = lower[now]
    ordered.reverse()
    return group, length, previous, ordered


def _emit(group: list[int], length: list[int], previous: list[int], ordered: list[list[int]]) -> list[int]:
    """Goes through the suffixes in ascending order: whichever suffixes have their prefix end
    where the present one starts are next in their groups."""
    free = [0] * len(length)
    start = 0
    for own in ordered:
        free[group[own[0]]] = start
        start += len(own)
    found = [-1] * len(group)
    found[0] = len(group) - 1
    free[group[-1]] += 1
    for k in range(len(group)):
        at = found[k]
        i = at - 1
        while i >= 0 and i + length[group[i]] == at:
            g = group[i]
            found[free[g]] = i
            free[g] += 1
            i = previous[i]
    return found
