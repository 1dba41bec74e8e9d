"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

The Lyndon prefix of a suffix is the longest prefix that is smaller than all
its own suffixes; it ends where the next smaller suffix starts. Suffixes with
equal Lyndon prefixes form a group, and groups stand in the order of these
prefixes. Inside a group, the order is that of the next smaller suffixes.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all non-empty suffixes of ``text`` in lexicographic order.

    Groups start as the distinct first bytes and are finished from the
    greatest down. A finished suffix extends the prefix of the nearest
    unfinished position to its left, its previous smaller one. Members of a
    lower group that are extended move to a new group just above it, higher
    the more often they were. Then suffixes are emitted in ascending order:
    each one lets those that it follows as next smaller take the next place
    in their group.
    """
    n = len(text)
    if not n:
        return []
    first: dict[int, list[int]] = {}
    for i, byte in enumerate(text):
        first.setdefault(byte, []).append(i)
    members = [first[byte] for byte in sorted(first)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    of = [0] * n
    for g, own in enumerate(members):
        for i in own:
            of[i] = g
    left = list(range(-1, n))  # of position i, at i + 1: itself while unfinished, else further left
    finished: list[int] = []
    group = len(members) - 1
    while group >= 0:
        own = [i for i in members[group] if of[i] == group]
        members[group] = own
        if own:
            finished.append(group)
            for i in own:
                left[i + 1] = i - 1
            times: dict[int, int] = {}
            for i in own:
                at = i - 1
                while left[at + 1] != at:
                    at = left[at + 1]
                near = i - 1
                while near != at:
                    left[near + 1], near = at, left[near + 1]
                if at >= 0:
                    times[at] = times.get(at, 0) + 1
            raised: dict[tuple[int, int], list[int]] = {}
            for at, count in times.items():
                raised.setdefault((of[at], count), []).append(at)
            # Each new group goes right above its old one, those extended most often first.
            for old, count in sorted(raised, reverse=True):
                new, upper = len(members), above[old]
                members.append(raised[old, count])
                for i in members[new]:
                    of[i] = new
                below.append(old)
                above.append(upper)
                below[upper] = above[old] = new
        group = below[group]
    rank = {g: k for k, g in enumerate(reversed(finished))}
    start, total = [], 0
    for g in reversed(finished):
        start.append(total)
        total += len(members[g])
    place = [rank[g] for g in of]
    waiting: list[list[int]] = [[] for _ in range(n + 1)]
    open_ones: list[int] = []
    for i, own_place in enumerate(place):
        while open_ones and place[open_ones[-1]] >= own_place:
            waiting[i].append(open_ones.pop())
        open_ones.append(i)
    waiting[n] = open_ones
    out = [0] * n
    for i in waiting[n]:
        out[start[place[i]]] = i
        start[place[i]] += 1
    for k in range(n):
        for i in waiting[out[k]]:
            out[start[place[i]]] = i
            start[place[i]] += 1
    return out
