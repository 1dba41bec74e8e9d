"""A prefix tree of n-gram sets that finds the sets similar to a given one.

All sets list their n-grams in one order, the most frequent first, so similar
sets share long paths. What a path has in common with the wanted set is counted
once for all sets below it, and a branch is left as soon as the n-grams that
are still to come cannot make up the wanted similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def in_common_order(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Each set as sorted ranks: the n-gram that most sets hold has rank 0, ties go by value."""
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.uint32)
    rank[np.lexsort((values, -counts))] = np.arange(len(values), dtype=np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    return [np.sort(part) for part in np.split(rank[codes], ends[:-1])]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start."""
    n = min(len(a), len(b))
    different = a[:n] != b[:n]
    return int(different.argmax()) if different.any() else n


class GramTree:
    """Prefix tree of sets of ranks; paths without a fork are one node.

    A node is (first set, end, depth above, depth, smallest set, largest set,
    children), where sets are numbered in the order of their paths and
    ``order`` gives their places in the input.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        forks = np.array([0] + [_shared(a, b) for a, b in zip(self.sets, self.sets[1:], strict=False)])
        self.top: list = []
        open_nodes = [(0, len(sets), 0, self.top)]
        while open_nodes:
            low, high, above, siblings = open_nodes.pop()
            depth = int(forks[low + 1:high].min()) if high - low > 1 else int(sizes[low])
            children: list = []
            siblings.append((low, high, above, depth, int(sizes[low:high].min()), int(sizes[low:high].max()), children))
            if high - low > 1:
                edges = [low, *(low + 1 + np.flatnonzero(forks[low + 1:high] == depth)).tolist(), high]
                open_nodes += [(a, b, depth, children) for a, b in zip(edges, edges[1:], strict=False)]

    def similar(self, wanted: np.ndarray, held: np.ndarray, percent: int, after: int = -1) -> Iterator[int]:
        """Numbers above ``after`` of the sets whose Jaccard similarity with ``wanted`` is at least ``percent``.

        ``held`` tells for every rank whether ``wanted`` has it.
        """
        size = len(wanted)
        todo = [(node, 0, size) for node in self.top]
        while todo:
            (low, high, above, depth, smallest, largest, children), both, left = todo.pop()
            if high <= after + 1:
                continue
            if depth > above:
                path = self.sets[low][above:depth]
                both += int(np.count_nonzero(held[path]))
                left = size - int(np.searchsorted(wanted, path[-1], "right"))
            # Of the sizes below, the best one has room for just what is left of the wanted set.
            best = min(max(depth + left, smallest), largest)
            if (both + min(best - depth, left)) * (100 + percent) < percent * (size + best):
                continue
            if high - low == 1:
                yield low
            else:
                todo += [(child, both, left) for child in children]
