"""Suffix trees of number sequences, and longest common extensions on them."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Tree of all suffixes of ``symbols``, built from left to right in linear time.

    ``symbols`` are small numbers from 0; the last one, the smallest of all,
    occurs nowhere else.  After the tree, its Euler tour is laid out: the range
    between two leaves holds their lowest common ancestor as its shallowest
    node, whose depth is the length that both suffixes share.

    ``rank`` is the place of each suffix in sorted order.
    """

    def __init__(self, symbols: list[int]):
        self.starts, self.ends, self.children, leaves = _grown(symbols)
        self.width = max(symbols) + 1
        self._tour(leaves)

    def _tour(self, leaves: list[int]) -> None:
        """Visit every node, children in order of their first symbol, and note its depth."""
        keys = np.fromiter(self.children.keys(), np.int64, len(self.children))
        order = np.argsort(keys)
        kids = np.fromiter(self.children.values(), np.int64, len(keys))[order].tolist()
        firsts = np.searchsorted(keys[order] // self.width, np.arange(len(self.starts) + 1)).tolist()
        starts, ends = self.starts, self.ends
        depths, visit, nodes, above = [], [0] * len(starts), [0], [0]
        while nodes:
            node, depth = nodes.pop(), above.pop()
            if node >= 0:
                depth += ends[node] - starts[node]
                visit[node] = len(depths)
                for kid in reversed(kids[firsts[node]:firsts[node + 1]]):
                    nodes += (-1, kid)
                    above += (depth, depth)
            depths.append(depth)
        self.depths = np.array(depths, np.int32)
        self.places = np.array(visit, np.int64)[leaves]
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[np.argsort(self.places)] = np.arange(len(leaves))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a[i]`` and ``b[i]``, which differ.

        The least depth between both leaves is that of two overlapping ranges
        whose length is a power of two; one level of ranges is held at a time.
        """
        low, high = np.minimum(self.places[a], self.places[b]), np.maximum(self.places[a], self.places[b])
        level_of = np.frexp((high - low + 1).astype(float))[1] - 1
        out, least = np.empty(len(a), np.int64), self.depths
        for level in range(int(level_of.max(initial=-1)) + 1):
            if level:
                least = np.minimum(least[:-(1 << level - 1)], least[1 << level - 1:])
            here = np.flatnonzero(level_of == level)
            out[here] = np.minimum(least[low[here]], least[high[here] - (1 << level) + 1])
        return out


def _grown(symbols: list[int]) -> tuple[list[int], list[int], dict[int, int], list[int]]:
    """Edge start and end of each node, children by (node, first symbol), leaf of each suffix.

    Each new symbol extends all suffixes at once: leaves grow by themselves, and
    suffix links lead to the few places where a branch must be added.
    """
    size, width = len(symbols), max(symbols) + 1
    starts, ends, links = [0], [0], [0]
    children: dict[int, int] = {}
    leaves: list[int] = []
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        branched = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + symbols[edge]
            below = children.get(key)
            if below is None:
                top = node
                children[key] = len(starts)
            else:
                start = starts[below]
                span = ends[below] - start
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if symbols[start + length] == symbol:
                    if branched:
                        links[branched] = node
                    length += 1
                    break
                top = len(starts)
                starts.append(start)
                ends.append(start + length)
                links.append(0)
                starts[below] = start + length
                children[key] = top
                children[top * width + symbols[start + length]] = below
                children[top * width + symbol] = len(starts)
            leaves.append(len(starts))
            starts.append(at)
            ends.append(size)
            links.append(0)
            if branched:
                links[branched] = top
            branched = top
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return starts, ends, children, leaves
