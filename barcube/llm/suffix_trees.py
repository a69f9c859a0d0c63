"""Constant-time queries for the longest common prefix of two suffixes of a sequence.

The prefix length is the depth of their leaves' lowest common ancestor (LCA) in the suffix tree, which is
built in linear time following Ukkonen, "On-line Construction of Suffix Trees" (1995). The LCA is the
shallowest node on the Euler tour between the two leaves. A sparse table answers this range minimum
query in two lookups (Bender and Farach-Colton, "The LCA Problem Revisited", 2000).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_END_SYMBOL = 0


class SuffixTree(NamedTuple):
    """Suffix tree with internal nodes numbered from 0 (the root). The leaf for the suffix starting at i is ~i."""

    children: list[dict[int, int]]
    """Children of each internal node, keyed by the first symbol of the edge label."""
    depths: list[int]
    """String depth of each internal node: the number of symbols on the path from the root."""


def suffix_tree(symbols: Sequence[int]) -> SuffixTree:
    """Build the suffix tree of a sequence whose last symbol is unique.

    Suffixes from `start` onward have no leaf yet, and `active_node` is the deepest internal node known to
    lie on the path of the longest one. Edge labels are read using the child node's entry in `suffix_starts`:
    the start of a suffix that passes through that node.
    """
    children = [{}]
    depths = [0]
    suffix_starts = [0]
    suffix_links = [0]
    active_node = start = 0
    for end, symbol in enumerate(symbols):
        unlinked_node = 0
        while start <= end:
            edges = children[active_node]
            edge_symbol = symbols[start + depths[active_node]]
            child = edges.get(edge_symbol)
            if child is None:
                edges[edge_symbol] = ~start
                if unlinked_node:
                    suffix_links[unlinked_node], unlinked_node = active_node, 0
            else:
                match_length = end - start
                if child > 0 and depths[child] <= match_length:
                    active_node = child
                    continue
                next_symbol = symbols[
                    (suffix_starts[child] if child > 0 else ~child) + match_length
                ]
                if next_symbol == symbol:
                    if unlinked_node:
                        suffix_links[unlinked_node] = active_node
                    break
                split_node = edges[edge_symbol] = len(children)
                children.append({next_symbol: child, symbol: ~start})
                depths.append(match_length)
                suffix_starts.append(start)
                suffix_links.append(0)
                if unlinked_node:
                    suffix_links[unlinked_node] = split_node
                unlinked_node = split_node
            active_node = suffix_links[active_node]
            start += 1
    return SuffixTree(children, depths)


def euler_tour(tree: SuffixTree, num_leaves: int) -> tuple[list[int], list[int]]:
    """Traverse the tree in suffix order and return the depth of each internal node entered or revisited.

    Also returns each leaf's position in the tour, which is where the traversal returns to its parent.
    """
    children, depths = tree
    tour = [0]
    leaf_positions = [0] * num_leaves
    stack = []
    depth = 0
    child_iter = map(children[0].get, sorted(children[0]))
    while True:
        for child in child_iter:
            if child > 0:
                stack.append((depth, child_iter))
                edges = children[child]
                depth = depths[child]
                child_iter = map(edges.get, sorted(edges))
                break
            leaf_positions[~child] = len(tour)
            tour.append(depth)
        else:
            if not stack:
                return tour, leaf_positions
            depth, child_iter = stack.pop()
        tour.append(depth)


class LongestCommonExtensions:
    """Longest common extension index over a sequence of positive symbols. `len(symbols)` is a valid position."""

    def __init__(self, symbols: Sequence[int]) -> None:
        tour, leaf_positions = euler_tour(
            suffix_tree([*symbols, _END_SYMBOL]), len(symbols) + 1
        )
        self.ranks = leaf_positions
        """Sort keys that order positions lexicographically by suffix, with the empty suffix first."""
        self._places = np.array(leaf_positions, np.int32)
        self._minima = np.empty(
            (len(tour).bit_length(), len(tour)), np.min_scalar_type(len(symbols))
        )
        self._minima[0] = tour
        for level in range(len(self._minima) - 1):
            prev_minima = self._minima[level]
            step = 1 << level
            np.minimum(
                prev_minima[:-step],
                prev_minima[step:],
                out=self._minima[level + 1, :-step],
            )

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        first = self._places[first]
        second = self._places[second]
        low = np.minimum(first, second)
        high = np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        ).astype(np.int64)
