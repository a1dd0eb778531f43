"""Jaccard similarity join of two small collections of ordered sets, using a prefix tree built on one side.

Each set is an ascending array of item ids. Its size may exceed the array length, because items unique to
the set may be omitted. Sets with a common prefix share a path in the tree, so the overlap of that prefix
with the probe side is computed only once.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from titlemill.operators.tasks import find_run_starts

_ONE = np.uint64(1)


class Node(NamedTuple):
    """A tree node whose subtree holds the sets at positions ``[low, high)`` in the tree's sort order."""

    low: int
    high: int
    edge: np.ndarray
    depth: int


class PrefixTree:
    """A compressed trie in which each edge holds a run of items. Every set has its own leaf."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.order = np.array(
            sorted(
                range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
            )
        )
        self.sizes = sizes[self.order]
        self._sets = [sets[index] for index in self.order]
        self._lengths = np.array([len(items) for items in self._sets])
        self._agreement = np.array(
            [_common_prefix_length(a, b) for a, b in pairwise(self._sets)], int
        )
        self.root = self._node(0, len(sets), 0)

    def children(self, node: Node) -> list[Node]:
        """Return the children of an internal node."""
        split_points = (
            node.low
            + 1
            + np.flatnonzero(self._agreement[node.low : node.high - 1] == node.depth)
        )
        return [
            self._node(low, high, node.depth)
            for low, high in pairwise([node.low, *split_points, node.high])
        ]

    def longest_rest(self, node: Node) -> int:
        """Return the length of the longest suffix below a node."""
        return self._lengths[node.low : node.high].max() - node.depth

    def _node(self, low: int, high: int, parent_depth: int) -> Node:
        depth = (
            self._agreement[low : high - 1].min()
            if high - low > 1
            else self._lengths[low]
        )
        return Node(low, high, self._sets[low][parent_depth:depth], depth)


class ProbeBitmaps:
    """The probe side of the join, stored as bitmaps with one row per 64 items and one column per set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray, n_items: int):
        self.sizes = sizes
        rows, bits = _bit_positions(np.concatenate(sets))
        self._bits = np.zeros((n_items // 64 + 1, len(sets)), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (rows, np.repeat(np.arange(len(sets)), list(map(len, sets)))),
            bits,
        )
        cumulative_counts = np.bitwise_count(self._bits).cumsum(axis=0, dtype=np.int32)
        self._in_later_rows = cumulative_counts[-1] - cumulative_counts

    def meet(
        self, edge: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each active probe's intersection size with an edge, and the first common item if there is one."""
        rows, bits = _bit_positions(edge)
        starts = find_run_starts(rows)
        intersection = (
            self._bits[rows[starts, None], active]
            & np.bitwise_or.reduceat(bits, starts)[:, None]
        )
        first_row = (intersection != 0).argmax(axis=0)
        word = intersection[first_row, np.arange(len(active))]
        first_item = 64 * rows[starts[first_row]] + np.bitwise_count(
            ~word & (word - _ONE)
        )
        return np.bitwise_count(intersection).sum(axis=0, dtype=np.int64), first_item

    def rest(self, item: int, active: np.ndarray) -> np.ndarray:
        """Count the items after ``item`` in each active probe."""
        row, bit = divmod(int(item), 64)
        return self._in_later_rows[row, active] + np.bitwise_count(
            self._bits[row, active] >> np.uint64(bit) >> _ONE
        )


def join(
    tree: PrefixTree,
    probes: ProbeBitmaps,
    threshold: Fraction,
    first_item_mask: np.ndarray,
    self_indices: np.ndarray | None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each matched set in the tree, with the probes that meet the similarity threshold.

    A probe is pruned from a subtree when its current overlap, plus the shorter of its own suffix and the subtree's
    longest suffix, is below the overlap required for the subtree's smallest set. It is also pruned when the
    first common item is not set in ``first_item_mask``; the caller finds that pair elsewhere. In a
    self-join, ``self_indices`` maps each probe to its set in the tree, and each pair is yielded once.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    positions = (
        np.full(len(probes.sizes), len(tree.order))
        if self_indices is None
        else np.argsort(tree.order)[self_indices]
    )
    all_probes = np.arange(len(probes.sizes))
    stack = [(tree.root, all_probes, np.zeros(len(all_probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        is_candidate = positions[active] > node.low
        max_remaining = tree.longest_rest(node)
        if len(node.edge):
            edge_overlap, first_item = probes.meet(node.edge, active)
            is_candidate &= (
                (overlap > 0)
                | (edge_overlap == 0)
                | first_item_mask.take(first_item, mode="clip")
            )
            overlap = overlap + edge_overlap
            max_remaining = np.minimum(
                max_remaining, probes.rest(node.edge[-1], active)
            )
        min_size = tree.sizes[node.low : node.high].min()
        is_candidate &= (overlap + max_remaining) * (
            denominator + numerator
        ) >= numerator * (probes.sizes[active] + min_size)
        if not is_candidate.any():
            continue
        active, overlap = active[is_candidate], overlap[is_candidate]
        if node.high - node.low == 1:
            yield tree.order[node.low], active
        else:
            stack.extend((child, active, overlap) for child in tree.children(node))


def _bit_positions(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return items >> 6, _ONE << (items & 63).astype(np.uint64)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    differences = np.flatnonzero(a[:length] != b[:length])
    return differences[0] if len(differences) else length
