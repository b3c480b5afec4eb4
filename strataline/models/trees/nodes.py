"""Flat array representation of multiple decision trees, with one element per node."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

LEAF_CHECK_INTERVAL = 4
# Number of (row, tree) pairs per batch, chosen to fit in the CPU cache.
PATH_BATCH_SIZE = 32_768


def make_leaf_children(node_ids: np.ndarray) -> np.ndarray:
    """Build the `children` array for leaves, which point to themselves."""
    return np.column_stack([node_ids, node_ids]).astype(np.int32)


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays, roots first. A row goes to the left child if its `feature` bin is at most `cut`.

    A leaf is its own child. Every node stores a `value` (class proportions or mean), so trees can be pruned later.
    """

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    n_rows: np.ndarray
    weight: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def join(cls, chunks: Iterable[Nodes]) -> Nodes:
        return cls(*map(np.concatenate, zip(*chunks)))

    @property
    def size(self) -> int:
        return len(self.cut)

    @property
    def no_cut(self) -> int:
        """The sentinel `cut` that marks a leaf: the maximum value of its dtype, which no bin can exceed."""
        return 256**self.cut.itemsize - 1

    def is_leaf(self) -> np.ndarray:
        return self.cut == self.no_cut

    def descend(
        self, bins: np.ndarray, row: np.ndarray, start_node: np.ndarray
    ) -> np.ndarray:
        """Traverse the trees and return the leaf reached by each (row, start node) pair."""
        if len(row) > PATH_BATCH_SIZE:
            batches = (
                slice(start, start + PATH_BATCH_SIZE)
                for start in range(0, len(row), PATH_BATCH_SIZE)
            )
            return np.concatenate(
                [self.descend(bins, row[batch], start_node[batch]) for batch in batches]
            )
        leaves = np.empty(len(row), np.intp)
        active = np.arange(len(row))
        node = start_node.astype(np.intp)
        row_offset = row * bins.shape[1]
        n_steps = 1
        while len(active):
            for _ in range(n_steps):
                goes_right = bins.take(
                    row_offset + self.feature.take(node)
                ) > self.cut.take(node)
                node = self.children.take(node + node + goes_right).astype(np.intp)
            leaves[active] = node
            non_leaf = np.flatnonzero(self.cut.take(node) != self.no_cut)
            active = active.take(non_leaf)
            node = node.take(non_leaf)
            row_offset = row_offset.take(non_leaf)
            n_steps = LEAF_CHECK_INTERVAL
        return leaves

    def cut_back(self, max_depth: int, min_split: int) -> Nodes:
        """Prune the trees to match those trained with a stricter `max_depth` and `min_split`."""
        new_leaves = np.flatnonzero(
            ((self.depth >= max_depth) | (self.n_rows < min_split)) & ~self.is_leaf()
        )
        if not len(new_leaves):
            return self
        cut = self.cut.copy()
        children = self.children.copy()
        cut[new_leaves], children[new_leaves] = self.no_cut, make_leaf_children(
            new_leaves
        )
        return self._replace(cut=cut, children=children)

    def of_trees(self, trees: range) -> tuple[Nodes, np.ndarray]:
        """Return the given range of trees, reindexed from 0, and a boolean mask of the selected nodes."""
        mask = (self.tree >= trees.start) & (self.tree < trees.stop)
        selected = Nodes(*(array[mask] for array in self))
        new_ids = mask.cumsum(dtype=np.int32) - 1
        return (
            selected._replace(
                tree=selected.tree - trees.start, children=new_ids[selected.children]
            ),
            mask,
        )

    def extended(self, subtrees: Iterable[tuple[np.ndarray, Nodes]]) -> Nodes:
        """Return a copy with leaves replaced by subtrees, given as (leaf indices, replacement nodes) pairs."""
        top = Nodes.join([self])
        chunks, size = [top], top.size
        for leaves, nodes in subtrees:
            n_added = nodes.size - len(leaves)
            new_ids = np.append(leaves, np.arange(size, size + n_added)).astype(
                np.int32
            )
            reindexed = nodes._replace(children=new_ids[nodes.children])
            for name in ("feature", "cut", "children", "gain"):
                getattr(top, name)[leaves] = getattr(reindexed, name)[: len(leaves)]
            chunks.append(Nodes(*(array[len(leaves) :] for array in reindexed)))
            size += n_added
        return Nodes.join(chunks)
