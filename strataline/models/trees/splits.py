"""Histogram-based split selection, shared by cluster-wide aggregates and task-local rows.

The statistics of a set of rows are its per-class counts, or its row count and the digits of its exact label sum. Each
row is weighted by the number of times its tree sampled it. A split's gain is the decrease in weighted Gini impurity or
squared error, and its merit is the square root of the gain. Regression compares merits because a squared label may
overflow a double.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from strataline.models.batches import mix_seeds, uniform
from strataline.models.blocks import Arrays, Block
from strataline.models.exact_sums import MEAN_ROUNDING, split_into_digits, to_double
from strataline.models.trees.binning import accumulate_bins
from strataline.models.trees.nodes import Nodes, make_leaf_children

FOREST_BINS = 64
# Nodes are processed in batches small enough for their histogram to fit in the CPU cache.
HISTOGRAM_CELLS = 400_000
SMALL_NODE_ROWS = 32
# Gains within this relative tolerance tie and the earlier candidate wins, so rounding cannot change a tree.
TIE_TOLERANCE = 1e-4

_LEFT_SEED, _RIGHT_SEED, _FEATURE_DRAW, _CUT_DRAW = range(4)
_EPSILON = 1e-12
_WORD_BITS = 64


class OpenNodes(NamedTuple):
    """Nodes waiting to be split. Seeds derive from each node's path, so random draws are the same in any task."""

    tree: np.ndarray
    depth: np.ndarray
    seed: np.ndarray
    stats: np.ndarray

    @property
    def size(self) -> int:
        return len(self.seed)

    def pick(self, index: np.ndarray | slice) -> OpenNodes:
        return OpenNodes(*(array[index] for array in self))


class Members(NamedTuple):
    """The rows assigned to open nodes, sorted by node, with the number of times each row was sampled."""

    node: np.ndarray
    row: np.ndarray
    draws: np.ndarray

    def pick(self, index: np.ndarray | slice) -> Members:
        return Members(*(array[index] for array in self))


class Splits(NamedTuple):
    """The best split of each node, with left and right child statistics. A merit of 0 means no split was found."""

    feature: np.ndarray
    cut: np.ndarray
    merit: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def join(cls, chunks: Iterable[Arrays]) -> Splits:
        return cls(*map(np.concatenate, zip(*chunks)))


class SplitRules(NamedTuple):
    """A forest's growth limits, per-tree feature subsets and, for classification, class weights.

    Regression labels are summed in the exponent bins given by `label_exponents`, highest first. If `n_bins` is None,
    rows hold encoded feature values instead of bins, and the `thresholds` module finds the splits.
    """

    tree_features: np.ndarray
    n_candidates: int
    class_weights: np.ndarray | None
    max_depth: int
    min_split: int
    min_leaf: int
    random_cuts: bool
    n_bins: int | None
    label_exponents: list[int]

    @property
    def classifies(self) -> bool:
        return self.class_weights is not None

    @property
    def n_stats(self) -> int:
        return (
            len(self.class_weights)
            if self.classifies
            else 1 + len(self.label_exponents)
        )

    @property
    def stats_type(self) -> type:
        return np.float64 if self.classifies else np.int64

    @property
    def value_type(self) -> type:
        """The dtype of node values: single precision for class probabilities, double precision for label means."""
        return np.float32 if self.classifies else np.float64

    def gains(self, merits: np.ndarray) -> np.ndarray:
        """Convert merits to gains. Regression scales them by its highest exponent bin to keep their sums finite."""
        return np.ldexp(merits, 0 if self.classifies else -self.label_exponents[0]) ** 2

    def row_counts(self, stats: np.ndarray) -> np.ndarray:
        """Return the row counts. Here and in the methods below, statistics are on axis 1."""
        return stats.sum(axis=1) if self.classifies else stats[:, 0]

    def weigh(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight, and either the per-class weights or the label sum."""
        if not self.classifies:
            digits = dict(zip(self.label_exponents, stats.swapaxes(0, 1)[1:]))
            return stats[:, 0].astype(np.float64), to_double(digits)[:, None]
        sums = stats * self.class_weights.astype(stats.dtype).reshape(
            -1, *[1] * (stats.ndim - 2)
        )
        return sums.sum(axis=1), sums

    def may_split(self, nodes: OpenNodes) -> np.ndarray:
        min_rows = max(self.min_split, 2 * self.min_leaf)
        allowed = (nodes.depth < self.max_depth) & (
            self.row_counts(nodes.stats) >= min_rows
        )
        return (
            allowed & (np.count_nonzero(nodes.stats, axis=1) > 1)
            if self.classifies
            else allowed
        )

    def candidates(self, nodes: OpenNodes) -> np.ndarray:
        """Sample each node's candidate features from its tree's feature subset, with shape (candidate, node)."""
        sort_keys = mix_seeds(
            mix_seeds(nodes.seed, _FEATURE_DRAW)[:, None],
            np.arange(self.tree_features.shape[1]),
        )
        return self.tree_features[
            nodes.tree, sort_keys.argsort(axis=1)[:, : self.n_candidates].T
        ]

    def cut_draws(self, nodes: OpenNodes, candidates: np.ndarray) -> np.ndarray:
        """Sample a random cut position per candidate and node, as a fraction (0 to 1) of the node's range."""
        return uniform(mix_seeds(mix_seeds(nodes.seed, _CUT_DRAW), candidates))

    def amounts(self, block: Block, node_rows: Members) -> list[tuple]:
        """Return each row's contribution to the statistics as (statistic index, increment) pairs."""
        labels = block.labels.take(node_rows.row)
        counts = node_rows.draws
        if self.classifies:
            return [(labels.astype(np.intp), counts)]
        return list(
            enumerate(
                [
                    counts,
                    *(
                        counts * digit
                        for digit in split_into_digits(labels, self.label_exponents)
                    ),
                ]
            )
        )

    def histograms(
        self,
        nodes: OpenNodes,
        candidates: np.ndarray,
        node_rows: Members,
        block: Block,
        by_rank: bool = False,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of nodes as a slice, along with its histogram of shape (bin, statistic, candidate, node).

        All sums are exact, so trees do not depend on how rows are partitioned into blocks. `by_rank` drops empty bins
        and requires the nodes to be sorted by descending size.
        """
        offsets = node_rows.node.searchsorted(np.arange(nodes.size + 1))
        first_node = 0
        chunk_size = max(
            self.n_bins,
            SMALL_NODE_ROWS,
            HISTOGRAM_CELLS // (self.n_stats * len(candidates)),
        )
        dtype = np.float32 if self.classifies else np.int64
        while first_node < nodes.size:
            n_batch_bins = (
                offsets[first_node + 1] - offsets[first_node]
                if by_rank
                else self.n_bins
            )
            batch = slice(
                first_node, min(first_node + chunk_size // n_batch_bins, nodes.size)
            )
            histogram = np.zeros(
                (n_batch_bins, self.n_stats, len(candidates), batch.stop - first_node),
                dtype,
            )
            for start in range(offsets[first_node], offsets[batch.stop], chunk_size):
                node, row, _ = chunk = node_rows.pick(
                    slice(start, min(start + chunk_size, offsets[batch.stop]))
                )
                sizes = np.diff(
                    offsets[first_node : batch.stop + 1].clip(start, start + len(row))
                )
                bins = block.features.take(
                    candidates[:, batch].repeat(sizes, axis=1)
                    + row * block.features.shape[1]
                )
                increments = self.amounts(block, chunk)
                _update_histogram(
                    histogram,
                    _dense_bin_ranks(bins, sizes, self.n_bins) if by_rank else bins,
                    node - first_node,
                    increments,
                )
            yield batch, histogram
            first_node = batch.stop

    def _class_gains(self, left_stats: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Compute each cut's gain from the deviation of its left side from the node's class proportions."""
        weight_left, sums_left = self.weigh(left_stats)
        weight = np.maximum(weight_left[-1], _EPSILON)
        deviation = weight_left[:, None] * (sums_left[-1] / weight)
        deviation -= sums_left
        deviation *= deviation
        gains = deviation.sum(axis=1)
        denominator = weight - weight_left
        denominator *= weight_left
        gains /= np.maximum(denominator, _EPSILON, out=denominator)
        gains *= allowed.astype(gains.dtype)
        gains *= weight
        return gains

    def _label_merits(self, left_stats: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Compute each cut's merit from the deviation of its left side from the node's mean, net of rounding error."""
        n_left, sums_left = self.weigh(left_stats)
        n_rows = np.maximum(n_left[-1], 1)
        mean = sums_left[-1, 0] / n_rows
        merits = n_left * mean
        merits -= sums_left[:, 0]
        np.abs(merits, out=merits)
        merits -= n_left * (MEAN_ROUNDING * np.abs(mean))
        denominator = n_rows - n_left
        denominator *= n_left
        merits /= np.sqrt(np.maximum(denominator, 1, out=denominator), out=denominator)
        merits *= allowed
        merits *= np.sqrt(n_rows)
        return merits

    def _worth(self, left_stats: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        """Score each cut by gain or merit. A cut that violates `min_leaf`, as the last one always does, scores 0."""
        allowed = (n_left >= self.min_leaf) & (n_left <= n_left[-1] - self.min_leaf)
        return (
            self._class_gains(left_stats, allowed)
            if self.classifies
            else self._label_merits(left_stats, allowed)
        )

    def _first_best(self, scores: np.ndarray) -> np.ndarray:
        tie_ratio = (1 - TIE_TOLERANCE) ** (1 if self.classifies else 0.5)
        return (scores >= scores.max(axis=0) * tie_ratio).argmax(axis=0)

    def _drawn_cuts(
        self, nodes: OpenNodes, candidates: np.ndarray, n_left: np.ndarray
    ) -> np.ndarray:
        """Sample a random cut per candidate and node, between the lowest and highest non-empty bins."""
        min_bin = (n_left == 0).sum(axis=0)
        max_bin = (n_left < n_left[-1]).sum(axis=0)
        return (
            min_bin + self.cut_draws(nodes, candidates) * (max_bin - min_bin)
        ).astype(np.intp)

    def best_splits(
        self, nodes: OpenNodes, candidates: np.ndarray, histogram: np.ndarray
    ) -> Splits:
        """Select the best split of each node from `histogram`, which is overwritten in place."""
        cumulative = accumulate_bins(histogram)
        n_left = self.row_counts(cumulative)
        scores = self._worth(cumulative, n_left)
        if self.random_cuts:
            scores *= np.arange(self.n_bins)[:, None, None] == self._drawn_cuts(
                nodes, candidates, n_left
            )

        node = np.arange(nodes.size)
        best_slot = self._first_best(scores.max(axis=0))
        cut = self._first_best(scores[:, best_slot, node])
        if not self.random_cuts:
            # Center the cut in the empty bins that follow it, to maximize the margin for unseen values.
            cut = (
                cut
                + (n_left[:, best_slot, node] <= n_left[cut, best_slot, node]).sum(
                    axis=0
                )
                - 1
            ) // 2

        left_stats = cumulative[cut, :, best_slot, node].astype(self.stats_type)
        child_stats = left_stats, cumulative[-1, :, best_slot, node] - left_stats
        merit = (
            np.sqrt(scores[cut, best_slot, node], dtype=np.float64)
            if self.classifies
            else scores[cut, best_slot, node]
        )
        return Splits(
            candidates[best_slot, node], cut.astype(np.uint8), merit, *child_stats
        )

    def split_all(self, nodes: OpenNodes, node_rows: Members, block: Block) -> Splits:
        """Find the best splits for nodes whose rows are all in `block`. Nodes must be sorted by descending size.

        Most nodes have fewer rows than bins. Their best candidate is selected from a compact histogram of bin ranks,
        and the full histogram is built only for that candidate.
        """
        is_large = (
            np.diff(node_rows.node.searchsorted(np.arange(nodes.size + 1)))
            > SMALL_NODE_ROWS
        ) | self.random_cuts
        n_large = np.count_nonzero(is_large)
        boundary = node_rows.node.searchsorted(n_large)
        large_nodes = nodes.pick(slice(n_large))
        small_nodes = nodes.pick(slice(n_large, None))
        large_rows, small_rows = node_rows.pick(slice(boundary)), node_rows.pick(
            slice(boundary, None)
        )
        small_rows = small_rows._replace(node=small_rows.node - n_large)

        small_candidates = self.candidates(small_nodes)
        for batch, histogram in self.histograms(
            small_nodes, small_candidates, small_rows, block, by_rank=True
        ):
            cumulative = accumulate_bins(histogram)
            best_slot = self._first_best(
                self._worth(cumulative, self.row_counts(cumulative)).max(axis=0)
            )
            small_candidates[0, batch] = small_candidates[
                best_slot, np.arange(batch.start, batch.stop)
            ]
        return Splits.join(
            self.best_splits(subset.pick(batch), candidates[:, batch], histogram)
            for subset, candidates, rows in [
                (large_nodes, self.candidates(large_nodes), large_rows),
                (small_nodes, small_candidates[:1], small_rows),
            ]
            for batch, histogram in self.histograms(subset, candidates, rows, block)
        )

    def as_leaves(self, nodes: OpenNodes, first_id: int) -> Nodes:
        """Convert one level of open nodes to leaves, numbered from `first_id`."""
        (weight, sums), bin_dtype = self.weigh(nodes.stats), (
            np.uint8 if self.n_bins else np.uint32
        )
        return Nodes(
            tree=nodes.tree.astype(np.int32),
            depth=nodes.depth.astype(np.int16),
            feature=np.zeros(nodes.size, np.int32),
            cut=np.full(nodes.size, np.iinfo(bin_dtype).max, bin_dtype),
            children=make_leaf_children(first_id + np.arange(nodes.size)),
            n_rows=self.row_counts(nodes.stats).astype(np.float32),
            weight=weight.astype(np.float32),
            gain=np.zeros(nodes.size, self.value_type),
            value=(sums / np.where(weight > 0, weight, 1)[:, None]).astype(
                self.value_type
            ),
        )

    def apply(
        self, nodes: OpenNodes, first_id: int, evaluated_idx: np.ndarray, splits: Splits
    ) -> tuple[Nodes, OpenNodes]:
        """Apply `splits` to the nodes at `evaluated_idx`.

        Return the finished level and the next level's open nodes: all left children, then all right children.
        """
        level = self.as_leaves(nodes, first_id)
        has_split = splits.merit > 0
        parent_idx = evaluated_idx[has_split]
        parents = nodes.pick(evaluated_idx[has_split])
        level.feature[parent_idx] = splits.feature[has_split]
        level.cut[parent_idx] = splits.cut[has_split]
        level.gain[parent_idx] = self.gains(splits.merit[has_split])
        level.children[parent_idx] = (
            first_id + nodes.size + np.arange(2 * parents.size).reshape(2, -1).T
        )
        children = OpenNodes(
            tree=np.tile(parents.tree, 2),
            depth=np.tile(parents.depth + 1, 2),
            seed=np.concatenate(
                [
                    mix_seeds(parents.seed, _LEFT_SEED),
                    mix_seeds(parents.seed, _RIGHT_SEED),
                ]
            ),
            stats=np.concatenate([splits.left[has_split], splits.right[has_split]]),
        )
        return level, children


def _dense_bin_ranks(
    bins: np.ndarray, node_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Per candidate and row, return the dense rank of its bin among its node's non-empty bins, using a bitset."""
    ranks = 0
    for first_bin in range(0, n_bins, _WORD_BITS):
        # A bin above this word sets no bit in it and counts all of its non-empty bins. A bin below it counts none.
        bits = np.uint64(1) << bins - first_bin
        occupied = np.bitwise_or.reduceat(
            bits, node_sizes.cumsum() - node_sizes, axis=1
        )
        ranks = ranks + np.bitwise_count(
            occupied.repeat(node_sizes, axis=1) & (bits - 1)
        ) * (bins >= first_bin)
    return ranks


def _update_histogram(
    histogram: np.ndarray, bins: np.ndarray, node: np.ndarray, increments: list[tuple]
) -> None:
    """Add (statistic index, increment) pairs to `histogram` in place. `bins` has shape (candidate, row)."""
    _, _, n_candidates, n_nodes = histogram.shape
    offsets = bins.astype(np.int32)
    offsets *= histogram[0].size
    offsets += np.arange(n_candidates, dtype=np.int32)[:, None] * n_nodes
    for stat_idx, increment in increments:
        flat_idx = offsets + (stat_idx * (n_candidates * n_nodes) + node).astype(
            np.int32
        )
        values = np.broadcast_to(increment.astype(histogram.dtype), bins.shape)
        np.add.at(
            histogram.reshape(-1), flat_idx.astype(np.intp).ravel(), values.ravel()
        )
