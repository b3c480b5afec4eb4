"""Split selection on unbinned feature values, using the exact best threshold or a random one in the node's range.

Nodes that are local to a task are searched by sorting their rows. Nodes whose rows are distributed across the cluster
are never sorted. They are searched by branch and bound, one byte of the encoded values per pass: Spark aggregates the
rows by value interval, and only intervals that could still contain the best threshold are subdivided. Both methods
find the same threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strataline.models.batches import iter_row_arrays, arrays_to_record_batch
from strataline.models.blocks import Arrays, Block, Blocks
from strataline.models.exact_sums import MEAN_ROUNDING
from strataline.models.trees.binning import to_codes, to_values
from strataline.models.trees.splits import Members, OpenNodes, SplitRules, Splits

CODE_BITS, DIGIT_BITS = 32, 8
# Maximum result size of one pass. The search is depth-first, so the driver holds up to this much per byte of a code.
SEARCH_BYTES = 128 * 2**20
# Number of intervals whose subintervals are evaluated together by one reducer.
GROUP_INTERVALS = 256
# Merits within this relative tolerance tie. Ties go to the earlier candidate, then to the lower threshold.
TIE_TOLERANCE = 1e-9

MeasureFn = Callable[[Block, Members], np.ndarray]
# Applies a MeasureFn to all rows of the open nodes, local or distributed, and merges the partial results with a ufunc.
AggregateFn = Callable[[MeasureFn, np.ufunc], np.ndarray]
NodeRowsFn = Callable[[Block], Iterable[Members]]


class _SplitCandidates(NamedTuple):
    """Candidate thresholds, each identified by `node`, feature `slot` and value `code`, with its `left` statistics.

    `merit` is the square root of the gain. During branch and bound, entries represent intervals instead: `code` is the
    byte prefix shared by all values in the interval, `left` holds the statistics of the rows below it, and `merit` is
    an upper bound for any threshold inside it.
    """

    node: np.ndarray
    slot: np.ndarray
    code: np.ndarray
    left: np.ndarray
    merit: np.ndarray

    @classmethod
    def join(cls, chunks: Iterable[Arrays]) -> _SplitCandidates:
        return cls(*map(np.concatenate, zip(*chunks)))

    @property
    def size(self) -> int:
        return len(self.node)

    def pick(self, index: np.ndarray | slice) -> _SplitCandidates:
        return _SplitCandidates(*(array[index] for array in self))

    def rivalling(self, best_merits: np.ndarray) -> _SplitCandidates:
        """Keep the entries whose merit is positive and at least ties with their node's best."""
        return self.pick(
            np.flatnonzero(
                (self.merit > 0)
                & (self.merit >= best_merits[self.node] * (1 - TIE_TOLERANCE))
            )
        )


def _adjusted_distances(vectors: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the row-wise Euclidean distance between `vectors` and `reference`, net of rounding error."""
    diffs = np.maximum(
        np.abs(vectors - reference) - MEAN_ROUNDING * np.abs(reference), 0
    )
    return (
        diffs[:, 0]
        if diffs.shape[1] == 1
        else np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    )


def _run_starts(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(groups, prepend=-1))


def _running_totals(stats: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return cumulative sums within each run of equal `groups`. Integer overflow cancels out in the subtraction."""
    totals = stats.cumsum(axis=0)
    starts = _run_starts(groups)
    return totals - (totals[starts] - stats[starts]).repeat(
        np.diff(starts, append=len(groups)), axis=0
    )


class _TreeLevel(NamedTuple):
    """Open nodes and their candidate features, with shape (slot, node).

    A task that holds all of the nodes' rows can cache their feature codes in `gathered`.
    """

    rules: SplitRules
    nodes: OpenNodes
    candidates: np.ndarray
    gathered: list[np.ndarray] | None = None

    def codes(self, block: Block, members: Members) -> Iterator[np.ndarray]:
        """Yield, for each slot, every row's encoded value of its node's candidate feature."""
        if self.gathered is not None:
            return iter(self.gathered)
        row_offsets = members.row * block.features.shape[1]
        return (
            block.features.take(row_offsets + features.take(members.node))
            for features in self.candidates
        )

    def sums(
        self, block: Block, members: Members, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the rows' statistics by group, with shape (group, statistic)."""
        sums = np.zeros((n_groups, self.rules.n_stats), self.rules.stats_type)
        for stat_idx, increment in self.rules.amounts(block, members):
            np.add.at(
                sums.reshape(-1),
                groups * self.rules.n_stats + stat_idx,
                increment.astype(sums.dtype),
            )
        return sums

    def _means(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of the given nodes, and their class proportions or label means."""
        weight, sums = self.rules.weigh(self.nodes.stats)
        return weight.take(node), (
            sums / np.where(weight > 0, weight, 1)[:, None]
        ).take(node, axis=0)

    def _sides(
        self, node: np.ndarray, left_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left sums' deviation from the node's mean, and the split's balance factor. Merit is the ratio."""
        (weight_left, sums_left), (weight, mean) = self.rules.weigh(
            left_stats
        ), self._means(node)
        min_weight = self.rules.class_weights.min() if self.rules.classifies else 1
        product = np.maximum(weight_left, min_weight) * np.maximum(
            weight - weight_left, min_weight
        )
        return _adjusted_distances(sums_left, weight_left[:, None] * mean), np.sqrt(
            product / np.maximum(weight, min_weight)
        )

    def merits(self, node: np.ndarray, left_stats: np.ndarray) -> np.ndarray:
        n_left = self.rules.row_counts(left_stats)
        n_rows = self.rules.row_counts(self.nodes.stats).take(node)
        return np.divide(*self._sides(node, left_stats)) * (
            np.minimum(n_left, n_rows - n_left) >= self.rules.min_leaf
        )

    def tally(
        self, intervals: _SplitCandidates, shift: int, block: Block, members: Members
    ) -> Iterator[list[np.ndarray]]:
        """Yield partial aggregates for the non-empty subintervals. `intervals` must be sorted by slot, node and code.

        The columns are the subinterval ID, its total variation (the most that its rows together can change the left
        side's deviation from the node's mean), and its statistics.
        """
        rules, labels, (_, mean) = (
            self.rules,
            block.labels.take(members.row),
            self._means(members.node),
        )
        if rules.classifies:
            one_hot = labels[:, None] == np.arange(rules.n_stats)
            variation = (
                _adjusted_distances(one_hot, mean)
                * rules.class_weights.take(labels.astype(np.intp))
                * members.draws
            )
        else:
            variation = _adjusted_distances(labels[:, None], mean) * members.draws
        interval_keys = intervals.node << CODE_BITS | intervals.code
        for slot, codes in enumerate(self.codes(block, members)):
            start, stop = intervals.slot.searchsorted([slot, slot + 1])
            if start == stop:
                continue
            prefixes = codes.astype(np.int64) >> shift
            row_keys = members.node << CODE_BITS | prefixes >> DIGIT_BITS
            interval_idx = start + interval_keys[start : stop - 1].searchsorted(
                row_keys
            )
            matched = np.flatnonzero(interval_keys.take(interval_idx) == row_keys)
            subinterval_ids, inverse = np.unique_inverse(
                interval_idx[matched] << DIGIT_BITS | prefixes[matched] % 2**DIGIT_BITS
            )
            if len(subinterval_ids):
                sums = self.sums(
                    block, members.pick(matched), inverse, len(subinterval_ids)
                )
                yield [
                    subinterval_ids,
                    np.bincount(inverse, variation[matched]),
                    *sums.astype(np.int64).T,
                ]

    def divide(
        self,
        intervals: _SplitCandidates,
        subinterval_ids: np.ndarray,
        variation: np.ndarray,
        stats: np.ndarray,
    ) -> tuple[_SplitCandidates, _SplitCandidates]:
        """Return the subintervals and the threshold at the end of each, given their aggregates sorted by ID."""
        interval_idx, digit = np.divmod(subinterval_ids, 2**DIGIT_BITS)
        node, slot, code, base_stats, _ = intervals.pick(interval_idx)
        end_stats = base_stats + _running_totals(stats, interval_idx)
        start_stats = end_stats - stats
        end_cuts = _SplitCandidates(
            node,
            slot,
            code << DIGIT_BITS | digit,
            end_stats,
            self.merits(node, end_stats),
        )
        # For any interior threshold, the changes in deviation to the two endpoints sum to at most the total variation.
        # The balance factor is smallest at an endpoint. If a side is empty there, the factor for a single row applies,
        # and `_sides` overestimates its square by up to a factor of two.
        (start_deviation, start_balance), (end_deviation, end_balance) = self._sides(
            node, start_stats
        ), self._sides(node, end_stats)
        has_empty_side = ~start_stats.any(axis=1) | (
            end_stats == self.nodes.stats[node]
        ).all(axis=1)
        upper_bound = (
            (start_deviation + end_deviation + variation)
            / 2
            / np.minimum(start_balance, end_balance)
            * np.sqrt(1 + has_empty_side)
        )
        return (
            end_cuts._replace(
                left=start_stats, merit=np.maximum(upper_bound, end_cuts.merit)
            ),
            end_cuts,
        )

    def winners(self, cuts: _SplitCandidates) -> Splits:
        """Select the best cut of each node. A node without one gets a merit of 0, with all rows on the right."""
        best_merits = np.zeros(self.nodes.size)
        n_nodes = self.nodes.size
        np.maximum.at(best_merits, cuts.node, cuts.merit)
        cuts = cuts.rivalling(best_merits)
        cuts = cuts.pick(np.lexsort([cuts.code, cuts.slot, cuts.node]))
        node, slot, code, left, merit = cuts.pick(_run_starts(cuts.node))
        feature = self.candidates[0].copy()
        cut = np.zeros(n_nodes, np.uint32)
        merits = np.zeros(n_nodes)
        left_stats = np.zeros_like(self.nodes.stats)
        feature[node], cut[node], merits[node], left_stats[node] = (
            self.candidates[slot, node],
            code,
            merit,
            left,
        )
        return Splits(feature, cut, merits, left_stats, self.nodes.stats - left_stats)


def _compute_code_ranges(
    level: _TreeLevel, aggregate: AggregateFn, above: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum codes per (slot, node). With `above`, the minimum covers only greater codes."""

    def compute_extrema(block: Block, members: Members) -> np.ndarray:
        extrema = np.zeros((2, *level.candidates.shape), np.uint32)
        starts = _run_starts(members.node)
        for slot, codes in enumerate(level.codes(block, members)):
            inverted_codes = (
                ~codes if above is None else ~codes * (codes > above.take(members.node))
            )
            extrema[:, slot, members.node[starts]] = [
                np.maximum.reduceat(c, starts) for c in (inverted_codes, codes)
            ]
        return extrema

    inverted_low, high = aggregate(compute_extrema, np.maximum).astype(np.uint32)
    return np.minimum(~inverted_low, high), high


def _interpolate_code(
    low: np.ndarray, high: np.ndarray, fraction: np.ndarray | float
) -> np.ndarray:
    """Interpolate between the values of two codes and encode the result. Fall back to `low` if it reaches `high`."""
    start, stop = (np.nan_to_num(to_values(codes)) for codes in (low, high))
    codes = to_codes(start + fraction * (stop - start))
    return np.where(codes < high, codes, low)


def _find_random_splits(level: _TreeLevel, aggregate: AggregateFn) -> Splits:
    """Sample one threshold per candidate uniformly from the node's value range, and select the best for each node."""
    thresholds = _interpolate_code(
        *_compute_code_ranges(level, aggregate),
        level.rules.cut_draws(level.nodes, level.candidates),
    )

    def sum_left_stats(block: Block, members: Members) -> np.ndarray:
        rules = level.rules
        node_sizes = np.diff(members.node.searchsorted(np.arange(level.nodes.size + 1)))
        increments = [
            (
                members.node * rules.n_stats + stat_idx,
                increment.astype(rules.stats_type),
            )
            for stat_idx, increment in rules.amounts(block, members)
        ]
        sums = np.zeros(
            (len(thresholds), level.nodes.size * rules.n_stats), rules.stats_type
        )
        for slot_sums, cuts, codes in zip(
            sums, thresholds, level.codes(block, members)
        ):
            is_left = codes <= cuts.repeat(node_sizes)
            for flat_idx, increment in increments:
                np.add.at(slot_sums, flat_idx, increment * is_left)
        return sums.reshape(-1, rules.n_stats)

    left_stats, (slot, node) = aggregate(sum_left_stats, np.add), np.indices(
        thresholds.shape
    ).reshape(2, -1)
    return level.winners(
        _SplitCandidates(
            node, slot, thresholds.ravel(), left_stats, level.merits(node, left_stats)
        )
    )


def _centre_thresholds(
    level: _TreeLevel, splits: Splits, aggregate: AggregateFn
) -> Splits:
    """Move each cut to the midpoint between the largest value on its left and the smallest value on its right."""
    (next_codes,), _ = _compute_code_ranges(
        level._replace(candidates=splits.feature[None]), aggregate, above=splits.cut
    )
    return splits._replace(cut=_interpolate_code(splits.cut, next_codes, 0.5))


def _find_best_cuts_by_sorting(
    level: _TreeLevel, block: Block, members: Members
) -> Iterator[_SplitCandidates]:
    best_merits = np.zeros(level.nodes.size)
    for slot, codes in enumerate(level.codes(block, members)):
        keys, inverse = np.unique_inverse(members.node << CODE_BITS | codes)
        node, code = np.divmod(keys, 2**CODE_BITS)
        left_stats = _running_totals(
            level.sums(block, members, inverse, len(keys)), node
        )
        cuts = _SplitCandidates(
            node,
            np.full(len(keys), slot),
            code,
            left_stats,
            level.merits(node, left_stats),
        )
        np.maximum.at(best_merits, node, cuts.merit)
        yield cuts.rivalling(best_merits)


def _refine_intervals(
    level: _TreeLevel,
    blocks: Blocks,
    node_rows_fn: NodeRowsFn,
    intervals: _SplitCandidates,
    shift: int,
    best_merits: np.ndarray,
) -> tuple[_SplitCandidates, _SplitCandidates]:
    """Run one pass, and return the subintervals and end thresholds that can still tie with or beat `best_merits`."""
    intervals = intervals.pick(
        np.lexsort([intervals.code, intervals.node, intervals.slot])
    )
    stat_cols = [f"stat_{i}" for i in range(level.rules.n_stats)]
    col_names = ["piece", "reach", *stat_cols]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            Block(*arrays) for batch in batches for arrays in iter_row_arrays(batch)
        ):
            for members in node_rows_fn(block):
                yield from (
                    pa.record_batch(columns, col_names)
                    for columns in level.tally(intervals, shift, block, members)
                )

    def prune_group(table: pa.Table) -> pa.Table:
        subinterval_ids, variation, *stats = (
            column.to_numpy()
            for column in table.sort_by("piece").select(col_names).columns
        )
        subintervals, end_cuts = level.divide(
            intervals,
            subinterval_ids,
            variation,
            np.column_stack(stats).astype(level.rules.stats_type),
        )
        np.maximum.at(local_best := best_merits.copy(), end_cuts.node, end_cuts.merit)
        return pa.table(
            arrays_to_record_batch(
                [*subintervals.rivalling(local_best), *end_cuts.rivalling(local_best)]
            )
        )

    partials_df = blocks.frame.mapInArrow(
        aggregate_partition,
        ", ".join(["piece long, reach double", *(f"{s} long" for s in stat_cols)]),
    )
    partials_df = partials_df.withColumn(
        "group", F.floor(F.col("piece") / (GROUP_INTERVALS << DIGIT_BITS))
    )
    sums_df = partials_df.groupBy("group", "piece").agg(
        *(F.sum(name).alias(name) for name in col_names[1:])
    )
    results = list(
        iter_row_arrays(
            sums_df.groupBy("group")
            .applyInArrow(prune_group, "arrays binary")
            .toArrow()
        )
    )
    n_fields = len(_SplitCandidates._fields)
    return _SplitCandidates.join(
        arrays[:n_fields] for arrays in results
    ), _SplitCandidates.join(arrays[n_fields:] for arrays in results)


def _find_best_cuts_by_bounds(
    level: _TreeLevel, blocks: Blocks, node_rows_fn: NodeRowsFn
) -> _SplitCandidates:
    (slot, node), best_merits = np.indices(level.candidates.shape).reshape(
        2, -1
    ), np.zeros(level.nodes.size)
    full_ranges = _SplitCandidates(
        node, slot, 0 * node, 0 * level.nodes.stats[node], np.full(len(node), np.inf)
    )
    batch_size = max(1, SEARCH_BYTES // (8 * (4 + level.rules.n_stats) << DIGIT_BITS))
    stack = [(CODE_BITS - DIGIT_BITS, full_ranges)]
    best_cuts = full_ranges.pick(slice(0))
    while stack:
        shift, pending = stack.pop()
        if not (pending := pending.rivalling(best_merits)).size:
            continue
        order = (-pending.merit).argsort(kind="stable")
        stack.append((shift, pending.pick(order[batch_size:])))
        subintervals, end_cuts = _refine_intervals(
            level,
            blocks,
            node_rows_fn,
            pending.pick(order[:batch_size]),
            shift,
            best_merits,
        )
        np.maximum.at(best_merits, end_cuts.node, end_cuts.merit)
        if shift:
            stack.append((shift - DIGIT_BITS, subintervals))
        else:
            best_cuts = _SplitCandidates.join([best_cuts, end_cuts]).rivalling(
                best_merits
            )
    return best_cuts


def split_in_task(
    rules: SplitRules, nodes: OpenNodes, members: Members, block: Block
) -> Splits:
    """Find splits for nodes whose rows are all in `block`."""

    def aggregate(measure_fn: MeasureFn, merge_fn: np.ufunc) -> np.ndarray:
        return measure_fn(block, members)

    level = _TreeLevel(rules, nodes, rules.candidates(nodes))
    if rules.random_cuts:
        return _find_random_splits(
            level._replace(gathered=list(level.codes(block, members))), aggregate
        )
    return _centre_thresholds(
        level,
        level.winners(
            _SplitCandidates.join(_find_best_cuts_by_sorting(level, block, members))
        ),
        aggregate,
    )


def find_splits_across_blocks(
    rules: SplitRules, nodes: OpenNodes, node_rows_fn: NodeRowsFn, blocks: Blocks
) -> Splits:
    """Find the same splits as `split_in_task` for nodes that span blocks. Only sums and ranges leave a block."""

    def aggregate(measure_fn: MeasureFn, merge_fn: np.ufunc) -> np.ndarray:
        def aggregate_block(block: Block) -> Arrays:
            return [
                reduce(
                    merge_fn,
                    (measure_fn(block, members) for members in node_rows_fn(block)),
                )
            ]

        return blocks.total(aggregate_block, merge_fn)[0]

    level = initial_level = _TreeLevel(rules, nodes, rules.candidates(nodes))
    if not nodes.depth.any():
        root_stats = aggregate(
            lambda block, members: initial_level.sums(
                block, members, members.node, nodes.size
            ),
            np.add,
        )
        level = level._replace(nodes=nodes._replace(stats=root_stats))
    if rules.random_cuts:
        return _find_random_splits(level, aggregate)
    return _centre_thresholds(
        level,
        level.winners(_find_best_cuts_by_bounds(level, blocks, node_rows_fn)),
        aggregate,
    )
