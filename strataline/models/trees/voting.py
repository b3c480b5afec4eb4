"""Score rows with a forest.

Small forests are broadcast, and large forests are packed and shuffled to the rows. Rows are shuffled to the trees'
partitions only when individual trees are too large for a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.models.batches import (
    iter_row_arrays,
    arrays_to_record_batch,
    to_code_matrix,
    encode_features,
    from_matrix,
    map_features,
    to_matrix,
)
from strataline.models.blocks import Arrays
from strataline.models.trees.binning import to_bins
from strataline.models.trees.growth import NO_PART, BaggingSampler, TopTree, group_trees
from strataline.models.trees.nodes import PATH_BATCH_SIZE, Nodes
from strataline.models.trees.packing import (
    PruningLimit,
    PackedTreeGroup,
    map_with_packed_trees,
    get_packed_trees,
    tree_groups,
)
from strataline.models.trees.waves import ROUTED_ROWS_SCHEMA, TreeEnsemble, Wave
from strataline.sources.storage import materialize, settle

VOTE_BATCH_SIZE = 50_000
# Approximate size of a row ID across two compressed shuffles, and of each vote total in the return shuffle.
NUMBER_BYTES, TOTAL_BYTES = 20, 3

# Input and output columns shared by all scoring strategies.
SEED_COLUMN, VOTE_COLUMN = "_seed", "_vote"


class VotingConfig(NamedTuple):
    """The trees that vote and their pruning limits. If `bags` is set, each tree votes only on its out-of-bag rows."""

    trees: np.ndarray
    max_depth: int
    min_split: int
    bags: BaggingSampler | None
    score_range: tuple[float, float]

    @property
    def limit(self) -> PruningLimit:
        return self.max_depth, self.min_split

    def of_wave(self, wave: Wave) -> VotingConfig:
        trees = (
            self.trees[
                (self.trees >= wave.first) & (self.trees < wave.first + wave.n_trees)
            ]
            - wave.first
        )
        return self._replace(
            trees=trees, bags=self.bags and self.bags.of_wave(wave.first, wave.n_trees)
        )

    def cut_back(self, nodes: Nodes) -> Nodes:
        return nodes.cut_back(self.max_depth, self.min_split)

    def leaves(
        self, nodes: Nodes, trees: np.ndarray, seeds: np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return aligned row and leaf indices, with one pair for each row and each tree that votes on it."""
        tree = trees.repeat(len(bins))
        row = np.tile(np.arange(len(bins)), len(trees))
        if self.bags is not None:
            out_of_bag = np.flatnonzero(self.bags.draws(trees, seeds) == 0)
            tree, row = tree[out_of_bag], row[out_of_bag]
        return row, nodes.descend(bins, row, tree)

    def mean(self, totals: np.ndarray) -> np.ndarray:
        """Average the output of `_totals` into scores. Rows without votes get NaN."""
        sums, n_votes = totals[:, :-1], totals[:, -1:]
        return np.clip(sums / np.where(n_votes > 0, n_votes, np.nan), *self.score_range)


def _totals(nodes: Nodes, row: np.ndarray, leaf: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum the leaf values for each row, with the vote count in the last column."""
    columns = [*nodes.value.take(leaf, axis=0).T, None]
    return np.column_stack([np.bincount(row, column, n_rows) for column in columns])


def vote_by_broadcast(
    rows: DataFrame,
    bin_edges: np.ndarray,
    broadcast_nodes: Broadcast,
    config: VotingConfig,
) -> DataFrame:
    def score_batch(features: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        nodes = config.cut_back(Nodes(*broadcast_nodes.value))
        bins = to_bins(bin_edges, features)
        totals = np.zeros((len(bins), nodes.value.shape[1] + 1))
        for trees in group_trees(config.trees, max(1, VOTE_BATCH_SIZE // len(bins))):
            totals += _totals(
                nodes, *config.leaves(nodes, trees, seeds, bins), len(bins)
            )
        return config.mean(totals)

    return rows.withColumn(VOTE_COLUMN, map_features(score_batch, F.col(SEED_COLUMN)))


def _distinct_limits(configs: Sequence[VotingConfig]) -> list[PruningLimit]:
    return sorted({config.limit for config in configs})


def _largest_ensemble(configs: Sequence[VotingConfig]) -> VotingConfig:
    return max(configs, key=lambda config: len(config.trees))


def _accumulate_tree_votes(
    totals: np.ndarray,
    runs: Iterable[PackedTreeGroup],
    bins: np.ndarray,
    seeds: np.ndarray,
    bags: BaggingSampler | None,
) -> Iterator[int]:
    """Add each tree's votes to the `totals` of every pruning limit in place, yielding the tree's ID once added."""
    for tree_group in runs:
        leaf_votes = np.column_stack(
            [tree_group.values, np.ones(len(tree_group.values))]
        )
        for root, tree in enumerate(tree_group.trees):
            eligible_rows = (
                np.arange(len(bins))
                if bags is None
                else np.flatnonzero(bags.draws(tree[None], seeds) == 0)
            )
            for chunk in (
                slice(start, start + PATH_BATCH_SIZE)
                for start in range(0, len(eligible_rows), PATH_BATCH_SIZE)
            ):
                row = eligible_rows[chunk]
                leaf_idx = tree_group.leaf_no.take(
                    tree_group.nodes.descend(bins, row, np.full(len(row), root))
                )
                for sums, value_idx in zip(totals, tree_group.places):
                    sums[chunk if bags is None else row] += leaf_votes.take(
                        value_idx.take(leaf_idx), axis=0
                    )
            yield tree


def _scores_by_size(
    runs: Iterable[PackedTreeGroup],
    rows: pa.Table,
    bin_edges: np.ndarray,
    configs: Sequence[VotingConfig],
    width: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and scores of each configuration of one forest, traversing every tree only once."""
    bins = np.concatenate(
        [
            to_bins(bin_edges, to_matrix(features))
            for features in rows["features"].chunks
        ]
    )
    limits = _distinct_limits(configs)
    totals = np.zeros((len(limits), len(bins), width))
    for tree in _accumulate_tree_votes(
        totals,
        runs,
        bins,
        rows[SEED_COLUMN].to_numpy(),
        _largest_ensemble(configs).bags,
    ):
        for config_idx, config in enumerate(configs):
            if tree in config.trees[-1:]:
                yield config_idx, config.mean(totals[limits.index(config.limit)])


def vote_by_packed_trees(
    rows: DataFrame, trees: TreeEnsemble, config: VotingConfig
) -> DataFrame:
    """Score only the binned features against packed trees and join the votes back, to avoid shuffling unused columns.

    Class probabilities are single precision, so their sums have precision to spare and can be aggregated by tree group.
    Regression sums all trees in order, which keeps rounding identical on any cluster.
    """
    bin_edges = trees.edges
    width = trees.roots.value.shape[1] + 1
    bin_dtype = trees.roots.cut.dtype

    def score_batch(runs: Iterable[PackedTreeGroup], table: pa.Table) -> pa.Array:
        totals = np.zeros((1, len(table), width))
        list(
            _accumulate_tree_votes(
                totals,
                runs,
                to_code_matrix(table["bins"], bin_dtype),
                table[SEED_COLUMN].to_numpy(),
                config.bags,
            )
        )
        return from_matrix(totals[0] if len(groups) > 1 else config.mean(totals[0]))

    def average_group_totals(totals: pa.Array) -> pa.Array:
        return from_matrix(
            config.mean(to_matrix(totals).reshape(len(totals), -1, width).sum(axis=1))
        )

    packed_trees = get_packed_trees(trees, config.trees, [config.limit])
    row_bytes = 8 * (len(bin_edges) + 2 * width)
    indexed_df = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    binned_df = indexed_df.select(
        "_row", SEED_COLUMN, encode_features(partial(to_bins, bin_edges)).alias("bins")
    )
    copy_bytes = (
        len(bin_edges) * bin_dtype.itemsize + NUMBER_BYTES + TOTAL_BYTES * width
    )
    groups = (
        tree_groups(indexed_df, packed_trees, row_bytes, copy_bytes)
        if trees.roots.value.dtype == np.float32
        else [0]
    )
    votes_df = map_with_packed_trees(
        binned_df,
        packed_trees,
        score_batch,
        f"{VOTE_COLUMN} array<double>",
        row_bytes,
        groups,
    )
    if len(groups) > 1:
        group_totals = F.flatten(F.sort_array(F.collect_list(VOTE_COLUMN)))
        votes_df = votes_df.groupBy("_row").agg(
            F.arrow_udf(average_group_totals, "array<double>")(group_totals).alias(
                VOTE_COLUMN
            )
        )
    return indexed_df.join(
        votes_df.select("_row", VOTE_COLUMN).hint("merge"), "_row"
    ).drop("_row")


def predict_classes_by_packed_trees(
    rows: DataFrame, trees: TreeEnsemble, configs: Sequence[VotingConfig]
) -> DataFrame:
    """Add a `winners` column to materialized rows: the predicted class code per configuration, or null if no votes."""
    bin_edges = trees.edges
    width = trees.roots.value.shape[1] + 1
    limits = _distinct_limits(configs)

    def predict_batch(runs: Iterable[PackedTreeGroup], table: pa.Table) -> pa.Array:
        codes = np.full((len(table), len(configs)), -1, np.int32)
        for config_idx, scores in _scores_by_size(
            runs, table, bin_edges, configs, width
        ):
            codes[:, config_idx] = np.where(
                np.isnan(scores[:, 0]), -1, scores.argmax(axis=1)
            )
        return pa.ListArray.from_arrays(
            from_matrix(codes).offsets, pa.array(codes.ravel(), mask=codes.ravel() < 0)
        )

    packed_trees = get_packed_trees(trees, _largest_ensemble(configs).trees, limits)
    return map_with_packed_trees(
        rows,
        packed_trees,
        predict_batch,
        "winners array<int>",
        8 * (len(bin_edges) + (len(limits) + 1) * width),
    )


def to_vote_batches(
    indexed_df: DataFrame, bin_edges: np.ndarray, n_totals: int
) -> DataFrame:
    """Pack rows with a unique `_row` into checkpointed batches of IDs, seeds, bins and `n_totals` zeros per row."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["_row"].to_numpy()
            bins = to_bins(bin_edges, to_matrix(batch["features"]))
            arrays = [
                ids,
                batch[SEED_COLUMN].to_numpy(),
                bins,
                np.zeros((len(ids), n_totals)),
            ]
            yield arrays_to_record_batch(arrays, part=NO_PART, batch=ids[0])

    return materialize(
        indexed_df.select("_row", SEED_COLUMN, "features").mapInArrow(
            pack_batches, ROUTED_ROWS_SCHEMA
        )
    )


def route(
    batches_df: DataFrame, get_top_tree: Callable[[], TopTree], config: VotingConfig
) -> DataFrame:
    """Route each batch's rows through the top tree to subtree partitions, with at most one copy of a row per tree."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_tree = get_top_tree()
        nodes = config.cut_back(top_tree.nodes)
        for ids, seeds, bins, _ in (
            arrays for batch in batches for arrays in iter_row_arrays(batch)
        ):
            for trees in group_trees(config.trees, top_tree.trees_per_run):
                for part_id, row_idx in top_tree.rows_by_part(
                    *config.leaves(nodes, trees, seeds, bins), len(ids)
                ):
                    yield arrays_to_record_batch(
                        [row_idx.astype(np.int32), seeds[row_idx], bins[row_idx]],
                        part=part_id,
                        batch=ids[0],
                    )

    return batches_df.mapInArrow(route_batches, ROUTED_ROWS_SCHEMA)


def _accumulate_wave_votes(
    batches_df: DataFrame, wave: Wave, config: VotingConfig
) -> DataFrame:
    """Return the batches with one wave's votes added to their running totals."""

    def score_partition(part_id: int, subtrees: Nodes, routed_rows: Arrays) -> Arrays:
        (row_idx, seeds, bins), top_tree, nodes = (
            routed_rows,
            get_top_tree(),
            config.cut_back(subtrees),
        )
        subtree_roots = top_tree.leaves_of(part_id)
        trees = np.intersect1d(config.trees, top_tree.nodes.tree[subtree_roots])
        row, leaf = config.leaves(config.cut_back(top_tree.nodes), trees, seeds, bins)
        in_partition = top_tree.part_of[leaf] == part_id
        subtree_leaves = nodes.descend(
            bins, row[in_partition], subtree_roots.searchsorted(leaf[in_partition])
        )
        return row_idx, _totals(nodes, row[in_partition], subtree_leaves, len(row_idx))

    def merge_votes(table: pa.Table) -> pa.Table:
        ((ids, seeds, bins, totals), *partition_votes), top_tree = (
            iter_row_arrays(table.sort_by("part")),
            get_top_tree(),
        )
        nodes = config.cut_back(top_tree.nodes)
        for trees in group_trees(config.trees, top_tree.trees_per_run):
            row, leaf = config.leaves(nodes, trees, seeds, bins)
            is_terminal = top_tree.part_of[leaf] == NO_PART
            totals += _totals(nodes, row[is_terminal], leaf[is_terminal], len(ids))
        for row_idx, partial_totals in partition_votes:
            totals[row_idx] += partial_totals
        return pa.table(
            arrays_to_record_batch(
                [ids, seeds, bins, totals], part=NO_PART, batch=ids[0]
            )
        )

    with wave.shared_top() as get_top_tree:
        votes_df = wave.visit(route(batches_df, get_top_tree, config), score_partition)
        return settle(
            votes_df.unionByName(batches_df)
            .groupBy("batch")
            .applyInArrow(merge_votes, ROUTED_ROWS_SCHEMA)
        )


def vote_by_shuffle(
    rows: DataFrame, trees: TreeEnsemble, config: VotingConfig
) -> DataFrame:
    """For each wave, route row batches through the top tree, score them in subtree partitions and merge the votes."""

    def unpack_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, totals in (
            arrays for batch in batches for arrays in iter_row_arrays(batch)
        ):
            yield pa.record_batch(
                {"_row": ids, VOTE_COLUMN: from_matrix(config.mean(totals))}
            )

    indexed_df = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    batches_df = to_vote_batches(
        indexed_df, trees.edges, trees.roots.value.shape[1] + 1
    )
    for wave in trees.waves:
        if len((wave_config := config.of_wave(wave)).trees):
            batches_df = _accumulate_wave_votes(batches_df, wave, wave_config)
    scores_df = batches_df.mapInArrow(
        unpack_scores, f"_row long, {VOTE_COLUMN} array<double>"
    )
    return indexed_df.join(scores_df.hint("merge"), "_row").drop("_row")
