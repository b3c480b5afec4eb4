"""Distributed forest training in two phases, following Panda et al., "PLANET" (VLDB 2009).

The top tree (the roots and every node with many rows) is grown level by level for all trees at once: each block
computes histograms, Spark sums them per node, and the reducers choose the splits. The remaining nodes are grouped into
parts of bounded size. One shuffle co-locates each part's rows, and a task grows its subtrees to completion. Only this
second phase replicates rows, so only it runs in waves (batches of trees). A tree that is complete after the first
phase does not count towards a wave's size limit.

If the dataset is small enough, a task grows the parts of several trees from one shared copy of the rows. Each copy is
sorted and compressed, and carries per-tree sample counts instead of the row seeds.
"""

from __future__ import annotations

import math
import mmap
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.models.batches import (
    iter_row_arrays,
    arrays_to_record_batch,
    mix_seeds,
    deserialize_arrays,
    reuse_freed_memory,
    uniform,
    serialize_arrays,
)
from strataline.models.blocks import Arrays, Block, Blocks
from strataline.models.trees.binning import WORKING_BYTES, BinnedSet
from strataline.models.trees.nodes import PATH_BATCH_SIZE, Nodes
from strataline.models.trees.splits import Members, OpenNodes, SplitRules, Splits
from strataline.models.trees.thresholds import (
    DIGIT_BITS,
    split_in_task,
    find_splits_across_blocks,
)
from strataline.operators.partitions import task_count
from strataline.sources.tables import create_small_df

# Part size bounds: the minimum histogram updates per level that justify a task, and the maximum memory for its rows.
MIN_PART_HISTOGRAM_UPDATES = 200_000
MOST_PART_BYTES = 96 * 2**20
MEMBERS_AT_ONCE = 400_000
# Batch size for candidate feature sampling, measured as nodes times features available per node.
FEATURE_DRAWS_AT_ONCE = 200_000
# Size limit for the rows replicated in one wave. A wave always has at least one tree, and so at least one copy.
MAX_WAVE_BYTES = 8 * 2**30
# Trees share a copy of the rows if this many full copies fit in a wave. This also bounds the data held by a task.
SHARED_COPIES = 32
TREES_PER_COPY = 16
# Above this size, a task spills its rows to a memory-mapped temporary file, whose pages the OS can evict at any time.
HELD_ROW_BYTES = 16 * 2**20
CACHE_LINE_BYTES = 64
# Sort key length. This many leading bytes of the binned features distinguish nearly all rows in a block.
SORTED_BYTES = 6
# Size limit for the histograms that one block emits per pass. Larger levels take multiple passes.
PASS_BYTES = 2**30
# Size limit for a top tree shared by multiple trees, since it is sent to every task in a pass.
TOP_BYTES = 64 * 2**20
MAX_BOOTSTRAP_DRAWS = 12
NO_PART = -1

# One row per part, holding its subtrees as serialized `Nodes` arrays. Subtree roots are in the same order as the
# top-tree leaves they replace. The top tree itself is stored under `NO_PART`.
SUBTREE_SCHEMA = "part long, n_bytes long, arrays binary"


class BaggingSampler(NamedTuple):
    """Samples the training rows for each tree. Sampling is hash-based, so any task can recompute it from the seeds."""

    tree_seeds: np.ndarray
    row_share: float | None

    def of_wave(self, first: int, n_trees: int) -> BaggingSampler:
        return self._replace(tree_seeds=self.tree_seeds[first : first + n_trees])

    def draws(self, trees: np.ndarray, row_seeds: np.ndarray) -> np.ndarray:
        """Return Poisson bootstrap counts with shape (tree, row), or all ones if `row_share` is None."""
        if self.row_share is None:
            return np.ones((len(trees), len(row_seeds)), np.uint8)
        pmf = [
            math.exp(-self.row_share) * self.row_share**k / math.factorial(k)
            for k in range(MAX_BOOTSTRAP_DRAWS)
        ]
        cdf = np.cumsum(pmf).astype(np.float32)
        counts = np.empty((len(trees), len(row_seeds)), np.uint8)
        batch_size = math.ceil(PATH_BATCH_SIZE / max(1, len(trees)))
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(row_seeds), batch_size)
        ):
            variates = uniform(
                mix_seeds(self.tree_seeds[trees, None], row_seeds[rows])
            ).astype(np.float32)
            counts[:, rows] = sum(
                (variates > threshold).view(np.uint8) for threshold in cdf
            )
        return counts


class TopTree(NamedTuple):
    """The upper levels of the trees, with each node mapped to the part that grows its subtree, or to `NO_PART`."""

    nodes: Nodes
    part_of: np.ndarray
    trees_per_run: int

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> TopTree:
        return cls(Nodes(*arrays[:-2]), arrays[-2], int(arrays[-1]))

    def leaves_of(self, part: int) -> np.ndarray:
        return np.flatnonzero(self.part_of == part)

    def as_seen_by(self, part: int, subtrees: Nodes | None = None) -> Nodes:
        """Attach one part's subtrees (none for `NO_PART`) and zero the values of all nodes outside that part."""
        nodes = self.nodes.extended(
            [] if part == NO_PART else [(self.leaves_of(part), subtrees)]
        )
        nodes.value[np.flatnonzero(self.part_of != part)] = 0
        return nodes

    def rows_by_part(
        self, row: np.ndarray, leaf: np.ndarray, n_rows: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group (row, leaf) pairs by part and return the distinct rows for each part."""
        pairs = np.sort(self.part_of.take(leaf) * np.int64(n_rows) + row, kind="stable")
        part, row = np.divmod(
            pairs[(pairs >= 0) & (np.diff(pairs, prepend=-1) != 0)], n_rows
        )
        starts = np.flatnonzero(np.diff(part, prepend=NO_PART))
        return zip(part[starts], np.split(row, starts[1:]))


def group_trees(trees: np.ndarray, trees_per_run: int) -> list[np.ndarray]:
    """Split sorted tree indices into runs, the groups of trees processed together. A part never spans two runs."""
    return np.split(trees, np.flatnonzero(np.diff(trees // trees_per_run)) + 1)


def _route_sampled_rows(
    bins: np.ndarray, sample_counts: np.ndarray, top: Nodes, trees: np.ndarray
) -> Members:
    """Return each tree's sampled rows with the index of the top-tree leaf they reach, ordered by tree."""
    rows = [np.flatnonzero(tree_counts > 0) for tree_counts in sample_counts]
    row = np.concatenate(rows)
    tree = trees.repeat(list(map(len, rows)))
    return Members(
        top.descend(bins, row, tree),
        row,
        np.concatenate(list(map(np.take, sample_counts, rows))),
    )


def _select_leaf_rows(leaves: np.ndarray, sampled: Members, n_nodes: int) -> Members:
    """Select the sampled rows that reached the given leaves, reindexing those leaves from 0."""
    index_map = np.full(n_nodes, len(leaves), np.min_scalar_type(len(leaves)))
    index_map[leaves] = np.arange(len(leaves))
    leaf_index = index_map.take(sampled.node)
    order = leaf_index.argsort(kind="stable")[
        : np.count_nonzero(leaf_index < len(leaves))
    ]
    return sampled._replace(node=leaf_index.astype(np.intp)).pick(order)


def _find_splits_in_batches(
    rules: SplitRules, nodes: OpenNodes, members: Members, block: Block
) -> Iterator[Splits]:
    """Sample candidates and find splits one batch at a time, since a deep level has nearly as many nodes as rows."""
    split_fn = SplitRules.split_all if rules.n_bins else split_in_task
    batch_size = max(1, FEATURE_DRAWS_AT_ONCE // rules.tree_features.shape[1])
    for start in range(0, nodes.size, batch_size):
        batch = members.pick(
            slice(*members.node.searchsorted([start, start + batch_size]))
        )
        yield split_fn(
            rules,
            nodes.pick(slice(start, start + batch_size)),
            batch._replace(node=batch.node - start),
            block,
        )


def grow_local_subtrees(
    rules: SplitRules, nodes: OpenNodes, members: Members, block: Block
) -> Nodes:
    """Grow subtrees level by level from open nodes whose rows are all in the block."""
    bins, levels, offset = block.features, [], 0
    while True:
        sizes = np.bincount(members.node, minlength=nodes.size)[: nodes.size]
        splittable = np.flatnonzero(rules.may_split(nodes) & (sizes > 1))
        if not len(splittable):
            return Nodes.join([*levels, rules.as_leaves(nodes, offset)])
        splittable = splittable[(-sizes[splittable]).argsort(kind="stable")]
        node, row, sample_counts = members = _select_leaf_rows(
            splittable, members, nodes.size + 1
        )
        splits = Splits.join(
            _find_splits_in_batches(rules, nodes.pick(splittable), members, block)
        )
        level, nodes = rules.apply(nodes, offset, splittable, splits)
        levels.append(level)
        offset += level.size

        # Rows of unsplit nodes get a sentinel index past the last node, so the next iteration filters them out.
        children = np.where(
            splits.merit[:, None] > 0, level.children[splittable] - offset, nodes.size
        ).astype(np.intp)
        goes_right = bins.take(
            row * bins.shape[1] + splits.feature.take(node)
        ) > splits.cut.take(node)
        members = Members(children.take(node + node + goes_right), row, sample_counts)


def _find_splits_distributed(
    blocks: Blocks,
    bags: BaggingSampler,
    rules: SplitRules,
    top: TopTree,
    leaves: np.ndarray,
    nodes: OpenNodes,
) -> Splits:
    """Find the best splits for the open nodes (sorted by tree) at the given top-tree leaves, in one pass if binned."""

    def iter_runs(block: Block) -> Iterator[tuple[int, int, Members]]:
        for trees in group_trees(np.unique(nodes.tree), top.trees_per_run):
            start, stop = nodes.tree.searchsorted([trees[0], trees[-1] + 1])
            sampled = _route_sampled_rows(
                block.features, bags.draws(trees, block.seeds), top.nodes, trees
            )
            yield start, stop, _select_leaf_rows(
                leaves[start:stop], sampled, top.nodes.size
            )

    def iter_node_rows(block: Block) -> Iterator[Members]:
        return (
            members._replace(node=members.node + start)
            for start, _, members in iter_runs(block)
        )

    def compute_histograms(block: Block) -> Iterator[tuple[int, Arrays]]:
        for start, stop, members in iter_runs(block):
            run_nodes = nodes.pick(slice(start, stop))
            for node_slice, histogram in rules.histograms(
                run_nodes, rules.candidates(run_nodes), members, block
            ):
                yield start + node_slice.start, [histogram]

    def select_best_splits(start: int, sums: Arrays) -> Splits:
        batch_nodes = nodes.pick(slice(start, start + sums[0].shape[-1]))
        # Evaluate class counts in float32 when it represents them exactly, to match split finding within a task.
        fits_float32 = rules.classifies and sums[0].sum(axis=(0, 1)).max() < 2**24
        histogram = sums[0].astype(np.float32 if fits_float32 else rules.stats_type)
        return rules.best_splits(batch_nodes, rules.candidates(batch_nodes), histogram)

    if rules.n_bins is None:
        return find_splits_across_blocks(rules, nodes, iter_node_rows, blocks)
    return Splits.join(blocks.reduce_by_key(compute_histograms, select_best_splits))


def _estimate_node_bytes(rules: SplitRules) -> int:
    """Estimate the combined size of one node in `Nodes` and `OpenNodes`."""
    return 56 + 12 * rules.n_stats


def _grow_top_tree(
    blocks: Blocks,
    bags: BaggingSampler,
    rules: SplitRules,
    rows_per_part: float,
    trees_per_run: int,
) -> tuple[Nodes, OpenNodes] | None:
    """Grow the top tree by splitting the roots and then every node with more than `rows_per_part` rows.

    Return its nodes as both `Nodes` and `OpenNodes`, or None as soon as multiple trees together exceed `TOP_BYTES`.
    """
    n_trees = len(bags.tree_seeds)
    empty_stats = np.zeros((n_trees, rules.n_stats), rules.stats_type)
    nodes = OpenNodes(
        np.arange(n_trees), np.zeros(n_trees, int), bags.tree_seeds, empty_stats
    )
    nodes_per_pass = max(
        1,
        PASS_BYTES
        // (8 * (rules.n_bins or 2**DIGIT_BITS) * rules.n_stats * rules.n_candidates),
    )
    levels, open_levels, offset, to_split = [], [], 0, np.arange(nodes.size)
    while len(to_split):
        partial_top = TopTree(
            Nodes.join([*levels, rules.as_leaves(nodes, offset)]),
            np.arange(0),
            trees_per_run,
        )
        splits = Splits.join(
            _find_splits_distributed(
                blocks, bags, rules, partial_top, offset + batch, nodes.pick(batch)
            )
            for batch in np.array_split(
                to_split, math.ceil(len(to_split) / nodes_per_pass)
            )
        )
        # A root's statistics are only known after its pass.
        nodes.stats[to_split] = splits.left + splits.right
        splits.merit[~rules.may_split(nodes.pick(to_split))] = 0
        open_levels.append(nodes)
        level, nodes = rules.apply(nodes, offset, to_split, splits)
        levels.append(level)
        offset += level.size
        if (
            n_trees > 1
            and (offset + nodes.size) * _estimate_node_bytes(rules) > TOP_BYTES
        ):
            return None
        to_split = np.flatnonzero(
            rules.may_split(nodes) & (rules.row_counts(nodes.stats) > rows_per_part)
        )
        to_split = to_split[nodes.tree[to_split].argsort(kind="stable")]
    return Nodes.join([*levels, rules.as_leaves(nodes, offset)]), OpenNodes(
        *map(np.concatenate, zip(*open_levels, nodes))
    )


def _assign_parts(
    top: Nodes, is_unfinished: np.ndarray, rows_per_part: float, trees_per_run: int
) -> np.ndarray:
    """Assign each unfinished leaf to a part.

    A part is either a run of small trees, or leaves of one large tree with fewer than `2 * rows_per_part` rows in total.
    """
    leaves = np.flatnonzero(is_unfinished)
    leaves = leaves[top.tree[leaves].argsort(kind="stable")]
    tree = top.tree[leaves]
    row_counts = top.n_rows[leaves].astype(np.float64)
    row_offsets = row_counts.cumsum() - row_counts
    bucket = (row_offsets - row_offsets[tree.searchsorted(tree)]) // rows_per_part
    is_part_start = (np.diff(tree // trees_per_run, prepend=-1) != 0) | (
        np.diff(bucket, prepend=0) != 0
    )
    part_ids = np.full(top.size, NO_PART, np.int32)
    part_ids[leaves] = is_part_start.cumsum() - 1
    return part_ids


def _assign_tasks(top: TopTree, n_cores: int) -> TopTree:
    """Replace the top tree's part IDs with task IDs. Each task gets whole runs, and tasks are balanced across cores."""
    leaves = np.flatnonzero(top.part_of != NO_PART)
    runs, run_index = np.unique_inverse(top.nodes.tree[leaves] // top.trees_per_run)
    n_tasks = min(
        len(runs),
        n_cores * math.ceil(len(runs) * top.trees_per_run / (n_cores * TREES_PER_COPY)),
    )
    task_ids = top.part_of.copy()
    task_ids[leaves] = run_index * n_tasks // len(runs)
    return top._replace(part_of=task_ids)


def _alike_together(block: Block) -> Block:
    """Sort rows by their leading features, so that those features and any correlated with them compress well.

    Wide rows are left unsorted because the gain is too small to justify a second copy of the block.
    """
    if block.features[0].nbytes > 2 * CACHE_LINE_BYTES:
        return block
    order = np.lexsort(
        block.features[:, : SORTED_BYTES // block.features.itemsize].T[::-1]
    )
    return Block(*(array.take(order, axis=0) for array in block))


def _read_or_mmap(file: tempfile.SpooledTemporaryFile) -> bytes | mmap.mmap:
    is_large = file.tell() > HELD_ROW_BYTES
    file.flush()
    file.seek(0)
    return (
        mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        if is_large
        else file.read()
    )


def _iter_routed_blocks(
    batches: Iterable[pa.RecordBatch], bin_dtype: np.dtype
) -> Iterator[tuple[int, Block, np.ndarray]]:
    """Yield each task ID with the rows routed to it and their sample counts."""
    with ExitStack() as stack:
        labels = defaultdict(list)
        sample_counts = defaultdict(list)
        feature_files = defaultdict(
            lambda: stack.enter_context(tempfile.SpooledTemporaryFile(HELD_ROW_BYTES))
        )

        def append_chunk(
            task: int,
            chunk_labels: np.ndarray,
            byte_planes: np.ndarray,
            chunk_counts: np.ndarray,
        ) -> None:
            labels[task].append(chunk_labels)
            feature_files[task].write(np.ascontiguousarray(byte_planes))
            sample_counts[task].append(chunk_counts)

        for batch in batches:
            for task, payload in zip(batch["key"].to_pylist(), batch["arrays"]):
                append_chunk(task, *deserialize_arrays(payload.as_buffer()))
        for task, file in feature_files.items():
            task_labels = np.concatenate(labels.pop(task))
            bins = np.frombuffer(_read_or_mmap(file), bin_dtype).reshape(
                len(task_labels), -1
            )
            yield task, Block(np.arange(0), bins, task_labels), np.hstack(
                sample_counts.pop(task)
            )


def _grow_part(
    rules: SplitRules, nodes: OpenNodes, members: Members, block: Block
) -> Nodes:
    """Grow one part's subtrees, copying its rows for cache locality if it uses less than half of the block.

    Wide rows are not copied because each already fills its own cache lines.
    """
    if (
        2 * len(members.row) < len(block.labels)
        and block.features[0].nbytes <= 2 * CACHE_LINE_BYTES
    ):
        block = block._replace(
            features=block.features.take(members.row, axis=0),
            labels=block.labels[members.row],
        )
        members = members._replace(row=np.arange(len(members.row)))
    return grow_local_subtrees(rules, nodes, members, block)


def _grow_subtrees(
    blocks: Blocks,
    bags: BaggingSampler,
    rules: SplitRules,
    top: TopTree,
    nodes: OpenNodes,
    share_rows: bool,
) -> DataFrame:
    tasks = (
        _assign_tasks(top, blocks.frame.sparkSession.sparkContext.defaultParallelism)
        if share_rows
        else top
    )
    n_tasks = int(tasks.part_of.max()) + 1

    def get_task_trees(task: int) -> np.ndarray:
        return np.unique(nodes.tree[tasks.leaves_of(task)])

    def group_rows_by_part(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for trees in group_trees(np.arange(len(bags.tree_seeds)), top.trees_per_run):
            leaf, row, _ = _route_sampled_rows(
                block.features, bags.draws(trees, block.seeds), top.nodes, trees
            )
            yield from top.rows_by_part(row, leaf, len(block.seeds))

    def route_rows(block: Block) -> Iterator[tuple[int, Arrays]]:
        block = _alike_together(block)
        labels = (
            block.labels.astype(np.min_scalar_type(rules.n_stats))
            if rules.classifies
            else block.labels
        )
        for task, rows in (
            enumerate([slice(None)] * n_tasks)
            if share_rows
            else group_rows_by_part(block)
        ):
            # Column-major order compresses best because it keeps the same byte of every row contiguous.
            byte_planes = np.asfortranarray(block.features[rows].view(np.uint8))
            yield task, [
                labels[rows],
                byte_planes,
                bags.draws(get_task_trees(task), block.seeds[rows]),
            ]

    def grow_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for task, block, sample_counts in _iter_routed_blocks(
            batches, top.nodes.cut.dtype
        ):
            trees = get_task_trees(task)
            task_leaves = tasks.leaves_of(task)
            for run in group_trees(trees, top.trees_per_run):
                sampled = _route_sampled_rows(
                    block.features,
                    sample_counts[trees.searchsorted(run)],
                    top.nodes,
                    run,
                )
                for part in np.unique(
                    top.part_of[task_leaves[np.isin(nodes.tree[task_leaves], run)]]
                ):
                    leaves = top.leaves_of(part)
                    subtrees = _grow_part(
                        rules,
                        nodes.pick(leaves),
                        _select_leaf_rows(leaves, sampled, top.nodes.size),
                        block,
                    )
                    yield arrays_to_record_batch(
                        subtrees,
                        compressed=True,
                        part=part,
                        n_bytes=sum(array.nbytes for array in subtrees),
                    )

    routed_df = blocks.flat_map(route_rows, True).withColumn(
        "key", F.col("key").cast("int")
    )
    return routed_df.repartitionById(n_tasks, "key").mapInArrow(
        grow_parts, SUBTREE_SCHEMA
    )


def _slice_tree_config(
    bags: BaggingSampler, rules: SplitRules, trees: range
) -> tuple[BaggingSampler, SplitRules]:
    return bags.of_wave(trees.start, len(trees)), rules._replace(
        tree_features=rules.tree_features[trees]
    )


def _plan_waves(rows_per_tree: np.ndarray, max_wave_rows: int) -> Iterator[range]:
    """Yield tree ranges that replicate at most `max_wave_rows` rows each, but always contain at least one tree."""
    start = 0
    while start < len(rows_per_tree):
        wave = range(
            start,
            start
            + max(
                1, rows_per_tree[start:].cumsum().searchsorted(max_wave_rows, "right")
            ),
        )
        yield wave
        start = wave.stop


def _build_parts_table(
    blocks: Blocks,
    bags: BaggingSampler,
    rules: SplitRules,
    top: TopTree,
    nodes: OpenNodes,
    share_rows: bool,
) -> DataFrame:
    serialized_top = serialize_arrays(
        [*top.nodes, top.part_of, np.array(top.trees_per_run)]
    )
    top_df = create_small_df(
        blocks.frame.sparkSession,
        [(NO_PART, len(serialized_top), serialized_top)],
        SUBTREE_SCHEMA,
    )
    if (top.part_of == NO_PART).all():
        return top_df
    return _grow_subtrees(blocks, bags, rules, top, nodes, share_rows).union(top_df)


def grow_trees(
    binned: BinnedSet, bags: BaggingSampler, rules: SplitRules
) -> Iterator[tuple[Nodes, DataFrame]]:
    """Yield the root nodes and a lazily evaluated parts DataFrame for each wave of trees."""
    train = binned.train
    n_trees = len(bags.tree_seeds)
    row_bytes = binned.row_bytes
    # A shared row holds its bins, a label of at most eight bytes, and one sample count per tree.
    share_rows = (
        SHARED_COPIES * train.n_rows * (row_bytes - WORKING_BYTES + 8 + TREES_PER_COPY)
        <= MAX_WAVE_BYTES
    )
    max_wave_rows = max(
        MAX_WAVE_BYTES // row_bytes,
        share_rows * SHARED_COPIES * TREES_PER_COPY * train.n_rows,
    )
    trees_per_wave = min(n_trees, max(1, max_wave_rows // train.n_rows))
    min_part_rows = MIN_PART_HISTOGRAM_UPDATES / rules.n_candidates
    max_part_rows = MOST_PART_BYTES / row_bytes
    n_tasks = task_count(
        train.rows, trees_per_wave * train.n_rows, min_part_rows, max_part_rows
    )
    rows_per_part = trees_per_wave * train.n_rows / n_tasks
    trees_per_run = math.ceil(
        trees_per_wave / (n_tasks * math.ceil(rows_per_part / MEMBERS_AT_ONCE))
    )

    def iter_waves(
        config: tuple[BaggingSampler, SplitRules], top: Nodes, nodes: OpenNodes
    ) -> Iterator[tuple[Nodes, DataFrame]]:
        n_rows = rules.row_counts(nodes.stats)
        is_unfinished = (
            top.is_leaf()
            & rules.may_split(nodes)
            & (top.depth > 0)
            & (n_rows <= rows_per_part)
        )
        for wave in _plan_waves(
            np.bincount(top.tree, n_rows * is_unfinished).clip(max=train.n_rows),
            max_wave_rows,
        ):
            wave_nodes, in_wave = top.of_trees(wave)
            wave_top = TopTree(
                wave_nodes,
                _assign_parts(
                    wave_nodes, is_unfinished[in_wave], rows_per_part, trees_per_run
                ),
                trees_per_run,
            )
            open_nodes = nodes.pick(in_wave)._replace(tree=wave_nodes.tree)
            parts_df = _build_parts_table(
                binned.blocks,
                *_slice_tree_config(*config, wave),
                wave_top,
                open_nodes,
                share_rows,
            )
            yield rules.as_leaves(open_nodes.pick(slice(len(wave))), 0), parts_df

    estimated_nodes = min(
        2 ** (rules.max_depth + 1), 4 * math.ceil(train.n_rows / rows_per_part)
    )
    pending_trees = range(n_trees)
    trees_per_top = max(1, TOP_BYTES // (estimated_nodes * _estimate_node_bytes(rules)))
    while tree_batch := pending_trees[:trees_per_top]:
        config = _slice_tree_config(bags, rules, tree_batch)
        if top_result := _grow_top_tree(
            binned.blocks, *config, rows_per_part, trees_per_run
        ):
            yield from iter_waves(config, *top_result)
            pending_trees = pending_trees[trees_per_top:]
        else:
            trees_per_top = math.ceil(len(tree_batch) / 2)
