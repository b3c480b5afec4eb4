"""Pack a large forest and distribute it to scoring tasks without collecting it on the driver.

Scoring needs only a few bytes per node: in level order, child indices can be derived from which nodes are split, and
most leaves share a few distinct values. Executors pack the trees in this format, and one shuffle sends every task a
copy along with its partition of the rows. Each row is therefore shuffled once rather than once per tree, and a task
unpacks only one run (group of trees) at a time. When the trees are larger than the rows, as in a streaming micro-batch,
the trees can be partitioned and the rows replicated instead.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strataline.functions.arrays import literal_array
from strataline.functions.numeric import quoted
from strataline.models.batches import (
    iter_row_arrays,
    arrays_to_record_batch,
    deserialize_arrays,
    reuse_freed_memory,
)
from strataline.models.blocks import Arrays
from strataline.models.trees.growth import NO_PART
from strataline.models.trees.nodes import Nodes, make_leaf_children
from strataline.models.trees.waves import TreeEnsemble, Wave
from strataline.operators.partitions import task_count
from strataline.sources.storage import settle

# Size bounds for rows and their sums: the minimum that justifies a copy of the trees, and the maximum per scoring batch.
LEAST_TASK_BYTES = 4 * 2**20
BYTES_AT_ONCE = 128 * 2**20
# Above this size, a task spills its copy of the trees to a temporary file.
HELD_TREE_BYTES = 16 * 2**20

# The (`max_depth`, `min_split`) pair to which trees are pruned.
PruningLimit = tuple[int, int]

_COMPACT_SCHEMA = "run long, part long, arrays binary"


class PackedTreeGroup(NamedTuple):
    """A subset of a forest's `trees`, with `nodes` that support only traversal.

    For each pruning limit, a leaf's value is `values[places[limit, leaf_no[leaf]]]`.
    """

    trees: np.ndarray
    nodes: Nodes
    leaf_no: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, arrays: Arrays) -> PackedTreeGroup:
        trees, is_split, features, cuts, value_indices, values = arrays
        size = len(is_split)
        splits = np.flatnonzero(is_split)
        left = np.arange(size, dtype=np.int32)
        feature = np.zeros(size, np.int32)
        cut = np.full(size, np.iinfo(cuts.dtype).max, cuts.dtype)
        placeholder = np.broadcast_to(0, size)
        left[splits], feature[splits], cut[splits] = (
            np.arange(len(trees), size, 2),
            features,
            cuts,
        )
        nodes = Nodes(
            placeholder,
            placeholder,
            feature,
            cut,
            np.column_stack([left, left + is_split]),
            *[placeholder] * 4,
        )
        return cls(
            trees, nodes, (~is_split).cumsum(dtype=np.int32) - 1, value_indices, values
        )


def _deduplicate_values(
    values: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the selected rows of `values`, returning their codes and the distinct rows."""
    binary_rows = pa.Array.from_buffers(
        pa.binary(values[0].nbytes), len(values), [None, pa.py_buffer(values.ravel())]
    )
    encoded = binary_rows.take(row_indices.ravel()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = row_indices.ravel()
    return (
        codes.astype(np.min_scalar_type(len(unique_indices))).reshape(
            row_indices.shape
        ),
        values[unique_indices],
    )


def _compact_nodes(nodes: Nodes, limits: Sequence[PruningLimit]) -> Arrays:
    """Reduce nodes to the fields needed for packing, in a form that compresses well.

    Values are kept only for nodes that can be leaves under the pruning limits, row counts are capped at the largest
    `min_split`, and child indices are delta-encoded between consecutive splits.
    """
    (max_depth, min_split), is_split = np.array(limits).T, ~nodes.is_leaf()
    possible_leaves = np.flatnonzero(
        ~is_split | (nodes.depth >= max_depth.min()) | (nodes.n_rows < min_split.max())
    )
    leaf_value_indices, values = _deduplicate_values(nodes.value, possible_leaves)
    value_indices = np.zeros(nodes.size, leaf_value_indices.dtype)
    value_indices[possible_leaves] = leaf_value_indices
    features = nodes.feature.astype(np.min_scalar_type(nodes.feature.max()))
    child_deltas = np.diff(nodes.children[is_split].T, prepend=np.int32(0))
    n_rows = np.minimum(nodes.n_rows, min_split.max()).astype(
        np.min_scalar_type(min_split.max())
    )
    return nodes.depth, features, nodes.cut, child_deltas, n_rows, value_indices, values


def _restore_nodes(slimmed: Arrays, first_place: int) -> Nodes:
    """Decode compacted nodes. Each `value` is an index into the distinct values, offset by `first_place`."""
    depth, feature, cut, child_deltas, n_rows, value_indices, _ = slimmed
    children = make_leaf_children(np.arange(len(cut)))
    placeholder = np.empty((len(cut), 0))
    nodes = Nodes(
        placeholder,
        depth,
        feature,
        cut,
        children,
        n_rows,
        placeholder,
        placeholder,
        value_indices + np.uint32(first_place),
    )
    children[~nodes.is_leaf()] = child_deltas.cumsum(axis=1).T
    return nodes._replace(feature=feature.astype(np.int32))


def _pack_nodes(
    nodes: Nodes, values: np.ndarray, roots: np.ndarray, limits: Sequence[PruningLimit]
) -> Arrays:
    """Pack restored trees in level order. Per limit, `terminals` maps a node to itself or the ancestor it is pruned to."""
    max_depth, min_split = np.array(limits).T[:, :, None]
    levels = []
    level = roots
    terminals = np.tile(roots, (len(limits), 1))
    is_leaf = nodes.is_leaf()
    while len(level):
        within_limits = (nodes.depth[level] < max_depth) & (
            nodes.n_rows[level] >= min_split
        )
        keeps_split = within_limits & (terminals == level) & ~is_leaf[level]
        is_split = keeps_split.any(axis=0)
        levels.append((is_split, level[is_split], terminals[:, ~is_split]))
        parents = np.flatnonzero(is_split).repeat(2)
        level = nodes.children[level[is_split]].ravel()
        terminals = np.where(keeps_split[:, parents], level, terminals[:, parents])
    is_split, splits, terminals = map(np.hstack, zip(*levels))
    features = nodes.feature[splits].astype(np.min_scalar_type(nodes.feature.max()))
    return (
        is_split,
        features,
        nodes.cut[splits],
        *_deduplicate_values(values, nodes.value[terminals]),
    )


def _pack_wave(
    wave: Wave, tree_ids: np.ndarray, limits: Sequence[PruningLimit]
) -> DataFrame:
    """Pack the selected trees of a wave into one row per `run`. `tree_ids` are zero-based within the wave."""
    spark = wave.parts.sparkSession
    tree_offset = wave.first

    def compact_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, part, arrays in zip(
                batch["run"].to_pylist(),
                batch["part"].to_pylist(),
                iter_row_arrays(batch),
            ):
                yield arrays_to_record_batch(
                    _compact_nodes(Nodes(*arrays), limits),
                    compressed=True,
                    run=run,
                    part=part,
                )

    def pack_run(run_parts: pa.Table) -> pa.Table:
        top, run, run_parts = (
            get_top(),
            run_parts["run"][0].as_py(),
            run_parts.filter(run_parts["part"].is_valid()),
        )
        trees = tree_ids[tree_ids // top.trees_per_run == run]
        run_nodes, in_run = top.nodes.of_trees(
            tree_range := range(run * top.trees_per_run, (run + 1) * top.trees_per_run)
        )
        leaves = (
            np.flatnonzero(top.part_of[in_run] == part)
            for part in run_parts["part"].to_pylist()
        )
        chunks = [_compact_nodes(run_nodes, limits), *iter_row_arrays(run_parts)]
        values = [chunk[-1] for chunk in chunks]
        restored = map(_restore_nodes, chunks, accumulate(map(len, values), initial=0))
        nodes = next(restored).extended(zip(leaves, restored))
        packed = _pack_nodes(
            nodes, np.concatenate(values), trees - tree_range.start, limits
        )
        return pa.table(
            arrays_to_record_batch(
                [tree_offset + trees, *packed],
                compressed=True,
                run=tree_offset + trees[0],
            )
        )

    with wave.shared_top() as get_top:
        shared_top = get_top()
        parts, first_leaf = np.unique(shared_top.part_of, return_index=True)
        run_by_part = (
            shared_top.nodes.tree[first_leaf[parts != NO_PART]]
            // shared_top.trees_per_run
        ).tolist()
        run_col = F.get(literal_array(run_by_part, "int"), F.col("part").cast("int"))
        is_needed = F.col("run").isin(
            needed_runs := np.unique(tree_ids // shared_top.trees_per_run).tolist()
        )
        compact_df = (
            wave.parts.withColumn("run", run_col)
            .filter(is_needed)
            .mapInArrow(compact_parts, _COMPACT_SCHEMA)
        )
        # Add a placeholder row per run, since a run whose trees lie entirely within the top tree has no parts.
        runs_df = (
            spark.range(0, wave.n_trees, numPartitions=1).toDF("run").filter(is_needed)
        )
        df = compact_df.unionByName(runs_df, allowMissingColumns=True).withColumn(
            "run", F.col("run").cast("int")
        )
        df = df.repartitionById(task_count(df, len(needed_runs), 1, math.inf), "run")
        return settle(
            df.groupBy("run").applyInArrow(pack_run, "run long, arrays binary")
        )


def get_packed_trees(
    trees: TreeEnsemble, tree_ids: np.ndarray, limits: Sequence[PruningLimit]
) -> DataFrame:
    """Return the selected trees (at least one) as a packed DataFrame, cached on the ensemble for later scoring."""
    if (cache_key := (tree_ids.tobytes(), tuple(limits))) not in trees.packed:
        ids_by_wave = (
            (wave, np.intersect1d(tree_ids - wave.first, np.arange(wave.n_trees)))
            for wave in trees.waves
        )
        wave_dfs = [
            _pack_wave(wave, local_ids, limits)
            for wave, local_ids in ids_by_wave
            if len(local_ids)
        ]
        trees.packed[cache_key] = reduce(DataFrame.union, wave_dfs)
    return trees.packed[cache_key]


def _task_count(rows: DataFrame, n_bytes: int) -> int:
    return task_count(rows, n_bytes, LEAST_TASK_BYTES, math.inf)


def tree_groups(
    rows: DataFrame, packed_df: DataFrame, row_bytes: int, shuffle_row_bytes: int
) -> list[int]:
    """Group the trees to minimize the shuffle size of `map_with_packed_trees`, and return each group's first run.

    The task count stays the same. More groups mean fewer copies of the trees, but each group needs its own copy of
    every row, at `shuffle_row_bytes` per row.
    """
    n_rows = rows.count()
    run_bytes = dict(packed_df.select("run", F.length("arrays")).collect())
    n_tasks = _task_count(rows, n_rows * row_bytes)
    runs = sorted(run_bytes)
    candidates = [n for n in range(1, len(runs) + 1) if n_tasks % n == 0]
    n_groups = min(
        candidates,
        key=lambda n: n_tasks // n * sum(run_bytes.values())
        + n * n_rows * shuffle_row_bytes,
    )
    return [runs[group * len(runs) // n_groups] for group in range(n_groups)]


def map_with_packed_trees(
    rows: DataFrame,
    packed_df: DataFrame,
    score_fn: Callable[[Iterator[PackedTreeGroup], pa.Table], pa.Array],
    column_ddl: str,
    row_bytes: int,
    group_starts: Sequence[int] = (0,),
) -> DataFrame:
    """Add the column defined by `column_ddl`, which `score_fn` computes per batch of rows from all runs in order.

    `row_bytes` is the estimated working memory per row. `rows` is counted first, so pass a materialized DataFrame.
    `group_starts` gives the first run of each tree group. With multiple groups, each row is returned once per group,
    scored with only that group's runs.
    """
    input_cols, (output_field,) = rows.columns, StructType.fromDDL(column_ddl)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def score_pending() -> list[pa.RecordBatch]:
            tree_file.seek(0)
            table = pa.Table.from_batches(pending)
            runs = (
                PackedTreeGroup.unpack(deserialize_arrays(tree_file.read(n)))
                for n in run_sizes
            )
            pending.clear()
            return table.append_column(
                output_field.name, score_fn(runs, table)
            ).to_batches()

        reuse_freed_memory()
        with tempfile.SpooledTemporaryFile(HELD_TREE_BYTES) as tree_file:
            run_sizes, pending = [], []
            for batch in batches:
                n_runs = len(batch) - batch["_trees"].null_count
                run_sizes.extend(
                    tree_file.write(payload.as_buffer())
                    for payload in batch["_trees"][:n_runs]
                )
                if n_runs < len(batch):
                    pending.append(batch.select(input_cols)[n_runs:])
                if (
                    sum(max(chunk.nbytes, len(chunk) * row_bytes) for chunk in pending)
                    >= BYTES_AT_ONCE
                ):
                    yield from score_pending()
            if pending:
                yield from score_pending()

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    n_shards = math.ceil(
        _task_count(rows, rows.count() * row_bytes) / len(group_starts)
    )
    shard_id = F.pmod(
        F.hash(*(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype)),
        F.lit(n_shards),
    )
    group_id = (
        F.size(
            F.filter(
                literal_array(group_starts, "int"), lambda start: start <= F.col("_run")
            )
        )
        - 1
    )
    trees_df = (
        packed_df.toDF("_run", "_trees")
        .withColumn("_group", group_id)
        .withColumn("_share", explode_range(n_shards))
    )
    sharded_df = rows.withColumn("_share", shard_id).withColumn(
        "_group", explode_range(len(group_starts))
    )
    task_id = F.col("_group") * n_shards + F.col("_share")
    combined_df = (
        sharded_df.unionByName(trees_df, allowMissingColumns=True)
        .withColumn("_task", task_id)
        .drop("_group", "_share")
    )
    trees_first_df = combined_df.repartitionById(
        len(group_starts) * n_shards, "_task"
    ).sortWithinPartitions(F.asc_nulls_last("_run"))
    return trees_first_df.mapInArrow(
        score_partition,
        StructType([*combined_df.schema[: len(input_cols)], output_field]),
    )
