"""Trained forests. Full-depth trees scale with the data, so they are stored in DataFrames, one per wave of trees.

Training or scoring a tree that does not fit in one task replicates each row once. Waves are processed sequentially to
bound the number of concurrent copies, and only the top levels of the current wave are collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.models.batches import iter_row_arrays, arrays_to_record_batch
from strataline.models.blocks import Arrays
from strataline.models.trees.growth import NO_PART, TopTree
from strataline.models.trees.nodes import Nodes
from strataline.operators.joins import SALT_COLUMN, salt_hot_keys

BROADCAST_BYTES = 256 * 2**20
# Scoring has a much smaller broadcast budget, shared by all forests in one validation run or stacked model.
SCORING_BROADCAST_BYTES = 32 * 2**20
ROUTED_BATCH_BYTES = 64 * 2**20
# Maximum stored size, in multiples of ROUTED_BATCH_BYTES, of a tree assembled in one task (at under half that size).
LOADS_PER_TREE = 8

# Schema of both the row batches routed to a part of a wave and the results returned for them.
ROUTED_ROWS_SCHEMA = "part long, batch long, arrays binary"


@dataclass(frozen=True)
class Wave:
    """Trees `first` to `first + n_trees - 1` of a forest. Tree indices in the `parts` DataFrame start at 0."""

    first: int
    n_trees: int
    parts: DataFrame

    @contextmanager
    def shared_top(self) -> Iterator[Callable[[], TopTree]]:
        """Broadcast the wave's top levels. Checkpoint dependent results before the context exits."""
        (arrays,) = iter_row_arrays(
            self.parts.filter(F.col("part") == NO_PART).toArrow()
        )
        top_broadcast = self.parts.sparkSession.sparkContext.broadcast(arrays)
        try:
            yield lambda: TopTree.from_arrays(top_broadcast.value)
        finally:
            top_broadcast.destroy()

    def visit(
        self,
        routed_df: DataFrame,
        batch_fn: Callable[[int, Nodes, Arrays], Arrays],
        size_factor: int = 1,
    ) -> DataFrame:
        """Cogroup the batches routed to each part with that part's subtrees, and apply `batch_fn` to each batch.

        Hot parts are replicated across tasks by salting. A result may be `size_factor` times the size of its input.
        """

        def process_part(routed_table: pa.Table, part_table: pa.Table) -> pa.Table:
            part = part_table["part"][0].as_py()
            nodes = _nodes_from_arrays(next(iter_row_arrays(part_table)))
            batches = zip(
                routed_table["batch"].to_pylist(), iter_row_arrays(routed_table)
            )
            results = [
                arrays_to_record_batch(
                    batch_fn(part, nodes, arrays), part=part, batch=batch
                )
                for batch, arrays in batches
            ]
            return pa.Table.from_batches(
                results, arrays_to_record_batch([], part=part, batch=0).schema
            )

        salted_dfs = salt_hot_keys(
            routed_df,
            self.parts,
            ["part"],
            ROUTED_BATCH_BYTES,
            F.length("arrays").cast("long") * size_factor,
        )
        grouped_batches, grouped_parts = (
            df.groupBy("part", SALT_COLUMN) for df in salted_dfs
        )
        return grouped_batches.cogroup(grouped_parts).applyInArrow(
            process_part, ROUTED_ROWS_SCHEMA
        )

    def all_nodes(self) -> Nodes:
        """Collect the complete trees to the driver. The caller must check the wave's size first."""
        parts_table = self.parts.toArrow().sort_by("part")
        top_arrays, *subtrees = iter_row_arrays(parts_table)
        top = TopTree.from_arrays(top_arrays)
        nodes = top.nodes.extended(
            zip(
                map(top.leaves_of, parts_table["part"].to_pylist()[1:]),
                map(_nodes_from_arrays, subtrees),
            )
        )
        return nodes._replace(tree=nodes.tree + self.first)


def _nodes_from_arrays(arrays: Arrays) -> Nodes:
    return Nodes(*arrays[: len(Nodes._fields)])


@dataclass(frozen=True)
class TreeEnsemble:
    """A trained forest: its bin `edges`, each tree's root stored as a leaf node, and its waves of trees."""

    edges: np.ndarray
    roots: Nodes
    waves: list[Wave]

    def _all_parts(self) -> DataFrame:
        return reduce(
            DataFrame.union,
            (wave.parts.withColumn("first", F.lit(wave.first)) for wave in self.waves),
        )

    @cached_property
    def n_bytes(self) -> int:
        return self._all_parts().agg(F.sum("n_bytes")).first()[0]

    @cached_property
    def whole(self) -> Broadcast | None:
        """A broadcast variable holding all nodes, or None if the forest exceeds `BROADCAST_BYTES`."""
        if self.n_bytes > BROADCAST_BYTES:
            return None
        nodes = self.roots.extended(
            (wave.first + np.arange(wave.n_trees), wave.all_nodes())
            for wave in self.waves
        )
        return self.waves[0].parts.sparkSession.sparkContext.broadcast(tuple(nodes))

    @property
    def can_be_packed(self) -> bool:
        """Whether a single tree fits in one task, based on the average tree size."""
        return self.n_bytes <= self.roots.size * LOADS_PER_TREE * ROUTED_BATCH_BYTES

    def travels_packed(self, n_models: int = 1) -> bool:
        """Return whether the forest can be packed and is too large to broadcast as one of `n_models` models."""
        return self.can_be_packed and self.n_bytes > min(
            BROADCAST_BYTES, SCORING_BROADCAST_BYTES / n_models
        )

    @cached_property
    def packed(self) -> dict[tuple, DataFrame]:
        """Cache of the DataFrames that `packing` has built from these trees."""
        return {}

    def release(self) -> None:
        """Unpersist the waves and destroy the broadcast variable, if any, to free cluster memory."""
        for wave in self.waves:
            wave.parts.unpersist()
        if nodes_broadcast := vars(self).pop("whole", None):
            nodes_broadcast.destroy()

    def split_gains(self) -> DataFrame:
        """Return one row per split with its `tree`, `feature` and `gain` (impurity decrease on a common scale)."""

        def extract_splits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_offset, nodes in zip(
                    batch["first"].to_pylist(),
                    map(_nodes_from_arrays, iter_row_arrays(batch)),
                ):
                    gains = nodes.gain.astype(np.float64)
                    splits = pa.record_batch(
                        {
                            "tree": nodes.tree + tree_offset,
                            "feature": nodes.feature,
                            "gain": gains,
                        }
                    )
                    yield splits.filter(~nodes.is_leaf())

        return self._all_parts().mapInArrow(
            extract_splits, "tree int, feature int, gain double"
        )
