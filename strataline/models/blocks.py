"""Training data stored as a DataFrame of bounded-size matrix blocks, with aggregations over all blocks.

An iterative learner computes statistics for each block in a task and lets Spark sum them. Only the aggregates are
collected to the driver, and their size depends on the model's hyperparameters, never on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.models.base import TrainingSet
from strataline.models.batches import (
    iter_row_arrays,
    arrays_to_record_batch,
    to_code_matrix,
    encode_features,
    freeze_modules,
    reuse_freed_memory,
    to_matrix,
)
from strataline.operators.partitions import task_count
from strataline.sources.storage import settle

MIN_BLOCK_ROWS = 6_000
# Every block shuffles its own partial sums, so blocks are as large as comfortably fits in a task's memory.
MAX_BLOCK_BYTES = 128 * 2**20
# A block that is stored and processed in chunks is never fully in memory, so it can be larger.
MAX_CHUNKED_ROWS = 1_000_000
# Maximum number of partial sums merged per group in the tree aggregation.
FAN_IN = 16

Arrays = Sequence[np.ndarray]

_KEYED_ARRAYS_SCHEMA = "key long, block_no long, arrays binary"


class Block(NamedTuple):
    """Training rows in a deterministic order, stored as per-row random seeds, encoded features and labels."""

    seeds: np.ndarray
    features: np.ndarray
    labels: np.ndarray


def row_seed() -> Column:
    return F.xxhash64("key")


def _reduce_partial_sums(partial_sums: pa.Table, combine: np.ufunc = np.add) -> Arrays:
    """Reduce one key's partial sums in `block_no` order, so that rounding, and hence the model, is reproducible."""
    sums_by_block = dict(
        zip(partial_sums["block_no"].to_pylist(), iter_row_arrays(partial_sums))
    )
    totals, *rest = (sums_by_block[block_no] for block_no in sorted(sums_by_block))
    for sums in rest:
        totals = [
            total.astype(np.promote_types(total.dtype, np.int64), copy=False)
            for total in totals
        ]
        for total, addend in zip(totals, sums):
            combine(total, addend, out=total)
    return totals


def _iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Block]]:
    freeze_modules()
    reuse_freed_memory()
    for batch in batches:
        yield from zip(
            batch["block_no"].to_pylist(),
            (Block(*arrays) for arrays in iter_row_arrays(batch)),
        )


def _partition_to_block(
    batches: Iterable[pa.RecordBatch], matrix_fn: Callable[[pa.Array], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into one block sorted by seed. At most two copies of the features are in memory at a time."""
    # Copy the columns, because a view would keep the whole batch in memory.
    chunks = [
        (
            batch["seed"].to_numpy().copy(),
            matrix_fn(batch["features"]),
            batch["label"].to_numpy().copy(),
        )
        for batch in filter(len, batches)
    ]
    if chunks:
        block = list(map(np.concatenate, zip(*chunks)))
        chunks.clear()
        order = block[0].argsort()
        block = [array[order] for array in block]
        yield arrays_to_record_batch(block)


@dataclass(frozen=True)
class Blocks:
    frame: DataFrame
    count: int

    @classmethod
    def pack(
        cls,
        train: TrainingSet,
        encode: Callable[[np.ndarray], np.ndarray],
        row_bytes: int,
        min_rows: int = MIN_BLOCK_ROWS,
    ) -> Blocks:
        """Hash-partition rows into blocks and encode their features. `row_bytes` estimates working memory per row."""
        return cls._deal(
            train, lambda features: encode(to_matrix(features)), row_bytes, min_rows
        )

    @classmethod
    def _deal(
        cls,
        train: TrainingSet,
        matrix_fn: Callable[[pa.Array], np.ndarray],
        row_bytes: int,
        min_rows: int,
    ) -> Blocks:
        n_blocks = task_count(
            train.rows, train.n_rows, min_rows, MAX_BLOCK_BYTES / row_bytes
        )
        partitioned_df = train.rows.select(
            row_seed().alias("seed"), "features", "label"
        ).repartition(n_blocks, "seed")
        blocks_df = partitioned_df.mapInArrow(
            lambda batches: _partition_to_block(batches, matrix_fn), "arrays binary"
        )
        return cls(
            settle(blocks_df.withColumn("block_no", F.spark_partition_id())), n_blocks
        )

    @classmethod
    def pack_narrowed(
        cls,
        train: TrainingSet,
        encode: Callable[[np.ndarray], np.ndarray],
        row_bytes: int,
        min_rows: int,
    ) -> Blocks:
        """Build the same blocks as `pack`, but encode before the shuffle. Use when the encoding shrinks the features."""
        dtype = encode(np.zeros((1, train.n_features))).dtype
        encoded_df = train.rows.withColumn("features", encode_features(encode))
        return cls._deal(
            replace(train, rows=encoded_df),
            lambda encoded: to_code_matrix(encoded, dtype),
            row_bytes,
            min_rows,
        )

    @classmethod
    def pack_in_pieces(
        cls,
        train: TrainingSet,
        encode: Callable[[np.ndarray], np.ndarray],
        min_rows: int,
    ) -> Blocks:
        """Build a few large blocks of many chunks each, for a `total` that is too large to shuffle once per chunk."""

        def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                features = encode(to_matrix(batch["features"]))
                yield arrays_to_record_batch(
                    [batch["seed"].to_numpy(), features, batch["label"].to_numpy()]
                )

        n_blocks = task_count(train.rows, train.n_rows, min_rows, MAX_CHUNKED_ROWS)
        partitioned_df = train.rows.select(
            row_seed().alias("seed"), "features", "label"
        ).repartition(n_blocks, "seed")
        blocks_df = partitioned_df.sortWithinPartitions("seed").mapInArrow(
            pack_chunks, "arrays binary"
        )
        return cls(
            settle(blocks_df.withColumn("block_no", F.spark_partition_id())), n_blocks
        )

    @contextmanager
    def cached(self) -> Iterator[Blocks]:
        """Persist the blocks on the executors for repeated passes. Lost blocks are reloaded from their checkpoint."""
        self.frame.persist()
        try:
            yield self
        finally:
            self.frame.unpersist()

    def flat_map(
        self,
        map_fn: Callable[[Block], Iterable[tuple[int, Arrays]]],
        compressed: bool = False,
    ) -> DataFrame:
        """Apply `map_fn` to each block and return its keyed arrays as rows of `key`, `block_no` and `arrays`."""

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_no, block in _iter_numbered_blocks(batches):
                for key, arrays in map_fn(block):
                    yield arrays_to_record_batch(
                        arrays, compressed, key=key, block_no=block_no
                    )

        return self.frame.mapInArrow(map_partition, _KEYED_ARRAYS_SCHEMA)

    def _partial_sums(
        self, sums_df: DataFrame, max_rows_per_key: int, combine: np.ufunc = np.add
    ) -> DataFrame:
        """Tree-aggregate the blocks' keyed partial sums until no key has more than `max_rows_per_key` rows."""

        def merge_group(group_key, partial_sums):
            key, block_no = (scalar.as_py() for scalar in group_key)
            return pa.table(
                arrays_to_record_batch(
                    _reduce_partial_sums(partial_sums, combine),
                    key=key,
                    block_no=block_no,
                )
            )

        rows_per_key = self.count
        while rows_per_key > max_rows_per_key:
            sums_df = sums_df.groupBy(
                "key", F.floor(F.col("block_no") / FAN_IN)
            ).applyInArrow(merge_group, _KEYED_ARRAYS_SCHEMA)
            rows_per_key = math.ceil(rows_per_key / FAN_IN)
        return sums_df

    def total(
        self, map_fn: Callable[[Block], Arrays], combine: np.ufunc = np.add
    ) -> Arrays:
        """Apply `map_fn` to each block and reduce the results with `combine`, such as sum (the default) or maximum.

        All aggregation runs on the executors, so the driver receives one result regardless of the number of blocks.
        """

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_no, chunks in groupby(
                _iter_numbered_blocks(batches), lambda item: item[0]
            ):
                sums = reduce(
                    lambda *operands: list(map(combine, *operands)),
                    (map_fn(chunk) for _, chunk in chunks),
                )
                yield arrays_to_record_batch(sums, key=0, block_no=block_no)

        return _reduce_partial_sums(
            self._partial_sums(
                self.frame.mapInArrow(aggregate_partition, _KEYED_ARRAYS_SCHEMA),
                1,
                combine,
            ).toArrow(),
            combine,
        )

    def reduce_by_key(
        self,
        map_fn: Callable[[Block], Iterable[tuple[int, Arrays]]],
        finalize_fn: Callable[[int, Arrays], Arrays],
    ) -> list[Arrays]:
        """Sum the output of `map_fn` by key, apply `finalize_fn` on the executors, and collect results in key order."""

        def finalize_group(group_key, partial_sums):
            key = group_key[0].as_py()
            return pa.table(
                arrays_to_record_batch(
                    finalize_fn(key, _reduce_partial_sums(partial_sums)), key=key
                )
            )

        sums_df = self._partial_sums(self.flat_map(map_fn), FAN_IN)
        results_df = sums_df.groupBy("key").applyInArrow(
            finalize_group, "key long, arrays binary"
        )
        return list(iter_row_arrays(results_df.toArrow().sort_by("key")))
