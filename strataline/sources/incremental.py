"""Incrementally updated Parquet tables. Each batch is a single Spark write, so it commits atomically."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strataline.operators.joins import join_summary
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import children, materialize
from strataline.sources.tables import create_small_df

BATCHES_PER_SNAPSHOT = 20

_BATCH_PREFIX = "batch_"


class AppendTable:
    """An append-only table of numbered batches. Rewriting a batch replaces it, so retries are idempotent."""

    def __init__(self, outputs: OutputFolder, name: str, schema: str):
        self._folder = outputs.subfolder(name)
        self._schema = schema

    def has(self, batch: int) -> bool:
        return self._folder.finished(f"{_BATCH_PREFIX}{batch}") is not None

    def append(self, batch: int, rows: DataFrame) -> None:
        rows.to(StructType.fromDDL(self._schema)).write.parquet(
            self._folder.new_path(f"{_BATCH_PREFIX}{batch}")
        )

    def _begun_batches(self) -> list[int]:
        names = (
            name
            for name in children(self._folder.spark, self._folder.root)
            if name.startswith(_BATCH_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def finished_batches(self, since: float = -math.inf) -> list[int]:
        return [
            batch
            for batch in self._begun_batches()
            if batch >= since and self.has(batch)
        ]

    def last_batch(self) -> int | None:
        return next(filter(self.has, reversed(self._begun_batches())), None)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        spark = self._folder.spark
        paths = [self._folder.path(f"{_BATCH_PREFIX}{batch}") for batch in batches]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self._schema)
        )

    def read(self, since: float = -math.inf) -> DataFrame:
        return self.read_batches(self.finished_batches(since))


class CompactingTable:
    """An append-only table of consecutive batches 0, 1, 2, ..., compacted so that a read scans O(log n) folders.

    As in a Fenwick tree, the n-th batch stores the rows of the last k batches, where k is the largest power of two
    that divides n. The folders to read can therefore be computed from the batch number instead of searched for.
    """

    def __init__(self, outputs: OutputFolder, name: str, schema: str):
        self._runs = AppendTable(outputs, name, schema)

    def _read(self, start: int, stop: int) -> DataFrame:
        batches = []
        while stop > start:
            batches.append(stop - 1)
            stop &= stop - 1
        return self._runs.read_batches(batches)

    def append(self, batch: int, rows: DataFrame) -> None:
        self._runs.append(
            batch, rows.unionByName(self._read(batch & (batch + 1), batch))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the rows of the batches numbered below `before`, or of all batches by default."""
        if before is None:
            before = (
                0 if (last_batch := self._runs.last_batch()) is None else last_batch + 1
            )
        return self._read(0, before)


class UpsertTable:
    """A merge-on-read table in which a batch replaces all rows for its keys without rewriting other keys' files.

    The highest batch number wins, regardless of write order. If batches arrive `in_order`, as they do in a stream,
    the table is snapshotted periodically to bound the number of batches that a read has to scan.
    """

    def __init__(
        self,
        outputs: OutputFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        in_order: bool = False,
    ):
        storage_schema = f"{schema}, _batch bigint, _cleared boolean"
        self._changes = AppendTable(outputs, name, storage_schema)
        self._snapshots = AppendTable(
            outputs.subfolder(name), "snapshots", storage_schema
        )
        self._keys, self._in_order = list(keys), in_order

    def has(self, batch: int) -> bool:
        return self._changes.has(batch)

    def upsert(
        self, batch: int, rows: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key. Existing rows for the keys in `clear` are deleted even if they have no replacement."""
        changes_df = rows.withColumn("_cleared", F.lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self._keys, F.lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.append(batch, changes_df.withColumn("_batch", F.lit(batch)))
        if self._in_order and (batch + 1) % BATCHES_PER_SNAPSHOT == 0:
            self._snapshots.append(batch, self._current())

    def _current(self) -> DataFrame:
        snapshot_batch = self._snapshots.last_batch()
        if snapshot_batch is None:
            changes_df = self._changes.read()
        else:
            changes_df = self._snapshots.read_batches([snapshot_batch]).union(
                self._changes.read(since=snapshot_batch + 1)
            )
        latest_batch_df = materialize(
            changes_df.groupBy(*self._keys).agg(F.max("_batch").alias("_batch"))
        )
        current_df = join_summary(
            changes_df.filter(~F.col("_cleared")),
            latest_batch_df,
            [*self._keys, "_batch"],
            "left_semi",
        )
        return current_df.select(changes_df.columns)

    def read(self) -> DataFrame:
        return self._current().drop("_batch", "_cleared")
