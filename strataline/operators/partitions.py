"""Partition sizing for stages whose per-row cost is too high for Spark to estimate from input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum rows to justify a separate task. The minimum for windows is lower because they are much wider than log rows.
MIN_TASK_ROWS = 4_000
MIN_TASK_WINDOWS = 400
TARGET_TASK_ROWS = 100_000
REPLICATION_BATCH_SIZE = 10_000


def task_count(
    df: DataFrame, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Return one task per core, or fewer to give each about `min_per_task`, or more to stay within `max_per_task`."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, math.ceil(total_work / min_per_task)),
        math.ceil(total_work / max_per_task),
    )


def repartition_if_small(
    df: DataFrame, key: str, n_rows: int, min_per_task: int = MIN_TASK_ROWS
) -> DataFrame:
    """Repartition a small DataFrame, which may come from a single file, across the cores. Return a large one unchanged."""
    if n_rows > TARGET_TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(
        task_count(df, n_rows, min_per_task, TARGET_TASK_ROWS), key
    ).sortWithinPartitions(key)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows before an explode. Based on input size alone, Spark would process them in a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def replicate_rows(
    df: DataFrame, count: Column, index_col: str, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row `count` times with a 0-based index. Batching spreads a row's copies across tasks."""
    count = count.cast("long")
    batch_start = F.col("_first")
    batches = df.withColumn(
        "_first",
        F.explode(
            F.when(
                count > 0,
                F.sequence(F.lit(0), count - 1, F.lit(REPLICATION_BATCH_SIZE)),
            )
        ),
    )
    indices = F.sequence(
        batch_start, F.least(batch_start + REPLICATION_BATCH_SIZE, count) - 1
    )
    return (
        repartition_for_explode(batches, *keys, "_first")
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )
