"""Row numbers, running totals and lookback windows that scale to inputs of any size.

A standard window shuffles an entire table or well into one task. These operators range-partition on the full sort
order instead, so even a heavily skewed group is split across partitions, and then combine the per-partition results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strataline.functions.arrays import literal_array
from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

STRETCH_ROWS = 100_000

Order = Sequence[Column | str]
LookbackFn = Callable[[WindowSpec], Mapping[str, Column]]


def global_window(*order: Column | str) -> WindowSpec:
    """Return a single-partition window. Use only for summaries with one row per class, model, column or setting."""
    window = Window.partitionBy(F.lit(0))
    return window.orderBy(*order) if order else window


def with_rank(
    summary: DataFrame, *order: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Add a 1-based row number to a small summary DataFrame."""
    return summary.withColumn(name, F.row_number().over(global_window(*order)))


def _range_partition_and_sort(rows: DataFrame, order: Order) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable before anything is counted.
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def with_row_index(rows: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a contiguous 0-based row index. `order` must not have ties."""
    sorted_df = _range_partition_and_sort(rows, order)
    stats_rows = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    stats_by_partition = {
        partition_id: (size, min_id) for partition_id, size, min_id in stats_rows
    }
    ordered_stats = [
        stats_by_partition.get(partition_id, (0, 0))
        for partition_id in range(max(stats_by_partition, default=0) + 1)
    ]
    start_indices = accumulate((size for size, _ in ordered_stats), initial=0)
    offsets = literal_array(
        [start - min_id for start, (_, min_id) in zip(start_indices, ordered_stats)],
        "bigint",
    )
    return sorted_df.withColumn(name, F.col("_serial") + offsets[F.col("_range")]).drop(
        "_range", "_serial"
    )


def with_preceding_sums(
    rows: DataFrame, groups: Sequence[str], order: Order, sum_columns: Sequence[str]
) -> DataFrame:
    """Add each column's sum over the group's preceding rows as `<column>_before`. Group columns must not be null."""

    def preceding_sum(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window) - F.col(column)

    sorted_df = _range_partition_and_sort(rows, [*groups, *order])
    partition_keys = [*groups, "_range"]
    group_window = Window.partitionBy(*groups).orderBy("_range")
    partition_window = Window.partitionBy(*partition_keys).orderBy("_serial")
    offsets = materialize(
        sorted_df.groupBy(*partition_keys)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .select(
            *partition_keys,
            F.struct(
                *(
                    preceding_sum(column, group_window).alias(column)
                    for column in sum_columns
                )
            ).alias("_carried"),
        )
    )
    totals = {
        f"{column}_before": F.col("_carried")[column]
        + preceding_sum(column, partition_window)
        for column in sum_columns
    }
    return (
        join_summary(sorted_df, offsets, partition_keys)
        .withColumns(totals)
        .drop("_range", "_serial", "_carried")
    )


def with_lookback(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    lookback: int,
    columns: LookbackFn,
) -> DataFrame:
    """Add window columns that read at most `lookback` preceding rows per group. Group columns must not be null.

    Groups of up to `STRETCH_ROWS` rows use a standard window. Only larger groups incur the cost of chunking.
    """

    def apply_group_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            dict(columns(Window.partitionBy(*groups).orderBy(*order)))
        )

    large_groups = materialize(
        rows.groupBy(*groups)
        .count()
        .filter(F.col("count") > STRETCH_ROWS)
        .drop("count")
    )
    if large_groups.isEmpty():
        return apply_group_window(rows)
    small_df, large_df = (
        join_summary(rows, large_groups, groups, how).select(rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return apply_group_window(small_df).unionByName(
        with_chunked_lookback(large_df, groups, order, lookback, columns)
    )


def with_chunked_lookback(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    lookback: int,
    columns: LookbackFn,
) -> DataFrame:
    """Compute `with_lookback` for large groups in sorted chunks, each overlapping the previous by `lookback` rows."""
    chunk_size = max(STRETCH_ROWS, lookback)
    position = F.col("_position")
    chunk_id = F.floor(position / chunk_size)
    chunked_df = with_row_index(rows, [*groups, *order], "_position").withColumn(
        "_stretch",
        F.explode(F.sequence(chunk_id, F.floor((position + lookback) / chunk_size))),
    )
    window = Window.partitionBy("_stretch", *groups).orderBy(position)
    return (
        chunked_df.withColumns(dict(columns(window)))
        .filter(F.col("_stretch") == chunk_id)
        .drop("_position", "_stretch")
    )
