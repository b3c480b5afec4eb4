"""Exact and approximate quantiles per group of a long-format table with a `value` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

# Maximum number of values per group to sort in a single task.
BUFFER_ROWS = 100_000
# The initial histogram uses log-scale bins, each about 3% wider than the last, so it does not need the value range.
FIRST_BIN_GROWTH = 1 / 32
FIRST_BIN_SCALE = 1e-3
NARROWING_BINS = 1024
RANK_ACCURACY = 10_000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}


def exact_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    levels: Mapping[str, float],
    n_rows: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with a column per named level, interpolated at 0-based rank p(n-1), plus `extra_aggs`.

    `n_rows` is an upper bound on the group size. Up to `BUFFER_ROWS`, each group is sorted directly. Larger groups
    use a histogram search, which takes a few scans and shuffles only counts. Null values are ignored, and an all-null
    group appears only if `extra_aggs` is given. Group columns must not be null.
    """
    if n_rows > BUFFER_ROWS:
        quantiles_df = _histogram_search(
            values.filter(F.col("value").isNotNull()).select(*groups, "value"),
            groups,
            levels,
        )
        return (
            values.groupBy(*groups)
            .agg(*extra_aggs)
            .join(quantiles_df, list(groups), "left")
            if extra_aggs
            else quantiles_df
        )
    sort_aggs = [
        F.count("value").alias("_n"),
        F.sort_array(F.collect_list("value")).alias("_sorted"),
    ]
    aggregated_df = (
        values.groupBy(*groups)
        .agg(*extra_aggs, *sort_aggs)
        .filter(F.lit(bool(extra_aggs)) | (F.col("_n") > 0))
    )
    quantiles = _interpolate_quantiles(
        levels, lambda rank: F.get("_sorted", rank.cast("int"))
    )
    return aggregated_df.select("*", *quantiles).drop("_n", "_sorted")


def _quantile_rank(level: float) -> Column:
    return (F.col("_n") - 1) * level


def _interpolate_quantiles(
    levels: Mapping[str, float], value_at: Callable[[Column], Column]
) -> list[Column]:
    def interpolate(rank: Column) -> Column:
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return [
        interpolate(_quantile_rank(level)).alias(name) for name, level in levels.items()
    ]


def _histogram_search(
    values: DataFrame, groups: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Build a histogram, keep the bins that contain a target rank, and refine them until each holds one distinct value.

    A bin spans `_low.._high` and holds `_size` of its group's `_n` values. `_below` counts the values below the bin.
    """
    value = F.col("value")
    n_below = F.col("_below")
    bin_size = F.col("_size")
    has_target_rank = reduce(
        or_,
        (
            (_quantile_rank(p) > n_below - 1) & (_quantile_rank(p) < n_below + bin_size)
            for p in levels.values()
        ),
    )

    def build_histogram(df: DataFrame, *keys: Column | str) -> DataFrame:
        bin_aggs = [
            F.count("*").alias("_size"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        ]
        return df.groupBy(*groups, *keys).agg(*bin_aggs)

    def filter_target_bins(histogram: DataFrame) -> DataFrame:
        cumulative_count = F.sum(bin_size).over(
            Window.partitionBy(*groups, n_below).orderBy("_low")
        )
        return (
            histogram.drop("_bin")
            .withColumn("_below", n_below + cumulative_count - bin_size)
            .filter(has_target_rank)
        )

    def refine_bins(bins: DataFrame, sub_bin: Column) -> DataFrame:
        binned_values = join_summary(values, bins, groups).filter(
            value.between(F.col("_low"), F.col("_high"))
        )
        return filter_target_bins(
            build_histogram(binned_values, "_n", n_below, sub_bin.alias("_bin"))
        )

    log_bin = F.signum(value) * F.ceil(
        F.log1p(F.abs(value) / FIRST_BIN_SCALE) / FIRST_BIN_GROWTH
    )
    initial_counts = {
        "_n": F.sum(bin_size).over(Window.partitionBy(*groups)),
        "_below": F.lit(0),
    }
    bins = materialize(
        filter_target_bins(
            build_histogram(values, log_bin.alias("_bin")).withColumns(initial_counts)
        )
    )
    while not bins.filter(
        (bin_size > BUFFER_ROWS) & (F.col("_low") < F.col("_high"))
    ).isEmpty():
        bins = materialize(
            refine_bins(
                bins, F.width_bucket(value, "_low", "_high", F.lit(NARROWING_BINS))
            )
        )

    quantiles = _interpolate_quantiles(
        levels, lambda rank: F.max(F.when(n_below <= rank, F.col("_low")))
    )
    return refine_bins(bins, value).groupBy(*groups, "_n").agg(*quantiles).drop("_n")


def approximate_quartiles(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Estimate quartiles in one scan, with a rank error of at most n/`RANK_ACCURACY`, plus the exact count and range."""
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), RANK_ACCURACY)
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )
