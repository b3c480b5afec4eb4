"""Exact-size shuffles, samples, splits and folds. All are deterministic given the seed and a unique row key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataline.functions.hashing import SEED, hash_to_fraction, seeded_hash
from strataline.operators.joins import join_summary
from strataline.operators.ordering import global_window, with_row_index
from strataline.sources.storage import materialize

TRAIN, VALIDATION = "train", "validation"
VALIDATION_FRACTION = Fraction(1, 5)


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split_name") == TRAIN)


def validation_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split_name") == VALIDATION)


def mark_all_as_train(df: DataFrame) -> DataFrame:
    return df.withColumn("split_name", F.lit(TRAIN))


def shuffle(
    df: DataFrame, key: str, seed: int, index_col: str = "place_no"
) -> DataFrame:
    """Assign each row an index from 0 to n-1 in random order."""
    return with_row_index(df, [seeded_hash(seed, "shuffle", key), key], index_col)


def _rank_error_bound(rank: Column) -> Column:
    """Bound the gap between a uniform hash's actual and expected rank, with failure probability below 1e-20."""
    return 10 * F.sqrt(rank) + 100


def _is_sample_candidate(
    row_hash: Column, size: Column | int, population_size: Column | int
) -> Column:
    """Check whether a hash could be among the `size` smallest in the population."""
    return hash_to_fraction(row_hash) * population_size <= size + _rank_error_bound(
        F.lit(size)
    )


def take_small_sample(
    df: DataFrame, row_hash: Column, size: int, n_rows: int
) -> DataFrame:
    """Return the `size` rows with the smallest hashes, in hash order. Meant for samples small enough to collect."""
    return (
        df.filter(_is_sample_candidate(row_hash, size, n_rows))
        .orderBy(row_hash)
        .limit(size)
    )


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int, index_col: str = "id"
) -> DataFrame:
    """Sample min(n, size) rows without replacement, indexed from 0 in hash order."""
    row_hash = seeded_hash(seed, "sample", key)
    indexed_df = with_row_index(
        df.filter(_is_sample_candidate(row_hash, size, df.count())),
        [row_hash, key],
        index_col,
    )
    return indexed_df.filter(F.col(index_col) < size).select(index_col, *df.columns)


def sample_each_class(
    df: DataFrame, label: str, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample min(class size, size) rows per class, adding `class_size` and a `draw_no` in key order."""
    labelled_df = df.filter(F.col(label).isNotNull())
    class_sizes = materialize(
        labelled_df.groupBy(label).agg(F.count("*").alias("class_size"))
    )
    row_hash = seeded_hash(seed, "sample", key)
    class_window = Window.partitionBy(label)
    return (
        join_summary(labelled_df, class_sizes, [label])
        .filter(_is_sample_candidate(row_hash, size, F.col("class_size")))
        .withColumn("draw_no", F.row_number().over(class_window.orderBy(row_hash, key)))
        .filter(F.col("draw_no") <= size)
        .withColumn("draw_no", F.row_number().over(class_window.orderBy(key)))
    )


def _compute_group_cutoffs(
    df: DataFrame, group_cols: Sequence[str], row_hash: Column, key: str
) -> DataFrame:
    """Return the (hash, key) of the last row within each group's `_quota`, given the group's `_size`.

    Groups with a quota of 0 have no cutoff. Hashes are uniform, so only rows near the expected cutoff are ranked,
    roughly the square root of the group size. Rows well below it are aggregated into one count with a null `_cut_off`.
    """
    quota = F.col("_quota")
    is_near_cutoff = hash_to_fraction(row_hash) * F.col(
        "_size"
    ) >= quota - _rank_error_bound(quota)
    return (
        df.filter(_is_sample_candidate(row_hash, quota, F.col("_size")))
        .groupBy(
            *group_cols,
            quota,
            F.when(is_near_cutoff, F.struct(row_hash.alias("draw"), key)).alias(
                "_cut_off"
            ),
        )
        .count()
        .withColumn(
            "_rank",
            F.sum("count").over(
                Window.partitionBy(*group_cols, quota).orderBy("_cut_off")
            ),
        )
        .filter(F.col("_rank") == quota)
        .select(*group_cols, "_cut_off")
    )


def _split_name(
    row_hash: Column, key: str, cutoff_hash: Column | int, cutoff_key: Column | object
) -> Column:
    is_validation = (row_hash < cutoff_hash) | (
        (row_hash == cutoff_hash) & (F.col(key) <= cutoff_key)
    )
    return F.when(is_validation, VALIDATION).otherwise(TRAIN).alias("split_name")


def random_split(
    df: DataFrame, key: str, seed: int = SEED, fraction: Fraction = VALIDATION_FRACTION
) -> DataFrame:
    """Add `split_name`, assigning exactly ceil(n * fraction) random rows to validation. The rows are not shuffled."""
    row_hash = seeded_hash(seed, "split", key)
    n_rows = df.count()
    with_quota_df = df.withColumns(
        {"_size": F.lit(n_rows), "_quota": F.lit(math.ceil(n_rows * fraction))}
    )
    (cutoff,) = _compute_group_cutoffs(with_quota_df, [], row_hash, key).first() or [
        (None, None)
    ]
    return df.select("*", _split_name(row_hash, key, *cutoff))


def split_by_class(
    df: DataFrame,
    label: str,
    key: str,
    seed: int = SEED,
    fraction: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Stratified `random_split` of the labelled rows. Class quotas are allocated by the largest remainder method."""
    labelled_df = df.filter(F.col(label).isNotNull())
    row_hash = seeded_hash(seed, "split", key)
    class_size = F.col("_size")
    total = F.col("total")
    n_validation = F.col("places")
    all_classes = global_window()
    quota_numerator = n_validation.cast("decimal(19, 0)") * class_size.cast(
        "decimal(18, 0)"
    )
    n_unallocated = n_validation - F.sum("sure").over(all_classes)
    gets_extra_row = (
        F.row_number().over(global_window((quota_numerator % total).desc(), label))
        <= n_unallocated
    )
    quotas = materialize(
        labelled_df.groupBy(label)
        .agg(F.count("*").alias("_size"))
        .withColumn("total", F.sum(class_size).over(all_classes))
        .withColumn("places", F.ceil(total * fraction.numerator / fraction.denominator))
        .withColumn("sure", F.call_function("div", quota_numerator, total))
        .select(
            label,
            class_size,
            (F.col("sure") + gets_extra_row.cast("long")).alias("_quota"),
        )
    )
    cutoffs = materialize(
        _compute_group_cutoffs(
            join_summary(labelled_df, quotas, [label]), [label], row_hash, key
        )
    )
    split_name = _split_name(
        row_hash, key, F.col("_cut_off.draw"), F.col("_cut_off")[key]
    )
    return join_summary(labelled_df, cutoffs, [label], "left").select(
        *df.columns, split_name
    )


def assign_stratified_folds(
    df: DataFrame,
    label: str,
    key: str,
    fold_counts: Mapping[str, int],
    seed: int = SEED,
) -> DataFrame:
    """Add a fold column per `fold_counts` entry. Labelled rows go round-robin by class, so sizes differ by at most 1."""
    labelled_df = df.filter(F.col(label).isNotNull())
    indexed_df = with_row_index(
        labelled_df, [label, seeded_hash(seed, "folds", key), key], "_place"
    )
    return indexed_df.withColumns(
        {name: (F.col("_place") % k).cast("int") for name, k in fold_counts.items()}
    ).drop("_place")


def assign_group_folds(
    df: DataFrame, group_col: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a `fold` shared by all rows of a group. Groups go round-robin, largest first; null groups are dropped."""
    group_sizes = df.filter(F.col(group_col).isNotNull()).groupBy(group_col).count()
    indexed_df = with_row_index(
        group_sizes, [F.desc("count"), seeded_hash(seed, "folds", group_col), group_col]
    )
    return join_summary(
        df,
        indexed_df.select(
            group_col, (F.col("position") % n_folds).cast("int").alias("fold")
        ),
        [group_col],
    )
