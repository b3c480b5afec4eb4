"""Deterministic shuffling, sampling, train/validation splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataline.functions.hashing import SEED
from strataline.layout import PLOT_SENSORS
from strataline.operators.correlation import column_pairs, pair_names
from strataline.operators.ordering import with_row_index
from strataline.operators.profile import present, select_by_role
from strataline.operators.sampling import (
    assign_stratified_folds,
    sample_each_class,
    sample_exact,
    shuffle,
    split_by_class,
    random_split,
)
from strataline.operators.windows import filter_with_target
from strataline.sources.tables import read_table
from strataline.sources.wells import read_labelled_log

ROWS_PER_CLASS = 400


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_log(spark, data_dir).select("sample_id", "lithology")


def class_sample(
    log_df: DataFrame, sample_size: int = ROWS_PER_CLASS, seed: int = SEED
) -> DataFrame:
    """Sample up to `sample_size` rows per class from a facies log, keeping the cross-plot sensor columns."""
    columns = ["row_id", *present(log_df, PLOT_SENSORS)]
    sampled_df = sample_each_class(
        log_df.select("facies_name", *columns),
        "facies_name",
        "row_id",
        sample_size,
        seed,
    )
    return sampled_df.select("facies_name", "draw_no", "class_size", *columns)


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Shuffle all windows deterministically, so that windows from the same well are not grouped together."""
    return shuffle(
        read_table(spark, data_dir, "train_windows").select("row_id", "geology_id"),
        "row_id",
        seed,
    )


def scoring_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 3000, seed: int = 99
) -> DataFrame:
    """Build a scoring set by sampling an exact number of facies log rows and dropping their labels."""
    unlabelled_df = select_by_role(
        read_table(spark, data_dir, "facies_log"),
        "id",
        "numeric",
        "categorical",
        "time",
    )
    return sample_exact(unlabelled_df, "row_id", sample_size, seed)


def sample_per_class(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = ROWS_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Sample `sample_size` rows per rock class, or all rows of a smaller class, so that rare classes stay visible."""
    return class_sample(read_table(spark, data_dir, "facies_log"), sample_size, seed)


def pair_points(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = ROWS_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Return the cross-plot points for every sensor pair, using the sample from `sample_per_class`."""
    sampled_df = sample_per_class(spark, data_dir, sample_size, seed)
    sensor_cols = present(sampled_df, PLOT_SENSORS)
    points_df = column_pairs(
        sampled_df, sensor_cols, ["facies_name", "draw_no", "row_id"]
    )
    return points_df.select(
        "facies_name",
        "draw_no",
        *pair_names(sensor_cols, "var_x", "var_y"),
        "row_id",
        "x",
        "y",
    )


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the windows that have a target 80/20, with an exact validation set size."""
    examples_df = filter_with_target(read_table(spark, data_dir, "train_windows"))
    return random_split(examples_df.select("row_id", "geology_id"), "row_id", seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the labelled samples 80/20, stratified so that every class is within one row of its exact proportion."""
    return split_by_class(_read_labels(spark, data_dir), "lithology", "sample_id", seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the labelled samples to shuffled, stratified folds for 3-fold and 5-fold cross-validation."""
    return assign_stratified_folds(
        _read_labels(spark, data_dir),
        "lithology",
        "sample_id",
        {"fold3": 3, "fold5": 5},
        seed,
    )


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based IDs to the test samples, as required for exported predictions."""
    samples_df = read_table(spark, data_dir, "lithology_test").select(
        "sample_id", "well"
    )
    return with_row_index(samples_df, ["sample_id"], "id").select(
        "sample_id", "id", "well"
    )
