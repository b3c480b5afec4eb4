"""Validation, views and profiling of the supplied training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.functions.arrays import count_non_null, literal_array, packed
from strataline.functions.hashing import SEED, seeded_hash
from strataline.functions.numeric import as_column, percent
from strataline.layout import LAYOUT, TARGET_POSITION, position_column, position_columns
from strataline.operators.correlation import correlate
from strataline.operators.distributions import auto_histogram, density_curves
from strataline.operators.ordering import with_rank
from strataline.operators.profile import (
    DISTRIBUTION_COLUMNS,
    describe_with_outliers,
    unpivot_columns,
    rank_nulls,
    with_empty_groups,
)
from strataline.operators.windows import (
    pack_windows,
    supervised_examples,
    to_long,
    validate_windows,
    with_past_stats,
)
from strataline.plans.horizons import matched_windows
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import materialize
from strataline.sources.wells import read_windows
from strataline.sources.window_csv import (
    export_shuffled,
    read_window_csv,
    get_value_columns,
)

OUTLIER_FLAG_PCT = 0.5
MAX_LISTED_NULL_COLUMNS = 20


def _read_train_windows(
    spark: SparkSession, data_dir: str, positions: range = LAYOUT.past
) -> DataFrame:
    return read_windows(spark, data_dir, "train_windows", positions)


def _read_packed_windows(
    spark: SparkSession, data_dir: str, positions: range
) -> DataFrame:
    return pack_windows(_read_train_windows(spark, data_dir, positions), positions)


def _get_targets(windows_df: DataFrame) -> DataFrame:
    return unpivot_columns(windows_df, ["target"], "variable").filter(
        F.col("value").isNotNull()
    )


def _compute_target_histogram(windows_df: DataFrame) -> DataFrame:
    return auto_histogram(_get_targets(windows_df), ["variable"]).drop("variable")


def _compute_target_density(windows_df: DataFrame) -> DataFrame:
    return density_curves(_get_targets(windows_df), ["variable"]).drop("variable")


def _compute_target_correlation(windows_df: DataFrame) -> DataFrame:
    past_df = to_long(
        windows_df.withColumn("values", F.slice("values", 1, len(LAYOUT.past))),
        ["target"],
    )
    return correlate(past_df, ["pos"], "value", "target")


def window_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each supplied window against the layout of generated windows, and count the rows sharing its ID."""
    return validate_windows(_read_packed_windows(spark, data_dir, LAYOUT.positions))


def windows_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide windows to long format, with one row per window and position. Missing values are kept as nulls."""
    points_df = to_long(
        _read_packed_windows(spark, data_dir, LAYOUT.positions),
        ["row_id", "geology_id"],
    )
    return points_df.select(
        "row_id", "pos", "geology_id", F.col("value").alias("rel_z")
    )


def supervised_view(
    spark: SparkSession, data_dir: str, target_position: int = TARGET_POSITION
) -> DataFrame:
    """Build forecasting examples with the past positions as features and one future position as the target."""
    return supervised_examples(_read_train_windows(spark, data_dir), target_position)


def past_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each window's values before the anchor."""
    return with_past_stats(_read_packed_windows(spark, data_dir, LAYOUT.past)).drop(
        "values", "target"
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each past position and the forecast target."""
    return with_empty_groups(
        _compute_target_correlation(_read_packed_windows(spark, data_dir, LAYOUT.past)),
        "pos",
        LAYOUT.past,
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the wide window table by null count."""
    return rank_nulls(_read_train_windows(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of the forecast target, with the bin count derived from the data."""
    return _compute_target_histogram(_read_packed_windows(spark, data_dir, range(1)))


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the forecast target between its minimum and maximum."""
    return _compute_target_density(_read_packed_windows(spark, data_dir, range(1)))


def _compute_position_profile(windows_df: DataFrame) -> DataFrame:
    stats_df = describe_with_outliers(
        to_long(windows_df, []), ["pos"], windows_df.count()
    )
    correlations_df = _compute_target_correlation(windows_df).select(
        "pos", F.col("r").alias("target_r")
    )
    is_flagged = F.coalesce(
        percent("n_outliers", "n_rows") > OUTLIER_FLAG_PCT, F.lit(False)
    )
    return (
        with_empty_groups(stats_df, "pos", LAYOUT.positions)
        .select(
            "pos",
            "n_rows",
            "n_null",
            *DISTRIBUTION_COLUMNS,
            "n_outliers",
            is_flagged.alias("flagged"),
        )
        .join(correlations_df, "pos", "left")
    )


def _get_top_null_columns(profile_df: DataFrame) -> DataFrame:
    """Return the position columns with the most nulls. Neither ID column can be null in a matched window."""
    column_name = literal_array(position_columns(LAYOUT.positions), "string")[
        F.col("pos") - LAYOUT.first_position
    ]
    return (
        with_rank(profile_df.filter(F.col("n_null") > 0), F.desc("n_null"), "pos")
        .filter(F.col("rank_no") <= MAX_LISTED_NULL_COLUMNS)
        .select(
            column_name.alias("column_name"),
            "n_null",
            percent("n_null", "n_rows").alias("null_pct"),
            "rank_no",
        )
    )


def window_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile nulls, distribution, outliers and target correlation per position for windows matching a generated one.

    Writes `profile`, `most_nulls` (the 20 columns with the most nulls), `target_histogram` and `target_density`.
    """
    outputs = OutputFolder(spark, output_dir)
    windows_df = materialize(
        pack_windows(matched_windows(outputs, data_dir, LAYOUT.positions))
    )
    table_builders = {
        "profile": lambda: _compute_position_profile(windows_df),
        "target_histogram": lambda: _compute_target_histogram(windows_df),
        "target_density": lambda: _compute_target_density(windows_df),
    }
    profile_df = outputs.write_all(table_builders)["profile"]
    outputs.report("most_nulls", _get_top_null_columns(profile_df))
    return profile_df


def export_window_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the supplied windows as CSV in the wide exchange format, then read them back as a consumer would.

    Returns each record's ID, its non-null value count and a few spot-check columns from both ends of the layout.
    """
    outputs = OutputFolder(spark, output_dir)
    if not outputs.finished("supplied_csv"):
        windows_df = _read_packed_windows(spark, data_dir, LAYOUT.positions)
        export_shuffled(
            windows_df,
            outputs.new_path("supplied_csv"),
            seeded_hash(SEED, "export", "row_id"),
            "row_id",
        )
    spot_check_cols = [
        as_column(str(position)).alias(position_column(position))
        for position in (-299, 0, 100, 300)
    ]
    return read_window_csv(spark, outputs.path("supplied_csv")).select(
        "geology_id",
        count_non_null(packed(get_value_columns())).alias("n_values"),
        *spot_check_cols,
        "r_1_pos_1",
        "r_9_pos_300",
    )
