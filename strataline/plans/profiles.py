"""Data profiling for the facies and lithology logs. Sensor columns missing from a log are skipped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.functions.numeric import percent
from strataline.layout import (
    KEY_MEASUREMENT_COLUMNS,
    PLOT_SENSORS,
    MEASUREMENT_COLUMNS,
    SENSORS,
)
from strataline.operators.correlation import (
    correlation_pairs,
    principal_components,
    strongest_pairs,
)
from strataline.operators.distributions import density_curves, drift, histogram
from strataline.operators.logs import largest_well
from strataline.operators.ordering import with_rank
from strataline.operators.profile import (
    DISTRIBUTION_COLUMNS,
    unpivot_class_readings,
    class_distribution,
    describe,
    describe_with_outliers,
    estimate_distinct,
    rank_by_first_occurrence,
    unpivot_columns,
    present,
    profile_columns,
    with_empty_groups,
)
from strataline.operators.quantiles import (
    MEDIAN,
    approximate_quartiles,
    exact_quantiles,
)
from strataline.plans.samples import class_sample
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import read_table

LOG_TABLES = ("facies_log", "lithology_log")
SENSOR_BINS = 60
CLASS_BINS = 30
OUTLIER_FLAG_PCT = 1

_BOX_PLOT_COLUMNS = [
    "n_values",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "n_low",
    "n_high",
]


def _read_facies_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facies_log")


def _read_lithology_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lithology_log", ["lithology"])


def _sensors_by_class(log_df: DataFrame, sensors=SENSORS) -> DataFrame:
    return unpivot_class_readings(
        log_df, "facies_name", present(log_df, sensors), "sensor"
    )


def _sensor_histograms(log_df: DataFrame) -> DataFrame:
    return histogram(
        unpivot_columns(log_df, present(log_df, SENSORS), "sensor").dropna(),
        ["sensor"],
        SENSOR_BINS,
    )


def _box_stats(log_df: DataFrame) -> DataFrame:
    class_ranks_df = class_distribution(log_df, "facies_name").select(
        "facies_name", F.col("rank_no").alias("class_no")
    )
    stats_df = describe_with_outliers(
        _sensors_by_class(log_df), ["facies_name", "sensor"], log_df.count()
    )
    return stats_df.join(class_ranks_df, "facies_name").select(
        "facies_name", "sensor", "class_no", *_BOX_PLOT_COLUMNS
    )


def _sensor_correlations(log_df: DataFrame) -> DataFrame:
    return correlation_pairs(log_df, present(log_df, ["depth_md", *SENSORS]))


def _compute_reading_correlations(log_df: DataFrame) -> DataFrame:
    return correlation_pairs(log_df, present(log_df, MEASUREMENT_COLUMNS)).drop(
        "pair_no"
    )


def _compute_class_histograms(log_df: DataFrame) -> DataFrame:
    values_df = unpivot_class_readings(
        log_df, "lithology", present(log_df, KEY_MEASUREMENT_COLUMNS), "reading"
    )
    return histogram(values_df, ["lithology", "reading"], CLASS_BINS)


def _get_gr_by_class(log_df: DataFrame) -> DataFrame:
    return unpivot_columns(
        log_df.filter(F.col("lithology").isNotNull()),
        present(log_df, ["gr"]),
        "reading",
        ["lithology"],
    )


def table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LOG_TABLES
) -> DataFrame:
    """Profile the log tables, reporting their shape and each column's type, role and exact distinct count."""
    profile_dfs = (
        profile_columns(read_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in tables
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per rock class and flag class imbalance.

    Class weights are recommended when the largest class is more than three times the size of the smallest.
    """
    return class_distribution(_read_lithology_log(spark, data_dir), "lithology")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct wells and class names in the facies log by first occurrence, to help spot misspellings."""
    return rank_by_first_occurrence(
        _read_facies_log(spark, data_dir), ["well", "facies_name"], "row_id"
    )


def largest_well_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor readings of the well with the most samples, in depth order."""
    log_df = _read_facies_log(spark, data_dir)
    return largest_well(log_df, present(log_df, PLOT_SENSORS))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the lithology log's measurements, using pairwise-complete rows."""
    return _compute_reading_correlations(_read_lithology_log(spark, data_dir))


def top_correlated_pairs(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most strongly correlated column pairs in the facies log, to identify redundant features."""
    return strongest_pairs(
        _sensor_correlations(_read_facies_log(spark, data_dir)), count
    )


def sensor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the sensor columns and return each component's loadings and explained variance ratio."""
    log_df = _read_facies_log(spark, data_dir)
    return principal_components(log_df, present(log_df, SENSORS), "sensor")


def gr_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rock classes by exact median gamma ray, from lowest (clean) to highest (shaly)."""
    log_df = _read_lithology_log(spark, data_dir)
    n_values = F.count("value").alias("n_values")
    medians_df = exact_quantiles(
        _get_gr_by_class(log_df), ["lithology"], MEDIAN, log_df.count(), [n_values]
    )
    return with_rank(
        medians_df, F.asc_nulls_last("median"), "lithology"
    ).withColumnRenamed("median", "median_gr")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per sensor and rock class, ranking the largest class first."""
    return _box_stats(_read_facies_log(spark, data_dir))


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each sensor's readings with 60 equal-width bins."""
    return _sensor_histograms(_read_facies_log(spark, data_dir))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the key measurements, with 30 equal-width bins over each class's own range."""
    return _compute_class_histograms(_read_lithology_log(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates per sensor and rock class, normalised to a total area of 1 per sensor."""
    values_df = _sensors_by_class(_read_facies_log(spark, data_dir), PLOT_SENSORS)
    density_df = density_curves(
        values_df,
        ["facies_name", "sensor"],
        overhang=3,
        share_of=["sensor"],
        cells_per_bandwidth=32,
    )
    return density_df.drop("bandwidth")


def basin_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution drift (0 to 1) between each basin and the rest, to show where a model may not generalise."""
    log_df = read_table(spark, data_dir, "lithology_log", ["basin"])
    return drift(
        unpivot_class_readings(
            log_df, "basin", present(log_df, KEY_MEASUREMENT_COLUMNS), "reading"
        ),
        "basin",
        "reading",
        CLASS_BINS,
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sensor quartiles per rock class in a single scan, for logs where exact ones are too expensive."""
    return approximate_quartiles(
        _sensors_by_class(_read_facies_log(spark, data_dir)), ["facies_name", "sensor"]
    )


def approx_distinct_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct well count per rock class and overall, using cardinality sketches."""
    estimates_df = estimate_distinct(
        _read_facies_log(spark, data_dir), "facies_name", "well"
    )
    return estimates_df.withColumnsRenamed(
        {"n_distinct": "n_wells", "n_distinct_total": "n_wells_total"}
    )


def facies_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profile tables for the facies log and return summary statistics per numeric column."""
    log_df = _read_facies_log(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    numeric_columns = present(log_df, ["depth_md", *SENSORS, "facies"])

    def build_summary() -> DataFrame:
        n_rows, n_wells = log_df.agg(F.count("*"), F.count_distinct("well")).first()
        stats_df = describe(
            unpivot_columns(log_df, numeric_columns, "column_name"),
            ["column_name"],
            n_rows,
        )
        return with_empty_groups(stats_df, "column_name", numeric_columns).select(
            "column_name",
            "n_values",
            "n_null",
            percent("n_null", "n_rows").alias("null_pct"),
            *DISTRIBUTION_COLUMNS,
            "skewness",
            F.lit(n_wells).cast("long").alias("n_wells"),
        )

    table_builders = {
        "summary": build_summary,
        "class_balance": lambda: class_distribution(log_df, "facies_name"),
        "sensor_histograms": lambda: _sensor_histograms(log_df),
        "box_stats": lambda: _box_stats(log_df),
        "strongest_pairs": lambda: strongest_pairs(
            outputs.write("correlations", _sensor_correlations(log_df))
        ),
        "class_sample": lambda: class_sample(log_df),
        "largest_well": lambda: largest_well(log_df, present(log_df, PLOT_SENSORS)),
    }
    return outputs.write_all(table_builders)["summary"]


def write_lithology_profile(outputs: OutputFolder, log_df: DataFrame) -> DataFrame:
    """Write the profile tables for a labelled log and return summary statistics per measurement column."""
    measurement_columns = present(log_df, MEASUREMENT_COLUMNS)
    n_rows = log_df.count()

    def build_summary() -> DataFrame:
        stats_df = describe_with_outliers(
            unpivot_columns(log_df, measurement_columns, "column_name"),
            ["column_name"],
            n_rows,
        )
        return (
            with_empty_groups(stats_df, "column_name", measurement_columns)
            .withColumn("outlier_pct", percent("n_outliers", "n_rows"))
            .select(
                "column_name",
                "n_null",
                *DISTRIBUTION_COLUMNS,
                "low_fence",
                "high_fence",
                "n_outliers",
                "outlier_pct",
            )
            .withColumn(
                "flagged",
                F.coalesce(F.col("outlier_pct") > OUTLIER_FLAG_PCT, F.lit(False)),
            )
        )

    def build_gr_box_stats() -> DataFrame:
        stats_df = describe_with_outliers(
            _get_gr_by_class(log_df), ["lithology"], n_rows
        ).select("lithology", *_BOX_PLOT_COLUMNS)
        return with_rank(stats_df, F.asc_nulls_last("median"), "lithology")

    table_builders = {
        "summary": build_summary,
        "columns": lambda: profile_columns(log_df),
        "class_balance": lambda: class_distribution(log_df, "lithology"),
        "correlations": lambda: _compute_reading_correlations(log_df),
        "class_histograms": lambda: _compute_class_histograms(log_df),
        "gr_box_stats": build_gr_box_stats,
    }
    return outputs.write_all(table_builders)["summary"]


def lithology_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the training log before classification, flagging measurement columns with more than 1% outliers."""
    return write_lithology_profile(
        OutputFolder(spark, output_dir), _read_lithology_log(spark, data_dir)
    )
