"""Build feature tables. Statistics are fitted on the training table only and applied to both train and test."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.features.encoding import (
    UNSEEN_CATEGORY_CODE,
    CategoryEncoder,
    build_class_code_table,
    code_column,
    unseen_categories,
)
from strataline.features.lithology import (
    PetrophysicalFeatures,
    get_feature_input_columns,
)
from strataline.features.matrices import (
    dataset,
    build_lithology_matrices,
    union_train_test,
    build_window_matrices,
)
from strataline.features.statistics import MedianImputer, RobustScaler
from strataline.functions.arrays import unpack_array_exprs
from strataline.functions.numeric import finite_number
from strataline.layout import CATEGORICAL_COLUMNS, MEASUREMENT_COLUMNS, SENSORS
from strataline.operators.joins import join_summary
from strataline.operators.logs import depth_trends, layers
from strataline.operators.profile import present
from strataline.session import map_concurrently, run_concurrently
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import read_table
from strataline.sources.wells import read_labelled_log, read_test_log, read_windows


def _alias_columns(columns: list[Column], names: list[str]) -> list[Column]:
    return [column.alias(name) for column, name in zip(columns, names, strict=True)]


def prepare_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build regression features from past positions and their statistics, with median imputation and robust scaling."""
    train_df = read_windows(spark, data_dir, "train_windows")
    test_df = read_windows(spark, data_dir, "test_windows")
    features_df, _ = build_window_matrices(train_df, test_df)
    return features_df.select(
        "dataset", "row_id", "geology_id", "features", "scaled_features", "target"
    )


def prepare_lithology_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive, impute, encode and scale classification features for the train and test logs.

    Writes `features`, `scaled_features` and the test log's `unseen_categories`. Returns the scaled features.
    """
    outputs = OutputFolder(spark, output_dir)
    train_df = read_table(spark, data_dir, "lithology_log", ["sample_id"])
    features_df, preprocessor = build_lithology_matrices(
        train_df, read_test_log(spark, data_dir, get_feature_input_columns(train_df))
    )

    def write_matrix(matrix_name: str) -> DataFrame:
        return outputs.write(
            matrix_name,
            features_df.selectExpr(
                "dataset",
                "sample_id",
                *unpack_array_exprs(matrix_name, preprocessor.names),
            ),
        )

    def report_unseen_categories() -> None:
        outputs.report(
            "unseen_categories",
            unseen_categories(dataset(features_df, "test"), preprocessor.categories),
        )

    scaled_df, *_ = run_concurrently(
        spark,
        partial(write_matrix, "scaled_features"),
        partial(write_matrix, "features"),
        report_unseen_categories,
    )
    return scaled_df


def petrophysical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shale index, log resistivity, cross-plot terms and acoustic impedance from the measurements."""
    log_df = read_table(spark, data_dir, "lithology_log")
    return log_df.select(
        "sample_id", *PetrophysicalFeatures.fit(log_df, log_df.count()).columns
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measurements in the train and test logs with the training medians, and count missing values per row."""
    train_df = read_table(spark, data_dir, "lithology_log")
    column_names = present(train_df, MEASUREMENT_COLUMNS)
    measurements = [finite_number(name) for name in column_names]
    test_df = read_test_log(spark, data_dir, column_names)
    imputed_columns = MedianImputer.fit_each(
        train_df, measurements, train_df.count()
    ).apply_each(measurements)
    n_missing = sum(
        (measurement.isNull().cast("int") for measurement in measurements), F.lit(0)
    ).alias("n_missing")
    return union_train_test(train_df, test_df).select(
        "dataset",
        "sample_id",
        *_alias_columns(imputed_columns, column_names),
        n_missing,
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each sensor on its median and divide by its interquartile range, both of which are robust to outliers."""
    log_df = read_table(spark, data_dir, "facies_log")
    sensor_names = present(log_df, SENSORS)
    sensor_columns = [finite_number(name) for name in sensor_names]
    return log_df.select(
        "row_id",
        *_alias_columns(
            RobustScaler.fit_each(log_df, sensor_columns, log_df.count()).apply_each(
                sensor_columns
            ),
            sensor_names,
        ),
    )


def categorical_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Label-encode the categorical columns of the train and test logs, and write `unseen_categories`.

    Encoders are fitted on the training log. An unseen category is encoded as -1, or fails the job if `strict` is set.
    """
    train_df = read_table(spark, data_dir, "lithology_log")
    categorical_columns = present(train_df, CATEGORICAL_COLUMNS)
    combined_df = union_train_test(
        train_df, read_test_log(spark, data_dir, categorical_columns)
    )
    for encoder in map_concurrently(
        spark, lambda column: CategoryEncoder.fit(train_df, column), categorical_columns
    ):
        combined_df = encoder.apply(combined_df, strict)
    OutputFolder(spark, output_dir).report(
        "unseen_categories",
        unseen_categories(dataset(combined_df, "test"), categorical_columns),
    )
    code_columns = [code_column(column) for column in categorical_columns]
    return combined_df.select(
        "dataset",
        "sample_id",
        *code_columns,
        F.array_contains(F.array(*code_columns), UNSEEN_CATEGORY_CODE).alias(
            "has_unseen"
        ),
    )


def class_codes_and_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each labelled sample its class code and balanced class weight, and write the `class_codes` table."""
    labels_df = read_labelled_log(spark, data_dir).select("sample_id", "lithology")
    class_codes_df = OutputFolder(spark, output_dir).report(
        "class_codes", build_class_code_table(labels_df, "lithology")
    )
    return join_summary(labels_df, class_codes_df, ["lithology"]).select(
        "sample_id", "lithology", "class_code", "weight"
    )


def gr_depth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gamma ray difference, gradient and rolling mean for each well in depth order.

    The difference and gradient indicate bed boundaries, and the rolling mean smooths noise.
    """
    return depth_trends(read_table(spark, data_dir, "facies_log"), "gr")


def well_layers(
    spark: SparkSession,
    data_dir: str,
    label: str = "lithology",
    table: str = "lithology_log",
) -> DataFrame:
    """Group each well's consecutive samples of the same class into rock layers.

    Override `label` and `table` to use predicted classes.
    """
    return layers(
        read_table(spark, data_dir, table, ["sample_id", "well", "depth_md", label]),
        label,
    )
