"""Readers with column validation for the horizon, window and log tables, and writers for submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.layout import LABEL_COLUMN, LAYOUT, position_columns
from strataline.operators.series import AXES, to_points
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import read_table


def read_horizon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "horizon_points", ["file_name", "line_no", *AXES]
    )


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the horizon lines and return their valid points."""
    return to_points(read_horizon_lines(spark, data_dir))


def read_windows(
    spark: SparkSession, data_dir: str, table_name: str, positions: range = LAYOUT.past
) -> DataFrame:
    """Read a table of input windows, requiring its ID and position columns."""
    return read_table(
        spark,
        data_dir,
        table_name,
        ["row_id", "geology_id", *position_columns(positions)],
    )


def read_labelled_log(
    spark: SparkSession,
    data_dir: str,
    label_col: str = LABEL_COLUMN,
    key_col: str = "sample_id",
) -> DataFrame:
    """Read the training log, requiring its key and label columns. Rows with a null label are kept."""
    return read_table(spark, data_dir, "lithology_log", [key_col, label_col])


def read_log_with_label(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read the training log with `label_col` cast to string and renamed to `LABEL_COLUMN`, replacing the default label."""
    log_df = read_labelled_log(spark, data_dir, label_col).withColumn(
        LABEL_COLUMN, F.col(label_col).cast("string")
    )
    return log_df if label_col == LABEL_COLUMN else log_df.drop(label_col)


def read_test_log(
    spark: SparkSession, data_dir: str, input_cols: list[str]
) -> DataFrame:
    """Read the log to classify, requiring its key and feature input columns."""
    return read_table(spark, data_dir, "lithology_test", ["sample_id", *input_cols])


def write_forecast_submission(
    outputs: OutputFolder, forecasts_df: DataFrame, prediction_col: str = "prediction"
) -> None:
    outputs.write_csv(
        "submission",
        forecasts_df.select("geology_id", F.col(prediction_col).alias("PREDICTION")),
    )


def write_label_submission(outputs: OutputFolder, labels_df: DataFrame) -> None:
    outputs.write_csv(
        "submission",
        labels_df.select("id", F.col("lithology").alias("LITHOLOGY")).orderBy("id"),
    )
