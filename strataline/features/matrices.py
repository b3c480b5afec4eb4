"""Feature matrices over the union of train and test, tagged by `dataset`. Preprocessing is fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.features.lithology import LithologyFeatures
from strataline.features.statistics import RobustScaler
from strataline.features.windows import WindowFeatures, with_raw_features
from strataline.layout import LAYOUT
from strataline.operators.partitions import MIN_TASK_WINDOWS, repartition_if_small
from strataline.operators.windows import pack_windows
from strataline.sources.storage import materialize


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test tables with a `dataset` column. Train-only columns are null for test rows."""
    train_df = train_df.withColumn("dataset", F.lit("train"))
    test_df = test_df.withColumn("dataset", F.lit("test"))
    return train_df.unionByName(test_df, allowMissingColumns=True)


def dataset(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("dataset") == name)


def _with_scaled_features(df: DataFrame, n_features: int, n_rows: int) -> DataFrame:
    scaler = RobustScaler.fit(dataset(df, "train"), n_features, n_rows)
    return df.withColumn("scaled_features", scaler.apply("features"))


def build_lithology_matrices(
    train_df: DataFrame, test_df: DataFrame
) -> tuple[DataFrame, LithologyFeatures]:
    """Return the combined train and test logs with `features` and `scaled_features`, and the fitted preprocessor."""
    n_rows = train_df.count()
    preprocessor = LithologyFeatures.fit(train_df, n_rows)
    combined_df = repartition_if_small(
        union_train_test(train_df, test_df), "sample_id", n_rows
    )
    features_df = materialize(
        preprocessor.apply(combined_df).drop(*preprocessor.readings)
    )
    return (
        _with_scaled_features(features_df, len(preprocessor.names), n_rows),
        preprocessor,
    )


def build_window_matrices(
    train_df: DataFrame, test_df: DataFrame
) -> tuple[DataFrame, WindowFeatures]:
    """Return the combined train and test windows with `features` and `scaled_features`, and the fitted preprocessor."""
    n_rows = train_df.count()
    combined_df = union_train_test(
        pack_windows(train_df, LAYOUT.past),
        pack_windows(test_df, LAYOUT.past).drop("target"),
    )
    windows_df = materialize(
        with_raw_features(
            repartition_if_small(combined_df, "row_id", n_rows, MIN_TASK_WINDOWS)
        )
    )
    preprocessor = WindowFeatures.fit(dataset(windows_df, "train"), n_rows)
    return (
        _with_scaled_features(
            preprocessor.apply(windows_df), len(preprocessor.names), n_rows
        ),
        preprocessor,
    )
