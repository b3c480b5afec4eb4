"""Version selection, ground-truth joins and ensembling for the stored scores of earlier experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataline.functions.numeric import is_finite
from strataline.layout import TARGET_POSITION, position_column
from strataline.operators.joins import join_summary
from strataline.operators.metrics import max_prob_per_class
from strataline.operators.windows import filter_with_target
from strataline.sources.storage import materialize

VERSION_COLUMNS = ["result_set", "model"]
TIE_TOLERANCE = 1e-9


def get_latest_versions(scores: DataFrame) -> DataFrame:
    """Return the rows with the highest `result_set` for each model."""
    latest_versions = materialize(
        scores.groupBy("model").agg(F.max("result_set").alias("result_set"))
    )
    return join_summary(scores, latest_versions, VERSION_COLUMNS, "left_semi")


def join_class_actuals(
    scores: DataFrame, lithology_log: DataFrame, with_probs: bool = False
) -> DataFrame:
    """Join each distinct prediction to its sample's `actual` class, dropping rows where either is null."""
    predictions = scores.select(
        *VERSION_COLUMNS, "sample_id", "predicted", *(["probs"] if with_probs else [])
    )
    actuals = lithology_log.select(
        "sample_id", F.col("lithology").alias("actual")
    ).filter(F.col("actual").isNotNull())
    return (
        predictions.filter(F.col("predicted").isNotNull())
        .distinct()
        .join(actuals, "sample_id")
    )


def _finite_forecasts(scores: DataFrame) -> DataFrame:
    return (
        scores.filter(is_finite("prediction"))
        .select(*VERSION_COLUMNS, "row_id", "prediction")
        .distinct()
    )


def join_forecast_actuals(scores: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each distinct forecast to its window's id and `actual` target, keeping rows where both values are finite."""
    actual = F.col(position_column(TARGET_POSITION)).alias("actual")
    actuals = filter_with_target(windows).select("row_id", "geology_id", actual)
    return _finite_forecasts(scores).join(actuals, "row_id")


def with_identity_line(pairs: DataFrame) -> DataFrame:
    """Add the endpoints of each model version's identity line: its minimum and maximum actual value."""
    pairs = materialize(pairs)
    bounds = pairs.groupBy(*VERSION_COLUMNS).agg(
        F.min("actual").alias("line_low"), F.max("actual").alias("line_high")
    )
    return join_summary(pairs, materialize(bounds), VERSION_COLUMNS)


def soft_vote(scores: DataFrame) -> DataFrame:
    """Pick each sample's class by highest mean probability over the models with probabilities. Break ties by name."""
    sample_window = Window.partitionBy("sample_id")
    mean_prob = F.col("mean")
    # A sample has one row per model, so after deduplication a single shuffle by sample serves every step.
    member_probs = (
        scores.select("model", "sample_id", "probs")
        .filter(F.col("probs").isNotNull())
        .distinct()
    )
    return (
        member_probs.repartition("sample_id")
        .select(
            "sample_id",
            F.posexplode(max_prob_per_class("probs")).alias("place", "entry"),
        )
        .groupBy("sample_id", F.col("entry.lithology").alias("lithology"))
        .agg(
            F.sum("entry.p").alias("total"),
            F.count_if(F.col("place") == 0).alias("first_entries"),
        )
        .withColumn("n_members", F.sum("first_entries").over(sample_window).cast("int"))
        .withColumn("mean", F.col("total") / F.col("n_members"))
        .withColumn(
            "is_top", F.max(mean_prob).over(sample_window) - mean_prob <= TIE_TOLERANCE
        )
        .filter("is_top")
        .groupBy("sample_id", "n_members")
        .agg(
            F.min("lithology").alias("predicted"),
            F.min_by(mean_prob, "lithology").alias("confidence"),
        )
    )


def mean_forecast(scores: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the unweighted mean of each window's finite forecasts."""
    means = (
        _finite_forecasts(scores)
        .groupBy("row_id")
        .agg(
            F.count("*").cast("int").alias("n_members"),
            F.avg("prediction").alias("prediction"),
        )
    )
    return windows.select("row_id", "geology_id").join(means, "row_id")
