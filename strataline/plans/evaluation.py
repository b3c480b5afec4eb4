"""Evaluate and ensemble stored predictions from earlier experiments. Duplicate score rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.operators.metrics import (
    QUALITY_TARGET,
    class_report,
    build_confusion_matrix,
    curve_coverage,
    rank_models,
    metrics_with_auc,
    one_vs_rest_auc,
    regression_metrics,
    roc_curves,
)
from strataline.operators.scores import (
    VERSION_COLUMNS,
    join_class_actuals,
    join_forecast_actuals,
    get_latest_versions,
    mean_forecast,
    soft_vote,
    with_identity_line,
)
from strataline.sources.incremental import UpsertTable
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import materialize, new_scratch_path
from strataline.sources.tables import read_table
from strataline.sources.wells import read_labelled_log, write_forecast_submission

RESULTS_SCHEMA = (
    "model string, sample_id bigint, result_set int, predicted string, "
    "probs array<struct<lithology: string, p: double>>"
)


def _read_class_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "class_scores"), read_labelled_log(
        spark, data_dir
    )


def _read_forecast_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecast_scores"), read_table(
        spark, data_dir, "train_windows"
    )


def merge_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert result sets into the `results` table. A later set replaces all rows for the models it contains.

    Result sets that were already applied are skipped, so the job is resumable and idempotent.
    """
    columns = ["model", "sample_id", "result_set", "predicted", "probs"]
    scores_df = read_table(spark, data_dir, "class_scores", columns).select(columns)
    results_table = UpsertTable(
        OutputFolder(spark, output_dir), "results", RESULTS_SCHEMA, ["model"]
    )
    pending_ids = [
        set_id
        for (set_id,) in scores_df.select("result_set").distinct().collect()
        if not results_table.has(set_id)
    ]
    # Stage the pending result sets in a single scan so that each upsert reads only its own partition.
    staging_path = new_scratch_path(spark)
    scores_df.filter(
        F.col("result_set").isin(pending_ids)
    ).distinct().write.partitionBy("result_set").parquet(staging_path)
    staged_df = spark.read.schema(scores_df.schema).parquet(staging_path)
    for set_id in sorted(pending_ids):
        results_table.upsert(set_id, staged_df.filter(F.col("result_set") == set_id))
    return results_table.read().drop("probs")


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest version of each classifier by macro-F1 and flag whether it meets the 0.75 target."""
    scores_df, log_df = _read_class_tables(spark, data_dir)
    predictions_df = materialize(
        join_class_actuals(get_latest_versions(scores_df), log_df, with_probs=True)
    )
    metrics_df = metrics_with_auc(predictions_df, ["model", "result_set"])
    return rank_models(metrics_df, "f1_macro").withColumn(
        "meets_target", F.col("f1_macro") >= QUALITY_TARGET
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per rock class to show where each model version underperforms."""
    return class_report(
        join_class_actuals(*_read_class_tables(spark, data_dir)), VERSION_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rock class confusion matrix for each model version, including zero-count cells."""
    return build_confusion_matrix(
        join_class_actuals(*_read_class_tables(spark, data_dir)), VERSION_COLUMNS
    )


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class and model version, along with its macro average."""
    return one_vs_rest_auc(
        materialize(
            join_class_actuals(*_read_class_tables(spark, data_dir), with_probs=True)
        ),
        VERSION_COLUMNS,
    )


def roc_curve_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ROC curve points for choosing each rock class's alert threshold.

    Each curve uses only labelled samples that have predicted probabilities. Also writes `curve_coverage`, which
    reports per model version the number of samples without probabilities and, if there is no curve, the reason.
    """
    scores_df, log_df = _read_class_tables(spark, data_dir)
    predictions_df = materialize(join_class_actuals(scores_df, log_df, with_probs=True))
    coverage_df = (
        scores_df.select(*VERSION_COLUMNS)
        .distinct()
        .join(
            curve_coverage(predictions_df, VERSION_COLUMNS),
            list(VERSION_COLUMNS),
            "left",
        )
    )
    no_curve_reason = F.when(
        F.col("n_used").isNull(), "no labelled predictions"
    ).otherwise(F.col("no_curve"))
    OutputFolder(spark, output_dir).report(
        "curve_coverage", coverage_df.withColumn("no_curve", no_curve_reason).fillna(0)
    )
    return roc_curves(predictions_df, VERSION_COLUMNS)


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest version of each forecaster by R2 and flag whether it exceeds the 0.75 target."""
    scores_df, windows_df = _read_forecast_tables(spark, data_dir)
    metrics_df = regression_metrics(
        join_forecast_actuals(get_latest_versions(scores_df), windows_df),
        ["model", "result_set"],
    )
    return rank_models(metrics_df, "r2").withColumn(
        "meets_target", F.coalesce(F.col("r2") > QUALITY_TARGET, F.lit(False))
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to their window's ID and actual value, and add the endpoints of the identity line (y = x)."""
    predictions_df = with_identity_line(
        join_forecast_actuals(*_read_forecast_tables(spark, data_dir))
    )
    return predictions_df.select(
        *VERSION_COLUMNS,
        "row_id",
        "geology_id",
        "actual",
        "prediction",
        "line_low",
        "line_high",
    )


def blend_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one class per sample by soft voting over the stored probabilities of each model's latest version."""
    return soft_vote(get_latest_versions(read_table(spark, data_dir, "class_scores")))


def blend_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the stored forecasts of each model's latest version per window, and write them as a `submission`."""
    scores_df, windows_df = _read_forecast_tables(spark, data_dir)
    blended_df = materialize(mean_forecast(get_latest_versions(scores_df), windows_df))
    write_forecast_submission(OutputFolder(spark, output_dir), blended_df)
    return blended_df
