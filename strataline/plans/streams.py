"""Streaming jobs. Rerun a job with the same `output_dir` to resume after a stop or to ingest new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataline.models.store import load_model
from strataline.operators.windows import summarize_generated
from strataline.plans.classifiers import save_main_classifier
from strataline.sources.outputs import OutputFolder
from strataline.sources.wells import read_labelled_log
from strataline.streaming.arrivals import (
    HORIZON_SCHEMA,
    SAMPLE_SCHEMA,
    read_table_stream,
)
from strataline.streaming.horizons import ingest_lines, refresh_windows
from strataline.streaming.samples import classify_stream, update_daily_profile


def stream_horizon_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest horizon points as they arrive, store the deduplicated lines, and maintain a running summary per well."""
    outputs = OutputFolder(spark, output_dir)
    return ingest_lines(
        read_table_stream(outputs, data_dir, "horizon_points", HORIZON_SCHEMA), outputs
    )


def stream_window_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the `build_windows` result as points arrive, recomputing only the wells that changed."""
    outputs = OutputFolder(spark, output_dir)
    lines_stream = read_table_stream(
        outputs, data_dir, "horizon_points", HORIZON_SCHEMA
    )
    return summarize_generated(refresh_windows(lines_stream, outputs))


def stream_daily_sensor_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor incoming samples for sensor failures with daily counts, nulls and statistics per basin and reading."""
    outputs = OutputFolder(spark, output_dir)
    return update_daily_profile(
        read_table_stream(outputs, data_dir, "lithology_log", SAMPLE_SCHEMA), outputs
    )


def stream_lithology_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Classify test samples as they arrive, using a saved model and its feature preprocessing.

    If `model_path` is not given, the main random forest is trained and saved once, and resumed runs reuse it.
    """
    outputs = OutputFolder(spark, output_dir)
    resolved_model_path = (
        model_path
        or outputs.finished("model")
        or save_main_classifier(outputs, read_labelled_log(spark, data_dir))
    )
    samples_stream = read_table_stream(
        outputs, data_dir, "lithology_test", SAMPLE_SCHEMA
    )
    return classify_stream(
        samples_stream, load_model(spark, resolved_model_path), outputs
    )
