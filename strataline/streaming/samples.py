"""Streaming profiling and classification of log samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.features.encoding import UNKNOWN_CATEGORY
from strataline.models.experiments import RockClassifier
from strataline.operators.profile import unpivot_columns
from strataline.sources.incremental import AppendTable, UpsertTable
from strataline.sources.outputs import OutputFolder
from strataline.streaming.arrivals import run_available_now

MONITORED_READINGS = ("gr", "rt", "nphi", "rhob", "dt", "pe")
SECONDS_PER_DAY = 86_400

PROFILE_SCHEMA = (
    "log_day date, basin string, reading string, n_rows bigint, n_null bigint, "
    "mean double, std double, min_value double, max_value double"
)
PREDICTION_SCHEMA = "sample_id bigint, well string, predicted string, confidence double"


def update_daily_profile(samples: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Upsert and return `daily_profile` by UTC day, basin and reading. Samples with no timestamp go to `untimed`."""
    keys = ["log_day", "basin", "reading"]
    profile = UpsertTable(outputs, "daily_profile", PROFILE_SCHEMA, keys, in_order=True)
    has_timestamp = F.col("logged_at").isNotNull()
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("logged_at") / SECONDS_PER_DAY).cast("int")
    )
    dated_samples = samples.filter(has_timestamp).withColumns(
        {"log_day": utc_day, "basin": F.coalesce("basin", F.lit(UNKNOWN_CATEGORY))}
    )
    daily_stats = (
        unpivot_columns(
            dated_samples, MONITORED_READINGS, "reading", ["log_day", "basin"]
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )

    def upsert_profile(batch_df: DataFrame, batch_id: int) -> None:
        profile.upsert(batch_id, batch_df)

    run_available_now(
        outputs,
        profile=daily_stats.writeStream.outputMode("update").foreachBatch(
            upsert_profile
        ),
        untimed=samples.filter(~has_timestamp)
        .writeStream.format("parquet")
        .option("path", f"{outputs.root}/untimed"),
    )
    return profile.read()


def classify_stream(
    samples: DataFrame, classifier: RockClassifier, outputs: OutputFolder
) -> DataFrame:
    """Append each sample's predicted class to `predictions` exactly once, and return the table."""
    predictions = AppendTable(outputs, "predictions", PREDICTION_SCHEMA)

    def append_predictions(batch_df: DataFrame, batch_id: int) -> None:
        predictions.append(batch_id, classifier.predict(batch_df))

    run_available_now(
        outputs, scoring=samples.writeStream.foreachBatch(append_predictions)
    )
    return predictions.read()
