"""Jobs that ingest and inspect delivered folder trees. `data_dir` is the tree's root, or holds it packed as a table."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.functions.arrays import count_non_null
from strataline.functions.hashing import SEED
from strataline.layout import LAYOUT
from strataline.operators.ordering import with_row_index
from strataline.operators.series import AXES, to_points
from strataline.operators.windows import get_target, unpack
from strataline.plans.horizons import publish_windows
from strataline.sources import csv_files
from strataline.sources.delivery import (
    build_file_catalog,
    list_delivery,
    read_delivery,
    read_delivery_heads,
    read_named_files,
)
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import materialize
from strataline.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Default locations of the horizon files, well logs and window files within a delivery.
HORIZON_FOLDER = "data/train_raw"
LOG_FOLDER = "data/logs"
WINDOW_FOLDER = "data/windows"

_QUARANTINE_COLUMNS = ["file_path", "record_no", "record", "fault"]
_WINDOW_SUMMARY_SCHEMA = (
    "file_name string, start_idx bigint, n_points int, geology_id string, "
    "mean_past double, std_past double, target double"
)


def _quarantine(
    files: DataFrame, records: DataFrame, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Return the invalid records, plus one row with a null `record_no` for each file that produced no records."""
    invalid_records = records.filter(F.col("fault").isNotNull()).select(
        _QUARANTINE_COLUMNS
    )
    return invalid_records.unionByName(
        csv_files.find_invalid_files(files, required_cols), allowMissingColumns=True
    )


def _is_malformed() -> Column:
    return F.col("fault").isNotNull().alias("malformed")


def _with_row_ids(records: DataFrame) -> DataFrame:
    """Materialize the parsed records and add a `row_id` in file and record order. Downstream splits depend on it."""
    return with_row_index(materialize(records), ["file_path", "record_no"], "row_id")


def _parse_horizons(files: DataFrame) -> DataFrame:
    """Parse and materialize the records. Only rejected ones keep their raw text and path, which dominate row size."""
    records = csv_files.parse_horizon_records(files)
    is_rejected = F.col("status") != "ok"
    quarantine_cols = (
        F.when(is_rejected, F.col(name)).alias(name) for name in ("file_path", "record")
    )
    return materialize(
        records.select(
            "file_name", "record_no", *AXES, "status", "fault", *quarantine_cols
        )
    )


def _write_horizon_records(
    outputs: OutputFolder, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Write `horizon_points` and `horizon_quarantine`, and return the former."""
    line_no = F.col("record_no").alias("line_no")
    valid_df = records.filter(F.col("status") == "ok").select(
        "file_name", line_no, *AXES
    )
    rejection_reason = F.coalesce(
        "fault", F.when(F.col("status") == "missing", "missing value")
    )
    quarantine_df = _quarantine(
        files,
        records.withColumn("fault", rejection_reason),
        csv_files.HORIZON_FIELD_TYPES,
    )
    tables = {
        "horizon_points": lambda: valid_df,
        "horizon_quarantine": lambda: quarantine_df,
    }
    return outputs.write_all(tables)["horizon_points"]


def ingest_horizon_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = HORIZON_FOLDER,
) -> DataFrame:
    """Read a folder of per-well horizon files into one typed table, with each record's status.

    Complete points are written to `horizon_points`. Other records and invalid files go to `horizon_quarantine`.
    """
    files = read_delivery(spark, data_dir, folder, recursive=False)
    records = _parse_horizons(files)
    _write_horizon_records(OutputFolder(spark, output_dir), files, records)
    return records.select("file_name", "record_no", *AXES, "status")


def folder_to_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = HORIZON_FOLDER,
    seed: int = SEED,
) -> DataFrame:
    """Run `ingest_horizon_files` and `build_windows` end to end, from a delivered folder to the wide window file."""
    outputs = OutputFolder(spark, output_dir)
    files = read_delivery(spark, data_dir, folder, recursive=False)
    if files.isEmpty():
        log.warning("%s/%s holds no CSV files; nothing was written", data_dir, folder)
        return create_small_df(spark, [], _WINDOW_SUMMARY_SCHEMA)

    def ingest_points() -> DataFrame:
        return to_points(_write_horizon_records(outputs, files, _parse_horizons(files)))

    return publish_windows(outputs, ingest_points, seed)


def ingest_facies_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = LOG_FOLDER,
) -> DataFrame:
    """Load well-log files with differing headers into one table, matching column names case-insensitively.

    Well-formed records are written to `facies_log`. Malformed records and invalid files go to `facies_quarantine`.
    """
    files = read_delivery(spark, data_dir, folder)
    records = _with_row_ids(
        csv_files.parse_typed_records(
            files, csv_files.FACIES_FIELD_TYPES, ignore_case=True
        )
    )
    tables = {
        "facies_log": lambda: records.filter(F.col("fault").isNull()).select(
            "row_id", *csv_files.FACIES_FIELD_TYPES
        ),
        "facies_quarantine": lambda: _quarantine(files, records),
    }
    OutputFolder(spark, output_dir).write_all(tables)
    return records.select(
        "file_path", "record_no", *csv_files.FACIES_FIELD_TYPES, _is_malformed()
    )


def ingest_window_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = WINDOW_FOLDER,
) -> DataFrame:
    """Load delivered window files into the forecasting jobs' input tables, matching positions by header name.

    Files with future positions go to `train_windows`, the others to `test_windows`, and malformed records and
    invalid files to `window_quarantine`. Returns each record's id, non-null value count and target.
    """
    files = read_delivery(spark, data_dir, folder)
    records = _with_row_ids(csv_files.parse_window_records(files))
    valid_df = records.filter(F.col("fault").isNull())
    tables = {
        "train_windows": lambda: unpack(valid_df.filter("has_future")),
        "test_windows": lambda: unpack(
            valid_df.filter(~F.col("has_future")), LAYOUT.past
        ),
        "window_quarantine": lambda: _quarantine(files, records),
    }
    OutputFolder(spark, output_dir).write_all(tables)
    n_values = count_non_null("values").alias("n_values")
    return records.select(
        "file_path",
        "record_no",
        "geology_id",
        n_values,
        get_target("values"),
        _is_malformed(),
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a delivery's files and sizes, flagging CSV files, training files and a two-file preview of each folder."""
    return build_file_catalog(list_delivery(spark, data_dir))


def text_column_discovery(
    spark: SparkSession, data_dir: str, head: int = 5
) -> DataFrame:
    """Scan the first `head` records of every CSV file for text columns, to locate a delivery's label columns."""
    return csv_files.find_text_columns(
        read_delivery_heads(spark, data_dir, head + 1), head
    )


def csv_schema_inference(
    spark: SparkSession, data_dir: str, files: list[str] | None = None
) -> DataFrame:
    """Infer the shape and column types of every CSV file, or only the named `files`, using all records."""
    selected_files = (
        read_named_files(spark, data_dir, files)
        if files
        else read_delivery(spark, data_dir)
    )
    return csv_files.infer_column_types(selected_files)


def header_positions(
    spark: SparkSession, data_dir: str, folder: str = WINDOW_FOLDER
) -> DataFrame:
    """Identify the id, past (in numeric order), future and target columns of each window file."""
    return csv_files.infer_header_roles(read_delivery_heads(spark, data_dir, 1, folder))
