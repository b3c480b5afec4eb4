"""Parquet file stream sources and helpers for running streaming queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strataline.layout import CATEGORICAL_COLUMNS, MEASUREMENT_COLUMNS
from strataline.session import map_concurrently
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import is_folder
from strataline.sources.tables import find_table

HORIZON_SCHEMA = "file_name string, line_no bigint, vs_approx_adjusted double, horizon_z_adjusted double, picked_at timestamp"
SAMPLE_SCHEMA = ", ".join(
    [
        "sample_id bigint, well string",
        *(f"{name} string" for name in CATEGORICAL_COLUMNS),
        *(f"{name} double" for name in MEASUREMENT_COLUMNS),
        "logged_at timestamp",
    ]
)
N_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_table_stream(
    outputs: OutputFolder, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Stream a Parquet table in multiple micro-batches.

    A folder is streamed in place, so later runs pick up newly arrived files. A single-file table is
    replayed from a copy that is split into several files, preserving the rows and their order.
    """
    spark = outputs.spark
    path = find_table(spark, data_dir, table_name)
    if path is None:
        raise FileNotFoundError(f"Input table {table_name} not found in {data_dir}")
    if not is_folder(spark, path):
        staging_name = f"arriving_{table_name}"
        if not outputs.finished(staging_name):
            df = spark.read.schema(schema).parquet(path)
            rows_per_file = max(1, math.ceil(df.count() / N_BATCHES))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                outputs.new_path(staging_name)
            )
        path = outputs.path(staging_name)
    n_files = spark.read.format("binaryFile").load(path).count()
    files_per_batch = min(max(1, math.ceil(n_files / N_BATCHES)), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_available_now(outputs: OutputFolder, **queries: DataStreamWriter) -> None:
    """Run the named queries concurrently until all available data is processed, each with its own checkpoint."""

    def run_query(name: str) -> None:
        writer = queries[name].option(
            "checkpointLocation", f"{outputs.root}/checkpoints/{name}"
        )
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    map_concurrently(outputs.spark, run_query, queries)
