"""Read text tables and apply decisions computed on narrow rows back to the full documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.functions.numeric import as_column
from strataline.operators.joins import fits_broadcast
from strataline.operators.partitions import task_count
from strataline.sources.storage import materialize, get_file_size
from strataline.sources.tables import read_table

# Broadcast size threshold for tables with wide rows.
BROADCAST_BYTES = 32 * 2**20

LEAST_TASK_BYTES = 2**20
SMALL_FILE_BYTES = 64 * 2**20

# Spark's default batch sizes assume narrow rows. With documents, each task would hold several buffers of tens of MB.
TEXT_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Apply the `TEXT_BATCH_CONFIG` settings that are not already set on the session. They do not affect results."""
    for key, value in TEXT_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_texts(
    spark: SparkSession, data_dir: str, name: str, required: list[str]
) -> DataFrame:
    """Read a text table in small batches.

    Text is expensive to process per byte, so a single small file is repartitioned across the cores.
    """
    configure_small_batches(spark)
    df = read_table(spark, data_dir, name, required)
    files = df.inputFiles()
    if (
        len(files) == 1
        and LEAST_TASK_BYTES
        < (size := get_file_size(spark, files[0]))
        <= SMALL_FILE_BYTES
    ):
        return df.repartition(task_count(df, size, LEAST_TASK_BYTES, math.inf))
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents", ["doc_id", "text"])


def is_broadcastable(rows: DataFrame, row_bytes: Column) -> bool:
    """Return whether the total size of a materialized table is at most `BROADCAST_BYTES`."""
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def row_key(docs: DataFrame) -> Column:
    """Return a key that identifies a row even if `doc_id` is null or duplicated. Only identical rows share a key."""
    hash_inputs = [
        expr
        for column in map(as_column, docs.columns)
        for expr in (column.cast("string"), column.isNull())
    ]
    return F.struct("doc_id", F.xxhash64(*hash_inputs).alias("content")).alias(
        "row_key"
    )


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, copies_expr: Column
) -> DataFrame:
    """Emit the requested number of copies of each document, preserving all columns regardless of their names.

    `decisions` has one row per row of `docs`, identified by `row_key`. `copies_expr` aggregates the decisions for a
    key into its number of copies, which may be zero.
    """
    input_count = F.col("present")
    output_count = F.col("copies")
    counts = decisions.groupBy("row_key").agg(
        F.count("*").alias("present"), copies_expr.alias("copies")
    )
    changes = materialize(counts.filter(input_count != output_count))
    rows = docs.select(row_key(docs), F.struct("*").alias("row"))
    rows = rows.join(
        F.broadcast(changes) if fits_broadcast(changes) else changes, "row_key", "left"
    )
    rows = rows.fillna(1, ["present", "copies"]).filter(output_count > 0)
    if not changes.filter((input_count > 1) & (output_count > 0)).isEmpty():
        rows = rows.filter(input_count == 1).unionByName(
            rows.filter(input_count > 1).dropDuplicates(["row_key"])
        )
    return rows.select("row", F.explode(F.sequence(F.lit(1), output_count))).select(
        "row.*"
    )
