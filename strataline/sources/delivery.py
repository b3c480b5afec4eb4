"""Read a delivery's directory tree as a DataFrame of its files, or of chunks of its CSV files.

A chunk's `text` holds complete records, or is null if the file is unreadable. `first_record` is the index of the
chunk's first record, where the header is 0. `file_path`, `header_record` and `has_records` describe the whole file.
Every file has exactly one chunk with `is_first` set, and most files fit in a single chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strataline.functions import csv_text
from strataline.sources import folders
from strataline.sources.listing import list_files
from strataline.sources.storage import materialize, require_path
from strataline.sources.tables import find_table, read_table

PACKED_TABLE = "dataset_files"
NUM_PREVIEW_FILES = 2


def path_basename(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def path_dirname(path: Column | str) -> Column:
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_csv() -> Column:
    return F.col("file_path").endswith(".csv")


def _is_packed(spark: SparkSession, root: str) -> bool:
    return find_table(spark, root, PACKED_TABLE) is not None


def _list_stored_files(spark: SparkSession, root: str, *paths: str) -> DataFrame:
    for path in paths:
        require_path(spark, f"{root}/{path}")
    return list_files(spark, root, paths)


def _to_single_chunks(files_df: DataFrame) -> DataFrame:
    text = F.col("text")
    return files_df.select(
        "file_path",
        text,
        F.lit(0).cast("long").alias("first_record"),
        csv_text.header_record(text).alias("header_record"),
        (F.size(csv_text.first_records(text, 2)) > 1).alias("has_records"),
        F.lit(True).alias("is_first"),
    )


def _read_large_file_chunks(files_df: DataFrame, root: str) -> DataFrame:
    """Read files in chunks, numbering records by prefix sum. One unreadable chunk makes its whole file unreadable."""
    text = F.col("text")
    n_records = F.col("n_records")
    chunk_stats_cols = {
        "n_records": F.array_size(csv_text.records(text)),
        "first": csv_text.header_record(text),
    }
    chunk_stats_df = (
        folders.read_ranges(folders.compute_record_ranges(files_df, root), root)
        .withColumns(chunk_stats_cols)
        .drop("text")
    )
    file_window = Window.partitionBy("file_path")
    is_readable = F.bool_and(n_records.isNotNull()).over(file_window)
    header = F.min_by("first", F.when(n_records > 0, F.col("start"))).over(file_window)
    numbered_df = chunk_stats_df.withColumns(
        {
            "first_record": F.sum(n_records).over(file_window.orderBy("start"))
            - n_records,
            "header_record": F.when(is_readable, header),
            "has_records": F.sum(n_records).over(file_window) > 1,
            "is_first": F.row_number().over(file_window.orderBy("start")) == 1,
            "is_readable": is_readable,
        }
    )
    chunks_df = folders.read_ranges(
        materialize(
            numbered_df.filter("is_first OR is_readable").drop(*chunk_stats_cols)
        ),
        root,
    )
    return chunks_df.withColumn("text", F.when(F.col("is_readable"), text)).drop(
        "start", "stop", "is_readable"
    )


def _read_file_chunks(files_df: DataFrame, root: str) -> DataFrame:
    is_large = F.col("size_bytes") > folders.PIECE_BYTES
    small_file_ranges_df = files_df.filter(~is_large).select(
        "file_path", F.lit(0).alias("start"), F.col("size_bytes").alias("stop")
    )
    chunks_df = _to_single_chunks(folders.read_ranges(small_file_ranges_df, root))
    large_files_df = files_df.filter(is_large)
    return (
        chunks_df
        if large_files_df.isEmpty()
        else chunks_df.unionByName(_read_large_file_chunks(large_files_df, root))
    )


def read_delivery(
    spark: SparkSession, root: str, folder: str = "", recursive: bool = True
) -> DataFrame:
    """Read all CSV files in a delivery folder as chunks, regardless of file name or size.

    `root` is the delivery's root directory in storage. If the delivery is packed into the `dataset_files` table
    to avoid the small files problem, it is read from that table instead.
    """
    file_filter = (
        is_csv() if recursive else is_csv() & (path_dirname("file_path") == folder)
    )
    if not _is_packed(spark, root):
        return _read_file_chunks(
            _list_stored_files(spark, root, folder).filter(file_filter), root
        )
    files_df = read_table(spark, root, PACKED_TABLE, ["file_path", "file_text"]).filter(
        file_filter
    )
    files_df = (
        files_df.filter(F.col("file_path").startswith(f"{folder}/"))
        if folder
        else files_df
    )
    return _to_single_chunks(
        files_df.select("file_path", F.col("file_text").alias("text"))
    )


def read_delivery_heads(
    spark: SparkSession, root: str, n_records: int, folder: str = ""
) -> DataFrame:
    """Recursively read one chunk per CSV file, containing at least its first `n_records` records including the header.

    Files in storage are not read past that point, so their remaining content does not affect the result.
    """
    if _is_packed(spark, root):
        return read_delivery(spark, root, folder)
    return _to_single_chunks(
        folders.read_heads(
            _list_stored_files(spark, root, folder).filter(is_csv()), root, n_records
        )
    )


def read_named_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read individual files from storage as chunks, like `read_delivery`. Every path must exist."""
    return _read_file_chunks(_list_stored_files(spark, root, *paths), root)


def list_delivery(spark: SparkSession, root: str) -> DataFrame:
    """List the `file_path` and `size_bytes` of every file. Files in storage are not opened."""
    if not _is_packed(spark, root):
        return _list_stored_files(spark, root, "")
    files_df = read_table(spark, root, PACKED_TABLE, ["file_path", "file_text"])
    return files_df.select(
        "file_path", F.octet_length("file_text").cast("long").alias("size_bytes")
    )


def build_file_catalog(listing_df: DataFrame) -> DataFrame:
    """Split paths into folder and file name, and flag CSV files, training files and each folder's preview files."""
    files_df = listing_df.select(
        "file_path",
        path_dirname("file_path").alias("folder"),
        path_basename("file_path").alias("file_name"),
        "size_bytes",
        (F.col("size_bytes") / 2**20).alias("size_mib"),
        is_csv().alias("is_csv"),
        (path_basename("file_path") == "train.csv").alias("is_train"),
    )
    # Filtering on the row number lets each task keep only its local top N, so a huge folder is never shuffled in full.
    preview_df = (
        files_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("folder").orderBy("file_name")),
        )
        .filter(F.col("place") <= NUM_PREVIEW_FILES)
        .select("file_path", F.lit(True).alias("in_preview"))
    )
    return files_df.join(preview_df, "file_path", "left").fillna(False, ["in_preview"])
