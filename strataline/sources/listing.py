"""Paginated recursive file listing that never holds a folder's full listing in memory.

Hidden and empty files are included. Locally mounted trees are listed on the executors, one level per job. Other storage
uses Hadoop's paginated iterator, for which object stores return thousands of keys per request regardless of nesting.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.operators.partitions import task_count
from strataline.session import map_concurrently
from strataline.sources.file_systems import LOCAL_FILE_SYSTEM, FolderSpec
from strataline.sources.storage import (
    resolve_hadoop_path,
    materialize,
    qualify_path,
    new_scratch_path,
)
from strataline.sources.tables import create_small_df

LISTING_PAGE_SIZE = 20_000
# Minimum and maximum number of folders to list, and of files to stat, per task.
FOLDERS_PER_TASK = (8, 1_000)
FILES_PER_TASK = (2_000, 100_000)

_FILE_SCHEMA = "file_path string, size_bytes long"
_ENTRY_SCHEMA = "file_path string, is_folder boolean"


def _paginate(entries: Iterator[tuple]) -> Iterator[list[tuple]]:
    while page := list(islice(entries, LISTING_PAGE_SIZE)):
        yield page


def iter_entry_batches(root: str, folders: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of locally mounted folders in batches. Only names are read; a file path yields itself."""

    def iter_entries() -> Iterator[tuple[str, bool]]:
        for path in folders:
            try:
                with os.scandir(root + path) as dir_entries:
                    yield from (
                        (entry.path[len(root) :], entry.is_dir())
                        for entry in dir_entries
                    )
            except NotADirectoryError:
                yield path, False

    return (
        pa.record_batch(list(zip(*page)), ["file_path", "is_folder"])
        for page in _paginate(iter_entries())
    )


def _list_local_files(
    spark: SparkSession, folder: FolderSpec, paths: Sequence[str]
) -> DataFrame:
    """List a locally mounted tree breadth-first.

    Each folder is scanned by a single task. File size lookups are the bottleneck, so they are spread across all tasks.
    """

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_entry_batches(
            folder.top,
            (path for batch in batches for path in batch["file_path"].to_pylist()),
        )

    def get_file_sizes(paths: pa.Array) -> pa.Array:
        file_infos = folder.connect().get_file_info(
            [folder.top + path for path in paths.to_pylist()]
        )
        return pa.array(
            [info.size if info.is_file else None for info in file_infos], pa.int64()
        )

    folders_df = create_small_df(spark, [(path, True) for path in paths], _ENTRY_SCHEMA)
    files_by_level = []
    while n_folders := folders_df.count():
        repartitioned_df = folders_df.repartition(
            task_count(folders_df, n_folders, *FOLDERS_PER_TASK), "file_path"
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(list_children, _ENTRY_SCHEMA)
        )
        folders_df = entries_df.filter("is_folder")
        files_by_level.append(entries_df.filter("NOT is_folder"))
    files_df = reduce(DataFrame.union, files_by_level)
    files_df = files_df.repartition(
        task_count(files_df, files_df.count(), *FILES_PER_TASK), "file_path"
    )
    sizes_df = files_df.select(
        "file_path",
        F.arrow_udf(get_file_sizes, "long")("file_path").alias("size_bytes"),
    )
    return materialize(sizes_df).filter(F.col("size_bytes").isNotNull())


def list_hadoop_files(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Implement `list_files` for any Hadoop file system, staging each page in shared storage as it arrives."""
    root_prefix = qualify_path(spark, root).rstrip("/") + "/"
    staging_dir = new_scratch_path(spark)

    def iter_files(path: str) -> Iterator[tuple[str, int]]:
        file_system, hadoop_path = resolve_hadoop_path(spark, root_prefix + path)
        statuses = file_system.listFiles(hadoop_path, True)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString().removeprefix(root_prefix), status.getLen()

    def stage_listing(path_index: int) -> None:
        for page_index, page in enumerate(_paginate(iter_files(paths[path_index]))):
            create_small_df(spark, page, _FILE_SCHEMA).coalesce(1).write.parquet(
                f"{staging_dir}/{path_index}-{page_index}"
            )

    create_small_df(spark, [], _FILE_SCHEMA).write.parquet(staging_dir)
    map_concurrently(spark, stage_listing, range(len(paths)))
    return spark.read.schema(_FILE_SCHEMA).parquet(
        staging_dir, recursiveFileLookup=True
    )


def list_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Recursively list the given files and folders, returning `file_path` (relative to `root`) and `size_bytes`."""
    folder = FolderSpec.of(spark, root)
    return (
        _list_local_files(spark, folder, paths)
        if folder.kind == LOCAL_FILE_SYSTEM
        else list_hadoop_files(spark, root, paths)
    )
