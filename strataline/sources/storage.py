"""Shared storage utilities: Hadoop file system operations, scratch folders and reliable checkpoints."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers: cluster settings with session overrides applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def create_marker(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Add a `_SUCCESS` marker to a folder produced by multiple writes, as Spark does for a single write."""
    create_marker(spark, f"{folder}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in children(spark, folder)
        if re.fullmatch(r"v[0-9]{4,}", name)
    )


def find_latest_committed_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version (`v0001`, `v0002`, ...) with a `_SUCCESS` marker, or None."""
    newest_first = (
        f"{folder}/v{version:04d}"
        for version in reversed(_list_version_numbers(spark, folder))
    )
    return next(
        (path for path in newest_first if has_success_marker(spark, path)), None
    )


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    return f"{folder}/v{max(_list_version_numbers(spark, folder), default=0) + 1:04d}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else `_checkpoints` in the session's warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        checkpoint_dir = qualify_path(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        )
        if checkpoint_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/strataline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def release(rows: DataFrame) -> None:
    """Free a computed DataFrame's cache and shuffle files without waiting for garbage collection."""
    rdd = rows.rdd
    # Force the lineage to be resolved, since Spark only cleans dependencies that it has already traversed.
    rdd.getNumPartitions()
    rows.unpersist()
    rdd.cleanShuffleDependencies()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint a shuffle-heavy DataFrame, then free its cache and shuffle files."""
    checkpointed_df = materialize(rows)
    release(rows)
    return checkpointed_df
