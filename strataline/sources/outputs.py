"""Versioned storage for job outputs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from strataline.session import map_concurrently
from strataline.sources.storage import (
    create_marker,
    exists,
    find_latest_committed_version,
    get_next_version_path,
    new_scratch_path,
)
from strataline.sources.tables import CSV_OPTIONS

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20


class OutputFolder:
    """The named outputs of a job, each stored as `<root>/<name>/v<number>`.

    Every write creates a new version, and reads use the latest version with a `_SUCCESS` marker.
    A rerun therefore replaces an output atomically, partial writes are ignored, and nothing is ever
    deleted. If no root is given, outputs go to a new folder under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def subfolder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.root}/{name}")

    def finished(self, name: str) -> str | None:
        """Return the path of the output's latest committed version, or None if there is none."""
        return find_latest_committed_version(self.spark, f"{self.root}/{name}")

    def path(self, name: str) -> str:
        path = self.finished(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds no finished output named {name}"
            )
        return path

    def new_path(self, name: str) -> str:
        path = get_next_version_path(self.spark, f"{self.root}/{name}")
        log.info("Writing %s", path)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        path = self.new_path(name)
        df.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Like `write`, but also log the row count and the first rows for the user to review."""
        written_df = self.write(name, df)
        if log.isEnabledFor(logging.INFO):
            preview = (
                written_df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False)
            )
            log.info("%s has %d rows:\n%s", name, written_df.count(), preview)
        return written_df

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the output table, building and writing it only if no committed version exists."""
        return self.read(name) if self.finished(name) else self.write(name, build())

    def write_if_stale(
        self, name: str, source_fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like `write_once`, but rebuild the table unless it was built with the same `source_fingerprint`."""
        marker = f"_FROM_{hashlib.sha256(source_fingerprint.encode()).hexdigest()[:32]}"
        if (path := self.finished(name)) and exists(self.spark, f"{path}/{marker}"):
            return self.read(name)
        written_df = self.write(name, build())
        create_marker(self.spark, f"{self.path(name)}/{marker}")
        return written_df

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, written_dfs))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write `df` as UTF-8 CSV with a header and return the path."""
        path = self.new_path(name)
        df.write.options(
            **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
        return path
