"""Read delivered files on the executors: in full, in record-aligned splits, or only their first records.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, and cannot stop after a few records.
Every file in a delivery must be accounted for, so tasks open the files directly.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.operators.partitions import task_count
from strataline.sources.file_systems import FolderSpec
from strataline.sources.storage import materialize

PIECE_BYTES = 8 * 2**20
# Minimum and maximum bytes per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = (2**20, 128 * 2**20)
FILE_PREFIX_BYTES = 2**14
# Initial read size for a file's head. Each subsequent read doubles the total bytes read.
HEAD_BYTES = 2**12
_LOOKAHEAD_BYTES = 2**16

# Match the remainder of a quoted field, and text up to an unterminated quoted field, respectively.
# An opening quote is only recognized at the start of a field.
_QUOTE_END_PATTERN = rb'(?:[^"]++|"")*+"'
_BALANCED_QUOTES_PATTERN = (
    rb'(?:(?<![^,\n])"' + _QUOTE_END_PATTERN + rb'|[^"]++|(?<=[^,\n])")*+'
)
# Matches one record through its line terminator, skipping leading empty lines. Fails on an unterminated quoted field.
_RECORD_PATTERN = (
    rb'(?:\r?\n)*+(?:(?<![^,\n])"'
    + _QUOTE_END_PATTERN
    + rb'|[^"\n]++|(?<=[^,\n])")++\n'
)


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    n_bytes = (
        ranges.agg(F.sum(F.col("stop") - F.col("start") + FILE_PREFIX_BYTES)).first()[0]
        or 0
    )
    return ranges.repartition(
        task_count(ranges, n_bytes, *TASK_BYTES), "file_path", "start"
    )


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line start at or after `offset`, capped at `limit`."""
    while 0 < offset < limit:
        if (
            newline_index := file.read_at(
                min(_LOOKAHEAD_BYTES, limit - offset), offset - 1
            ).find(b"\n")
        ) >= 0:
            return offset + newline_index
        offset += _LOOKAHEAD_BYTES
    return min(offset, limit)


def _ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    return (
        re.fullmatch(
            (_QUOTE_END_PATTERN if starts_in_quotes else b"")
            + _BALANCED_QUOTES_PATTERN,
            lines,
        )
        is None
    )


def _merge_ranges(ranges: pa.Table) -> pa.Table:
    """Propagate the quote state through a file's ranges and merge those whose boundary is inside a quoted field."""
    rows = ranges.sort_by("start").to_pylist()
    starts = []
    in_quotes = False
    for row in rows:
        if not in_quotes:
            starts.append(row["start"])
        in_quotes = row["ends_in_quotes"][in_quotes]
    paths = [rows[0]["file_path"]] * len(starts)
    stops = [*starts[1:], rows[-1]["stop"]]
    return pa.table({"file_path": paths, "start": starts, "stop": stops})


def compute_record_ranges(files_df: DataFrame, root: str) -> DataFrame:
    """Split large CSV files into record-aligned byte ranges, returned as `file_path`, `start` and `stop`.

    A task cannot know whether its split starts inside a quoted field, so it computes the final quote state for both cases.
    """
    folder = FolderSpec.of(files_df.sparkSession, root)
    split_bytes = PIECE_BYTES

    def scan_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = folder.connect()
        root_path = folder.top
        for row in (row for batch in batches for row in batch.to_pylist()):
            start, stop, lines = row["start"], row["stop"], b""
            try:
                with file_system.open_input_file(root_path + row["file_path"]) as file:
                    if (start := _find_line_start(file, start, stop)) == stop:
                        continue
                    stop = _find_line_start(file, stop, file.size())
                    lines = file.read_at(stop - start, start).removeprefix(
                        b"" if start else codecs.BOM_UTF8
                    )
            except (FileNotFoundError, PermissionError):
                pass
            end_states = [
                _ends_in_quotes(lines, starts_in_quotes)
                for starts_in_quotes in (False, True)
            ]
            yield pa.RecordBatch.from_pylist(
                [{**row, "start": start, "stop": stop, "ends_in_quotes": end_states}]
            )

    size = F.col("size_bytes")
    schema = "file_path string, start long, stop long"
    splits_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_bytes)))
    )
    splits_df = splits_df.select(
        "file_path", "start", F.least(F.col("start") + split_bytes, size).alias("stop")
    )
    scanned_df = _repartition_ranges(splits_df).mapInArrow(
        scan_quotes, f"{schema}, ends_in_quotes array<boolean>"
    )
    return materialize(
        scanned_df.groupBy("file_path").applyInArrow(_merge_ranges, schema)
    )


def read_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """Add each byte range's content as `text`, or null on invalid UTF-8, a missing file or a permission error.

    Other storage errors fail the task so that Spark retries it.
    """
    folder = FolderSpec.of(ranges.sparkSession, root)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = folder.connect()
        root_path = folder.top
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                try:
                    with file_system.open_input_file(
                        root_path + row["file_path"]
                    ) as file:
                        # Include the preceding newline so that a later range is not mistaken for the start of a file.
                        start = max(row["start"] - 1, 0)
                        text = file.read_at(row["stop"] - start, start).decode()
                except (FileNotFoundError, PermissionError, UnicodeDecodeError):
                    text = None
                yield batch.slice(index, 1).append_column(
                    "text", pa.array([text], pa.string())
                )

    return _repartition_ranges(ranges).mapInArrow(
        read_partition,
        ranges.withColumn("text", F.lit(None).cast("string")).schema.toNullable(),
    )


def read_head(
    file: pa.NativeFile, n_records: int, initial_bytes: int = HEAD_BYTES
) -> bytes:
    """Return the first `n_records` records of a CSV file.

    Reads at most `initial_bytes` or twice the size of those records, whichever is larger.
    """
    records_pattern = re.compile(b"(?:%b){%d}+" % (_RECORD_PATTERN, n_records))
    head = b""
    while (
        read_size := min(max(len(head), initial_bytes), file.size() - len(head))
    ) > 0:
        if not (chunk := file.read_at(read_size, len(head))):
            break
        head += chunk
        if match := records_pattern.match(
            without_bom := head.removeprefix(codecs.BOM_UTF8)
        ):
            return head[: len(head) - len(without_bom) + match.end()]
    return head


def read_heads(files_df: DataFrame, root: str, n_records: int) -> DataFrame:
    """Return each `file_path` with the `text` of its first `n_records` records, including the header.

    `text` is null in the same cases as in `read_ranges`.
    """
    folder = FolderSpec.of(files_df.sparkSession, root)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = folder.connect()
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            try:
                with file_system.open_input_file(folder.top + path) as file:
                    text = read_head(file, n_records).decode()
            except (FileNotFoundError, PermissionError, UnicodeDecodeError):
                text = None
            yield pa.record_batch(
                {"file_path": [path], "text": pa.array([text], pa.string())}
            )

    head_ranges = files_df.select(
        "file_path",
        F.lit(0).alias("start"),
        F.least("size_bytes", F.lit(HEAD_BYTES)).alias("stop"),
    )
    return _repartition_ranges(head_ranges).mapInArrow(
        read_partition, "file_path string, text string"
    )
