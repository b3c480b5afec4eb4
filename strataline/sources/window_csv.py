"""The wide CSV exchange format for windows: an ID, one column per position, and extra copies of the future values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.functions.hashing import hash_to_fraction
from strataline.functions.numeric import quoted
from strataline.layout import LAYOUT, WindowLayout
from strataline.operators.partitions import task_count
from strataline.sources.storage import require_path
from strataline.sources.tables import CSV_OPTIONS

WINDOWS_PER_FILE = (100, 10_000)
# A window is about 60 KB of text, mostly repeated future values, which gzip compresses very well.
MOST_PLAIN_WINDOWS = 10_000
# `monotonically_increasing_id` stores the row number within each partition in the lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def get_value_columns(layout: WindowLayout = LAYOUT) -> list[str]:
    """Return the column names that follow `geology_id` in the header."""
    realization_cols = (
        f"r_{realization}_pos_{position}"
        for realization in range(1, layout.realizations)
        for position in layout.future
    )
    return [*map(str, layout.positions), *realization_cols]


def _escape_csv_field(text: Column) -> Column:
    escaped = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\s]'), escaped).otherwise(F.coalesce(text, F.lit("")))


def partition_for_csv_export(
    windows_df: DataFrame, n_windows: int, random_key: Column, *tie_breakers: str
) -> DataFrame:
    """Range-partition and sort windows by a random key so that each partition produces a moderately sized CSV file.

    File size is limited because quoted line breaks make the files unsplittable. The key is uniformly distributed,
    so partition boundaries are known in advance and no sampling pass is needed.
    """
    n_files = task_count(windows_df, n_windows, *WINDOWS_PER_FILE)
    partition_id = F.least(
        F.floor(hash_to_fraction(random_key) * n_files), F.lit(n_files - 1)
    ).cast("int")
    return windows_df.repartitionById(n_files, partition_id).sortWithinPartitions(
        random_key, *tie_breakers
    )


def write_window_csv(
    windows_df: DataFrame,
    path: str,
    layout: WindowLayout = LAYOUT,
    compression: str = "none",
) -> None:
    """Write packed windows in their existing order, with a header in every file.

    Lines are built by string concatenation: each number is formatted once and the future values are repeated as text.
    This is several times faster than passing thousands of columns through the CSV writer.
    """
    comma = F.lit(",")
    future_values = F.slice("texts", layout.index(1) + 1, len(layout.future))
    line = F.concat(
        _escape_csv_field(F.col("geology_id")),
        comma,
        F.array_join("texts", ",", ""),
        F.repeat(
            F.concat(comma, F.array_join(future_values, ",", "")),
            layout.realizations - 1,
        ),
    )
    header = ",".join(["geology_id", *get_value_columns(layout)]) + "\n"
    header_prefix = F.when(
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0, header
    ).otherwise("")
    lines_df = windows_df.withColumn(
        "texts", F.col("values").cast("array<string>")
    ).select(F.concat(header_prefix, line))
    lines_df.write.option("maxRecordsPerFile", 0).option(
        "zlib.compress.level", "FOUR"
    ).text(path, compression)


def export_shuffled(
    windows_df: DataFrame, path: str, random_key: Column, *tie_breakers: str
) -> None:
    """Write windows ordered by a random key, using gzip if there are more than `MOST_PLAIN_WINDOWS`."""
    n_windows = windows_df.count()
    compression = "gzip" if n_windows > MOST_PLAIN_WINDOWS else "none"
    write_window_csv(
        partition_for_csv_export(windows_df, n_windows, random_key, *tie_breakers),
        path,
        compression=compression,
    )


def read_window_csv(
    spark: SparkSession, path: str, layout: WindowLayout = LAYOUT
) -> DataFrame:
    """Read windows in the exchange format, failing if a file's header does not match the expected schema."""
    schema = ", ".join(
        [
            "geology_id string",
            *(f"{quoted(name)} double" for name in get_value_columns(layout)),
        ]
    )
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(require_path(spark, path))
