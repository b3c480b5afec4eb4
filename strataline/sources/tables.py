"""Read and validate input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from strataline.functions.numeric import quoted
from strataline.sources.storage import (
    exists,
    find_latest_committed_version,
    require_path,
)

CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> DataFrame:
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        suffix = f" and {len(missing) - 10} more" if len(missing) > 10 else ""
        raise ValueError(
            f"{table_name} lacks the columns {', '.join(missing[:10])}{suffix}"
        )
    return df


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header, inferring the schema from all records and converting NaN to null."""
    df = spark.read.options(
        **CSV_OPTIONS, inferSchema=True, multiLine=True, enforceSchema=False
    ).csv(require_path(spark, path))
    columns = [
        (quoted(field.name), isinstance(field.dataType, DoubleType))
        for field in df.schema
    ]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if is_double else name
            for name, is_double in columns
        )
    )


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of `name.parquet`, falling back to the latest committed job output of that name, or None."""
    path = f"{data_dir}/{name}.parquet"
    return (
        path
        if exists(spark, path)
        else find_latest_committed_version(spark, f"{data_dir}/{name}")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a table and validate its required columns.

    Uses the Parquet path from `find_table`, falling back to `name.csv` with lowercased column names.
    """
    csv_path = f"{data_dir}/{name}.csv"
    if parquet_path := find_table(spark, data_dir, name):
        df = spark.read.parquet(parquet_path)
    elif exists(spark, csv_path):
        df = read_csv(spark, csv_path)
        df = df.toDF(*(column.lower() for column in df.columns))
    else:
        raise FileNotFoundError(f"Input table {name} not found in {data_dir}")
    return require_columns(df, required_columns, name)


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash that changes when a table's files are added, removed or rewritten. No data columns are read."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    hashes_df = (
        read_table(spark, data_dir, name).select(file_hash.alias("file")).distinct()
    )
    return str(hashes_df.agg(F.bit_xor("file")).first()[0])


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as names, settings or fitted parameters.

    Converting through Arrow gives Spark an accurate size estimate.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
