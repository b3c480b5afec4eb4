"""Bulk parsing and schema inference for CSV files, each with its own header. Input is the chunks from `delivery`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.functions import csv_text
from strataline.functions.arrays import literal_array
from strataline.layout import LAYOUT, TARGET_POSITION, WindowLayout
from strataline.sources.delivery import path_basename

# Schemas (header name to type) of the horizon and facies files.
HORIZON_FIELD_TYPES = {"VS_APPROX_adjusted": "double", "HORIZON_Z_adjusted": "double"}
FACIES_FIELD_TYPES = {
    "well": "string",
    "depth_md": "double",
    "gr": "double",
    "rhob": "double",
    "nphi": "double",
    "dtc": "double",
    "ild_log10": "double",
    "pe": "double",
    "facies": "bigint",
    "facies_name": "string",
}


def _parse_header() -> Column:
    return csv_text.fields(F.col("header_record"))


def _split_into_records(
    chunks_df: DataFrame, split_func: Callable[[Column], Column] = csv_text.records
) -> DataFrame:
    return chunks_df.select(
        "file_path",
        "first_record",
        _parse_header().alias("header"),
        split_func(F.col("text")).alias("records"),
    )


def _explode_records(split_df: DataFrame) -> DataFrame:
    """Explode to one row per record, with its parsed `fields`. The header is record 0."""
    return (
        split_df.select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .withColumn("record_no", F.col("first_record") + F.col("record_no"))
        .withColumn("fields", csv_text.fields(F.col("record")))
        .drop("records", "first_record")
    )


def _explode_data_records(split_df: DataFrame) -> DataFrame:
    return _explode_records(split_df).filter(F.col("record_no") > 0)


def _malformed_reason(has_cast_error: Column) -> Column:
    return F.when(F.size("fields") != F.col("width"), "wrong number of fields").when(
        has_cast_error, "not a number"
    )


def parse_typed_records(
    chunks_df: DataFrame, field_types: Mapping[str, str], ignore_case: bool = False
) -> DataFrame:
    """Return one row per data record, with the requested columns matched by header name, cast and named in lowercase.

    For a malformed record, `fault` holds the reason and all values are null. A column missing from a file is also
    null, and `has_columns` is false for that file.
    """
    header = (
        F.transform("header", lambda name: F.lower(name))
        if ignore_case
        else F.col("header")
    )
    field_indices = F.array(
        *((F.array_position(header, name) - 1).cast("int") for name in field_types)
    )
    indexed_df = (
        _split_into_records(chunks_df)
        .withColumns({"places": field_indices, "width": F.size("header")})
        .drop("header")
    )
    raw_cols = {
        name.lower(): F.get("fields", F.col("places")[index])
        for index, name in enumerate(field_types)
    }
    typed_cols = {
        name: csv_text.TYPE_CONVERTERS[dtype](raw_cols[name])
        for name, dtype in zip(raw_cols, field_types.values())
    }
    has_cast_error = reduce(
        or_,
        (
            F.col(name).isNull() & ~csv_text.is_missing(field)
            for name, field in raw_cols.items()
        ),
    )
    return (
        _explode_data_records(indexed_df)
        .withColumns(typed_cols)
        .withColumn("fault", _malformed_reason(has_cast_error))
        .withColumns(
            {name: F.when(F.col("fault").isNull(), F.col(name)) for name in raw_cols}
        )
        .select(
            "file_path",
            "record_no",
            *raw_cols,
            "fault",
            "record",
            (F.array_min("places") >= 0).alias("has_columns"),
        )
    )


def parse_horizon_records(chunks_df: DataFrame) -> DataFrame:
    """Parse the files that have both coordinate columns. Each record gets a `status`: ok, missing or malformed."""
    has_null_coordinate = reduce(
        or_, (F.col(name.lower()).isNull() for name in HORIZON_FIELD_TYPES)
    )
    status = (
        F.when(F.col("fault").isNotNull(), "malformed")
        .when(has_null_coordinate, "missing")
        .otherwise("ok")
    )
    records_df = (
        parse_typed_records(chunks_df, HORIZON_FIELD_TYPES)
        .filter("has_columns")
        .drop("has_columns")
    )
    return records_df.withColumns(
        {"file_name": path_basename("file_path"), "status": status}
    )


def find_invalid_files(
    chunks_df: DataFrame, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Return files that are unreadable, empty, lack a required column or have no records. `fault` holds the reason."""
    missing_cols = F.array_except(
        literal_array(required_cols, "string"), _parse_header()
    )
    error_reason = (
        F.when(F.col("text").isNull(), "unreadable file")
        .when(F.col("header_record").isNull(), "empty file")
        .when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("no column "), F.array_join(missing_cols, ", ")),
        )
        .when(~F.col("has_records"), "no records")
    )
    return (
        chunks_df.filter("is_first")
        .select("file_path", error_reason.alias("fault"))
        .filter(F.col("fault").isNotNull())
    )


def _parse_position(name: Column) -> Column:
    """Parse a header name as a signed position. The `_x` suffix marks the supplied side of a merged file."""
    return F.when(
        name.rlike(r"\A-?[0-9]{1,9}(?:_x)?\z"),
        F.substring_index(name, "_", 1).cast("int"),
    )


def parse_window_records(
    chunks_df: DataFrame, layout: WindowLayout = LAYOUT
) -> DataFrame:
    """Parse window files like `parse_typed_records`, but with all positions in a single `values` array.

    `has_future` distinguishes training files from files to be forecast.
    """

    def index_of(array_col: str, value: Column | str) -> Column:
        return (F.array_position(array_col, value) - 1).cast("int")

    positions = F.sequence(F.lit(layout.positions[0]), F.lit(layout.positions[-1]))
    file_metadata_cols = {
        "places": F.transform(
            positions, lambda position: index_of("positions", position)
        ),
        "id_place": index_of("header", "geology_id"),
        "has_future": F.coalesce(F.array_max("positions") > 0, F.lit(False)),
        "width": F.size("header"),
    }
    indexed_df = (
        _split_into_records(chunks_df)
        .withColumn("positions", F.transform("header", _parse_position))
        .withColumns(file_metadata_cols)
    )
    cast_error_flags = F.zip_with(
        "values",
        "raw",
        lambda value, field: value.isNull() & ~csv_text.is_missing(field),
    )
    error_reason = F.when(F.array_max("places") < 0, "no position columns").otherwise(
        _malformed_reason(F.array_contains(cast_error_flags, True))
    )
    window_cols = {
        "geology_id": csv_text.as_text(F.get("fields", F.col("id_place"))),
        "values": F.col("values"),
    }
    return (
        _explode_data_records(indexed_df.drop("header", "positions"))
        .withColumn("raw", F.transform("places", lambda index: F.get("fields", index)))
        .withColumn("values", F.transform("raw", csv_text.as_number))
        .withColumn("fault", error_reason)
        .withColumns(
            {
                name: F.when(F.col("fault").isNull(), column)
                for name, column in window_cols.items()
            }
        )
        .select("file_path", "record_no", *window_cols, "fault", "record", "has_future")
    )


def _explode_fields(split_df: DataFrame) -> DataFrame:
    """Explode to one row per record and header column. Extra fields are ignored and missing fields are null."""
    return (
        _explode_records(split_df)
        .select(
            "file_path",
            "record_no",
            "fields",
            F.posexplode_outer("header").alias("place", "column_name"),
        )
        .filter(F.col("place").isNotNull())
        .select(
            "file_path",
            "record_no",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.get("fields", F.col("place")).alias("field"),
        )
    )


def _is_text(field: Column) -> Column:
    return ~csv_text.is_missing(field) & csv_text.as_number(field).isNull()


def infer_column_types(chunks_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all its records, and count the records and missing values per column."""
    field = F.col("field")
    is_data_record = F.col("record_no") > 0
    n_records = F.count_if(is_data_record)
    inferred_type = (
        F.when((n_records == 0) | F.bool_or(is_data_record & _is_text(field)), "string")
        .when(
            F.count_if(is_data_record & csv_text.as_integer(field).isNotNull())
            == n_records,
            "bigint",
        )
        .otherwise("double")
    )
    return (
        _explode_fields(_split_into_records(chunks_df))
        .groupBy("file_path", "column_no", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            n_records.alias("n_records"),
            F.count_if(is_data_record & csv_text.is_missing(field)).alias("n_missing"),
        )
    )


def find_text_columns(chunks_df: DataFrame, max_records: int = 5) -> DataFrame:
    """Find candidate label columns: those with text in a file's first `max_records` records and no "id" in the name."""
    field = F.col("field")
    record_no = F.col("record_no")
    heads_df = _split_into_records(
        chunks_df.filter(F.col("first_record") <= max_records),
        partial(csv_text.first_records, count=max_records + 1),
    )
    sample_value = F.max(F.when(record_no == 1, csv_text.as_text(field)))
    return (
        _explode_fields(heads_df)
        .filter(
            record_no.between(1, max_records) & ~F.lower("column_name").contains("id")
        )
        .groupBy("file_path", "column_no", "column_name")
        .agg(
            sample_value.alias("sample_value"),
            F.bool_or(_is_text(field)).alias("has_text"),
        )
        .filter("has_text")
        .drop("has_text")
    )


def infer_header_roles(
    chunks_df: DataFrame, target_position: int = TARGET_POSITION
) -> DataFrame:
    """Parse window file headers as signed positions, number the past ones as features and select each file's target.

    Each header is a single array, so it is sorted within its row and no shuffle is needed.
    """

    def build_column_metadata(name: Column, index: Column) -> Column:
        position = _parse_position(name)
        role = (
            F.when(position <= 0, "past")
            .when(position > 0, "future")
            .when(name == "geology_id", "id")
        )
        return F.struct(
            (~role.eqNullSafe("past")).alias("after_past"),
            position.alias("pos"),
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            role.otherwise("other").alias("column_role"),
        )

    def find_first_column_no(predicate: Callable[[Column], Column]) -> Column:
        return F.get(F.filter("columns", lambda column: predicate(column["pos"])), 0)[
            "column_no"
        ]

    target_column_no = F.coalesce(
        find_first_column_no(lambda pos: pos == target_position),
        find_first_column_no(lambda pos: pos > 0),
    )
    return (
        chunks_df.filter("is_first")
        .select(
            "file_path",
            F.transform(_parse_header(), build_column_metadata).alias("columns"),
        )
        .withColumn("target_no", target_column_no)
        .select(
            "file_path",
            "target_no",
            F.posexplode(F.sort_array("columns")).alias("place", "column"),
        )
        .select(
            "file_path",
            *(
                F.col("column")[name].alias(name)
                for name in ("column_no", "column_name", "pos", "column_role")
            ),
            F.when(~F.col("column.after_past"), F.col("place") + 1).alias("feature_no"),
            F.col("column.column_no").eqNullSafe(F.col("target_no")).alias("is_target"),
        )
    )
