"""Table and column profiling.

Statistics are computed on long-format tables, with one row per reading and a `value` column, so that a single
aggregation handles any number of columns and any grouping.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from strataline.functions.arrays import literal_array
from strataline.functions.numeric import (
    as_column,
    finite,
    finite_number,
    percent,
    quoted,
    varies,
)
from strataline.layout import ID_COLUMNS, TARGET_COLUMNS
from strataline.operators.joins import join_summary
from strataline.operators.ordering import global_window, with_row_index, with_rank
from strataline.operators.quantiles import QUARTILES, exact_quantiles
from strataline.sources.storage import materialize
from strataline.sources.tables import create_small_df

FENCE_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
IMBALANCE_LIMIT = 3
SKETCH_BITS = 15

# The `describe` output columns included in every report.
DISTRIBUTION_COLUMNS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist as columns in `df`."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def column_role(field: StructField) -> str:
    """Classify a column as id or target by case-insensitive name, otherwise as numeric, time or categorical by type."""
    if field.name.lower() in ID_COLUMNS:
        return "id"
    if field.name.lower() in TARGET_COLUMNS:
        return "target"
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return (
        "time"
        if isinstance(field.dataType, (TimestampType, TimestampNTZType, DateType))
        else "categorical"
    )


def select_by_role(df: DataFrame, *roles: str) -> DataFrame:
    return df.select(
        *(as_column(field.name) for field in df.schema if column_role(field) in roles)
    )


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], name_col: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format as `name_col` and `value`, replacing non-finite values with null."""
    if not columns:
        null_columns = [
            F.lit(None).cast("string").alias(name_col),
            F.lit(None).cast("double").alias("value"),
        ]
        return df.select(*id_columns, *null_columns).filter(F.lit(False))
    cleaned = [finite_number(column).alias(column) for column in columns]
    return df.unpivot(list(id_columns), cleaned, name_col, "value")


def unpivot_class_readings(
    df: DataFrame, label_col: str, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot the labelled rows to long format, keeping only finite readings."""
    return unpivot_columns(
        df.filter(F.col(label_col).isNotNull()), columns, name_col, [label_col]
    ).filter(F.col("value").isNotNull())


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, role and exact distinct count, plus the table's row and column counts."""
    fields = df.schema.fields
    cleaned = [
        finite(field.name) if _is_floating(field) else as_column(field.name)
        for field in fields
    ]
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count_distinct, cleaned)).alias("distinct"),
    )
    column_index = F.col("place")
    return counts.select(
        "n_rows", F.posexplode("distinct").alias("place", "n_distinct")
    ).select(
        literal_array((field.name for field in fields), "string")[column_index].alias(
            "column_name"
        ),
        (column_index + 1).alias("column_no"),
        literal_array((field.dataType.simpleString() for field in fields), "string")[
            column_index
        ].alias("data_type"),
        literal_array(map(column_role, fields), "string")[column_index].alias(
            "column_role"
        ),
        "n_rows",
        F.lit(len(fields)).alias("n_columns"),
        "n_distinct",
    )


def rank_nulls(df: DataFrame) -> DataFrame:
    """Rank the columns that have missing values by descending missing count."""
    # Map non-floating-point columns to 0 or null so that a row of any width fits in one array of doubles.
    numeric_exprs = [
        (
            quoted(field.name)
            if _is_floating(field)
            else f"nvl2({quoted(field.name)}, 0D, NULL)"
        )
        for field in df.schema
    ]
    counts = (
        df.selectExpr(f"array({', '.join(numeric_exprs)}) AS numbers")
        .select(F.posexplode_outer("numbers").alias("place", "value"))
        .groupBy("place")
        .agg(
            F.count_if(finite("value").isNull()).alias("n_null"),
            F.count("*").alias("n_rows"),
        )
        .filter(F.col("n_null") > 0)
    )
    return with_rank(counts, F.desc("n_null"), "place").select(
        literal_array(df.columns, "string")[F.col("place")].alias("column_name"),
        "n_null",
        percent("n_null", "n_rows").alias("null_pct"),
        "rank_no",
    )


def describe(values: DataFrame, groups: Sequence[str], n_rows: int) -> DataFrame:
    """Compute counts, mean, sample stddev, range, exact quartiles and adjusted skewness per group of at most `n_rows`."""
    n = F.count("value")
    adjusted_skewness = F.skewness("value") * F.sqrt(n * (n - 1.0)) / (n - 2)
    aggs = [
        F.count("*").alias("n_rows"),
        n.alias("n_values"),
        (F.count("*") - n).alias("n_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.when(n >= 3, F.when(varies("value"), adjusted_skewness).otherwise(0.0)).alias(
            "skewness"
        ),
    ]
    return exact_quantiles(values, groups, QUARTILES, n_rows, aggs)


def describe_with_outliers(
    values: DataFrame, groups: Sequence[str], n_rows: int
) -> DataFrame:
    """Extend `describe` with box-plot fences, whiskers and outlier counts."""
    fence_offset = FENCE_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = {
        "low_fence": F.col("q1") - fence_offset,
        "high_fence": F.col("q3") + fence_offset,
    }
    stats = materialize(describe(values, groups, n_rows).withColumns(fences))
    value = F.col("value")
    is_low = value < F.col("low_fence") - FENCE_TOLERANCE
    is_high = value > F.col("high_fence") + FENCE_TOLERANCE
    outlier_stats = (
        join_summary(values, stats.select(*groups, *fences), groups)
        .groupBy(*groups)
        .agg(
            F.min(F.when(~is_low & ~is_high, value)).alias("whisker_low"),
            F.max(F.when(~is_low & ~is_high, value)).alias("whisker_high"),
            F.count_if(is_low).alias("n_low"),
            F.count_if(is_high).alias("n_high"),
            F.count_if(is_low | is_high).alias("n_outliers"),
        )
    )
    return stats.join(outlier_stats, list(groups))


def with_empty_groups(stats: DataFrame, key: str, expected_keys: Iterable) -> DataFrame:
    """Return a row for every expected key, filling counts with 0 for keys missing from `stats`."""
    schema = f"{key} {stats.schema[key].dataType.simpleString()}"
    keys_df = create_small_df(
        stats.sparkSession, [[value] for value in expected_keys], schema
    )
    return keys_df.join(stats, key, "left").fillna(
        0, [name for name in stats.columns if name.startswith("n_")]
    )


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Compute each class's count, percentage of all rows and rank, plus the largest-to-smallest imbalance ratio."""
    class_size = F.col("n_rows")
    window = global_window()
    class_counts = (
        df.groupBy(label_col)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share_pct", percent(class_size, F.sum(class_size).over(window)))
        .filter(F.col(label_col).isNotNull())
    )
    return (
        with_rank(class_counts, class_size.desc(), label_col)
        .withColumn(
            "imbalance_ratio",
            F.max(class_size).over(window) / F.min(class_size).over(window),
        )
        .withColumn("imbalanced", F.col("imbalance_ratio") > IMBALANCE_LIMIT)
    )


def rank_by_first_occurrence(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Rank the distinct values of each string column, including null, by first occurrence."""
    first_seen_col = f"first_{order_col}"
    values = df.unpivot([order_col], list(columns), "column_name", "value_text")
    distinct_values = values.groupBy("column_name", "value_text").agg(
        F.min(order_col).alias(first_seen_col)
    )
    indexed_df = with_row_index(distinct_values, ["column_name", first_seen_col])
    offsets = materialize(
        indexed_df.groupBy("column_name").agg(F.min("position").alias("start"))
    )
    rank = (F.col("position") - F.col("start") + 1).alias("place_no")
    return join_summary(indexed_df, offsets, ["column_name"]).select(
        "column_name", rank, "value_text", first_seen_col
    )


def estimate_distinct(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Return `n_rows` per class, with Theta sketch estimates of the per-class and overall distinct counts."""
    # Sketches ignore empty strings, so prefix every value. Nulls stay null.
    sketch = F.theta_sketch_agg(F.concat(F.lit(":"), value_col), SKETCH_BITS)
    sketches = materialize(
        df.groupBy(label_col).agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    (n_total,) = sketches.agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    ).first()
    return sketches.select(
        label_col,
        "n_rows",
        F.theta_sketch_estimate("sketch").alias("n_distinct"),
        F.lit(n_total).cast("long").alias("n_distinct_total"),
    ).filter(F.col(label_col).isNotNull())
