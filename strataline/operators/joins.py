"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
HOT_KEY_ROWS = 500_000
SALT_COLUMN = "_share"


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    limit: int,
    row_weight: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both inputs for use as an additional join or grouping key.

    Any key, including null, whose total `row_weight` (1 per row by default) exceeds `limit` is split into as many salt
    buckets as needed, and its `lookup_df` rows are replicated to each. Other keys use one bucket and are not replicated.
    """
    total_weight = F.count("*") if row_weight is None else F.sum(row_weight)
    key_aliases = {key: f"_hot_{key}" for key in keys}
    bucket_counts = (
        rows.groupBy(*keys)
        .agg(F.ceil(total_weight / limit).alias("_shares"))
        .withColumnsRenamed(key_aliases)
    )
    # Salt only the most skewed keys to bound the broadcast size. This affects partitioning, never the result.
    hot_keys = (
        bucket_counts.filter(F.col("_shares") > 1)
        .orderBy(F.desc("_shares"), *key_aliases.values())
        .limit(BROADCAST_ROWS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        join_condition = [
            F.col(key).eqNullSafe(F.col(hot_key))
            for key, hot_key in key_aliases.items()
        ]
        return (
            df.join(F.broadcast(hot_keys), join_condition, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop(*hot_keys.columns)
        )

    hashed_salt = F.when(F.col("_shares").isNull(), 0).otherwise(
        F.pmod(F.xxhash64("*"), F.col("_shares"))
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1))
    return with_salt(rows, hashed_salt), with_salt(lookup_df, exploded_salt)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limit: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` to spread them across tasks.

    Neither input is ever broadcast. Spark estimates an array as one element and an exploded row as one row, so without
    the merge hint it could collect an arbitrarily large table to the driver.
    """
    rows, lookup_df = salt_hot_keys(rows, lookup_df, keys, limit or HOT_KEY_ROWS)
    return rows.join(lookup_df.hint("merge"), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def fits_broadcast(summary: DataFrame) -> bool:
    """Return whether a narrow table has at most `BROADCAST_ROWS` rows. Triggers a job, so materialize it first."""
    return summary.offset(BROADCAST_ROWS).isEmpty()


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized per-key summary to `rows`, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(summary):
        return rows.join(F.broadcast(summary), list(keys), how)
    return salted_join(rows, summary, keys, how)


def merge_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    limit: int | None = None,
) -> DataFrame:
    """Inner join on `key`, suffixing overlapping columns. Duplicate keys multiply rows; null keys never match."""
    overlapping_columns = set(left.columns) & set(right.columns) - {key}
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_columns}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_columns}
    )
    return salted_join(left, right, [key], limit=limit)
