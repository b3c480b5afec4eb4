"""Scalar column expressions. NaN and infinite values are treated as missing throughout the library."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name so that it is safe to use in SQL, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return F.col(quoted(value)) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. Written as a range check to allow Parquet predicate pushdown."""
    column = as_column(value)
    return (column > -math.inf) & (column < math.inf)


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null. Spark orders NaN above infinity, so one comparison excludes both."""
    column = as_column(value)
    return F.when(F.abs(column) < math.inf, column)


def finite_number(name: str) -> Column:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return finite(as_column(name).cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total, or null if `total` is 0."""
    return F.try_divide(100.0 * as_column(part), total)


def varies(value: Column | str) -> Column:
    """Aggregate function: check whether the values are non-constant. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def mean_score(score: Column | str) -> Column:
    """Aggregate function: average scores roughly in [0, 1]. Sums as decimals so that ties do not depend on row order."""
    return F.try_divide(
        F.sum(as_column(score).cast("decimal(28, 20)")).cast("double"), F.count(score)
    )
