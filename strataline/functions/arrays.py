"""Expressions over numeric arrays. Windows and feature vectors are processed as arrays and use wide format only in storage."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strataline.functions.numeric import as_column, finite, quoted


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def packed(columns: Sequence[str]) -> Column:
    """Pack the named columns into a single array of doubles."""
    return F.expr(f"array({', '.join(map(quoted, columns))})").cast("array<double>")


def nullify_non_finite(values: Column | str) -> Column:
    """Replace non-finite elements with null. Higher-order functions are slow, so all-finite arrays skip the transform."""
    all_finite = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    return F.when(all_finite, as_column(values)).otherwise(F.transform(values, finite))


def double_array(columns: Iterable[Column | str]) -> Column:
    """Build an array typed as `array<double>`, even if `columns` is empty."""
    return F.array(*columns).cast("array<double>")


def unpack_array_exprs(
    array_column: str, names: Iterable[str], start: int = 0
) -> list[str]:
    """Return `selectExpr` expressions that unpack an array into named columns, beginning at index `start`."""
    return [
        f"get({quoted(array_column)}, {i}) AS {quoted(name)}"
        for i, name in enumerate(names, start)
    ]


def fill_nulls(values: Column | str, fill_value: float = 0.0) -> Column:
    return F.transform(values, lambda value: F.coalesce(value, F.lit(fill_value)))


def count_non_null(values: Column | str) -> Column:
    return F.size(F.array_compact(values))


def count_nulls(values: Column | str) -> Column:
    return F.size(F.filter(values, lambda value: value.isNull()))


def array_mean(values: Column | str) -> Column:
    """Return the mean of a null-free array, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def array_std(values: Column | str, mean: Column) -> Column:
    """Return the sample standard deviation of a null-free array given its mean, or null for fewer than two elements."""
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.when(F.size(values) > 1, F.sqrt(sum_of_squares / (F.size(values) - 1)))


def arg_max(values: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
