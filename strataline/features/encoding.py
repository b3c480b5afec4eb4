"""Ordinal encoding of categories and class labels. Each code is the value's rank in code-point order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.functions.arrays import literal_array
from strataline.functions.numeric import as_column
from strataline.operators.joins import join_summary
from strataline.operators.ordering import global_window, with_row_index

UNKNOWN_CATEGORY = "Unknown"
UNSEEN_CATEGORY_CODE = -1
INLINE_CATEGORIES = 128


def _category(column: str) -> Column:
    return F.coalesce(as_column(column).cast("string"), F.lit(UNKNOWN_CATEGORY))


def code_column(column: str) -> str:
    return f"{column}_code"


@dataclass(frozen=True)
class CategoryEncoder:
    """Ordinal encoder for one string column. Uses an inline list to avoid a join, or a lookup table at high cardinality."""

    column: str
    categories: list[str] | DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> CategoryEncoder:
        distinct_df = rows.select(_category(column).alias("_category")).distinct()
        first_categories = [
            row[0]
            for row in distinct_df.orderBy("_category").take(INLINE_CATEGORIES + 1)
        ]
        can_inline = len(first_categories) <= INLINE_CATEGORIES
        return cls(
            column,
            (
                first_categories
                if can_inline
                else with_row_index(distinct_df, ["_category"], "_code")
            ),
        )

    def apply(self, rows: DataFrame, strict: bool = False) -> DataFrame:
        """Add the code column. Values not seen in training are encoded as -1, or fail the job if `strict` is set."""
        value = _category(self.column)
        if isinstance(self.categories, list):
            code = F.array_position(literal_array(self.categories, "string"), value) - 1
        else:
            rows = join_summary(
                rows.withColumn("_category", value),
                self.categories,
                ["_category"],
                "left",
            )
            code = F.coalesce("_code", F.lit(UNSEEN_CATEGORY_CODE))
        if strict:
            error_message = F.concat(
                F.lit(f"{self.column} has a value not seen in training: "), value
            )
            code = F.when(
                code == UNSEEN_CATEGORY_CODE, F.raise_error(error_message)
            ).otherwise(code)
        return rows.withColumn(code_column(self.column), code.cast("int")).drop(
            "_category", "_code"
        )


def unseen_categories(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value not seen in training, with its column name and row count."""
    entries = [
        F.struct(
            F.lit(column),
            _category(column),
            F.col(code_column(column)) == UNSEEN_CATEGORY_CODE,
        )
        for column in columns
    ]
    entry_array = F.array(*entries).cast(
        "array<struct<column_name: string, value: string, unseen: boolean>>"
    )
    unseen_df = encoded_df.select(F.inline(entry_array)).filter("unseen")
    return unseen_df.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def build_class_code_table(rows: DataFrame, label: str) -> DataFrame:
    """Return the code, row count and balanced class weight, n / (K * count), for each class."""
    class_counts_df = (
        rows.filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("n_rows"))
    )
    window_spec = global_window()
    return class_counts_df.withColumns(
        {
            "class_code": F.row_number().over(global_window(label)) - 1,
            "weight": F.sum("n_rows").over(window_spec)
            / (F.count("*").over(window_spec) * F.col("n_rows")),
        }
    )
