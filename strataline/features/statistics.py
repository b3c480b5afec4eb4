"""Median imputation and robust scaling for a `features` array or, via the `*_each` methods, a few separate columns.

MLlib's `Imputer` and `RobustScaler` use approximate quantiles without interpolation; these classes use exact quantiles.
The fit methods take `n_rows`, an upper bound on the row count, which is used to select the quantile algorithm.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.functions.arrays import double_array, literal_array
from strataline.operators.quantiles import MEDIAN, QUARTILES, exact_quantiles

MIN_SCALE = 1e-12


def _compute_feature_quantiles(
    df: DataFrame, n_features: int, probabilities: Mapping[str, float], n_rows: int
) -> dict[str, list[float | None]]:
    """Return the per-feature values of each named quantile, with None for features that have no values."""
    values_df = df.select(F.posexplode_outer("features").alias("feature", "value"))
    quantiles_by_feature = {
        row.feature: row
        for row in exact_quantiles(
            values_df, ["feature"], probabilities, n_rows
        ).collect()
    }
    return {
        name: [
            quantiles_by_feature[i][name] if i in quantiles_by_feature else None
            for i in range(n_features)
        ]
        for name in probabilities
    }


def _assemble_features(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return df.select(double_array(columns).alias("features"))


@dataclass(frozen=True)
class MedianImputer:
    medians: list[float | None]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int, n_rows: int) -> MedianImputer:
        return cls(_compute_feature_quantiles(df, n_features, MEDIAN, n_rows)["median"])

    @classmethod
    def fit_each(
        cls, df: DataFrame, features: Sequence[Column], n_rows: int
    ) -> MedianImputer:
        return cls.fit(_assemble_features(df, features), len(features), n_rows)

    def apply(self, features: Column | str) -> Column:
        """Impute nulls with the fitted medians. Features with no median are null in every row."""

        def impute(value: Column, median: Column) -> Column:
            return F.when(median.isNotNull(), F.coalesce(value, median))

        return F.zip_with(features, literal_array(self.medians, "double"), impute)

    def apply_each(
        self, features: Sequence[Column], default: float | None = None
    ) -> list[Column]:
        """Impute separate columns like `apply`, except that features with no median are set to `default`."""
        return [
            (
                F.lit(default).cast("double")
                if median is None
                else F.coalesce(feature, F.lit(median))
            )
            for feature, median in zip(features, self.medians, strict=True)
        ]


@dataclass(frozen=True)
class RobustScaler:
    centres: list[float | None]
    spreads: list[float]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int, n_rows: int) -> RobustScaler:
        quartiles = _compute_feature_quantiles(df, n_features, QUARTILES, n_rows)
        iqrs = [
            0.0 if q1 is None else q3 - q1
            for q1, q3 in zip(quartiles["q1"], quartiles["q3"])
        ]
        return cls(
            quartiles["median"], [1.0 if iqr < MIN_SCALE else iqr for iqr in iqrs]
        )

    @classmethod
    def fit_each(
        cls, df: DataFrame, features: Sequence[Column], n_rows: int
    ) -> RobustScaler:
        return cls.fit(_assemble_features(df, features), len(features), n_rows)

    def apply(self, features: Column | str) -> Column:
        """Scale each feature as (value - median) / IQR. Nulls are preserved and outliers are not clipped."""
        centres = literal_array(self.centres, "double")
        scales = literal_array(self.spreads, "double")
        return F.transform(features, lambda value, i: (value - centres[i]) / scales[i])

    def apply_each(self, features: Sequence[Column]) -> list[Column]:
        return [
            (feature - F.lit(centre).cast("double")) / scale
            for feature, centre, scale in zip(
                features, self.centres, self.spreads, strict=True
            )
        ]
