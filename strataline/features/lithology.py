"""Features for lithology classification: raw measurements, derived petrophysical features and encoded categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.features.encoding import CategoryEncoder, code_column
from strataline.features.statistics import MedianImputer
from strataline.functions.arrays import double_array
from strataline.functions.numeric import finite, finite_number
from strataline.layout import CATEGORICAL_COLUMNS, MEASUREMENT_COLUMNS, SPLIT_COLUMNS
from strataline.operators.profile import unpivot_columns, present, select_by_role
from strataline.operators.quantiles import MEDIAN, exact_quantiles
from strataline.session import run_concurrently
from strataline.sources.tables import require_columns

# Added to denominators to avoid division by zero.
EPSILON = 1e-8

# Derived features, in output order, mapped to the measurement columns they require.
FEATURE_DEPENDENCIES = {
    "gr_norm": ("gr",),
    "log_rt": ("rt",),
    "nphi_rhob_product": ("nphi", "rhob"),
    "nphi_rhob_ratio": ("nphi", "rhob"),
    "acoustic_impedance": ("rhob", "dt"),
    "dist_pilot_sq": ("dist_pilot",),
    "gr_rt_ratio": ("gr", "rt"),
}


def _get_columns_for_role(
    log_df: DataFrame, standard_columns: Sequence[str], role: str
) -> list[str]:
    """Return the log's columns for a role: the standard ones in their given order, followed by any extras."""
    return [
        *present(log_df, standard_columns),
        *select_by_role(
            log_df.drop(*MEASUREMENT_COLUMNS, *CATEGORICAL_COLUMNS, *SPLIT_COLUMNS),
            role,
        ).columns,
    ]


def get_feature_input_columns(log_df: DataFrame) -> list[str]:
    """Return the input columns used to build features. These are also required at inference time."""
    return [
        *_get_columns_for_role(log_df, MEASUREMENT_COLUMNS, "numeric"),
        *_get_columns_for_role(log_df, CATEGORICAL_COLUMNS, "categorical"),
    ]


@dataclass(frozen=True)
class PetrophysicalFeatures:
    """Derives the petrophysical features whose input columns are present in the training log."""

    names: list[str]
    gr_min: float | None
    gr_max: float | None
    rt_median: float | None

    @classmethod
    def fit(cls, log_df: DataFrame, n_rows: int) -> PetrophysicalFeatures:
        gr_df, rt_df = (
            unpivot_columns(log_df, present(log_df, [name]), "reading")
            for name in ("gr", "rt")
        )
        gr_range, rt_medians = run_concurrently(
            log_df.sparkSession,
            lambda: gr_df.agg(F.min("value"), F.max("value")).first(),
            lambda: exact_quantiles(rt_df, ["reading"], MEDIAN, n_rows).collect(),
        )
        names = [
            name
            for name, inputs in FEATURE_DEPENDENCIES.items()
            if set(inputs) <= set(log_df.columns)
        ]
        return cls(names, *gr_range, rt_medians[0].median if rt_medians else None)

    @cached_property
    def columns(self) -> list[Column]:
        """Column expressions for the derived features. Undefined or non-finite results are null."""
        gr, rt, nphi, rhob, dt, dist_pilot = map(
            finite_number, ("gr", "rt", "nphi", "rhob", "dt", "dist_pilot")
        )
        fitted_stats = (self.gr_min, self.gr_max, self.rt_median)
        gr_min, gr_max, rt_median = (
            F.lit(value).cast("double") for value in fitted_stats
        )
        feature_exprs = {
            "gr_norm": F.try_divide(gr - gr_min, gr_max - gr_min + EPSILON),
            "log_rt": F.log1p(F.coalesce(rt, rt_median)),
            "nphi_rhob_product": nphi * rhob,
            "nphi_rhob_ratio": F.try_divide(nphi, rhob + EPSILON),
            "acoustic_impedance": F.try_divide(rhob * 1e6, dt + EPSILON),
            "dist_pilot_sq": dist_pilot * dist_pilot,
            "gr_rt_ratio": F.try_divide(gr, F.coalesce(rt, F.lit(1.0)) + 1),
        }
        return [finite(feature_exprs[name]).alias(name) for name in self.names]


@dataclass(frozen=True)
class LithologyFeatures:
    """Builds an imputed `features` array for each log row, using only statistics fitted on the training log."""

    readings: list[str]
    petrophysics: PetrophysicalFeatures
    fill: MedianImputer
    codes: list[CategoryEncoder]

    @classmethod
    def fit(cls, log_df: DataFrame, n_rows: int | None = None) -> LithologyFeatures:
        n_rows = log_df.count() if n_rows is None else n_rows
        numeric_columns = _get_columns_for_role(log_df, MEASUREMENT_COLUMNS, "numeric")
        categorical_columns = _get_columns_for_role(
            log_df, CATEGORICAL_COLUMNS, "categorical"
        )

        def fit_numeric_features() -> tuple[PetrophysicalFeatures, MedianImputer]:
            petrophysics = PetrophysicalFeatures.fit(log_df, n_rows)
            numeric_features = [
                *map(finite_number, numeric_columns),
                *petrophysics.columns,
            ]
            return petrophysics, MedianImputer.fit_each(
                log_df, numeric_features, n_rows
            )

        encoder_tasks = (
            partial(CategoryEncoder.fit, log_df, name) for name in categorical_columns
        )
        (petrophysics, imputer), *encoders = run_concurrently(
            log_df.sparkSession, fit_numeric_features, *encoder_tasks
        )
        return cls(numeric_columns, petrophysics, imputer, encoders)

    @property
    def categories(self) -> list[str]:
        return [encoder.column for encoder in self.codes]

    @property
    def inputs(self) -> list[str]:
        return [*self.readings, *self.categories]

    @property
    def names(self) -> list[str]:
        return [
            *self.readings,
            *self.petrophysics.names,
            *map(code_column, self.categories),
        ]

    def apply(self, log_df: DataFrame, absent: float | None = None) -> DataFrame:
        """Add the category code columns and `features`. Features with no training values are set to `absent` in every row."""
        require_columns(log_df, self.inputs, "The log")
        for encoder in self.codes:
            log_df = encoder.apply(log_df)
        numeric_features = self.fill.apply_each(
            [*map(finite_number, self.readings), *self.petrophysics.columns], absent
        )
        return log_df.withColumn(
            "features",
            double_array([*numeric_features, *map(code_column, self.categories)]),
        )
