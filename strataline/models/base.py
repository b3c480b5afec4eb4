"""The training set abstraction and the interfaces shared by all learners and models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.features.statistics import RobustScaler
from strataline.functions.arrays import literal_array


def _select_training_columns(df: DataFrame) -> DataFrame:
    return df.select("key", "features", F.col("label").cast("double"))


@dataclass(frozen=True)
class TrainingSet:
    """Rows with a unique `key`, a `features` array without nulls and a `label` (class index or regression target)."""

    rows: DataFrame
    n_rows: int
    n_features: int
    label_mean: float
    score_range: tuple[float, float]
    class_sizes: list[int] | None = None

    @classmethod
    def of(
        cls, df: DataFrame, n_features: int, n_classes: int | None = None
    ) -> TrainingSet:
        """Build a training set, computing its row count and label statistics. Omit `n_classes` for regression."""
        if n_classes is not None:
            counts = dict(df.groupBy("label").count().collect())
            return cls.of_classes(
                df, n_features, [counts.get(label, 0) for label in range(n_classes)]
            )
        n_rows, mean, low, high = df.agg(
            F.count("*"), F.avg("label"), F.min("label"), F.max("label")
        ).first()
        return cls(_select_training_columns(df), n_rows, n_features, mean, (low, high))

    @classmethod
    def of_classes(
        cls, df: DataFrame, n_features: int, class_sizes: list[int]
    ) -> TrainingSet:
        """Build a classification training set from precomputed row counts per class."""
        return cls(
            _select_training_columns(df),
            sum(class_sizes),
            n_features,
            0.0,
            (0.0, 1.0),
            class_sizes,
        )

    @property
    def n_classes(self) -> int | None:
        return None if self.class_sizes is None else len(self.class_sizes)

    def class_weights(self, balanced: bool) -> np.ndarray | None:
        """Return each class's sample weight: n / (K * class size) if balanced, else 1. Return None for regression."""
        if self.class_sizes is None:
            return None
        sizes = np.array(self.class_sizes)
        return (
            self.n_rows / (np.count_nonzero(sizes) * np.maximum(sizes, 1))
            if balanced
            else np.ones(len(sizes))
        )

    def with_features(self, df: DataFrame, n_features: int) -> TrainingSet:
        """Return a copy backed by `df`, which holds the same examples with different features."""
        return replace(self, rows=_select_training_columns(df), n_features=n_features)


class Model(Protocol):
    def score(self, df: DataFrame, output_col: str = "scores") -> DataFrame:
        """Add an array column computed from `features`: one probability per class, or one regression prediction."""


class Learner(Protocol):
    def fit(self, train: TrainingSet) -> Model:
        """Fit a model on a non-empty training set."""


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same scores for every row, or null if there was no training data."""

    scores: list[float] | None = None

    def score(self, df: DataFrame, output_col: str = "scores") -> DataFrame:
        scores = (
            F.lit(None) if self.scores is None else literal_array(self.scores, "double")
        )
        return df.withColumn(output_col, scores.cast("array<double>"))


def fit(learner: Learner, train: TrainingSet) -> Model:
    """Fit a learner, falling back to a model that predicts null if the training set is empty."""
    return learner.fit(train) if train.n_rows else ConstantModel()


def one_of(model: Model, n_models: int) -> Model:
    """Configure a model to score as one of `n_models`. Only affects models that grow with their training data."""
    return model.one_of(n_models) if hasattr(model, "one_of") else model


def score_with_features(
    model: Model, df: DataFrame, features: Column, output_col: str
) -> DataFrame:
    """Score rows using the given feature expression, preserving the original `features` column."""
    backup_col = f"_features_of_{output_col}"
    scored_df = model.score(
        df.withColumns({backup_col: F.col("features"), "features": features}),
        f"_{output_col}",
    )
    return scored_df.drop("features", output_col).withColumnsRenamed(
        {backup_col: "features", f"_{output_col}": output_col}
    )


@dataclass(frozen=True)
class ScaledModel:
    scale: RobustScaler
    model: Model

    def score(self, df: DataFrame, output_col: str = "scores") -> DataFrame:
        return score_with_features(
            self.model, df, self.scale.apply("features"), output_col
        )


@dataclass(frozen=True)
class ScaledLearner:
    """Fits a learner on robust-scaled features. The model includes the scaler, so it always takes unscaled input."""

    learner: Learner

    def fit(self, train: TrainingSet) -> ScaledModel:
        scaler = RobustScaler.fit(train.rows, train.n_features, train.n_rows)
        scaled = train.with_features(
            train.rows.withColumn("features", scaler.apply("features")),
            train.n_features,
        )
        return ScaledModel(scaler, self.learner.fit(scaled))
