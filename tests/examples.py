"""Small synthetic datasets with a known signal for model tests."""

import numpy as np

from strataline.models.base import TrainingSet
from strataline.sources.tables import create_small_df


def make_labelled_df(spark, features, labels=None):
    labels = np.zeros(len(features)) if labels is None else np.asarray(labels, float)
    rows = list(zip(range(len(features)), np.asarray(features, float).tolist(), labels))
    return create_small_df(
        spark, rows, "key long, features array<double>, label double"
    ).coalesce(2)


def make_training_set(spark, features, labels, n_classes=None):
    return TrainingSet.of(
        make_labelled_df(spark, features, labels), np.shape(features)[1], n_classes
    )


def collect_matrix(df, column="scores"):
    return np.array(
        df.select("key", column).toArrow().sort_by("key")[column].to_pylist()
    )


def scores(spark, model, features):
    return collect_matrix(model.score(make_labelled_df(spark, features)))


def make_blobs(n_rows, seed=0):
    """Generate three imbalanced classes separated by features 0 and 1. Feature 2 is noise and feature 3 is constant."""
    rng = np.random.default_rng(seed)
    labels = rng.choice(3, n_rows, p=[0.6, 0.3, 0.1])
    centres = np.array([[0, 0, 0], [4, 0, 0], [4, 4, 0]])
    return (
        np.column_stack(
            [centres[labels] + rng.normal(size=(n_rows, 3)), np.ones(n_rows)]
        ),
        labels,
    )


def make_rings(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.integers(2, size=n_rows)
    angle = rng.uniform(0, 2 * np.pi, n_rows)
    radius = 1 + 2 * labels + rng.normal(0, 0.25, n_rows)
    return np.column_stack([radius * np.cos(angle), radius * np.sin(angle)]), labels


def waves(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    features = rng.uniform(-2, 2, (n_rows, 3))
    return features, 10 + 2 * np.sin(1.5 * features[:, 0]) + features[
        :, 1
    ] + rng.normal(0, 0.1, n_rows)
