"""Samples, splits and folds have exact sizes, look random, and are independent of partitioning."""

import math

import numpy as np
import pandas as pd
import pytest

from strataline.layout import PLOT_SENSORS
from strataline.operators import sampling
from strataline.plans import samples
from strataline.sources.tables import read_table, create_small_df
from tests.helpers import assert_same_rows, read_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")

SAMPLERS = {
    "shuffle": lambda df, seed: sampling.shuffle(df, "sample_id", seed),
    "sample": lambda df, seed: sampling.sample_exact(df, "sample_id", 20, seed),
    "per_class": lambda df, seed: sampling.sample_each_class(
        df, "lithology", "sample_id", 5, seed
    ),
    "split": lambda df, seed: sampling.random_split(df, "sample_id", seed),
    "stratified": lambda df, seed: sampling.split_by_class(
        df, "lithology", "sample_id", seed
    ),
    "folds": lambda df, seed: sampling.assign_stratified_folds(
        df, "lithology", "sample_id", {"fold": 3}, seed
    ),
}


@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_depends_on_seed_not_partitioning(spark, tiny_dir, name):
    df = read_table(spark, tiny_dir, "lithology_log").select("sample_id", "lithology")
    sampled = SAMPLERS[name](df, 1).toArrow()
    assert_same_rows(SAMPLERS[name](df.repartition(5), 1).toArrow(), sampled)
    assert SAMPLERS[name](df, 2).toArrow().sort_by("sample_id") != sampled.sort_by(
        "sample_id"
    )


def test_shuffle_is_a_permutation_uncorrelated_with_row_order(spark, small_dir):
    shuffled = samples.seeded_shuffle(spark, small_dir).toPandas()
    assert sorted(shuffled.place_no) == list(
        range(len(read_pandas(small_dir, "train_windows")))
    )
    assert abs(shuffled.place_no.corr(shuffled.row_id.rank())) < 5 / math.sqrt(
        len(shuffled)
    )


def test_scoring_sample_copies_rows_without_labels(spark, small_dir):
    log = pd.read_parquet(f"{small_dir}/facies_log.parquet").set_index("row_id")
    sampled = (
        samples.scoring_sample(spark, small_dir)
        .toPandas()
        .set_index("row_id", verify_integrity=True)
    )
    assert sorted(sampled.pop("id")) == list(range(3000))
    pd.testing.assert_frame_equal(
        sampled, log.loc[sampled.index].drop(columns=["facies", "facies_name"])
    )
    assert abs(np.mean(sampled.index < np.median(log.index)) - 0.5) < 2.5 / math.sqrt(
        3000
    )


def test_per_class_sample_and_cross_plot_points_match_source(spark, small_dir):
    log = read_pandas(small_dir, "facies_log").set_index("row_id")
    sampled = (
        samples.sample_per_class(spark, small_dir).toPandas().sort_values("row_id")
    )
    assert (
        set(sampled.facies_name) == set(log.facies_name.dropna())
        and sampled.row_id.is_unique
    )
    for name, group in sampled.groupby("facies_name"):
        class_size = (log.facies_name == name).sum()
        assert list(group.draw_no) == list(range(1, min(class_size, 400) + 1)) and set(
            group.class_size
        ) == {class_size}

    points = samples.pair_points(spark, small_dir).toPandas()
    assert sorted(points.row_id) == sorted(list(sampled.row_id) * 10)
    for (var_x, var_y), pair in points.groupby(["var_x", "var_y"]):
        assert PLOT_SENSORS.index(var_x) < PLOT_SENSORS.index(var_y)
        np.testing.assert_array_equal(
            pair[["x", "y"]], log.loc[pair.row_id, [var_x, var_y]]
        )


def test_holdout_is_exactly_one_fifth_of_rows(spark, odd_dir):
    split = samples.holdout_split(spark, odd_dir).toPandas()
    n_rows = read_pandas(odd_dir, "train_windows").pos_100.count()
    assert (len(split), (split.split_name == "validation").sum()) == (
        n_rows,
        math.ceil(n_rows / 5),
    )


def test_validation_rows_are_allocated_by_largest_remainder_then_class_name(spark):
    labels = ["b"] * 7 + ["a"] * 7 + ["c"] * 11 + ["d"] + [None] * 4
    df = create_small_df(spark, list(enumerate(labels)), "key long, label string")
    split = sampling.split_by_class(df, "label", "key").toPandas()
    assert len(split) == 26
    assert split[split.split_name == "validation"].label.value_counts().to_dict() == {
        "a": 2,
        "b": 2,
        "c": 2,
    }
    split = sampling.split_by_class(df.where("key < 14"), "label", "key").toPandas()
    assert split[split.split_name == "validation"].label.value_counts().to_dict() == {
        "a": 2,
        "b": 1,
    }


def test_stratified_split_preserves_class_proportions(spark, small_dir):
    split = samples.stratified_split(spark, small_dir).toPandas()
    val_counts = split[split.split_name == "validation"].lithology.value_counts()
    assert val_counts.sum() == math.ceil(len(split) / 5)
    assert (
        (
            val_counts - val_counts.sum() * split.lithology.value_counts(normalize=True)
        ).abs()
        < 1
    ).all()


def test_folds_are_balanced_per_class_and_overall(spark, odd_dir):
    folds = samples.stratified_folds(spark, odd_dir).toPandas()
    assert len(folds) == read_pandas(odd_dir, "lithology_log").lithology.count()
    for k in (3, 5):
        sizes = pd.crosstab(folds.lithology, folds[f"fold{k}"])
        assert list(sizes.columns) == list(range(k))
        assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1 and np.ptp(sizes.sum()) <= 1
