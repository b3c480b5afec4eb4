"""What growing a forest and scoring with it shuffle."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from strataline.models import blocks
from strataline.models.trees import growth, packing, voting
from strataline.models.trees import waves as tree_waves
from strataline.models.trees.forest import Forest
from tests.examples import make_labelled_df, make_blobs, scores, make_training_set
from tests.test_trees import list_shuffle_files


@pytest.mark.parametrize("shared_copies", [growth.SHARED_COPIES, growth.MAX_WAVE_BYTES])
def test_sorted_copies_of_the_rows_are_smaller_and_give_the_same_forest(
    spark, monkeypatch, shared_copies
):
    def measured(stored, produce, *more):
        sent = flat_map(stored, produce, *more)
        if produce.__name__ == "route":
            sizes.append(sent.agg(F.sum(F.length("arrays"))).first()[0])
        return sent

    (features, labels), flat_map, sizes = make_blobs(5_000), blocks.Blocks.flat_map, []
    learner = Forest(n_trees=2)
    train = make_training_set(spark, features, labels, 3)
    monkeypatch.setattr(growth, "SHARED_COPIES", shared_copies)
    monkeypatch.setattr(blocks.Blocks, "flat_map", measured)
    found = scores(spark, learner.fit(train), features)
    monkeypatch.setattr(growth, "_alike_together", lambda block: block, raising=False)
    np.testing.assert_array_equal(found, scores(spark, learner.fit(train), features))
    assert sizes[0] < 0.85 * sizes[1]


def score_and_measure_shuffle(spark, model, features):
    scored = model.score(make_labelled_df(spark, features)).select("key", "scores")
    earlier = list_shuffle_files(spark)
    found = scored.toArrow().sort_by("key")["scores"].to_pylist()
    return found, sum(
        path.stat().st_size for path in list_shuffle_files(spark) - earlier
    )


def test_a_large_forest_scores_rows_without_shuffling_their_features(
    spark, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(1_000, 60))
    model = Forest(n_trees=2, max_depth=4).fit(
        make_training_set(spark, features, features[:, 0] > 0, 2)
    )
    expected = scores(spark, model, features)
    monkeypatch.setattr(tree_waves, "SCORING_BROADCAST_BYTES", 0)
    found, n_bytes = score_and_measure_shuffle(spark, model, features)
    np.testing.assert_array_equal(found, expected)
    assert 0 < n_bytes < features.nbytes / 3


@pytest.fixture
def in_six_tasks(monkeypatch):
    """Any forest counts as large, and even a few rows are scored by six tasks."""

    def spread_out():
        monkeypatch.setattr(tree_waves, "SCORING_BROADCAST_BYTES", 0)
        monkeypatch.setattr(packing, "LEAST_TASK_BYTES", 100)
        monkeypatch.setattr(SparkContext, "defaultParallelism", 6)

    return spread_out


@pytest.fixture(scope="module")
def deep_forest(spark):
    """Labels that the features do not explain give large trees, here in one run each."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(growth, "MEMBERS_AT_ONCE", 4_000)
        return Forest(n_trees=12).fit(
            make_training_set(spark, make_blobs(6_000)[0], make_blobs(6_000, 1)[1], 3)
        )


def get_packed_size(model):
    (packed,) = model.trees.packed.values()
    return packed.agg(F.sum(F.length("arrays"))).first()[0]


def test_a_small_batch_takes_one_copy_of_a_large_forest_for_all_tasks(
    spark, deep_forest, in_six_tasks
):
    batch, _ = make_blobs(30, 2)
    expected = scores(spark, deep_forest, batch)
    in_six_tasks()
    found, n_bytes = score_and_measure_shuffle(spark, deep_forest, batch)
    np.testing.assert_array_equal(found, expected)
    assert 0 < n_bytes < 2 * get_packed_size(deep_forest)


def test_groups_of_trees_give_the_same_votes_out_of_bag(
    spark, deep_forest, in_six_tasks, monkeypatch
):
    rows = make_labelled_df(spark, make_blobs(6_000)[0])
    expected = deep_forest.score(rows, out_of_bag=True).orderBy("key").collect()
    in_six_tasks()
    monkeypatch.setattr(voting, "tree_groups", lambda *_: [0, 1, 7])
    assert deep_forest.score(rows, out_of_bag=True).orderBy("key").collect() == expected
    assert (
        any(row.scores is None for row in expected)
        and deep_forest.score(rows.limit(0)).isEmpty()
    )
