"""Tree ensembles against brute force, and their large-data paths against their small-data ones."""

import math
import pickle
import time
import tracemalloc
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from strataline.models import blocks
from strataline.models.batches import iter_row_arrays
from strataline.models.trees import growth, packing, splits, thresholds
from strataline.models.trees import waves as tree_waves
from strataline.models.trees.binning import BinnedSet, compute_bin_edges, to_bins
from strataline.models.trees.forest import Forest
from tests.examples import make_blobs, collect_matrix, scores, make_training_set, waves


def reference_greedy_tree(bins, targets, weights, depth, min_leaf=1):
    """Each row's value under the tree that tries every split."""

    def spread(rows):
        mean = np.average(targets[rows], 0, weights[rows])
        return weights[rows] @ ((targets[rows] - mean) ** 2).sum(axis=1)

    sides = [column <= cut for column in bins.T for cut in np.unique(column)]
    sides = [left for left in sides if min(left.sum(), (~left).sum()) >= min_leaf]
    values = np.tile(np.average(targets, 0, weights), (len(bins), 1))
    if depth and sides:
        left = min(sides, key=lambda left: spread(left) + spread(~left))
        for rows in (left, ~left):
            values[rows] = reference_greedy_tree(
                bins[rows], targets[rows], weights[rows], depth - 1, min_leaf
            )
    return values


def get_tree_top_size(model):
    sizes = []
    for wave in model.trees.waves:
        with wave.shared_top() as top_of:
            sizes.append(top_of().nodes.size)
    return sum(sizes)


def test_one_tree_equals_the_brute_force_tree(spark):
    single = Forest(
        n_trees=1, max_depth=3, min_leaf=9, max_features="all", bootstrap=False
    )
    features, targets = waves(300)
    model = single.fit(make_training_set(spark, features, targets))
    expected = reference_greedy_tree(
        to_bins(model.trees.edges, features), targets[:, None], np.ones(300), 3, 9
    )
    np.testing.assert_allclose(scores(spark, model, features), expected, 1e-6)

    labels = np.digitize(targets, [8, 11])
    model = replace(single, max_depth=2).fit(
        make_training_set(spark, features, labels, 3)
    )
    weights = 1 / np.bincount(labels)[labels]
    expected = reference_greedy_tree(
        to_bins(model.trees.edges, features), np.eye(3)[labels], weights, 2, 9
    )
    np.testing.assert_allclose(scores(spark, model, features), expected, atol=1e-3)


@pytest.mark.parametrize("n_bins", [8, 256])
def test_coarse_and_fine_thresholds_give_the_brute_force_tree(spark, n_bins):
    single = Forest(
        n_trees=1,
        max_depth=6,
        min_leaf=6,
        max_features="all",
        bootstrap=False,
        n_bins=n_bins,
    )
    features, targets = waves(200)
    model = single.fit(make_training_set(spark, features, targets))
    bins = to_bins(model.trees.edges, features)
    assert bins.max() == 7 if n_bins == 8 else bins.max() > 128
    expected = reference_greedy_tree(bins, targets[:, None], np.ones(200), 6, 6)
    np.testing.assert_allclose(scores(spark, model, features), expected, 1e-6)


def test_full_depth_trees_on_many_features_reproduce_their_targets(spark):
    chance = np.random.default_rng(0)
    features = chance.normal(size=(200, 300))
    targets = chance.lognormal(size=200)
    model = Forest(n_trees=2, max_features="all", bootstrap=False).fit(
        make_training_set(spark, features, targets)
    )
    np.testing.assert_allclose(scores(spark, model, features)[:, 0], targets, 1e-5)


def test_bins_are_about_equally_full_despite_offsets_and_outliers(spark):
    values = np.random.default_rng(0).normal(size=(4_000, 1)) * [1, 1e-3, 1e3, 0] + [
        0,
        6.5e6,
        0,
        1,
    ]
    values[:5, 2] = [1e18, -1e18, -999.25, 1e300, 0]
    edges = compute_bin_edges(make_training_set(spark, values, np.zeros(4_000)), 16)
    *varying, constant = (np.bincount(bins) for bins in to_bins(edges, values).T)
    np.testing.assert_allclose(varying, 250, atol=40)
    assert list(constant) == [4_000]


def test_a_forest_cut_back_equals_one_grown_that_small(spark):
    train, (unseen, _) = make_training_set(spark, *make_blobs(500), 3), make_blobs(
        200, 1
    )
    limits = {"n_trees": 5, "max_depth": 4, "min_split": 10}
    grown = Forest(**limits).fit(train)
    cut = Forest(n_trees=12).fit(train).cut_back(**limits)
    np.testing.assert_allclose(
        scores(spark, cut, unseen), scores(spark, grown, unseen), atol=1e-12
    )
    with pytest.raises(ValueError, match="cutting back"):
        grown.cut_back(max_depth=None)


def test_out_of_bag_votes_come_from_trees_that_never_saw_the_row(spark):
    chance = np.random.default_rng(0)
    labels = chance.integers(2, size=1500)
    train = make_training_set(spark, chance.normal(size=(1500, 4)), labels, 2)
    model = Forest(n_trees=3).fit(train)
    assert (
        np.mean(collect_matrix(model.score(train.rows)).argmax(axis=1) == labels) > 0.85
    )
    votes = model.score(train.rows, out_of_bag=True).toPandas().dropna()
    assert len(votes) / 1500 == pytest.approx(1 - 0.632**3, abs=0.04)
    assert np.mean(
        np.stack(votes.scores).argmax(axis=1) == votes.label
    ) == pytest.approx(0.5, abs=0.06)


def expected_value(nodes, node, bins, known):
    if nodes.is_leaf()[node]:
        return nodes.value[node]
    children = nodes.children[node]
    feature = nodes.feature[node]
    if feature in known:
        return expected_value(
            nodes, children[int(bins[feature] > nodes.cut[node])], bins, known
        )
    both = (
        expected_value(nodes, child, bins, known) * nodes.weight[child]
        for child in children
    )
    return sum(both) / nodes.weight[node]


def reference_newton_tree(bins, residuals, curvatures, depth):
    """Each row's value under the tree that tries every split, with the leaf penalty of the classifiers."""

    def worth(rows):
        return residuals[rows].sum() ** 2 / (curvatures[rows].sum() + 1)

    values = np.full(len(bins), residuals.sum() / (curvatures.sum() + 1))
    sides = (
        [column <= cut for column in bins.T for cut in np.unique(column)[:-1]]
        if depth
        else []
    )
    left = max(sides, key=lambda left: worth(left) + worth(~left), default=None)
    if sides and worth(left) + worth(~left) > worth(slice(None)):
        for rows in (left, ~left):
            values[rows] = reference_newton_tree(
                bins[rows], residuals[rows], curvatures[rows], depth - 1
            )
    return values


def compute_leaf_means(values, targets):
    return np.array(
        [
            math.fsum(targets[values == value]) / np.sum(values == value)
            for value in values
        ]
    )


def spy_on_histogram_passes(monkeypatch):
    """A list that gets an entry for every later pass that sums a forest's histograms."""
    made = []
    reduce_by_key = blocks.Blocks.reduce_by_key
    monkeypatch.setattr(
        blocks.Blocks,
        "reduce_by_key",
        lambda *arguments: made.append(1) or reduce_by_key(*arguments),
    )
    return made


@pytest.mark.parametrize("limit, size", [("TOP_BYTES", 4_000), ("PASS_BYTES", 10_000)])
def test_tops_and_passes_beyond_their_limits_are_divided(
    spark, monkeypatch, limit, size
):
    # Targets that grow so fast make every split peel off a few rows, so the tops outgrow their estimate.
    features = np.random.default_rng(0).uniform(size=(300, 2))
    learner = Forest(n_trees=4, max_features="all")
    train = make_training_set(spark, features, np.exp(25 * features[:, 0]))
    monkeypatch.setattr(growth, "MOST_PART_BYTES", 16_000)
    made = spy_on_histogram_passes(monkeypatch)
    expected = scores(spark, learner.fit(train), features)
    n_shared = len(made)
    monkeypatch.setattr(growth, limit, size)
    np.testing.assert_array_equal(scores(spark, learner.fit(train), features), expected)
    assert len(made) > 2 * n_shared


@pytest.mark.parametrize("n_bins", [64, None])
def test_trees_grow_from_shared_compressed_copies_of_the_rows(
    spark, monkeypatch, n_bins
):
    def measured(stored, produce, *more):
        sent = flat_map(stored, produce, *more)
        if produce.__name__ == "route":
            sizes.append(sent.agg(F.sum(F.length("arrays"))).first()[0] / (12 * 2_000))
        return sent

    (features, labels), flat_map, sizes = make_blobs(2_000), blocks.Blocks.flat_map, []
    learner = Forest(n_trees=12, n_bins=n_bins)
    train = make_training_set(spark, features, labels, 3)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(growth, "MOST_PART_BYTES", 180_000)
    monkeypatch.setattr(blocks.Blocks, "flat_map", measured)
    found = scores(spark, learner.fit(train), features)
    assert sizes[0] < (1.2 if n_bins else 3)
    monkeypatch.setattr(growth, "SHARED_COPIES", growth.MAX_WAVE_BYTES)
    np.testing.assert_array_equal(found, scores(spark, learner.fit(train), features))
    assert sizes[0] < sizes[1] < (4 if n_bins else 10)


def list_shuffle_files(spark):
    folders = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path for folder in folders for path in Path(folder).glob("*/shuffle_*.data")
    }


def assert_no_large_shuffle_files(spark, earlier, limit):
    """Spark removes files in the background, so this waits a moment."""
    time.sleep(1)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - earlier) < limit
    )


def test_a_grown_forest_leaves_no_copies_of_its_rows_on_disk(spark):
    train = make_training_set(spark, *make_blobs(20_000), 3)
    earlier = list_shuffle_files(spark)
    Forest(n_trees=48, max_depth=4).fit(train)
    assert_no_large_shuffle_files(spark, earlier, 500_000)


@pytest.fixture
def without_collecting(monkeypatch):
    """Forests count as large, and can neither be collected nor be visited by copies of the rows."""

    def forbid():
        monkeypatch.setattr(tree_waves, "SCORING_BROADCAST_BYTES", 0)
        for name in ("LEAST_TASK_BYTES", "BYTES_AT_ONCE", "HELD_TREE_BYTES"):
            monkeypatch.setattr(packing, name, 1_000)
        for name in ("all_nodes", "visit"):
            monkeypatch.delattr(tree_waves.Wave, name)

    return forbid


@pytest.mark.parametrize(
    "settings, n_classes",
    [
        ({}, 3),
        ({}, None),
        ({"max_depth": 1}, 3),
        ({"n_bins": None, "random_cuts": True}, 3),
    ],
)
def test_a_large_forest_scores_without_passing_through_the_driver(
    spark, without_collecting, settings, n_classes
):
    features, labels = make_blobs(400) if n_classes else waves(400)
    model = Forest(n_trees=6, **settings).fit(
        make_training_set(spark, features, labels, n_classes)
    )
    models = model, model.cut_back(n_trees=4, min_split=30)
    expected = [scores(spark, each, features) for each in models]
    without_collecting()
    np.testing.assert_allclose(
        [scores(spark, each, features) for each in models], expected, atol=1e-12
    )
    assert len(model.trees.packed) == 2


@pytest.mark.parametrize("out_of_bag", [False, True])
def test_all_sizes_of_a_large_forest_are_scored_in_one_descent(
    spark, without_collecting, out_of_bag
):
    train = make_training_set(spark, *make_blobs(400), 3)
    model = Forest(n_trees=6).fit(train)
    limits = [(2, 3, 2), (6, 3, 2), (4, 9, 40), (6, 1, 2), (5, None, 2)]
    sizes = [dict(zip(("n_trees", "max_depth", "min_split"), each)) for each in limits]
    alone = [
        model.cut_back(**size)
        .score(train.rows, out_of_bag=out_of_bag)
        .orderBy("key")
        .collect()
        for size in sizes
    ]
    expected = [
        [row.scores and np.argmax(row.scores) for row in rows] for rows in zip(*alone)
    ]
    without_collecting()
    assert [
        row.winners
        for row in model.winners(train.rows, sizes, out_of_bag).orderBy("key").collect()
    ] == expected
    assert len(model.trees.packed) == 1


def test_a_forest_on_trial_frees_its_copies_of_the_rows(spark):
    binned = BinnedSet.of(make_training_set(spark, *make_blobs(5_000), 3), 64)
    earlier = list_shuffle_files(spark)
    with Forest(n_trees=48, max_depth=4).on_trial(binned) as model:
        assert model.trees.n_bytes
        held = sum(path.stat().st_size for path in list_shuffle_files(spark) - earlier)
    assert_no_large_shuffle_files(spark, earlier, held - 50_000)


def test_a_wide_level_takes_less_memory_in_runs_and_gives_the_same_tree(monkeypatch):
    def grown(at_once):
        monkeypatch.setattr(growth, "FEATURE_DRAWS_AT_ONCE", at_once)
        tracemalloc.start()
        try:
            return (
                growth.grow_local_subtrees(rules, roots, members, block),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    row = np.arange(10_000)
    zeros = np.zeros(5_000, int)
    block = blocks.Block(
        row,
        np.random.default_rng(0).integers(64, size=(len(row), 300), dtype=np.uint8),
        row % 2,
    )
    rules = splits.SplitRules(
        np.arange(300)[None], 300, np.ones(2), 1000, 2, 1, False, 64, []
    )
    roots = splits.OpenNodes(
        zeros, zeros, np.arange(5_000, dtype=np.uint64), np.ones((5_000, 2))
    )
    members = splits.Members(row // 2, row, np.ones(len(row), np.uint8))
    (found, peak), (expected, peak_at_once) = grown(
        growth.FEATURE_DRAWS_AT_ONCE
    ), grown(10**9)
    np.testing.assert_equal(found, expected)
    assert peak < peak_at_once / 3


def test_even_a_small_forest_on_trial_never_reaches_the_driver(spark, monkeypatch):
    train = make_training_set(spark, *make_blobs(200), 3)
    learner = Forest(n_trees=5)
    sizes = [{"n_trees": 5}, {"n_trees": 3, "max_depth": 2}]
    fitted = learner.fit(train)
    expected = [
        collect_matrix(fitted.cut_back(**size).score(train.rows)).argmax(axis=1)
        for size in sizes
    ]
    monkeypatch.delattr(tree_waves.Wave, "all_nodes")
    with learner.on_trial(BinnedSet.of(train, learner.n_bins)) as model:
        np.testing.assert_array_equal(
            collect_matrix(model.winners(train.rows, sizes), "winners").T, expected
        )


def test_random_cuts_read_each_candidate_and_each_label_once():
    def counted(values):
        def take(places):
            n_read.append(len(places))
            return values.take(places)

        return SimpleNamespace(take=take, shape=values.shape)

    (features, labels), n_read, zero = make_blobs(100), [], np.zeros(1, int)
    codes = thresholds.to_codes(features)
    members = splits.Members(zero.repeat(100), np.arange(100), np.ones(100))
    rules = splits.SplitRules(
        np.arange(3)[None], 3, np.ones(3), 1000, 2, 1, True, None, []
    )
    root = splits.OpenNodes(
        zero, zero, zero.astype(np.uint64), np.bincount(labels)[None].astype(float)
    )
    found = thresholds.split_in_task(
        rules, root, members, blocks.Block(zero, counted(codes), counted(labels))
    )
    np.testing.assert_array_equal(
        found.left[0], np.bincount(labels, codes[:, found.feature[0]] <= found.cut[0])
    )
    assert sum(n_read) == 100 * (3 + 1)


def test_trees_are_slimmed_before_they_are_shuffled_for_packing(spark, monkeypatch):
    features = make_blobs(4_000)[0]
    labels = make_blobs(4_000, 1)[1]
    learner = Forest(n_trees=8, bootstrap=False, random_cuts=True, n_bins=None)
    model = learner.fit(make_training_set(spark, features, labels, 3))
    (stored_bytes,) = model.trees.waves[0].parts.agg(F.sum(F.length("arrays"))).first()
    monkeypatch.setattr(packing, "settle", lambda rows: rows.collect() and rows)
    earlier = list_shuffle_files(spark)
    packing.get_packed_trees(model.trees, model.voters().trees, [model.voters().limit])
    assert (
        0
        < sum(path.stat().st_size for path in list_shuffle_files(spark) - earlier)
        < stored_bytes / 3
    )


@pytest.mark.parametrize("n_bins, value_bytes", [(64, 1), (None, 4)])
def test_rows_are_binned_before_they_are_shuffled_into_blocks(
    spark, monkeypatch, n_bins, value_bytes
):
    def measured(rows):
        earlier = list_shuffle_files(spark)
        stored = rows.toArrow()
        sizes.append(
            sum(path.stat().st_size for path in list_shuffle_files(spark) - earlier)
        )
        return stored

    features = np.random.default_rng(0).normal(size=(500, 100))
    sizes = []
    monkeypatch.setattr(blocks, "settle", measured)
    binned = BinnedSet.of(make_training_set(spark, features, np.arange(500)), n_bins)
    ((_, bins, rows),) = iter_row_arrays(binned.blocks.frame)
    np.testing.assert_array_equal(
        bins, to_bins(binned.edges, features)[rows.astype(int)], strict=True
    )
    assert 0 < sizes[0] < 1.5 * value_bytes * features.size
