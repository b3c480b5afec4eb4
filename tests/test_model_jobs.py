"""The model jobs end to end: held-out accuracy, brute-force neighbours, and what each job writes."""

import inspect
import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from strataline.models import presets
from strataline.models.trees.forest import Forest
from strataline.plans import classifiers, features_sql
from strataline.session import map_concurrently
from strataline.sources.outputs import OutputFolder
from strataline.sources.tables import read_table
from tests.helpers import assert_rows, macro_f1, read_pandas, run_sql

NOISE_FEATURES = {"dist_pilot", "dist_pilot_sq", "basin_code", "mud_type_code"}


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def run_jobs(spark, data_dir, *jobs, outputs=None):
    def run(job):
        writes = outputs and "output_dir" in inspect.signature(job).parameters
        return job(
            spark, data_dir, *([outputs.subfolder(job.__name__).root] if writes else [])
        ).toPandas()

    return map_concurrently(spark, run, jobs)


def held_out(rows):
    validation = rows[rows.split_name == "validation"]
    assert len(validation) == math.ceil(len(rows) / 5)
    return validation


def read_submission(outputs):
    return pd.concat(
        map(pd.read_csv, sorted(Path(outputs.path("submission")).glob("*.csv")))
    )


def find_seven_nearest_neighbors(queries, candidates):
    distances = np.array(
        [np.sqrt(((candidates - query) ** 2).sum(axis=1)) for query in queries]
    )
    nearest = distances.argsort(axis=1, kind="stable")[:, :7]
    return nearest, np.take_along_axis(distances, nearest, axis=1)[:, -1]


def load_scaled_logs(data_dir):
    rows = (
        run_sql(features_sql.SCALED_LITHOLOGY_FEATURES, data_dir)
        .to_pandas()
        .set_index(["dataset", "sample_id"])
    )
    labels = (
        read_pandas(data_dir, "lithology_log")
        .set_index("sample_id")
        .lithology.dropna()
        .sort_index()
    )
    return rows.loc["train"].loc[labels.index], labels, rows.loc["test"]


def test_classifiers_reach_the_target_on_held_out_rows(spark, small_dir):
    jobs = [
        classifiers.voting_classifier,
        classifiers.boosted_classifier,
        classifiers.tree_classifier,
        classifiers.forest_classifier,
        classifiers.extra_trees_classifier,
        classifiers.bagging_classifier,
        classifiers.kernel_svm_classifier,
    ]
    results = run_jobs(spark, small_dir, *jobs)
    for job, rows in zip(jobs, results):
        assert (
            0.75 < macro_f1(held_out(rows).lithology, held_out(rows).predicted) < 0.98
        ), job.__name__
        assert set(held_out(rows).sample_id) == set(held_out(results[0]).sample_id)
        assert rows.confidence.between(1 / 7, 1).all()
    np.testing.assert_allclose(
        results[0][["p_forest", "p_tree", "p_boosted"]].mean(axis=1),
        results[0].confidence,
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_neighbours_against_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    candidates, labels, queries = load_scaled_logs(data_dir)
    nearest, furthest = find_seven_nearest_neighbors(
        queries.to_numpy(), candidates.to_numpy()
    )
    votes = [labels.iloc[places].value_counts().sort_index() for places in nearest]
    winners = [count.idxmax() for count in votes]
    shares = [count.max() / 7 for count in votes]
    expected = list(zip(queries.index, winners, shares, furthest))
    assert_rows(classifiers.knn_classifier(spark, data_dir), expected)

    found = classifiers.approx_sample_neighbours(spark, data_dir).toPandas()
    assert found.groupby("sample_id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        queries.index, 7
    )
    gaps = (
        queries.loc[found.sample_id].to_numpy()
        - candidates.loc[found.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(found.distance, np.linalg.norm(gaps, axis=1), atol=1e-9)
    assert (
        np.mean(
            found.distance
            <= found.sample_id.map(dict(zip(queries.index, furthest))) + 1e-9
        )
        >= 0.9
    )


def test_logistic_probabilities_sum_to_one(spark, odd_dir, outputs):
    chances = classifiers.logistic_classifier(spark, odd_dir, outputs.root).toPandas()
    per_sample = chances.groupby("sample_id")
    assert per_sample.ngroups == len(read_pandas(odd_dir, "lithology_test"))
    np.testing.assert_allclose(per_sample.probability.sum(), 1)
    assert set(per_sample.probability.idxmax()) == set(
        chances.index[chances.is_predicted]
    )
    assert outputs.read("convergence").first().converged


def test_facies_are_learned_from_the_sensors_and_not_from_their_names(spark, small_dir):
    validation = held_out(classifiers.facies_classifier(spark, small_dir).toPandas())
    assert 0.75 < macro_f1(validation.facies, validation.predicted) < 0.99


def test_classifier_loss_falls_and_the_best_step_is_marked(spark, tiny_dir):
    curve = (
        classifiers.classifier_loss_curve(spark, tiny_dir)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    assert list(curve.index) == list(range(1, 101)) and curve.train_loss[
        100
    ] < curve.train_loss[10] < np.log(7)
    assert list(curve.index[curve.is_best]) == [curve.validation_loss.idxmin()]


def test_comparisons_follow_from_their_predictions_and_agree_with_the_single_jobs(
    spark, tiny_dir, outputs
):
    jobs = [
        classifiers.compare_classifiers,
        classifiers.compare_ensembles,
        classifiers.stacking_classifier,
    ]
    plain, ensembles, stacked = run_jobs(spark, tiny_dir, *jobs, outputs=outputs)
    assert set(plain.model) == set(presets.CLASSIFIERS) and set(ensembles.model) == {
        *presets.ENSEMBLES,
        "forest",
    }
    for job, ranking in zip(jobs, (plain, ensembles)):
        written = (
            outputs.read(f"{job.__name__}/validation_predictions")
            .toPandas()
            .groupby("model")
        )
        expected = [
            macro_f1(rows.actual, rows.predicted)
            for rows in map(written.get_group, ranking.model)
        ]
        np.testing.assert_allclose(ranking.f1_macro, expected)
        assert (
            ranking.sort_values("rank_no").f1_macro.is_monotonic_decreasing
            and (ranking.accuracy > 0.5).all()
        )
    f1 = ensembles.set_index("model").f1_macro
    np.testing.assert_allclose(ensembles.f1_gain, 100 * (f1 - f1["forest"]))
    assert macro_f1(
        held_out(stacked).lithology, held_out(stacked).predicted
    ) == pytest.approx(f1["stacking"])


def test_a_vote_takes_further_members_by_name(spark, tiny_dir):
    rows = classifiers.voting_classifier(
        spark, tiny_dir, more_members=["boosted_deep"]
    ).toPandas()
    members = rows[["p_forest", "p_tree", "p_boosted", "p_boosted_deep"]]
    np.testing.assert_allclose(members.mean(axis=1), rows.confidence)
    with pytest.raises(ValueError, match="No classifier is named oracle"):
        classifiers.stacking_classifier(spark, tiny_dir, more_members=["oracle"])


def test_any_column_can_be_the_label_or_the_key_without_becoming_a_feature(
    spark, tiny_dir
):
    log = read_table(spark, tiny_dir, "lithology_log").withColumnRenamed(
        "sample_id", "serial"
    )
    experiment = classifiers.holdout_experiment(log, label="basin", key="serial")
    assert experiment.classes == sorted(
        read_pandas(tiny_dir, "lithology_log").basin.dropna().unique()
    )
    assert len(experiment.feature_names) == 17 and not {"basin_code", "serial"} & set(
        experiment.feature_names
    )


def test_a_label_may_have_hundreds_of_classes(spark):
    log = spark.range(1_500).selectExpr(
        "id AS sample_id", "id % 300 AS bed", "id % 20 AS gr", "id % 300 div 20 AS pe"
    )
    experiment = classifiers.holdout_experiment(log, "bed")
    rows = experiment.predict(
        experiment.fit(Forest(n_trees=1, max_features="all", bootstrap=False))
    ).toPandas()
    assert len(experiment.classes) == 300 and (rows.actual == rows.predicted).all()
