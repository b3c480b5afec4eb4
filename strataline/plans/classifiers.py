"""Jobs that train and compare rock-type classifiers.

Unless a job scores the test log, it trains on a stratified 80% of the labelled samples and returns every labelled
sample with its `split_name`, `predicted` class and `confidence`. Every job takes the `label` column to predict. Its
values are read as strings, and it is never used as a feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataline.features.lithology import LithologyFeatures, get_feature_input_columns
from strataline.features.matrices import dataset, build_lithology_matrices
from strataline.functions.arrays import arg_max, fill_nulls, literal_array
from strataline.layout import LABEL_COLUMN
from strataline.models import presets
from strataline.models.base import Learner, TrainingSet, fit
from strataline.models.ensembles import VotingModel
from strataline.models.experiments import (
    Experiment,
    class_code,
    class_sizes,
    rank_trials,
    report_convergence,
    run_trials,
    with_prediction,
)
from strataline.models.linear import Logistic
from strataline.models.neighbours import NearestNeighbours
from strataline.models.selection import best_step_curve, loss_curve
from strataline.models.store import save_model
from strataline.models.trees.boosting import Boosting
from strataline.operators.ordering import global_window
from strataline.operators.sampling import mark_all_as_train, split_by_class, train_rows
from strataline.session import map_concurrently, run_concurrently
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import materialize
from strataline.sources.tables import read_table
from strataline.sources.wells import (
    read_labelled_log,
    read_log_with_label,
    read_test_log,
)


def split_samples(samples: DataFrame) -> DataFrame:
    """Return the labelled rows of a lithology log with the `split_name` shared by all classification jobs."""
    return split_by_class(samples, LABEL_COLUMN, "sample_id")


def holdout_experiment(
    samples: DataFrame, label: str = LABEL_COLUMN, key: str = "sample_id"
) -> Experiment:
    """Build a stratified 80/20 experiment from any log's labelled rows, fitting preprocessing on the train split."""
    return Experiment.of_lithology(
        split_by_class(samples, label, key), label=label, key=key
    )


def save_main_classifier(outputs: OutputFolder, samples: DataFrame) -> str:
    """Fit the main forest on all labelled samples, save it with its preprocessing as `model` and return the path."""
    labelled_df = samples.filter(F.col(LABEL_COLUMN).isNotNull())
    experiment = Experiment.of_lithology(
        mark_all_as_train(labelled_df), LithologyFeatures.fit(samples)
    )
    return save_model(
        outputs, "model", experiment.classifier(experiment.fit(presets.ROCK_FOREST))
    )


def _load_holdout_experiment(
    spark: SparkSession, data_dir: str, label: str
) -> Experiment:
    return holdout_experiment(read_labelled_log(spark, data_dir, label), label)


def _select_sample_predictions(
    label: str, predictions: DataFrame, *extra_cols: Column
) -> DataFrame:
    renamed_cols = F.col("key").alias("sample_id"), F.col("actual").alias(label)
    return predictions.select(
        *renamed_cols, "split_name", "predicted", "confidence", *extra_cols
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, label: str, learner: Learner
) -> DataFrame:
    experiment = _load_holdout_experiment(spark, data_dir, label)
    return _select_sample_predictions(
        label, experiment.predict(experiment.fit(learner))
    )


def _load_scaled_train_and_test(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[TrainingSet, DataFrame, list[str]]:
    """Load all labelled samples, the test samples and the class names. Features match `prepare_lithology_features`."""
    samples = read_log_with_label(spark, data_dir, label)
    test = read_test_log(spark, data_dir, get_feature_input_columns(samples))
    class_counts, (features_df, preprocessor) = run_concurrently(
        spark,
        lambda: class_sizes(samples, LABEL_COLUMN),
        lambda: build_lithology_matrices(samples, test),
    )
    classes = list(class_counts)
    features_df = materialize(
        features_df.select(
            "dataset",
            F.col("sample_id").alias("key"),
            fill_nulls("scaled_features").alias("features"),
            class_code(classes, LABEL_COLUMN).alias("label"),
        )
    )
    labelled_df = dataset(features_df, "train").filter(F.col("label").isNotNull())
    train = TrainingSet.of_classes(
        labelled_df, len(preprocessor.names), list(class_counts.values())
    )
    return train, dataset(features_df, "test").drop("label"), classes


def tree_classifier(
    spark: SparkSession,
    data_dir: str,
    label: str = LABEL_COLUMN,
    n_bins: int | None = presets.DECISION_TREE.n_bins,
) -> DataFrame:
    """Classify with a single class-weighted decision tree of depth 10, the most interpretable model.

    Split thresholds come from `n_bins` quantile bins per feature. Pass None for exact splits.
    """
    return _fit_and_predict(
        spark, data_dir, label, replace(presets.DECISION_TREE, n_bins=n_bins)
    )


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    label: str = LABEL_COLUMN,
    n_bins: int | None = presets.ROCK_FOREST.n_bins,
) -> DataFrame:
    """Classify with the main model, a class-weighted random forest of 100 full-depth trees.

    Split thresholds come from `n_bins` quantile bins per feature. Pass None for exact splits.
    """
    return _fit_and_predict(
        spark, data_dir, label, replace(presets.ROCK_FOREST, n_bins=n_bins)
    )


def facies_classifier(
    spark: SparkSession, data_dir: str, label: str = "facies"
) -> DataFrame:
    """Predict facies codes with the main forest, using the sensor columns available in the facies log."""
    samples = read_table(spark, data_dir, "facies_log", ["row_id", label])
    # The facies and lithology logs use different column names for sonic transit time.
    experiment = holdout_experiment(
        samples.withColumnRenamed("dtc", "dt"), label, "row_id"
    )
    label_type = samples.schema[label].dataType
    return experiment.predict(experiment.fit(presets.ROCK_FOREST)).select(
        F.col("key").alias("row_id"),
        F.col("actual").cast(label_type).alias(label),
        "split_name",
        F.col("predicted").cast(label_type),
        "confidence",
    )


def extra_trees_classifier(
    spark: SparkSession, data_dir: str, label: str = LABEL_COLUMN
) -> DataFrame:
    """Classify with 100 extremely randomised trees, which use all rows and sample thresholds from each node's range."""
    return _fit_and_predict(spark, data_dir, label, presets.EXTRA_TREES)


def bagging_classifier(
    spark: SparkSession, data_dir: str, label: str = LABEL_COLUMN
) -> DataFrame:
    """Classify with 50 trees of depth 10, each trained on a random 80% of the rows and of the features."""
    return _fit_and_predict(spark, data_dir, label, presets.BAGGING)


def kernel_svm_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Classify with a class-weighted RBF-kernel SVM with calibrated margins.

    Writes the convergence status and iteration count of the fit and its calibration to `convergence`.
    """
    experiment = _load_holdout_experiment(spark, data_dir, label)
    model = experiment.fit(presets.KERNEL_SVM)
    report_convergence(OutputFolder(spark, output_dir), model)
    return _select_sample_predictions(label, experiment.predict(model))


def stacking_classifier(
    spark: SparkSession,
    data_dir: str,
    more_members: Sequence[str] = (),
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Classify with a logistic regression trained on the out-of-fold probabilities of three tree ensembles.

    `more_members` adds models from `compare_classifiers` by name, such as "boosted_deep" and "boosted_balanced".
    """
    members = (
        *presets.STACKING.members,
        *presets.get_classifiers(more_members).values(),
    )
    return _fit_and_predict(
        spark, data_dir, label, replace(presets.STACKING, members=members)
    )


def boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_steps: int = 100,
    max_depth: int = 5,
    rate: float = 0.1,
    row_share: float = 1.0,
    balanced: bool = False,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Classify with multiclass gradient boosting, and write the training loss after each step to `loss_curve`."""
    experiment = _load_holdout_experiment(spark, data_dir, label)
    model = experiment.fit(
        Boosting(n_steps, max_depth, rate, row_share, balanced=balanced)
    )
    OutputFolder(spark, output_dir).write(
        "loss_curve", loss_curve(model, train_rows(experiment.rows))
    )
    return _select_sample_predictions(label, experiment.predict(model))


def classifier_loss_curve(
    spark: SparkSession, data_dir: str, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the log loss after each step of class-weighted boosting, to help choose the number of steps."""
    experiment = _load_holdout_experiment(spark, data_dir, label)
    return best_step_curve(
        experiment.fit(presets.BALANCED_BOOSTING), experiment.rows, "loss"
    )


def voting_classifier(
    spark: SparkSession,
    data_dir: str,
    more_members: Sequence[str] = (),
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Classify by soft voting over a forest, a tree and a boosted model, and include each member's probability.

    `more_members` adds models from `compare_classifiers` by name, such as "boosted_deep".
    """
    members = {**presets.SOFT_VOTE.members, **presets.get_classifiers(more_members)}
    experiment = _load_holdout_experiment(spark, data_dir, label)
    model = VotingModel(
        dict(zip(members, map_concurrently(spark, experiment.fit, members.values())))
    )
    predictions = with_prediction(
        model.score_with_members(experiment.rows), experiment.classes
    )
    member_probs = (
        F.col(f"scores_{name}")[arg_max("scores")].alias(f"p_{name}")
        for name in members
    )
    return _select_sample_predictions(label, predictions, *member_probs)


def logistic_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Fit a class-weighted multinomial logistic regression to convergence and return test class probabilities.

    Writes the convergence status and iteration count of the fit to `convergence`.
    """
    train, test, classes = _load_scaled_train_and_test(spark, data_dir, label)
    model = fit(Logistic(), train)
    report_convergence(OutputFolder(spark, output_dir), model)
    class_probs = with_prediction(model.score(test), classes).select(
        "key", "predicted", F.inline_outer("probs")
    )
    return class_probs.filter(F.col("lithology").isNotNull()).select(
        F.col("key").alias("sample_id"),
        F.col("lithology").alias(label),
        F.col("p").alias("probability"),
        (F.col("lithology") == F.col("predicted")).alias("is_predicted"),
    )


def knn_classifier(
    spark: SparkSession, data_dir: str, label: str = LABEL_COLUMN
) -> DataFrame:
    """Classify each test sample by majority vote of its seven nearest training samples, using exact search."""
    train, test, classes = _load_scaled_train_and_test(spark, data_dir, label)
    votes = with_prediction(
        test.join(NearestNeighbours().fit(train).vote(test), "key", "left"), classes
    )
    renamed_df = votes.withColumnsRenamed(
        {"key": "sample_id", "confidence": "vote_share"}
    )
    return renamed_df.select("sample_id", "predicted", "vote_share", "max_distance")


def approx_sample_neighbours(
    spark: SparkSession, data_dir: str, recall: float = 0.9, label: str = LABEL_COLUMN
) -> DataFrame:
    """Find each test sample's seven approximate nearest labelled samples, scanning far fewer cells than exact search.

    The search range is tuned to find at least a `recall` fraction of the true neighbours in these logs.
    """
    train, test, classes = _load_scaled_train_and_test(spark, data_dir, label)
    neighbour_class = literal_array(classes, "string")[
        F.col("label").cast("int")
    ].alias(label)
    model = NearestNeighbours().fit(train)
    neighbours = model.neighbours(test, model.reach_for(test, recall))
    return neighbours.select(
        F.col("key").alias("sample_id"),
        "neighbour_no",
        "neighbour_id",
        neighbour_class,
        "distance",
    )


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Fit eight classifiers on the same split and rank them by macro-F1.

    Writes all `validation_predictions`, and a `ranking` with each model's fit time or the error it failed with.
    """
    experiment = _load_holdout_experiment(spark, data_dir, label)
    ranking = rank_trials(
        experiment,
        run_trials(experiment, presets.CLASSIFIERS),
        OutputFolder(spark, output_dir),
    )
    return ranking.select(
        "model", "n_validation", "accuracy", "f1_macro", "roc_auc", "rank_no"
    )


def compare_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bin_counts: Sequence[int] = (16, 64, 256),
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Measure how many macro-F1 points the main forest loses with quantile binning compared with exact splits.

    Binning needs a quarter of the memory and fewer passes, so run this once on a new log to choose `n_bins`. Writes
    the same tables as `compare_classifiers`.
    """
    experiment = _load_holdout_experiment(spark, data_dir, label)
    bins_by_model = {"exact": None, **{f"bins_{n}": n for n in bin_counts}}
    trials = run_trials(
        experiment,
        {
            name: replace(presets.ROCK_FOREST, n_bins=n)
            for name, n in bins_by_model.items()
        },
    )
    exact_f1 = F.max(F.when(F.col("model") == "exact", F.col("f1_macro"))).over(
        global_window()
    )
    return (
        rank_trials(experiment, trials, OutputFolder(spark, output_dir))
        .withColumn("f1_loss", 100 * (exact_f1 - F.col("f1_macro")))
        .select("model", "n_validation", "accuracy", "f1_macro", "f1_loss", "rank_no")
    )


def compare_ensembles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Compare voting, bagging, stochastic boosting and stacking with the baseline forest, in macro-F1 points.

    Writes the same tables as `compare_classifiers`.
    """
    experiment = _load_holdout_experiment(spark, data_dir, label)
    trials = run_trials(
        experiment, {**presets.ENSEMBLES, "forest": presets.ROCK_FOREST}
    )
    forest_f1 = F.max(F.when(F.col("model") == "forest", F.col("f1_macro"))).over(
        global_window()
    )
    f1_gain = 100 * (F.col("f1_macro") - forest_f1)
    return (
        rank_trials(experiment, trials, OutputFolder(spark, output_dir))
        .withColumns({"f1_gain": f1_gain, "beats_forest": f1_gain > 0})
        .select(
            "model",
            "n_validation",
            "accuracy",
            "f1_macro",
            "f1_gain",
            "beats_forest",
            "rank_no",
        )
    )
