"""Prepared examples on one split, and turning scores into predictions."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataline.features.lithology import LithologyFeatures
from strataline.functions.arrays import arg_max, literal_array
from strataline.models.base import (
    ConstantModel,
    Learner,
    Model,
    ScaledModel,
    TrainingSet,
    fit,
)
from strataline.models.ensembles import StackedModel
from strataline.operators.metrics import (
    rank_models,
    metrics_with_auc,
    regression_metrics,
)
from strataline.operators.partitions import MIN_TASK_WINDOWS, repartition_if_small
from strataline.operators.sampling import train_rows, validation_rows
from strataline.session import map_concurrently, run_concurrently
from strataline.sources.outputs import OutputFolder
from strataline.sources.storage import materialize
from strataline.sources.tables import create_small_df

log = logging.getLogger(__name__)


def with_prediction(scored: DataFrame, classes: Sequence[str] | None) -> DataFrame:
    """Read `scores` as a forecast's `prediction`, or as the `predicted` class, its `confidence` and all `probs`."""
    scores = F.col("scores")
    if classes is None:
        return scored.withColumn("prediction", scores[0])
    names = literal_array(classes, "string")
    probs = F.zip_with(
        names, scores, lambda name, p: F.struct(name.alias("lithology"), p.alias("p"))
    )
    return scored.withColumns(
        {
            "predicted": names[arg_max(scores)],
            "confidence": F.array_max(scores),
            "probs": probs,
        }
    )


def class_sizes(rows: DataFrame, label: str) -> dict[str, int]:
    """The classes in code order, each with its number of rows."""
    return dict(
        sorted(rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect())
    )


def class_code(classes: Sequence[str], label: str) -> Column:
    """The label's place among the classes, -1 if it is not one of them."""
    return (F.array_position(literal_array(classes, "string"), F.col(label)) - 1).cast(
        "double"
    )


def _prepare_model_inputs(
    preparation: LithologyFeatures, log_rows: DataFrame
) -> DataFrame:
    """A feature without any training value becomes a constant, which models ignore."""
    return preparation.apply(log_rows, absent=0.0)


@dataclass(frozen=True)
class RockClassifier:
    """A model together with the feature preparation and class names that it was trained with."""

    preparation: LithologyFeatures
    classes: list[str]
    model: Model

    def predict(self, log_rows: DataFrame) -> DataFrame:
        """Add `predicted`, `confidence` and `probs` to raw log rows."""
        scored = with_prediction(
            self.model.score(_prepare_model_inputs(self.preparation, log_rows)),
            self.classes,
        )
        return scored.select(*log_rows.columns, "predicted", "confidence", "probs")


@dataclass(frozen=True)
class Experiment:
    """Examples with `key`, `actual`, `split_name`, `features` and `label`, and their train rows as a training set."""

    rows: DataFrame
    train: TrainingSet
    feature_names: list[str]
    classes: list[str] | None = None
    preparation: LithologyFeatures | None = None

    @classmethod
    def of_lithology(
        cls,
        examples: DataFrame,
        preparation: LithologyFeatures | None = None,
        label: str = "lithology",
        key: str = "sample_id",
    ) -> Experiment:
        """From log rows with a `label`, a unique `key` and a `split_name`. Classes are the label's values as text.

        Unless given, the preparation is fitted on the train rows. Label and key never become features.
        """
        n_rows = examples.count()
        examples = materialize(
            repartition_if_small(
                examples.withColumn(label, F.col(label).cast("string")), key, n_rows
            )
        )
        preparation, sizes = run_concurrently(
            examples.sparkSession,
            lambda: preparation
            or LithologyFeatures.fit(train_rows(examples).drop(label, key), n_rows),
            lambda: class_sizes(train_rows(examples), label),
        )
        classes = list(sizes)
        named = [
            F.col(key).alias("key"),
            F.col(label).alias("actual"),
            "split_name",
            "features",
        ]
        code = class_code(classes, label).alias("label")
        rows = materialize(
            _prepare_model_inputs(preparation, examples).select(*named, code)
        )
        train = TrainingSet.of_classes(
            train_rows(rows), len(preparation.names), list(sizes.values())
        )
        return cls(rows, train, preparation.names, classes, preparation)

    @classmethod
    def of_windows(
        cls, examples: DataFrame, feature_names: Sequence[str]
    ) -> Experiment:
        """From windows with `features`, a `target` and a `split_name`."""
        named = examples.withColumnsRenamed({"row_id": "key", "target": "actual"})
        rows = named.select(
            "key",
            "geology_id",
            "actual",
            "split_name",
            "features",
            F.col("actual").alias("label"),
        )
        rows = materialize(
            repartition_if_small(rows, "key", examples.count(), MIN_TASK_WINDOWS)
        )
        return cls(
            rows,
            TrainingSet.of(train_rows(rows), len(feature_names)),
            list(feature_names),
        )

    @property
    def validation(self) -> DataFrame:
        return validation_rows(self.rows)

    def fit(self, learner: Learner) -> Model:
        return fit(learner, self.train)

    def predict(self, model: Model, rows: DataFrame | None = None) -> DataFrame:
        """Predictions for some of the examples, by default all."""
        scored = model.score(self.rows if rows is None else rows)
        return with_prediction(scored, self.classes).drop("features", "label", "scores")

    def classifier(self, model: Model) -> RockClassifier:
        return RockClassifier(self.preparation, self.classes, model)


@dataclass(frozen=True)
class Trial:
    """One learner's outcome. A learner that failed has an `error` and null predictions."""

    model: Model
    predictions: DataFrame
    fit_seconds: float | None
    error: str | None = None


def run_trials(
    experiment: Experiment, learners: Mapping[str, Learner], keep_going: bool = True
) -> dict[str, Trial]:
    """Fit the learners side by side and predict the validation rows. With `keep_going`, failures are only recorded."""

    def attempt(name: str) -> Trial:
        started = time.monotonic()
        try:
            model = experiment.fit(learners[name])
            seconds = time.monotonic() - started
            return Trial(
                model,
                materialize(experiment.predict(model, experiment.validation)),
                seconds,
            )
        except Exception as error:
            if not keep_going:
                raise
            log.exception("Model %s failed", name)
            return Trial(
                ConstantModel(),
                experiment.predict(ConstantModel(), experiment.validation),
                None,
                repr(error),
            )

    return dict(
        zip(learners, map_concurrently(experiment.rows.sparkSession, attempt, learners))
    )


def report_convergence(outputs: OutputFolder, model: Model) -> None:
    """Write as `convergence` whether each iterative fit behind a model converged, and in how many passes."""
    model = model.model if isinstance(model, ScaledModel) else model
    fits = [*model.members, model.final] if isinstance(model, StackedModel) else [model]
    solved = [
        (type(each).__name__, each.solution)
        for each in fits
        if hasattr(each, "solution")
    ]
    rows = [(name, solution.converged, solution.n_passes) for name, solution in solved]
    outputs.report(
        "convergence",
        create_small_df(
            outputs.spark, rows, "model string, converged boolean, n_passes int"
        ),
    )


def write_predictions(trials: Mapping[str, Trial], outputs: OutputFolder) -> DataFrame:
    labelled = (
        trial.predictions.select(F.lit(name).alias("model"), "*")
        for name, trial in trials.items()
    )
    return outputs.write(
        "validation_predictions", reduce(DataFrame.unionByName, labelled)
    )


def rank_trials(
    experiment: Experiment, trials: Mapping[str, Trial], outputs: OutputFolder
) -> DataFrame:
    """Write all validation predictions, and the ranking by macro-F1 or R2 that follows from them."""
    predictions = write_predictions(trials, outputs)
    measure, score = (
        (regression_metrics, "r2")
        if experiment.classes is None
        else (metrics_with_auc, "f1_macro")
    )
    n_validation = experiment.validation.count()
    fits = create_small_df(
        outputs.spark,
        [
            (name, n_validation, trial.fit_seconds, trial.error)
            for name, trial in trials.items()
        ],
        "model string, n_validation bigint, fit_seconds double, error string",
    )
    metrics = fits.join(measure(predictions, ["model"]).drop("n_rows"), "model", "left")
    return outputs.report("ranking", rank_models(metrics, score))
