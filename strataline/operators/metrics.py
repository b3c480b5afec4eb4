"""Model metrics. Each takes a predictions DataFrame and grouping columns, so one pass evaluates every model or fold.

Classification inputs have `actual`, `predicted` and, for AUC, `probs`: an array of (`lithology`, `p`) structs.
Forecast inputs have `actual` and `prediction`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataline.functions.numeric import (
    as_column,
    is_finite,
    mean_score,
    percent,
    ratio_or_zero,
    varies,
)
from strataline.operators.joins import join_summary
from strataline.operators.ordering import global_window, with_rank, with_preceding_sums
from strataline.sources.storage import materialize

QUALITY_TARGET = 0.75


def count_confusion_cells(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the rows (`n_rows`) for each observed combination of `actual` and `predicted` class."""
    # Drop null predictions via their zero count. Filtering on the column would make Spark run the model twice.
    cells = pairs.groupBy(*groups, "actual", "predicted").agg(
        F.count("predicted").alias("n_rows")
    )
    return cells.filter(F.col("n_rows") > 0)


def _class_counts(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    label = F.col("lithology")
    is_actual = F.col("actual") == label
    is_predicted = F.col("predicted") == label

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    return (
        cells.withColumn(
            "lithology", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*groups, label)
        .agg(
            count_rows_where(is_actual).alias("n_true"),
            count_rows_where(is_predicted).alias("n_predicted"),
            count_rows_where(is_actual & is_predicted).alias("n_correct"),
        )
    )


def build_confusion_matrix(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a dense confusion matrix over each group's true or predicted classes, with percentages per true class."""
    cells = materialize(count_confusion_cells(pairs, groups))
    all_classes = F.collect_list("lithology").over(Window.partitionBy(*groups))
    return (
        _class_counts(cells, groups)
        .select(
            *groups,
            F.col("lithology").alias("actual"),
            "n_true",
            all_classes.alias("classes"),
        )
        .withColumn("predicted", F.explode("classes"))
        .join(cells, [*groups, "actual", "predicted"], "left")
        .fillna(0, ["n_rows"])
        .select(
            *groups,
            "actual",
            "predicted",
            "n_rows",
            percent("n_rows", "n_true").alias("actual_pct"),
        )
    )


def _class_scores(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    return _class_counts(cells, groups).withColumns(
        {
            "class_precision": ratio_or_zero("n_correct", "n_predicted"),
            "class_recall": ratio_or_zero("n_correct", "n_true"),
            "f1": ratio_or_zero(
                2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted")
            ),
        }
    )


def class_report(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for each true or predicted class, treating 0/0 as 0."""
    return _class_scores(count_confusion_cells(pairs, groups), groups)


def metrics_from_confusion_cells(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `classification_metrics` from the output of `count_confusion_cells`."""
    return (
        _class_scores(cells, groups)
        .groupBy(*groups)
        .agg(
            F.sum("n_true").alias("n_rows"),
            (F.sum("n_correct") / F.sum("n_true")).alias("accuracy"),
            mean_score("class_precision").alias("precision_macro"),
            mean_score("class_recall").alias("recall_macro"),
            mean_score("f1").alias("f1_macro"),
        )
    )


def classification_metrics(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute accuracy, plus precision, recall and F1 macro-averaged over the true or predicted classes."""
    return metrics_from_confusion_cells(count_confusion_cells(pairs, groups), groups)


def max_prob_per_class(probs: Column | str) -> Column:
    """Deduplicate `probs` by class, keeping the highest probability. Drop null classes and non-finite probabilities."""
    valid_entries = F.filter(
        probs, lambda entry: entry["lithology"].isNotNull() & is_finite(entry["p"])
    )

    def has_higher_duplicate(entry: Column) -> Column:
        def is_higher_duplicate(other: Column) -> Column:
            return (
                other["lithology"].eqNullSafe(entry["lithology"])
                & (other["p"] > entry["p"])
                & is_finite(other["p"])
            )

        return F.exists(probs, is_higher_duplicate).eqNullSafe(True)

    deduplicated = F.array_distinct(
        F.filter(valid_entries, lambda entry: ~has_higher_duplicate(entry))
    )
    labels = as_column(probs)["lithology"]
    return F.when(
        F.size(F.array_distinct(labels)) == F.size(labels), valid_entries
    ).otherwise(deduplicated)


def _count_by_score(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the positive (`hits`) and negative (`misses`) rows per class and nonzero score `p`.

    A class missing from a row's `probs` scores 0. Zero scores are omitted because their counts follow from the totals.
    """
    is_positive = F.col("actual") == F.col("lithology")
    return (
        pairs.select(*groups, "actual", F.inline(max_prob_per_class("probs")))
        .filter(F.col("p") != 0)
        .groupBy(*groups, "lithology", "p")
        .agg(
            F.count_if(is_positive).cast("double").alias("hits"),
            F.count_if(~is_positive).cast("double").alias("misses"),
        )
    )


def _class_totals(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count `n_positive` and `n_negative` rows per true class. `scored` is true if every row in the group has `probs`."""
    group_window = Window.partitionBy(*groups)
    negatives = F.sum("n_positive").over(group_window) - F.col("n_positive")
    return (
        pairs.groupBy(*groups, F.col("actual").alias("lithology"))
        .agg(
            F.count("*").alias("n_positive"),
            F.bool_and(F.col("probs").isNotNull()).alias("scored"),
        )
        .withColumns(
            {"n_negative": negatives, "scored": F.bool_and("scored").over(group_window)}
        )
    )


def one_vs_rest_auc(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per true class, counting ties as half, and its macro average as `auc_macro`.

    Rows are pre-aggregated by distinct score, and those counts are ranked across partitions. The AUC is null if a
    group has a single class or a row without `probs`.
    """
    curve_keys = [*groups, "lithology"]
    score = F.col("p")
    hits = F.col("hits")
    misses = F.col("misses")
    aggs = {
        "wins": F.sum(hits * (F.col("misses_before") + misses / 2)),
        "hits": F.sum(hits),
        "misses": F.sum(misses),
        "hits_above_zero": F.sum(F.when(score > 0, hits)),
        "misses_below_zero": F.sum(F.when(score < 0, misses)),
    }
    ranked = with_preceding_sums(
        _count_by_score(pairs, groups), curve_keys, ["p"], ["misses"]
    )
    nonzero_totals = ranked.groupBy(*curve_keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )

    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    zero_score_hits = positives - hits
    zero_score_misses = negatives - misses
    zero_score_u = zero_score_hits * (
        F.col("misses_below_zero") + zero_score_misses / 2
    )
    mann_whitney_u = (
        F.col("wins") + F.col("hits_above_zero") * zero_score_misses + zero_score_u
    )
    return (
        _class_totals(pairs, groups)
        .join(nonzero_totals, curve_keys, "left")
        .fillna(0.0, list(aggs))
        .withColumn(
            "auc",
            F.when(
                F.col("scored"), F.try_divide(mann_whitney_u / positives, negatives)
            ),
        )
        .select(
            *curve_keys,
            positives,
            negatives,
            "auc",
            F.avg("auc").over(Window.partitionBy(*groups)).alias("auc_macro"),
        )
    )


def roc_curves(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute true and false positive rates per true class, using each distinct score as an inclusive `threshold`.

    Rows without `probs` are excluded. `curve_coverage` counts them and reports why a group has no curve.
    """
    pairs = pairs.filter(F.col("probs").isNotNull())
    curve_keys = [*groups, "lithology"]
    count_columns = ["hits", "misses"]
    hits, misses, positives, negatives = map(
        F.col, (*count_columns, "n_positive", "n_negative")
    )
    totals = materialize(
        _class_totals(pairs, groups).filter(negatives > 0).drop("scored")
    )
    score_counts = materialize(
        join_summary(_count_by_score(pairs, groups), totals, curve_keys)
    )
    zero_score_counts = (
        totals.join(
            score_counts.groupBy(*curve_keys).agg(
                *(F.sum(name).alias(name) for name in count_columns)
            ),
            curve_keys,
            "left",
        )
        .fillna(0.0, count_columns)
        .withColumns(
            {"p": F.lit(0.0), "hits": positives - hits, "misses": negatives - misses}
        )
        .filter(hits + misses > 0)
    )
    return with_preceding_sums(
        score_counts.unionByName(zero_score_counts),
        curve_keys,
        [F.desc("p")],
        count_columns,
    ).select(
        *curve_keys,
        F.col("p").alias("threshold"),
        ((F.col("hits_before") + hits) / positives).alias("true_positive_rate"),
        ((F.col("misses_before") + misses) / negatives).alias("false_positive_rate"),
    )


def curve_coverage(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the rows `roc_curves` uses and excludes per group. `no_curve` gives the reason if a group has no curve."""
    scored_label = F.when(F.col("probs").isNotNull(), F.col("actual"))
    n_used = F.count(scored_label)
    reason = F.when(n_used == 0, "no probabilities").when(
        F.min(scored_label) == F.max(scored_label), "only one class"
    )
    counts = [n_used.alias("n_used"), (F.count("*") - n_used).alias("n_left_out")]
    return pairs.groupBy(*groups).agg(*counts, reason.alias("no_curve"))


def metrics_with_auc(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `classification_metrics` and add the macro-averaged AUC as `roc_auc`."""
    auc_df = (
        one_vs_rest_auc(pairs, groups)
        .groupBy(*groups)
        .agg(F.avg("auc").alias("roc_auc"))
    )
    return classification_metrics(pairs, groups).join(auc_df, list(groups), "left")


def regression_metrics(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute R2 (1 - SSE/SST, null if the actual values are constant), MAE and RMSE."""
    error = F.col("prediction") - F.col("actual")
    mse = F.avg(error * error)
    return (
        pairs.filter(F.col("prediction").isNotNull())
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n_rows"),
            F.when(varies("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))).alias(
                "r2"
            ),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
        )
    )


def rank_models(metrics: DataFrame, score_col: str) -> DataFrame:
    """Rank models by descending score with nulls last, breaking ties by model name."""
    return with_rank(metrics, F.col(score_col).desc_nulls_last(), "model")


def pareto_analysis(summary: DataFrame, weight_col: str, name_col: str) -> DataFrame:
    """Rank a summary by descending weight and flag the rows whose cumulative share is at most 80%.

    `near_80` flags rows within five points of that threshold. `listed` is true up to and including the first row above 90%.
    """
    running_total = F.sum(weight_col).over(global_window("rank_no"))
    cumulative_pct = F.col("cumulative_pct")
    return (
        with_rank(summary, F.desc(weight_col), name_col)
        .withColumn(
            "cumulative_pct",
            F.coalesce(
                percent(running_total, F.sum(weight_col).over(global_window())),
                F.lit(0.0),
            ),
        )
        .withColumns(
            {
                "in_pareto": cumulative_pct <= 80,
                "near_80": F.abs(cumulative_pct - 80) < 5,
                "listed": F.lag(cumulative_pct, 1, 0.0).over(global_window("rank_no"))
                <= 90,
            }
        )
    )
