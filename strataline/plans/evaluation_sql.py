"""DuckDB SQL equivalents of the `evaluation` results."""


def _distinct_sql(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})"


def _latest_versions_sql(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table} QUALIFY result_set = max(result_set) OVER (PARTITION BY model))"


def _with_class_metrics(scores_sql: str) -> str:
    return f"""
    WITH pairs AS (
        SELECT result_set, model, lithology AS actual, predicted, probs
        FROM {scores_sql} JOIN lithology_log USING (sample_id) WHERE lithology IS NOT NULL AND predicted IS NOT NULL
    ),
    classes AS (SELECT DISTINCT result_set, model, unnest([actual, predicted]) AS lithology FROM pairs),
    report AS (
        SELECT result_set, model, lithology, count(*) FILTER (actual = lithology) AS n_true,
               count(*) FILTER (predicted = lithology) AS n_predicted,
               count(*) FILTER (actual = lithology AND predicted = lithology) AS n_correct,
               n_correct / greatest(n_predicted, 1) AS class_precision, n_correct / greatest(n_true, 1) AS class_recall,
               2 * n_correct / (n_true + n_predicted) AS f1
        FROM pairs JOIN classes USING (result_set, model) GROUP BY result_set, model, lithology
    ),
    scored AS (
        SELECT result_set, model, lithology, actual = lithology AS positive, probs IS NOT NULL AS has_probs,
               coalesce(list_max([e.p FOR e IN probs IF e.lithology = lithology AND isfinite(e.p)]), 0) AS score
        FROM pairs JOIN report USING (result_set, model) WHERE n_true > 0
    ),
    ranked AS (
        SELECT *, (rank() OVER curve + count(*) OVER curve) / 2 AS mid_rank
        FROM scored WINDOW curve AS (PARTITION BY result_set, model, lithology ORDER BY score)
    ),
    areas AS (
        SELECT result_set, model, lithology, count(*) FILTER (positive) AS n_positive,
               count(*) - n_positive AS n_negative,
               CASE WHEN bool_and(has_probs) AND n_negative > 0 THEN
                   (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
               END AS auc
        FROM ranked GROUP BY result_set, model, lithology
    )"""


def _forecast_pairs_sql(scores_sql: str) -> str:
    return f"""(
        SELECT result_set, model, row_id, geology_id, pos_100 AS actual, prediction
        FROM {scores_sql} JOIN train_windows USING (row_id) WHERE isfinite(pos_100) AND isfinite(prediction)
    )"""


MERGED_RESULTS = f"SELECT model, sample_id, result_set, predicted FROM {_latest_versions_sql('class_scores')}"

CLASS_REPORT = (
    f"{_with_class_metrics(_distinct_sql('class_scores'))} SELECT * FROM report"
)

CLASS_AUC = f"""
{_with_class_metrics(_distinct_sql("class_scores"))}
SELECT *, avg(auc) OVER (PARTITION BY result_set, model) AS auc_macro FROM areas
"""

ROC_POINTS = f"""
{_with_class_metrics(_distinct_sql("class_scores"))}
SELECT DISTINCT result_set, model, lithology, score AS threshold,
       count(*) FILTER (positive) OVER above / count(*) FILTER (positive) OVER curve AS true_positive_rate,
       count(*) FILTER (NOT positive) OVER above / count(*) FILTER (NOT positive) OVER curve AS false_positive_rate
FROM scored WHERE has_probs
WINDOW curve AS (PARTITION BY result_set, model, lithology), above AS (curve ORDER BY score DESC)
QUALIFY bool_or(positive) OVER curve AND NOT bool_and(positive) OVER curve
"""

CONFUSION_CELLS = f"""
{_with_class_metrics(_distinct_sql("class_scores"))},
cells AS (
    SELECT result_set, model, a.lithology AS actual, p.lithology AS predicted, a.n_true
    FROM report a JOIN report p USING (result_set, model)
)
SELECT result_set, model, actual, predicted, count(pairs.model) AS n_rows,
       100 * n_rows / nullif(n_true, 0) AS actual_pct
FROM cells LEFT JOIN pairs USING (result_set, model, actual, predicted)
GROUP BY result_set, model, actual, predicted, n_true
"""

CLASSIFIER_RANKING = f"""
{_with_class_metrics(_latest_versions_sql("class_scores"))}
SELECT model, result_set, sum(n_true)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
       avg(class_precision) AS precision_macro, avg(class_recall) AS recall_macro, avg(f1) AS f1_macro,
       avg(auc) AS roc_auc, row_number() OVER (ORDER BY f1_macro DESC, model)::INT AS rank_no,
       f1_macro >= 0.75 AS meets_target
FROM report LEFT JOIN areas USING (result_set, model, lithology) GROUP BY model, result_set
"""

FORECASTER_RANKING = f"""
SELECT model, result_set, count(*) AS n_rows,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(pow(prediction - actual, 2)) / var_pop(actual) END AS r2,
       avg(abs(prediction - actual)) AS mae, sqrt(avg(pow(prediction - actual, 2))) AS rmse,
       row_number() OVER (ORDER BY r2 DESC NULLS LAST, model)::INT AS rank_no,
       coalesce(r2 > 0.75, false) AS meets_target
FROM {_forecast_pairs_sql(_latest_versions_sql("forecast_scores"))} GROUP BY model, result_set
"""

FORECAST_PAIRS = f"""
SELECT *, min(actual) OVER same AS line_low, max(actual) OVER same AS line_high
FROM {_forecast_pairs_sql(_distinct_sql("forecast_scores"))} WINDOW same AS (PARTITION BY result_set, model)
"""

SOFT_VOTES = f"""
WITH entries AS (
    SELECT sample_id, model, lithology, max(p) AS p
    FROM (SELECT sample_id, model, unnest(probs, recursive := true) FROM {_latest_versions_sql("class_scores")})
    WHERE lithology IS NOT NULL AND isfinite(p) GROUP BY ALL
),
members AS (SELECT sample_id, count(DISTINCT model)::INT AS n_members FROM entries GROUP BY sample_id),
leaders AS (
    SELECT sample_id, n_members, lithology, sum(p) / n_members AS mean
    FROM entries JOIN members USING (sample_id) GROUP BY sample_id, n_members, lithology
    QUALIFY mean >= max(mean) OVER (PARTITION BY sample_id) - 1e-9
)
SELECT sample_id, n_members, min(lithology) AS predicted, arg_min(mean, lithology) AS confidence
FROM leaders GROUP BY ALL
"""

MEAN_FORECASTS = f"""
SELECT row_id, geology_id, count(*)::INT AS n_members, avg(prediction) AS prediction
FROM {_latest_versions_sql("forecast_scores")} s JOIN train_windows USING (row_id) WHERE isfinite(s.prediction) GROUP BY ALL
"""
