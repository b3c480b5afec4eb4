"""DuckDB SQL reference queries for the `windows` jobs."""

from strataline.plans.horizons_sql import WITH_CHUNKS, long_windows
from strataline.plans.profiles_sql import (
    IS_HIGH_OUTLIER,
    IS_LOW_OUTLIER,
    SUMMARY_STATS_AGGS,
    histogram_sql,
    pearson_sql,
)

_POINTS = long_windows("train_windows")
_WITH_TARGET = f"(SELECT *, max(value) FILTER (pos = 100) OVER (PARTITION BY row_id) AS target FROM {_POINTS})"
_TARGETS = "(SELECT 'target' AS name, pos_100 AS value FROM train_windows WHERE isfinite(pos_100))"

WINDOW_CURVES = f"SELECT row_id, pos, geology_id, value AS rel_z FROM {_POINTS}"

WINDOW_CHECKS = f"""
SELECT *, id_ok AND anchor_ok AND n_past_holes = 0 AND n_future_nulls = 0 AS is_valid
FROM (
    SELECT row_id, geology_id, coalesce(regexp_full_match(geology_id, 'g_[0-9a-f]{{10}}'), false) AS id_ok,
           count(geology_id) OVER (PARTITION BY geology_id) AS id_rows,
           count(*) FILTER (pos = 0 AND value = 0) = 1 AS anchor_ok,
           (coalesce(min(pos) FILTER (pos < 0 AND value IS NOT NULL), 0) + 299)::INT AS n_padding,
           (count(*) FILTER (pos < 0 AND value IS NULL) - n_padding)::INT AS n_past_holes,
           count(*) FILTER (pos > 0 AND value IS NULL)::INT AS n_future_nulls
    FROM {_POINTS} GROUP BY row_id, geology_id
)
"""

FORECAST_EXAMPLES = f"""
SELECT row_id, geology_id, list(coalesce(value, 0) ORDER BY pos) AS features,
       (count(*) - count(value))::INT AS n_filled, target
FROM {_WITH_TARGET} WHERE pos <= 0 AND target IS NOT NULL GROUP BY ALL
"""

PAST_STATISTICS = f"""
SELECT row_id, geology_id, count(value)::INT AS n_past, avg(value) AS mean_past, stddev_samp(value) AS std_past
FROM {_POINTS} WHERE pos < 0 GROUP BY ALL
"""

TARGET_CORRELATIONS = f"SELECT pos, {pearson_sql('value', 'target')} FROM {_WITH_TARGET} WHERE pos <= 0 GROUP BY pos"

NULL_COUNTS = f"""
SELECT coalesce('pos_' || replace(pos::VARCHAR, '-', 'm'), 'geology_id') AS column_name, count(*) AS n_null,
       100 * n_null / (SELECT count(*) FROM train_windows) AS null_pct,
       row_number() OVER (ORDER BY n_null DESC, pos NULLS FIRST)::INT AS rank_no
FROM (SELECT pos FROM {_POINTS} WHERE value IS NULL UNION ALL SELECT NULL FROM train_windows WHERE geology_id IS NULL)
GROUP BY pos
"""

TARGET_HISTOGRAM = "SELECT * EXCLUDE (name) FROM ({})".format(
    histogram_sql(
        _TARGETS,
        "name",
        """if(min(value) = max(value), 1, ceil((max(value) - min(value)) / least(
            nullif(2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / cbrt(count(*)), 0),
            (max(value) - min(value)) / (log2(count(*)) + 1)) - 1e-9))""",
    )
)

TARGET_DENSITY = f"""
WITH spread AS (
    SELECT value, min(value) OVER () AS lo, max(value) OVER () AS hi,
           stddev_samp(value) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM {_TARGETS}
)
SELECT point_no, lo + (hi - lo) * point_no / 199 AS x, bandwidth,
       avg(exp(-0.5 * pow((lo + (hi - lo) * point_no / 199 - value) / bandwidth, 2)))
           / (bandwidth * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spread WHERE lo < hi) GROUP BY point_no, lo, hi, bandwidth
"""

POSITION_PROFILES = f"""
{WITH_CHUNKS},
matched AS (SELECT * FROM {_WITH_TARGET} SEMI JOIN chunks USING (geology_id)),
stats AS (
    SELECT pos, count(*) AS n_rows, count(*) - count(value) AS n_null, {SUMMARY_STATS_AGGS}, {pearson_sql("value", "target")}
    FROM matched GROUP BY pos
),
outliers AS (
    SELECT pos, count(*) FILTER ({IS_LOW_OUTLIER} OR {IS_HIGH_OUTLIER}) AS n_outliers FROM matched JOIN stats USING (pos) GROUP BY pos
)
SELECT stats.* EXCLUDE (n_pairs, r), n_outliers, 200 * n_outliers > n_rows AS flagged,
       CASE WHEN pos <= 0 THEN r END AS target_r
FROM stats JOIN outliers USING (pos)
"""

EXPORTED_RECORDS = f"""
SELECT nullif(geology_id, '') AS geology_id, (count(value) + 9 * count(value) FILTER (pos > 0))::INT AS n_values,
       max(value) FILTER (pos = -299) AS pos_m299, max(value) FILTER (pos = 0) AS pos_0,
       max(value) FILTER (pos = 100) AS pos_100, max(value) FILTER (pos = 300) AS pos_300,
       max(value) FILTER (pos = 1) AS r_1_pos_1, pos_300 AS r_9_pos_300
FROM {_POINTS} GROUP BY row_id, geology_id
"""
