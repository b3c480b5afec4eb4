"""DuckDB SQL reference queries for the `profiles` jobs."""

_SENSORS = "gr, rhob, nphi, dtc, ild_log10, pe"
_READINGS = "depth_md, gr, rt, nphi, rhob, dt, pe, vsh, dist_pilot"
_KEY_READINGS = "gr, rt, nphi, rhob, dt, depth_md"

QUARTILE_AGGS = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"
SUMMARY_STATS_AGGS = f"avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, {QUARTILE_AGGS}, max(value) AS max_value"
IS_LOW_OUTLIER = "value < q1 - 1.5 * (q3 - q1) - 1e-9"
IS_HIGH_OUTLIER = "value > q3 + 1.5 * (q3 - q1) + 1e-9"


def unpivot_log_sql(table: str, columns: str) -> str:
    """Return a subquery that unpivots `columns` to `name` and `value`, keeping the rest. Non-finite values are null."""
    double_casts = ", ".join(
        f"{name}::DOUBLE AS {name}" for name in columns.split(", ")
    )
    return f"""(
        SELECT * EXCLUDE (v), CASE WHEN isfinite(v) THEN v END AS value
        FROM (SELECT * REPLACE ({double_casts}) FROM {table}) UNPIVOT INCLUDE NULLS (v FOR name IN ({columns}))
    )"""


def pearson_sql(x: str, y: str) -> str:
    """Return aggregate expressions for `n_pairs` and Pearson's `r` over the rows where both values are non-null."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({column}) {non_null_filter} < max({column}) {non_null_filter}"
        for column in (x, y)
    )
    return f"count(*) {non_null_filter} AS n_pairs, CASE WHEN {has_variance} THEN corr({x}, {y}) END AS r"


def histogram_sql(subquery: str, group_cols: str, num_bins_expr: str) -> str:
    """Return a query for the histogram of each group in `subquery`. `num_bins_expr` may be an aggregate expression."""
    return f"""
    WITH finite AS (SELECT * FROM {subquery} WHERE value IS NOT NULL),
    ranges AS (
        SELECT {group_cols}, ({num_bins_expr})::INT AS k, if(min(value) = max(value), 0.5, 0)::DOUBLE AS margin,
               min(value) - margin AS lo, max(value) + margin AS hi
        FROM finite GROUP BY {group_cols}
    ),
    counts AS (
        SELECT {group_cols}, least(floor(k * (value - lo) / (hi - lo) + 1e-9), k - 1)::INT AS bin_no, count(*) AS n
        FROM finite JOIN ranges USING ({group_cols}) GROUP BY ALL
    )
    SELECT {group_cols}, bin_no, lo + (hi - lo) * bin_no / k AS bin_low, lo + (hi - lo) * (bin_no + 1) / k AS bin_high,
           coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM ranges) LEFT JOIN counts USING ({group_cols}, bin_no)
    """


def _correlations_sql(table: str, join_key: str, columns: str) -> str:
    return f"""(
        WITH readings AS (SELECT *, list_position({columns.split(", ")}, name) AS place FROM {unpivot_log_sql(table, columns)})
        SELECT a.name AS var_a, b.name AS var_b, [a.place, b.place] AS places, {pearson_sql("a.value", "b.value")}
        FROM readings a JOIN readings b ON a.{join_key} = b.{join_key} AND a.place < b.place GROUP BY ALL
    )"""


def _column_profile_sql(table: str, double_cols: str) -> str:
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_cols.split(", ")
    )
    return f"""
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
           CASE WHEN c.data_type = 'VARCHAR' THEN 'string' ELSE lower(split_part(c.data_type, ' ', 1)) END AS data_type,
           CASE WHEN column_name IN ('well', 'id', 'wellid', 'well_name', 'row_id', 'sample_id') THEN 'id'
                WHEN column_name IN ('facies', 'facies_name', 'lithology') THEN 'target'
                WHEN c.data_type = 'VARCHAR' THEN 'categorical'
                WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'time'
                ELSE 'numeric' END AS column_role,
           (SELECT count(*) FROM {table}) AS n_rows, count(*) OVER ()::INT AS n_columns, n_distinct
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM (SELECT * REPLACE ({finite_exprs}) FROM {table}))
         UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
    JOIN information_schema.columns c USING (column_name)
    WHERE table_name = '{table}'
    """


COLUMN_PROFILES = f"{_column_profile_sql('facies_log', f'depth_md, {_SENSORS}')} UNION ALL {_column_profile_sql('lithology_log', _READINGS)}"

CLASS_BALANCE = """
SELECT lithology, count(*) AS n_rows, 100 * n_rows / (SELECT count(*) FROM lithology_log) AS share_pct,
       row_number() OVER (ORDER BY n_rows DESC, lithology)::INT AS rank_no,
       max(n_rows) OVER () / min(n_rows) OVER () AS imbalance_ratio, imbalance_ratio > 3 AS imbalanced
FROM lithology_log WHERE lithology IS NOT NULL GROUP BY lithology
"""

FIRST_APPEARANCES = """
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) AS place_no,
       value_text, min(row_id) AS first_row_id
FROM facies_log UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (well, facies_name))
GROUP BY column_name, value_text
"""

LARGEST_WELL = """
SELECT row_id, well, row_number() OVER (ORDER BY depth_md NULLS LAST, row_id) AS depth_no,
       depth_md, gr, rhob, nphi, ild_log10, pe
FROM (
    SELECT row_id, well, if(isfinite(COLUMNS('^(depth_md|gr|rhob|nphi|ild_log10|pe)$')),
                            COLUMNS('^(depth_md|gr|rhob|nphi|ild_log10|pe)$'), NULL)
    FROM facies_log
    WHERE well = (SELECT well FROM facies_log WHERE well IS NOT NULL GROUP BY well ORDER BY count(*) DESC, well LIMIT 1)
)
"""

READING_CORRELATIONS = f"SELECT var_a, var_b, n_pairs, r FROM {_correlations_sql('lithology_log', 'sample_id', _READINGS)}"

TOP_CORRELATED_PAIRS = f"""
SELECT var_a, var_b, r, row_number() OVER (ORDER BY abs(r) DESC, places)::INT AS rank_no
FROM {_correlations_sql("facies_log", "row_id", f"depth_md, {_SENSORS}")}
WHERE r IS NOT NULL QUALIFY rank_no <= 10
"""

GR_MEDIANS = f"""
SELECT lithology, count(value) AS n_values, quantile_cont(value, 0.5) AS median_gr,
       row_number() OVER (ORDER BY median_gr NULLS LAST, lithology)::INT AS rank_no
FROM {unpivot_log_sql("lithology_log", "gr")} WHERE lithology IS NOT NULL GROUP BY lithology
"""

SENSOR_BOXPLOT_STATS = f"""
WITH readings AS (SELECT * FROM {unpivot_log_sql("facies_log", _SENSORS)} WHERE value IS NOT NULL),
quartiles AS (SELECT facies_name, name, {QUARTILE_AGGS} FROM readings GROUP BY ALL),
classes AS (
    SELECT facies_name, row_number() OVER (ORDER BY count(*) DESC, facies_name)::INT AS class_no
    FROM facies_log WHERE facies_name IS NOT NULL GROUP BY facies_name
)
SELECT facies_name, name AS sensor, class_no, count(*) AS n_values, q1, median, q3,
       min(value) FILTER (NOT ({IS_LOW_OUTLIER} OR {IS_HIGH_OUTLIER})) AS whisker_low,
       max(value) FILTER (NOT ({IS_LOW_OUTLIER} OR {IS_HIGH_OUTLIER})) AS whisker_high,
       count(*) FILTER ({IS_LOW_OUTLIER}) AS n_low, count(*) FILTER ({IS_HIGH_OUTLIER}) AS n_high
FROM readings JOIN quartiles USING (facies_name, name) JOIN classes USING (facies_name) GROUP BY ALL
"""

SENSOR_HISTOGRAMS = histogram_sql(
    f"(SELECT name AS sensor, value FROM {unpivot_log_sql('facies_log', _SENSORS)})",
    "sensor",
    "60",
)

CLASS_HISTOGRAMS = histogram_sql(
    f"(SELECT *, name AS reading FROM {unpivot_log_sql('lithology_log', _KEY_READINGS)} WHERE lithology IS NOT NULL)",
    "lithology, reading",
    "30",
)

BASIN_DRIFT = f"""
WITH readings AS (
    SELECT basin, name AS reading, value, min(value) OVER same AS lo, max(value) OVER same AS hi
    FROM {unpivot_log_sql("lithology_log", _KEY_READINGS)}
    WHERE basin IS NOT NULL AND value IS NOT NULL WINDOW same AS (PARTITION BY name)
),
counts AS (
    SELECT basin, reading, if(lo = hi, 0, least(floor(30 * (value - lo) / (hi - lo) + 1e-9), 29)) AS bin, count(*) AS n
    FROM readings GROUP BY ALL
),
bins AS (
    SELECT basin, reading, coalesce(n, 0) AS own, coalesce(sum(n) OVER (PARTITION BY reading, bin), 0) - own AS other,
           sum(n) OVER (PARTITION BY reading, basin)::BIGINT AS n_values,
           sum(n) OVER (PARTITION BY reading)::BIGINT - n_values AS n_other
    FROM (SELECT *, unnest(range(30)) AS bin FROM (SELECT DISTINCT basin, reading FROM counts))
    LEFT JOIN counts USING (basin, reading, bin)
)
SELECT basin, reading, n_values, n_other, sum(abs(own / n_values - other / nullif(n_other, 0))) / 2 AS drift
FROM bins GROUP BY ALL
"""

FACIES_SUMMARY = f"""
WITH readings AS (
    SELECT name, value, (value - avg(value) OVER same) / nullif(stddev_samp(value) OVER same, 0) AS z
    FROM {unpivot_log_sql("facies_log", f"depth_md, {_SENSORS}, facies")} WINDOW same AS (PARTITION BY name)
)
SELECT name AS column_name, count(value) AS n_values, count(*) - n_values AS n_null,
       100 * n_null / count(*) AS null_pct, {SUMMARY_STATS_AGGS},
       CASE WHEN n_values < 3 THEN NULL WHEN min_value = max_value THEN 0
            ELSE n_values / ((n_values - 1) * (n_values - 2)) * sum(z * z * z) END AS skewness,
       (SELECT count(DISTINCT well) FROM facies_log) AS n_wells
FROM readings GROUP BY name
"""

LITHOLOGY_SUMMARY = f"""
WITH readings AS {unpivot_log_sql("lithology_log", _READINGS)},
stats AS (SELECT name, count(*) - count(value) AS n_null, {SUMMARY_STATS_AGGS} FROM readings GROUP BY name),
outliers AS (
    SELECT name, count(*) FILTER ({IS_LOW_OUTLIER} OR {IS_HIGH_OUTLIER}) AS n_outliers, 100 * n_outliers / count(*) AS outlier_pct
    FROM readings JOIN stats USING (name) GROUP BY name
)
SELECT name AS column_name, stats.* EXCLUDE (name), q1 - 1.5 * (q3 - q1) AS low_fence,
       q3 + 1.5 * (q3 - q1) AS high_fence, n_outliers, outlier_pct, outlier_pct > 1 AS flagged
FROM stats JOIN outliers USING (name)
"""
