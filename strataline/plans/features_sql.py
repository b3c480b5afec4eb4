"""DuckDB SQL equivalents of the `features` results."""

from strataline.plans.horizons_sql import long_windows
from strataline.plans.profiles_sql import QUARTILE_AGGS, unpivot_log_sql

_SENSORS = "gr, rhob, nphi, dtc, ild_log10, pe"
_READINGS = "depth_md, gr, rt, nphi, rhob, dt, pe, vsh, dist_pilot"
_DERIVED = "gr_norm, log_rt, nphi_rhob_product, nphi_rhob_ratio, acoustic_impedance, dist_pilot_sq, gr_rt_ratio"
_FEATURES = f"{_READINGS}, {_DERIVED}, basin_code, mud_type_code"
_ROBUST_SCALE_EXPR = "(value - median) / if(q3 - q1 < 1e-12, 1, q3 - q1)"


def _format_columns(template: str, columns: str) -> str:
    return ", ".join(template.format(name) for name in columns.split(", "))


def _finite_or_null_sql(columns: str) -> str:
    return _format_columns("CASE WHEN isfinite({0}) THEN {0} END AS {0}", columns)


def _pivot_sql(value_expr: str, columns: str) -> str:
    return _format_columns(
        f"max({value_expr}) FILTER (name = '{{0}}') AS {{0}}", columns
    )


def _category_code_join_sql(column: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT coalesce({column}, 'Unknown') AS category, row_number() OVER (ORDER BY category) - 1 AS code
        FROM lithology_log GROUP BY category
    ) {column}s ON coalesce({column}, 'Unknown') = {column}s.category"""


_LOGS_CTE = f"""
WITH logs AS (
    SELECT dataset, sample_id, {_finite_or_null_sql(_READINGS)},
           coalesce(basins.code, -1)::INT AS basin_code, coalesce(mud_types.code, -1)::INT AS mud_type_code
    FROM (
        SELECT 'train' AS dataset, * FROM lithology_log
        UNION ALL BY NAME SELECT 'test' AS dataset, * FROM lithology_test
    ) {_category_code_join_sql("basin")} {_category_code_join_sql("mud_type")}
),
train AS (SELECT * FROM logs WHERE dataset = 'train'),
derived AS (
    SELECT *, (gr - (SELECT min(gr) FROM train)) / (SELECT max(gr) - min(gr) + 1e-8 FROM train) AS gr_norm,
           ln(nullif(greatest(1 + coalesce(rt, (SELECT quantile_cont(rt, 0.5) FROM train)), 0), 0)) AS log_rt,
           nphi * rhob AS nphi_rhob_product, nphi / (rhob + 1e-8) AS nphi_rhob_ratio,
           rhob * 1e6 / (dt + 1e-8) AS acoustic_impedance, dist_pilot * dist_pilot AS dist_pilot_sq,
           gr / (coalesce(rt, 1) + 1) AS gr_rt_ratio
    FROM logs
)"""

_IMPUTE_AND_STATS_CTE = f"""
medians AS (SELECT name, quantile_cont(value, 0.5) AS fill FROM raw WHERE dataset = 'train' GROUP BY name),
filled AS (
    SELECT * REPLACE (CASE WHEN fill IS NOT NULL THEN coalesce(value, fill) END AS value), raw.value IS NULL AS missing
    FROM raw JOIN medians USING (name)
),
quartiles AS (SELECT name, {QUARTILE_AGGS} FROM filled WHERE dataset = 'train' GROUP BY name)"""

DERIVED_FEATURES = f"{_LOGS_CTE} SELECT sample_id, {_finite_or_null_sql(_DERIVED)} FROM derived WHERE dataset = 'train'"

CATEGORY_CODES = f"""
{_LOGS_CTE}
SELECT dataset, sample_id, basin_code, mud_type_code, -1 IN (basin_code, mud_type_code) AS has_unseen FROM logs
"""

IMPUTED_READINGS = f"""
{_LOGS_CTE}, raw AS {unpivot_log_sql("logs", _READINGS)}, {_IMPUTE_AND_STATS_CTE}
SELECT dataset, sample_id, {_pivot_sql("value", _READINGS)}, count(*) FILTER (missing)::INT AS n_missing
FROM filled GROUP BY ALL
"""

SCALED_LITHOLOGY_FEATURES = f"""
{_LOGS_CTE}, raw AS {unpivot_log_sql("derived", _FEATURES)}, {_IMPUTE_AND_STATS_CTE}
SELECT dataset, sample_id, {_pivot_sql(_ROBUST_SCALE_EXPR, _FEATURES)} FROM filled JOIN quartiles USING (name) GROUP BY ALL
"""

WINDOW_FEATURES = f"""
WITH points AS (
    SELECT 'train' AS dataset, * FROM {long_windows("train_windows")}
    UNION ALL SELECT 'test', * FROM {long_windows("test_windows")}
),
raw AS (
    SELECT dataset, row_id, pos AS name, value FROM points WHERE pos <= 0
    UNION ALL SELECT dataset, row_id, 1, avg(value) FROM points WHERE pos < 0 GROUP BY dataset, row_id
    UNION ALL SELECT dataset, row_id, 2, stddev_samp(value) FROM points WHERE pos < 0 GROUP BY dataset, row_id
),
{_IMPUTE_AND_STATS_CTE},
windows AS (SELECT dataset, row_id, geology_id, max(value) FILTER (pos = 100) AS target FROM points GROUP BY ALL)
SELECT dataset, row_id, geology_id, list(value ORDER BY name) AS features,
       list({_ROBUST_SCALE_EXPR} ORDER BY name) AS scaled_features, target
FROM filled JOIN quartiles USING (name) JOIN windows USING (dataset, row_id) WHERE fill IS NOT NULL GROUP BY ALL
"""

SCALED_SENSORS = f"""
WITH readings AS {unpivot_log_sql("facies_log", _SENSORS)}
SELECT row_id, {_pivot_sql(_ROBUST_SCALE_EXPR, _SENSORS)}
FROM readings JOIN (SELECT name, {QUARTILE_AGGS} FROM readings GROUP BY name) USING (name) GROUP BY row_id
"""

CLASS_WEIGHTS = """
SELECT sample_id, lithology, (dense_rank() OVER (ORDER BY lithology) - 1)::INT AS class_code,
       count(*) OVER () / (count(DISTINCT lithology) OVER () * count(*) OVER (PARTITION BY lithology)) AS weight
FROM lithology_log WHERE lithology IS NOT NULL
"""

GAMMA_TRENDS = f"""
SELECT row_id, well, depth_md, gr - lag(gr) OVER down AS gr_diff,
       gr_diff / nullif(depth_md - lag(depth_md) OVER down, 0) AS gr_gradient,
       avg(gr) OVER (down ROWS 4 PRECEDING) AS gr_rolling_mean
FROM (SELECT * REPLACE ({_finite_or_null_sql("gr")}) FROM facies_log WHERE well IS NOT NULL AND isfinite(depth_md))
WINDOW down AS (PARTITION BY well ORDER BY depth_md, row_id)
"""

ROCK_LAYERS = """
WITH marked AS (
    SELECT *, lithology IS DISTINCT FROM lag(lithology) OVER (PARTITION BY well ORDER BY depth_md, sample_id) AS is_top
    FROM lithology_log WHERE well IS NOT NULL AND lithology IS NOT NULL AND isfinite(depth_md)
),
numbered AS (
    SELECT *, count(*) FILTER (is_top) OVER (PARTITION BY well ORDER BY depth_md, sample_id) AS layer_no FROM marked
),
runs AS (
    SELECT well, layer_no, lithology, count(*) AS n_samples, min(depth_md) AS top_depth, max(depth_md) AS last_depth
    FROM numbered GROUP BY ALL
)
SELECT well, layer_no, lithology, n_samples, top_depth,
       coalesce(lead(top_depth) OVER (PARTITION BY well ORDER BY layer_no), last_depth) AS base_depth,
       base_depth - top_depth AS thickness
FROM runs
"""
