"""DuckDB SQL reference queries for the final results of the `streams` jobs."""

from strataline.plans.profiles_sql import unpivot_log_sql

WELL_SUMMARIES = """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (usable) AS n_usable,
       min(vs_approx_adjusted) FILTER (usable) AS x_min, max(vs_approx_adjusted) FILTER (usable) AS x_max,
       avg(horizon_z_adjusted) FILTER (usable) AS z_mean, max(picked_at) AS last_picked_at
FROM (SELECT DISTINCT *, isfinite(vs_approx_adjusted) AND isfinite(horizon_z_adjusted) AS usable FROM horizon_points)
GROUP BY file_name
"""

DAILY_PROFILES = f"""
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_day, coalesce(basin, 'Unknown') AS basin, name AS reading,
       count(*) AS n_rows, count(*) - count(value) AS n_null, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM {unpivot_log_sql("lithology_log", "gr, rt, nphi, rhob, dt, pe")} WHERE logged_at IS NOT NULL GROUP BY ALL
"""
