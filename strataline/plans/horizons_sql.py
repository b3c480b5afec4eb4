"""DuckDB SQL equivalents of the `horizons` results."""

_KNOTS_CTE = """
knots AS (
    SELECT file_name, x, avg(z) AS z
    FROM (SELECT DISTINCT file_name, line_no, vs_approx_adjusted AS x, horizon_z_adjusted AS z FROM horizon_points)
    WHERE isfinite(x) AND isfinite(z)
    GROUP BY ALL
),
extents AS (SELECT file_name, min(x) AS x_min, ceil(max(x) - min(x))::BIGINT + 1 AS n FROM knots GROUP BY ALL)"""

_GRID_CTE = """
lines AS (
    SELECT *, coalesce((lead(z) OVER well - z) / (lead(x) OVER well - x), 0) AS slope
    FROM knots WINDOW well AS (PARTITION BY file_name ORDER BY x)
),
steps AS (SELECT file_name, idx, x_min + idx AS x FROM (SELECT *, unnest(range(n)) AS idx FROM extents)),
grid AS (
    SELECT s.file_name, s.idx, s.x, l.z + l.slope * (s.x - l.x) AS z
    FROM steps s ASOF JOIN lines l ON s.file_name = l.file_name AND s.x >= l.x
)"""

_CHUNKS_CTE = """
starts AS (
    SELECT file_name, n, n // 1200 AS chunk_no, n // 1200 * 600 AS start_idx FROM extents
    UNION ALL
    SELECT file_name, n, chunk_no + 1,
           start_idx + 350 + ('0x' || md5('42|chunk|' || file_name || '|' || start_idx)[:13])::BIGINT % 251
    FROM starts WHERE n - start_idx >= 1500
),
cuts AS (
    SELECT file_name, n, chunk_no, 'full' AS phase, chunk_no * 600 AS start_idx
    FROM (SELECT *, unnest(range(n // 1200)) AS chunk_no FROM extents)
    UNION ALL
    SELECT file_name, n, chunk_no, 'drawn', start_idx FROM starts WHERE n - start_idx >= 1500
    UNION ALL
    SELECT file_name, n, chunk_no + k, 'third', start_idx + k * ((n - start_idx) // 3)
    FROM (SELECT *, unnest(range(3)) AS k FROM starts WHERE n - start_idx < 1500)
),
chunks AS (
    SELECT *, n_points < 301 AS too_short,
           CASE WHEN n_points >= 301 THEN 'g_' || md5(file_name || '_' || start_idx)[:10] END AS geology_id
    FROM (
        SELECT file_name, chunk_no::INT AS chunk_no, phase, start_idx,
               (coalesce(lead(start_idx) OVER well, n) - start_idx)::INT AS n_points
        FROM cuts WINDOW well AS (PARTITION BY file_name ORDER BY chunk_no)
    )
)"""

_POINTS_CTE = """
places AS (SELECT *, unnest(range(301 - n_points, 301))::INT AS pos FROM chunks WHERE NOT too_short),
points AS (
    SELECT p.file_name, start_idx, n_points, geology_id, pos,
           z - max(z) FILTER (pos = 0) OVER (PARTITION BY p.file_name, start_idx) AS rel_z
    FROM places p JOIN grid g ON p.file_name = g.file_name AND g.idx = start_idx + n_points - 301 + pos
)"""

WITH_CHUNKS = f"WITH RECURSIVE {_KNOTS_CTE}, {_CHUNKS_CTE}"

_WITH_POINTS = f"{WITH_CHUNKS}, {_GRID_CTE}, {_POINTS_CTE}"


def long_windows(table: str) -> str:
    """Return a subquery that unpivots a wide table to one row per window and position, nulling non-finite values."""
    return f"""(
        SELECT row_id, geology_id, replace(name[5:], 'm', '-')::INT AS pos, CASE WHEN isfinite(v) THEN v END AS value
        FROM {table} UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS('^pos_')))
    )"""


RESAMPLED_GRID = f"WITH {_KNOTS_CTE}, {_GRID_CTE} SELECT * FROM grid"

CHUNK_PLAN = f"{WITH_CHUNKS} SELECT * FROM chunks"

WINDOW_POINTS = f"{_WITH_POINTS} SELECT file_name, start_idx, pos, rel_z FROM points"

WINDOW_SUMMARIES = f"""
{_WITH_POINTS}
SELECT file_name, start_idx, n_points, geology_id,
       avg(rel_z) FILTER (pos < 0) AS mean_past,
       stddev_samp(rel_z) FILTER (pos < 0) AS std_past,
       max(rel_z) FILTER (pos = 100) AS target
FROM points GROUP BY ALL
"""

MERGED_WINDOWS = f"""
{_WITH_POINTS}
SELECT row_id, c.file_name, c.start_idx, c.geology_id,
       max(value) FILTER (s.pos = 100) AS target_x,
       max(rel_z) FILTER (s.pos = 100) AS target_y,
       count(value)::INT AS n_values_x,
       count(rel_z)::INT AS n_values_y,
       max(abs(value - rel_z)) AS max_abs_diff
FROM {long_windows("train_windows")} s
JOIN chunks c ON s.geology_id = c.geology_id
LEFT JOIN points p ON p.file_name = c.file_name AND p.start_idx = c.start_idx AND p.pos = s.pos
GROUP BY ALL
"""

WELL_CHECKS = """
WITH lines AS (
    SELECT file_name, line_no, count(*) AS copies,
           CASE WHEN isfinite(vs_approx_adjusted) AND isfinite(horizon_z_adjusted) THEN vs_approx_adjusted END AS x
    FROM horizon_points GROUP BY ALL
),
wells AS (
    SELECT file_name, sum(copies)::BIGINT AS n_rows, count(*) AS n_lines, count(*) - count(x) AS n_unusable,
           count(x) - count(DISTINCT x) AS n_equal_x, count(*) FILTER (x < previous) AS n_backsteps,
           min(x) AS x_min, max(x) AS x_max, coalesce(ceil(max(x) - min(x))::BIGINT + 1, 0) AS n_grid
    FROM (SELECT *, lag(x IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS previous FROM lines)
    GROUP BY ALL
)
SELECT *, n_unusable + n_equal_x + n_backsteps = 0 AS is_clean FROM wells
"""
