"""DuckDB SQL reference query for the only `samples` job that does not use randomness."""

CONTIGUOUS_IDS = "SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS id, well FROM lithology_test"
