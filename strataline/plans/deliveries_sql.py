"""DuckDB SQL equivalent of the only `deliveries` result that does not require CSV parsing."""

FILE_CATALOG = """
SELECT *, size_bytes / 1048576 AS size_mib, ends_with(file_name, '.csv') AS is_csv, file_name = 'train.csv' AS is_train,
       row_number() OVER (PARTITION BY folder ORDER BY file_name) <= 2 AS in_preview
FROM (
    SELECT file_path, coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
           string_split(file_path, '/')[-1] AS file_name, strlen(file_text) AS size_bytes
    FROM dataset_files
)
"""
