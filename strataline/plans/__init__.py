"""The jobs. Each takes a session and the folder with the input tables, and returns a DataFrame.

Jobs that also write take an `output_dir`; see `strataline.sources.outputs.OutputFolder`. Where SQL can state a
job's result, a `*_sql` module next to the job does so for DuckDB, and the tests compare the two.
"""
