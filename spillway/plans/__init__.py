"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job use a fresh scratch
directory and return the job's output. A `.sql` file of the same name contains the equivalent DuckDB query.
"""
