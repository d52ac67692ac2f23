"""Ready-made jobs over a folder of Parquet tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that publish output write it to a
new workspace in the session's shared scratch directory, then read it back and return it.

Each job has a matching `*_SQL` constant: an equivalent DuckDB reference query, written for clarity
rather than speed. The tests compare the two results.
"""
