"""Predefined jobs for the air-quality, weather and earthquake tables.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write output use a new
folder under `spark.checkpoint.dir`. Where a result can be expressed in plain SQL, an equivalent DuckDB query is
defined next to the job, and the tests compare the two.
"""
