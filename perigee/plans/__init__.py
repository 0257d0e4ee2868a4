"""Ready-to-run queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Plans never modify their input directory. Plans that load or maintain tables write to a new trial
warehouse in the cluster's shared directory and report on what was written. To run against your own
warehouse, call the functions in `perigee.jobs` and `perigee.streaming`.

For plans that can be expressed in SQL, `sql/` contains the equivalent DuckDB query.
"""
