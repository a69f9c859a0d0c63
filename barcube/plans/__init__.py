"""Predefined jobs, each a function that takes a Spark session and a directory of input tables.

Each job returns a DataFrame. Jobs that persist tables write them to `out`, which defaults to a new
directory under `spark.checkpoint.dir`. Rerunning a job in the same directory returns the result for the
current input. Each module has a companion `_sql` module with reference implementations in plain DuckDB
SQL for testing.
"""

from datetime import date

# Fixed default dates keep job results reproducible regardless of when they run.
RUN_DATE = date(2025, 2, 3)
CUTOVER = date(2025, 1, 1)
