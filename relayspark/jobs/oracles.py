"""Reference SQL (DuckDB dialect) for the named jobs, keyed by job name.

The statements live in :mod:`relayspark.jobs.reference_sql`.  Each one
computes a job's result over the input tables registered as views under their
own names; tests run the job and the SQL on the same small tables and compare
the rows.
"""

from __future__ import annotations

from relayspark.jobs.reference_sql import BY_JOB


def reference_sql() -> dict[str, str]:
    return dict(BY_JOB)
