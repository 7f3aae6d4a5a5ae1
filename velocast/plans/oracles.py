"""DuckDB statements of query results, used to check the Spark jobs independently.

Each statement reads the landed tables as views under their own names. The
statements live beside the queries they check; this module only collects them.
"""

from __future__ import annotations


def oracle_statements() -> dict[str, str]:
    from velocast.plans import runs_sql, snapshots_sql, trip_files_sql, trips_sql, weather_sql

    statements: dict[str, str] = {}
    for module in (trip_files_sql, trips_sql, weather_sql, snapshots_sql, runs_sql):
        statements.update(module.STATEMENTS)
    return statements
