"""Jobs of (spark, folder): ratings, reports, filing outputs, quality reports, history and export.

Modules ending in ``_sql`` state the same results as plain SQL for DuckDB; the tests compare them.
"""
