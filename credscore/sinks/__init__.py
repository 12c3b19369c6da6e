"""Sinks: whole-table overwrites, keyed tables that grow by batches, and CSV export."""

from credscore.sinks.csv_export import export_csv, read_csv_export
from credscore.sinks.tables import add_batch, compact, overwrite_table, read_keyed, start_keyed, table_exists

__all__ = [
    "add_batch",
    "compact",
    "export_csv",
    "overwrite_table",
    "read_csv_export",
    "read_keyed",
    "start_keyed",
    "table_exists",
]
