"""Sources: declared-schema table reads and the warehouse query source."""

from credscore.sources.tables import (
    Inputs,
    SchemaMismatch,
    check_schema,
    checked,
    read_declared,
    read_metric_rules,
    read_table,
    table_path,
    typed_filings,
)
from credscore.sources.warehouse import EXTRACTION_SQL, extraction_sql, read_query, run_extraction

__all__ = [
    "EXTRACTION_SQL",
    "Inputs",
    "SchemaMismatch",
    "check_schema",
    "extraction_sql",
    "checked",
    "read_declared",
    "read_metric_rules",
    "read_query",
    "read_table",
    "run_extraction",
    "table_path",
    "typed_filings",
]
