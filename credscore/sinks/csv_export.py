"""Delimited text export of a table, with a header line, that reads back exactly.

Fields holding a comma, a double quote or a line break are quoted with inner quotes doubled; an
empty string is written as two double quotes and NULL as an empty field, so the two stay apart on
the way back. Leading and trailing blanks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Reading back, an unquoted empty field becomes the NUL character, which then reads as NULL,
# while a quoted empty field stays the empty string.
_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",  # the header must name the expected columns
}


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` as CSV, replacing any earlier export there.

    Every part file starts with the header line, so each file reads on its own.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(folder)


def read_csv_export(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text, NULL and empty strings kept apart."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(folder)
