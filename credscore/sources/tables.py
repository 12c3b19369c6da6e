"""Reading the register, the filing exports and rule tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credscore.functions.amounts import read_amount
from credscore.schemas import (
    AMOUNT_COLUMNS,
    FILING_HEADER,
    METRIC_RULES_TABLE,
    MICRO_TABLE,
    OTHER_TABLE,
    RECEIVED_AT,
    REGISTER_TABLE,
    SCHEMAS,
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail fast when a declared column is missing from ``actual`` or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    retyped = [
        f"{f.name}: {found[f.name].simpleString()} instead of {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name in found and found[f.name] != f.dataType
    ]
    if missing or retyped:
        problems = []
        if missing:
            problems.append("missing " + ", ".join(missing))
        if retyped:
            problems.append("retyped " + "; ".join(retyped))
        raise SchemaMismatch(f"{table}: " + " and ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read parquet at ``path`` as ``schema`` after checking the files carry every declared column
    with its declared type; fails fast otherwise.

    Only footers are read for the check, and the checked scan is the one returned, so column
    pruning and filter pushdown work as usual.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, table)
    return df.select(*schema.fieldNames())


def checked(df: DataFrame, table: str) -> DataFrame:
    """Check an already loaded DataFrame against the declared schema of ``table``; keep its columns."""
    schema = SCHEMAS[table]
    check_schema(df.schema, schema, table)
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class Inputs:
    """The three inputs of a rating run, each read through its declared schema."""

    register: DataFrame
    micro: DataFrame
    other: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Read ``<folder>/<table>.parquet`` for the register and both filing exports."""
        return cls(
            register=read_table(spark, folder, REGISTER_TABLE),
            micro=read_table(spark, folder, MICRO_TABLE),
            other=read_table(spark, folder, OTHER_TABLE),
        )

    def _received(self, condition: Column) -> Inputs:
        return Inputs(self.register, self.micro.where(condition), self.other.where(condition))

    def received_before(self, moment: str) -> Inputs:
        """Only filings received strictly before ``moment`` (ISO text with its zone, such as
        ``2024-01-01T00:00:00Z``)."""
        return self._received(F.col(RECEIVED_AT) < F.lit(moment).cast("timestamp"))

    def received_until(self, moment: str) -> Inputs:
        """Only filings received at or before ``moment``."""
        return self._received(F.col(RECEIVED_AT) <= F.lit(moment).cast("timestamp"))

    def received_after(self, moment: str) -> Inputs:
        """Only filings received after ``moment``."""
        return self._received(F.col(RECEIVED_AT) > F.lit(moment).cast("timestamp"))


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the known tables from ``folder`` through its declared schema."""
    return read_declared(spark, table_path(folder, table), SCHEMAS[table], table)


def read_metric_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_RULES_TABLE)


def typed_filings(filings: DataFrame, table: str) -> DataFrame:
    """One row per filing_id with every amount read as decimal(20,2); unreadable amounts are NULL.

    Repeated rows of a filing_id are exact copies, so a plain ``distinct`` collapses them; it is a
    hash aggregate with map-side combine, so a filer holding many rows does not load one task.
    """
    amounts = AMOUNT_COLUMNS[table]
    return filings.select(*FILING_HEADER, *amounts).distinct().select(
        *FILING_HEADER, *[read_amount(c).alias(c) for c in amounts]
    )
