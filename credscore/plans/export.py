"""The profile as the extraction delivers it: by running the extraction SQL, and as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credscore.plans.rating import company_profile
from credscore.schemas import PROFILE_COLUMNS
from credscore.session import shared_path
from credscore.sinks.csv_export import export_csv, read_csv_export
from credscore.sources.tables import Inputs
from credscore.sources.warehouse import run_extraction


def profile_csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the profile to ``target`` (a folder below the checkpoint folder by default), replacing
    any earlier export, and return the export read back through its header."""
    target = target or shared_path(spark, "exports", "company_profile")
    export_csv(company_profile(spark, folder), target)
    return read_csv_export(spark, target, list(PROFILE_COLUMNS))


def warehouse_query_source(spark: SparkSession, folder: str) -> DataFrame:
    """The standard profile loaded by running the configured extraction SQL over the tables."""
    inputs = Inputs.from_folder(spark, folder)
    return run_extraction(spark, inputs.register, inputs.micro, inputs.other)
