"""Filing-level outputs: typed reads, latest filings, last periods and tied periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscore.operators.latest import latest_per_key, latest_period_rows
from credscore.schemas import AMOUNT_COLUMNS, FILER_KEY, FILING_ID, MICRO_TABLE, OTHER_TABLE, PERIOD_END, SCHEMAS
from credscore.sources.tables import read_table, typed_filings


def typed_micro_filings(spark: SparkSession, folder: str) -> DataFrame:
    return typed_filings(read_table(spark, folder, MICRO_TABLE), MICRO_TABLE)


def typed_other_filings(spark: SparkSession, folder: str) -> DataFrame:
    return typed_filings(read_table(spark, folder, OTHER_TABLE), OTHER_TABLE)


def latest_filing(filings: DataFrame, table: str) -> DataFrame:
    """Each filer's latest filing, all columns unchanged, one row per number."""
    cols = SCHEMAS[table].fieldNames()
    return latest_per_key(filings, [c for c in cols if c != FILER_KEY]).select(*cols)


def latest_filing_ties(filings: DataFrame, table: str) -> DataFrame:
    """Every distinct filing on its filer's latest period end."""
    names = SCHEMAS[table].fieldNames()
    return latest_period_rows(filings.select(*names)).select(*names)


def latest_micro_filing(spark: SparkSession, folder: str) -> DataFrame:
    return latest_filing(read_table(spark, folder, MICRO_TABLE), MICRO_TABLE)


def latest_other_filing(spark: SparkSession, folder: str) -> DataFrame:
    return latest_filing(read_table(spark, folder, OTHER_TABLE), OTHER_TABLE)


def latest_micro_filing_ties(spark: SparkSession, folder: str) -> DataFrame:
    return latest_filing_ties(read_table(spark, folder, MICRO_TABLE), MICRO_TABLE)


def latest_other_filing_ties(spark: SparkSession, folder: str) -> DataFrame:
    return latest_filing_ties(read_table(spark, folder, OTHER_TABLE), OTHER_TABLE)


def filer_periods(filings: DataFrame) -> DataFrame:
    """Per non-NULL number: latest non-NULL period end and count of distinct filing ids.

    Filings are first made distinct on (number, filing_id, enddate), a shuffle that spreads a hot
    filer over many tasks; the per-number count after it combines map-side.
    """
    return (
        filings.where(F.col(FILER_KEY).isNotNull())
        .select(FILER_KEY, FILING_ID, PERIOD_END)
        .distinct()
        .groupBy(FILER_KEY)
        .agg(F.max(PERIOD_END).alias("last_end"), F.count(F.lit(1)).alias("filings"))
    )


def last_period_per_company(spark: SparkSession, folder: str) -> DataFrame:
    micro = filer_periods(read_table(spark, folder, MICRO_TABLE))
    other = filer_periods(read_table(spark, folder, OTHER_TABLE))
    none_date = F.lit(None).cast("date")
    both = micro.select(
        FILER_KEY, F.col("last_end").alias("m_end"), none_date.alias("o_end"),
        F.col("filings").alias("m_n"), F.lit(0).cast("long").alias("o_n"),
    ).unionByName(
        other.select(
            FILER_KEY, none_date.alias("m_end"), F.col("last_end").alias("o_end"),
            F.lit(0).cast("long").alias("m_n"), F.col("filings").alias("o_n"),
        )
    )
    return both.groupBy(FILER_KEY).agg(
        F.max("m_end").alias("last_micro_enddate"),
        F.max("o_end").alias("last_other_enddate"),
        F.sum("m_n").alias("micro_filings"),
        F.sum("o_n").alias("other_filings"),
    )


def tied_periods(filings: DataFrame, table: str) -> DataFrame:
    """Filers whose latest period holds two or more filings, with the number of distinct
    amount texts among them (NULL equal to NULL)."""
    amounts = F.struct(*AMOUNT_COLUMNS[table])
    per_text = (
        latest_period_rows(filings.select(FILER_KEY, PERIOD_END, FILING_ID, amounts.alias("amounts")))
        .groupBy(FILER_KEY, PERIOD_END, "amounts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_text.groupBy(FILER_KEY, PERIOD_END)
        .agg(F.sum("n").alias("filings"), F.count(F.lit(1)).alias("distinct_amounts"))
        .where(F.col("filings") >= 2)
        .select(F.lit(table).alias("source_table"), FILER_KEY, PERIOD_END, "filings", "distinct_amounts")
    )


def tied_latest_filings(spark: SparkSession, folder: str) -> DataFrame:
    return tied_periods(read_table(spark, folder, MICRO_TABLE), MICRO_TABLE).unionByName(
        tied_periods(read_table(spark, folder, OTHER_TABLE), OTHER_TABLE)
    )
