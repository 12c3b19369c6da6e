"""Data-quality reports: what the rating silently treats as missing, unreadable or doubled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscore.functions.amounts import amount_sql, is_unreadable_amount
from credscore.functions.dates import as_of_column, read_dmy_date
from credscore.operators.latest import dated
from credscore.operators.names import same_firms
from credscore.operators.profile import distinct_register
from credscore.plans.rating import AS_OF
from credscore.functions.text import corrected_number
from credscore.presets import ACCOUNTS
from credscore.schemas import (
    AMOUNT_COLUMNS, FILER_KEY, FILING_ID, KEY, MICRO_STEMS, MICRO_TABLE, OTHER_TABLE, PERIOD_END, REGISTER_COLUMNS,
)
from credscore.session import shared_path
from credscore.sinks.tables import overwrite_table
from credscore.sources.tables import Inputs


def register_problems(register: DataFrame, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """(companynumber, problem, value) over distinct register rows: duplicate_number,
    unreadable_date, future_date and unlisted_accounts."""
    rows = distinct_register(register)
    as_of_c = as_of_column(as_of)
    born = read_dmy_date("incorporationdate")
    date_text = F.col("incorporationdate")
    accounts = F.col("accounts_accountcategory")
    doubled = (
        rows.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(KEY, F.lit("duplicate_number").alias("problem"), F.col(KEY).alias("value"))
    )
    per_row = F.array(
        F.when(date_text.isNotNull() & born.isNull(), F.struct(F.lit("unreadable_date").alias("problem"), date_text.alias("value"))),
        F.when(born > as_of_c, F.struct(F.lit("future_date").alias("problem"), date_text.alias("value"))),
        F.when(accounts.isNotNull() & ACCOUNTS.expression().isNull(),
               F.struct(F.lit("unlisted_accounts").alias("problem"), accounts.alias("value"))),
    )
    found = rows.select(KEY, F.explode(per_row).alias("p")).where(F.col("p").isNotNull()).select(KEY, "p.problem", "p.value")
    return doubled.unionByName(found).distinct()


def register_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register report to its own table beside the rating and return it."""
    out = shared_path(spark, "tables", "register_validation")
    overwrite_table(register_problems(Inputs.from_folder(spark, folder).register), out)
    return spark.read.parquet(out)


def duplicate_register_numbers(spark: SparkSession, folder: str) -> DataFrame:
    register = Inputs.from_folder(spark, folder).register.select(*REGISTER_COLUMNS)
    per_row = register.groupBy(*REGISTER_COLUMNS).agg(F.count(F.lit(1)).alias("raw"))
    return (
        per_row.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("raw").alias("raw_rows"))
        .where(F.col("distinct_rows") > 1)
    )


def unreadable_amounts(filings: DataFrame, table: str) -> DataFrame:
    """(source_table, filing_id, amount_column, value) for each amount text of each filing row
    that does not read as a number; works on batch and streaming filings alike."""
    entries = F.array(
        *[
            F.when(is_unreadable_amount(c), F.struct(F.lit(c).alias("amount_column"), F.col(c).alias("value")))
            for c in AMOUNT_COLUMNS[table]
        ]
    )
    return (
        filings.select(F.lit(table).alias("source_table"), FILING_ID, F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("source_table", FILING_ID, "e.amount_column", "e.value")
    )


def quarantined_amounts(filings: DataFrame, table: str) -> DataFrame:
    """Unreadable amounts, once per filing and column (repeated rows of a filing are copies)."""
    return unreadable_amounts(filings, table).distinct()


def amount_quarantine(inputs: Inputs) -> DataFrame:
    return quarantined_amounts(inputs.micro, MICRO_TABLE).unionByName(quarantined_amounts(inputs.other, OTHER_TABLE))


def filing_amount_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write unreadable amounts to their own table (scoring reads them as unknown) and return it."""
    out = shared_path(spark, "tables", "filing_amount_quarantine")
    overwrite_table(amount_quarantine(Inputs.from_folder(spark, folder)), out)
    return spark.read.parquet(out)


def orphans(filings: DataFrame, table: str, numbers: DataFrame) -> DataFrame:
    """Filings with no number or an unregistered one, once per filing.

    Copies are removed before the join: nothing then needs a number's rows together after it, and
    adaptive execution can split the partition of a number with many filings.
    """
    one = filings.select(F.lit(table).alias("source_table"), FILING_ID, FILER_KEY).distinct()
    missing = one.where(F.col(FILER_KEY).isNull()).withColumn("reason", F.lit("null_number"))
    unknown = (
        one.where(F.col(FILER_KEY).isNotNull())
        .join(numbers, one[FILER_KEY] == numbers[KEY], "left_anti")
        .withColumn("reason", F.lit("not_registered"))
    )
    return missing.unionByName(unknown)


def orphan_filings(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    numbers = inputs.register.select(KEY)
    return orphans(inputs.micro, MICRO_TABLE, numbers).unionByName(orphans(inputs.other, OTHER_TABLE, numbers))


def matched_orphans(filings: DataFrame, table: str, numbers: DataFrame) -> DataFrame:
    """Filings under an unregistered number that is a registered one when corrected, once per filing.

    ``becomes_latest`` marks those that would be their company's latest filing of this table if all
    matched filings counted. The register only stands on the right of anti and semi joins, so a number
    with many filings can be split.
    """
    one = filings.select(FILING_ID, FILER_KEY, PERIOD_END).where(F.col(FILER_KEY).isNotNull()).distinct()
    lost = one.join(numbers, one[FILER_KEY] == numbers[KEY], "left_anti").withColumn("match", corrected_number(FILER_KEY))
    matched = lost.join(numbers, lost["match"] == numbers[KEY], "left_semi")
    mark = F.struct(PERIOD_END, FILING_ID)
    counted = filings.select(F.col(FILER_KEY).alias("company"), mark.alias("mark"))
    counted = counted.unionByName(matched.select(F.col("match").alias("company"), mark.alias("mark")))
    last = counted.where(F.col(f"mark.{PERIOD_END}").isNotNull()).groupBy("company").agg(F.max("mark").alias("last"))
    latest = F.col(PERIOD_END).isNotNull() & (mark == F.col("last"))
    return matched.join(last, F.col("match") == F.col("company"), "left").select(
        F.lit(table).alias("source_table"), FILING_ID, FILER_KEY, F.col("match").alias(KEY),
        F.coalesce(latest, F.lit(False)).alias("becomes_latest"),
    )


def orphan_filing_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Filings that the rating drops for a mistyped number, with the registered company meant."""
    inputs = Inputs.from_folder(spark, folder)
    numbers = inputs.register.select(KEY)
    return matched_orphans(inputs.micro, MICRO_TABLE, numbers).unionByName(matched_orphans(inputs.other, OTHER_TABLE, numbers))


def restated_amounts(micro: DataFrame) -> DataFrame:
    """Prior-year amounts that differ from what the filer stated a year earlier, one row per filing and metric.

    The filings of a month are reduced to the last one before the shuffle, so that a filer with many
    filings brings one row for each month and task to the join of neighbouring years.
    """
    month = F.trunc(PERIOD_END, "month").alias("month")
    amounts = [p + s for s in MICRO_STEMS for p in ("current", "previous")]
    order = F.struct(PERIOD_END, FILING_ID)
    counting = dated(micro).groupBy(FILER_KEY, month).agg(F.max_by(F.struct(PERIOD_END, FILING_ID, *amounts), order).alias("f"))
    earlier = counting.select(
        FILER_KEY, F.add_months("month", 12).alias("month"), F.col(f"f.{FILING_ID}").alias("earlier_filing_id"),
        *[F.col(f"f.current{s}").alias(f"first{s}") for s in MICRO_STEMS],
    )
    pairs = counting.select(FILER_KEY, "month", "f.*").join(earlier, [FILER_KEY, "month"])
    metrics = F.array(*[
        F.struct(F.lit(s).alias("metric"), F.col(f"first{s}").alias("first_value"), F.col(f"previous{s}").alias("restated_value"),
                 F.col(f"current{s}").alias("now"))
        for s in MICRO_STEMS
    ])
    rows = pairs.select(FILING_ID, FILER_KEY, PERIOD_END, "earlier_filing_id", F.inline(metrics))
    rows = rows.withColumns({f"{c}_read": F.expr(amount_sql(c)) for c in ("first_value", "restated_value", "now")})
    points = lambda before: F.when(F.col("now_read") > before, 5).when(F.col("now_read") < before, -5).otherwise(0).cast("int")
    return rows.where("first_value_read <> restated_value_read").select(
        FILING_ID, "metric", FILER_KEY, PERIOD_END, "earlier_filing_id", "first_value", "restated_value",
        points(F.col("restated_value_read")).alias("points"), points(F.col("first_value_read")).alias("points_on_first_value"),
    )


def restated_prior_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return restated_amounts(Inputs.from_folder(spark, folder).micro)


def companies_without_filings(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    filers = dated(inputs.micro).select(FILER_KEY).unionByName(dated(inputs.other).select(FILER_KEY)).distinct()
    numbers = inputs.register.select(KEY).distinct()
    return numbers.join(filers, numbers[KEY] == filers[FILER_KEY], "left_anti")


STALE_AFTER_MONTHS = 18


def stale_filers(inputs: Inputs, as_of: str | dt.date | None = AS_OF, months: int = STALE_AFTER_MONTHS) -> DataFrame:
    """Registered companies whose latest dated filing, in either table, ended more than ``months``
    whole calendar months before ``as_of``: their financial points rest on old accounts."""
    day = as_of_column(as_of)
    last = (
        dated(inputs.micro).select(FILER_KEY, PERIOD_END)
        .unionByName(dated(inputs.other).select(FILER_KEY, PERIOD_END))
        .groupBy(FILER_KEY)
        .agg(F.max(PERIOD_END).alias("last_enddate"))
    )
    numbers = inputs.register.select(KEY).distinct()
    # a month has passed when its day of the month is reached
    age = (F.year(day) - F.year("last_enddate")) * 12 + F.month(day) - F.month("last_enddate")
    age = age - (F.dayofmonth(day) < F.dayofmonth("last_enddate")).cast("int")
    return (
        numbers.join(last, numbers[KEY] == last[FILER_KEY])
        .select(KEY, "last_enddate", age.cast("int").alias("months_old"))
        .where(F.col("months_old") > months)
    )


def stale_latest_filings(spark: SparkSession, folder: str) -> DataFrame:
    return stale_filers(Inputs.from_folder(spark, folder))


def same_firm_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Firms that seem to be registered under two numbers: similar names in the same post town."""
    return same_firms(Inputs.from_folder(spark, folder).register)
