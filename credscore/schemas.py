"""Declared schemas and column lists of the company register and the two filing exports.

Every job reads its inputs through these schemas (see ``credscore.sources.tables``) so that a
missing or retyped column fails before any work starts, instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "companynumber"
FILER_KEY = "registrationnumber"
PERIOD_END = "enddate"
FILING_ID = "filing_id"
RECEIVED_AT = "filed_at"

# Stems of the nine micro-entity amounts; each has a `current<stem>` and a `previous<stem>` column.
MICRO_STEMS = (
    "tangiblefixedassets",
    "currentassets",
    "creditorsduewithinoneyear",
    "netcurrentassets",
    "totalassetslesscurrentliabilities",
    "totalnetassets",
    "calledupsharecapital",
    "profitandlossaccount",
    "shareholdersfunds",
)
MICRO_AMOUNTS = tuple(c for s in MICRO_STEMS for c in (f"current{s}", f"previous{s}"))

# The seven balances of the full or small accounts export.
OTHER_BALANCES = (
    "fixedassets",
    "currentassets",
    "creditors",
    "netcurrentassetsliabilities",
    "totalassetslesscurrentliabilities",
    "equity",
    "netassetsliabilities",
)

REGISTER_COLUMNS = (
    "companynumber",
    "companyname",
    "countryoforigin",
    "companycategory",
    "companystatus",
    "incorporationdate",
    "accounts_accountcategory",
    "siccode_sictext_1",
    "regaddress_posttown",
)

# Column order of the extracted profile: register columns, micro amounts, other balances.
PROFILE_REGISTER_COLUMNS = (
    "companyname",
    "companynumber",
    "countryoforigin",
    "regaddress_posttown",
    "companycategory",
    "companystatus",
    "incorporationdate",
    "accounts_accountcategory",
    "siccode_sictext_1",
)
PROFILE_COLUMNS = PROFILE_REGISTER_COLUMNS + MICRO_AMOUNTS + OTHER_BALANCES

FILING_HEADER = (FILING_ID, FILER_KEY, PERIOD_END, RECEIVED_AT)

MICRO_TABLE = "micro_filings"
OTHER_TABLE = "other_filings"
REGISTER_TABLE = "company_register"
SNAPSHOTS_TABLE = "register_snapshots"
SNAPSHOT_DATE = "snapshot_date"
METRIC_RULES_TABLE = "metric_rules"


def _filing_schema(amounts: tuple[str, ...]) -> T.StructType:
    return T.StructType(
        [
            T.StructField(FILING_ID, T.LongType()),
            T.StructField(FILER_KEY, T.StringType()),
            T.StructField(PERIOD_END, T.DateType()),
            T.StructField(RECEIVED_AT, T.TimestampType()),
        ]
        + [T.StructField(c, T.StringType()) for c in amounts]
    )


REGISTER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REGISTER_COLUMNS])
SNAPSHOTS_SCHEMA = T.StructType([*REGISTER_SCHEMA.fields, T.StructField(SNAPSHOT_DATE, T.DateType())])
MICRO_SCHEMA = _filing_schema(MICRO_AMOUNTS)
OTHER_SCHEMA = _filing_schema(OTHER_BALANCES)
METRIC_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("value_column", T.StringType()),
        T.StructField("previous_column", T.StringType()),
        T.StructField("points_up", T.IntegerType()),
        T.StructField("points_flat", T.IntegerType()),
        T.StructField("points_down", T.IntegerType()),
    ]
)

AMOUNT_TYPE = T.DecimalType(20, 2)

AMOUNT_COLUMNS = {MICRO_TABLE: MICRO_AMOUNTS, OTHER_TABLE: OTHER_BALANCES}
SCHEMAS = {
    REGISTER_TABLE: REGISTER_SCHEMA,
    SNAPSHOTS_TABLE: SNAPSHOTS_SCHEMA,
    MICRO_TABLE: MICRO_SCHEMA,
    OTHER_TABLE: OTHER_SCHEMA,
    METRIC_RULES_TABLE: METRIC_RULES_SCHEMA,
}
