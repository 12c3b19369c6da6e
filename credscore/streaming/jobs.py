"""Structured Streaming jobs that keep the latest filings, ratings and quarantine current.

Filings arrive as files in any order and in batches of any size. Each job keeps its running state
(the latest filing per filer, as ``max(struct(enddate, filing_id, ...))``) in Spark's state store,
so a late filing for an older period never displaces a later one and a repeated row changes
nothing. Every micro-batch writes the rows of the keys it changed to a folder of its own in a keyed
table (``credscore.sinks.tables``); a batch replayed after a restart replaces that folder with the
same rows. Progress lives in the checkpoint folder given by the caller, which on a cluster is on
shared storage.

For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from credscore.operators.latest import dated
from credscore.operators.rules import RuleSet
from credscore.operators.scoring import company_points, score_rows
from credscore.plans.quality import unreadable_amounts
from credscore.presets import STANDARD
from credscore.schemas import FILER_KEY, FILING_ID, KEY, MICRO_TABLE, OTHER_TABLE, PERIOD_END, SCHEMAS
from credscore.sinks.tables import add_batch, is_file, overwrite_table, path_exists, read_keyed, start_keyed, table_exists
from credscore.session import shared_path
from credscore.sources.tables import Inputs

_LATEST = "_latest"

RATING = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("points", T.LongType())])
QUARANTINE_KEYS = ["source_table", FILING_ID, "amount_column"]
QUARANTINE = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField(FILING_ID, T.LongType()),
    T.StructField("amount_column", T.StringType()), T.StructField("value", T.StringType()),
])


def run_folder(spark: SparkSession, name: str, work: str | None) -> str:
    """``work`` when given (to resume a stream), else a new folder for a fresh run."""
    return work or shared_path(spark, "streams", name, uuid.uuid4().hex)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders and globs as they are, a single file as a
    one-file glob (the source lists folders, not files)."""
    if any(ch in path for ch in "*?[{") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def filing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Filings of ``table`` arriving as parquet files under ``path``, read with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def latest_state(stream: DataFrame, payload: list[Column]) -> DataFrame:
    """Running latest filing per filer: (registrationnumber, _latest struct)."""
    return dated(stream).groupBy(FILER_KEY).agg(
        F.max(F.struct(F.col(PERIOD_END).alias("_end"), F.col(FILING_ID).alias("_id"), *payload)).alias(_LATEST)
    )


def keep_latest_filing(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    table: str = MICRO_TABLE,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``output`` holding each filer's latest filing of ``table`` as files arrive at ``source``."""
    cols = SCHEMAS[table].fieldNames()
    if not path_exists(spark, f"{checkpoint}/commits"):
        start_keyed(spark.createDataFrame([], SCHEMAS[table]), output)
    state = latest_state(filing_stream(spark, source, table, files_per_batch), [F.col(c) for c in cols if c != FILER_KEY])

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(FILER_KEY, *[F.col(f"{_LATEST}.{c}").alias(c) for c in cols if c != FILER_KEY])
        add_batch(rows.select(*cols), output, batch_id + 1)

    return _run(state.writeStream.outputMode("update").foreachBatch(merge), checkpoint, once)


def streaming_latest_filing(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the latest-micro-filing stream over the micro table in ``folder``."""
    work = run_folder(spark, "latest_micro_filing", work)
    output = f"{work}/latest_micro_filing"
    keep_latest_filing(spark, f"{folder}/micro_filings.parquet", output, f"{work}/latest_micro_filing_progress")
    return read_keyed(spark, output, SCHEMAS[MICRO_TABLE], [FILER_KEY])


def _financial_state(micro: DataFrame, other: DataFrame, rules: RuleSet) -> DataFrame:
    """Per filer, the rule points of its latest micro and its latest other filing (either NULL)."""

    def side(stream: DataFrame, table: str) -> DataFrame:
        points = F.struct(
            F.col(PERIOD_END).alias("_end"),
            F.col(FILING_ID).alias("_id"),
            *[r.expression().alias(r.name) for r in rules.financial_from(table)],
        )
        return dated(stream).select(FILER_KEY, points.alias("points"))

    m, o = side(micro, MICRO_TABLE), side(other, OTHER_TABLE)
    m_type, o_type = m.schema["points"].dataType, o.schema["points"].dataType
    union = m.select(FILER_KEY, F.col("points").alias("micro"), F.lit(None).cast(o_type).alias("other")).unionByName(
        o.select(FILER_KEY, F.lit(None).cast(m_type).alias("micro"), F.col("points").alias("other"))
    )
    return union.groupBy(FILER_KEY).agg(F.max("micro").alias("micro"), F.max("other").alias("other"))


def _financial_points(rules: RuleSet) -> Column:
    """Trend and sign points of the latest filings; a side without a filing scores each rule flat."""
    terms = []
    for r in rules.financial:
        name = "micro" if r.source == MICRO_TABLE else "other"
        terms.append(F.coalesce(F.col(f"{name}.{r.name}"), F.lit(r.flat)))
    return sum(terms, F.lit(0)).cast("long")


def _register_attributes(spark: SparkSession, register: DataFrame, rules: RuleSet, as_of, path: str) -> DataFrame:
    """Per company: summed attribute points and number of distinct register rows, written to ``path``."""
    attributes = RuleSet(rules.attributes, ())
    inputs = Inputs(register, register.limit(0), register.limit(0))
    per_company = company_points(score_rows(inputs, attributes, as_of), attributes).select(
        KEY, F.col("attribute_points"), F.col("profile_rows").alias("register_rows")
    )
    overwrite_table(per_company, path)
    return spark.read.parquet(path)


def keep_rating(
    spark: SparkSession,
    register: DataFrame,
    micro_source: str,
    other_source: str,
    output: str,
    checkpoint: str,
    as_of: str | dt.date | None = None,
    rules: RuleSet = STANDARD,
    financial_only: bool = False,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``output`` holding every registered company's rating (or only its financial points)
    while filings stream in against the static ``register``.

    A fresh run (no progress in ``checkpoint``) first publishes every company with flat
    financial points, so companies that never receive a filing have a row.
    """
    attributes_path = f"{checkpoint}/register_attributes"
    fresh = not path_exists(spark, f"{checkpoint}/commits")
    if fresh or not table_exists(spark, attributes_path):
        static = _register_attributes(spark, register, rules, as_of, attributes_path)
    else:
        static = spark.read.parquet(attributes_path)
    flat = sum((F.lit(r.flat) for r in rules.financial), F.lit(0)).cast("long")

    def rated(companies: DataFrame, financial: Column) -> DataFrame:
        fin = F.col("register_rows") * financial
        points = fin if financial_only else F.col("attribute_points") + fin
        return companies.select(KEY, points.cast("long").alias("points"))

    if fresh:
        start_keyed(rated(static, flat), output)

    state = _financial_state(
        filing_stream(spark, micro_source, MICRO_TABLE, files_per_batch),
        filing_stream(spark, other_source, OTHER_TABLE, files_per_batch),
        rules,
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(F.col(FILER_KEY).alias(KEY), _financial_points(rules).alias("_fin"))
        add_batch(rated(static.join(updated, KEY), F.col("_fin")), output, batch_id + 1)

    return _run(state.writeStream.outputMode("update").foreachBatch(merge), checkpoint, once)


def streaming_final_rating(spark: SparkSession, folder: str, work: str | None = None, as_of: str = "2026-01-01") -> DataFrame:
    work = run_folder(spark, "rating", work)
    output = f"{work}/rating"
    register = Inputs.from_folder(spark, folder).register
    keep_rating(spark, register, f"{folder}/micro_filings.parquet", f"{folder}/other_filings.parquet", output,
                f"{work}/rating_progress", as_of=as_of)
    return read_keyed(spark, output, RATING, [KEY])


def streaming_financial_subtotal(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = run_folder(spark, "financial", work)
    output = f"{work}/financial"
    register = Inputs.from_folder(spark, folder).register
    keep_rating(spark, register, f"{folder}/micro_filings.parquet", f"{folder}/other_filings.parquet", output,
                f"{work}/financial_progress", financial_only=True)
    return read_keyed(spark, output, RATING, [KEY])


def keep_quarantine(
    spark: SparkSession,
    micro_source: str,
    other_source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``output`` holding the unreadable amounts as filings stream in, each (filing, column) once.

    No state is kept: a filing that arrives again gives the same key, of which readers take one row.
    """
    if not path_exists(spark, f"{checkpoint}/commits"):
        start_keyed(spark.createDataFrame([], QUARANTINE), output)
    rows = unreadable_amounts(filing_stream(spark, micro_source, MICRO_TABLE, files_per_batch), MICRO_TABLE)
    rows = rows.unionByName(
        unreadable_amounts(filing_stream(spark, other_source, OTHER_TABLE, files_per_batch), OTHER_TABLE)
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.distinct(), output, batch_id + 1)

    return _run(rows.writeStream.outputMode("append").foreachBatch(add), checkpoint, once)


def streaming_amount_quarantine(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = run_folder(spark, "quarantine", work)
    output = f"{work}/quarantine"
    keep_quarantine(spark, f"{folder}/micro_filings.parquet", f"{folder}/other_filings.parquet", output,
                    f"{work}/quarantine_progress")
    return read_keyed(spark, output, QUARANTINE, QUARANTINE_KEYS)
