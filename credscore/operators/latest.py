"""Picking each filer's latest filing.

Both forms are skew-safe: a filer holding a large share of all rows is reduced map-side before
the shuffle (partial aggregation), so no task receives its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscore.schemas import FILER_KEY, FILING_ID, PERIOD_END

_END = "_latest_end"
_ID = "_latest_id"
_BEST = "_latest"


def dated(filings: DataFrame, key: str = FILER_KEY) -> DataFrame:
    """Filings that can be latest: a non-NULL number and a non-NULL period end."""
    return filings.where(F.col(key).isNotNull() & F.col(PERIOD_END).isNotNull())


def latest_per_key(
    filings: DataFrame,
    payload: Sequence[str | Column] | None = None,
    key: str = FILER_KEY,
) -> DataFrame:
    """One row per key: ``payload`` of the filing with the latest enddate, then greatest filing_id.

    ``payload`` holds names or aliased expressions evaluated on each filing before the pick
    (all columns but the key when omitted). The pick is one aggregation of
    ``max(struct(enddate, filing_id, payload...))``: partial aggregation keeps one row per key per
    map task, and repeated copies of a filing_id are equal, so whichever copy wins is the same.
    """
    if payload is None:
        payload = [c for c in filings.columns if c != key]
    cols = [F.col(c) if isinstance(c, str) else c for c in payload]
    names = [c if isinstance(c, str) else None for c in payload]
    order = [F.col(PERIOD_END).alias(_END), F.col(FILING_ID).alias(_ID)]
    best = dated(filings, key).groupBy(key).agg(F.max(F.struct(*order, *cols)).alias(_BEST))
    fields = [f.name for f in best.schema[_BEST].dataType.fields][2:]
    out = [F.col(f"{_BEST}.{f}").alias(names[i] or f) for i, f in enumerate(fields)]
    return best.select(key, *out)


def latest_period_end(filings: DataFrame, key: str = FILER_KEY) -> DataFrame:
    """(key, enddate) of each filer's latest non-NULL period end."""
    return dated(filings, key).groupBy(key).agg(F.max(PERIOD_END).alias(PERIOD_END))


def latest_period_rows(filings: DataFrame, key: str = FILER_KEY) -> DataFrame:
    """The distinct rows of ``filings`` on their filer's latest period end, ties kept.

    A semi join on (key, enddate): the hot filer's history is spread over its period ends. Each part of the
    per-key maxima is held in memory while the filings pass by it, so that these wide rows are neither sorted nor spilled. Copies go
    last, when few rows are left; the join has brought them together, so that every filing is shuffled once.
    """
    ends = latest_period_end(filings, key).hint("shuffle_hash")
    return dated(filings, key).join(ends, [key, PERIOD_END], "left_semi").distinct()
