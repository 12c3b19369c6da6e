"""What came before each row of a key's history, without holding the key's whole history in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from credscore.session import checkpoint_root

_DAY = "_day"
_TOTAL = {"max": F.max, "min": F.min, "sum": F.sum}
_BOTH = {"max": F.greatest, "min": F.least, "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}


def over_earlier(rows: DataFrame, key: str, at: str, values: Mapping[str, tuple[Column, str]], later: bool = False) -> DataFrame:
    """``rows`` with a column for each of ``values`` (name: value and max, min or sum) over the key's earlier rows.

    With ``later``, over its later rows instead. ``at`` is a timestamp that no two rows of a key share. Each day is
    first reduced to one row, those are added up over the days, and only rows of one day are then compared
    with each other. So a key with most of all rows is spread over as many tasks as it has days.
    ``rows`` are computed at once and kept as a checkpoint, as both steps read them.
    """
    order = F.desc if later else F.asc
    # a day's bounds don't matter, as long as they are the same for all rows
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumn(_DAY, F.to_date(at)).checkpoint()
    days = rows.groupBy(key, _DAY).agg(*[_TOTAL[how](value).alias(name) for name, (value, how) in values.items()])
    before = W.rowsBetween(W.unboundedPreceding, -1)
    past = before.partitionBy(key).orderBy(order(_DAY))
    days = days.select(key, _DAY, *[_TOTAL[how](name).over(past).alias(f"_{name}") for name, (_, how) in values.items()])
    same_day = before.partitionBy(key, _DAY).orderBy(order(at))
    rows = rows.join(days, [key, _DAY])
    found = {name: _BOTH[how](F.col(f"_{name}"), _TOTAL[how](value).over(same_day)) for name, (value, how) in values.items()}
    return rows.withColumns(found).drop(_DAY, *[f"_{name}" for name in values])
