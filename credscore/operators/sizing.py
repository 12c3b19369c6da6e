"""Broadcasting a side of a join only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscore.session import checkpoint_root

# Lookup tables with at most this many bytes of text are broadcast; larger ones are joined by a
# shuffle, which adaptive execution splits when a key is skewed.
BROADCAST_LIMIT_BYTES = 64 << 20


def checked_broadcast(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """``df`` checkpointed (computed once, lineage cut) and marked for broadcast when its rows as
    text take at most ``limit_bytes`` (``BROADCAST_LIMIT_BYTES`` unless given)."""
    checkpoint_root(df.sparkSession)
    table = df.checkpoint(eager=True)
    limit = BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table
