"""Marked stretches of a text: their type, and what reports derive from them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Positions are code points; the end is exclusive.
SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by the kinds' order."""
    place = {k: i for i, k in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], place[s[0]], s[2]))


def span_batch(ids: pa.Array, **columns: Sequence[Iterable[Span]]) -> pa.RecordBatch:
    """A batch of id and columns of spans."""
    rows = lambda column: [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in column]
    return pa.RecordBatch.from_arrays([ids, *(pa.array(rows(c), _ARROW) for c in columns.values())], ["id", *columns])


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("bigint")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def text_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts (null: empty) of the second column, over about ``size`` characters at a time."""
    for batch in batches:
        texts: list[str] = []
        begin = chars = 0
        for row, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= size or row == batch.num_rows:
                yield batch.column(0).slice(begin, row - begin), texts
                texts, begin, chars = [], row, 0
