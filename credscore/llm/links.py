"""Classes of linked rows: comparing the members of candidate groups, then joining the links up.

Candidate groups (rows that share a band of their fingerprint) may be of any size. A group over
``CELL_ROWS`` rows is cut into parts, and every pair of parts becomes a cell of its own, so that all
pairs are still compared while no task holds more than about two parts. A cell never emits its
pairs, only a forest that connects the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscore.llm.storage import saved

#: Rows of one part of a large candidate group.
CELL_ROWS = 8192
#: Rows gathered before their groups are compared together.
CHUNK_ROWS = 65536

#: (values, group sizes) -> arrays of positions i and j of linked rows. Rows of a group are
#: neighbours, and larger groups come first.
Pairs = Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def _cells(rows: DataFrame, capacity: int) -> DataFrame:
    """``rows`` (key, node, value) with the cells that they belong to."""
    large = rows.groupBy("key").count().where(F.col("count") > capacity)
    parts = F.coalesce(F.ceil(F.col("count") / capacity), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    return (
        rows.join(large, "key", "left")
        .select("key", "node", "value", parts.alias("parts"))
        .select("key", "node", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "node", "value")
    )


def _forest(nodes: np.ndarray, values: np.ndarray, sizes: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """For each row that is linked to another one, its node and that of its class's first row."""
    parent = np.arange(len(nodes))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for left, right in pairs(values, sizes):
        new = parent[left] != parent[right]
        for i, j in zip(left[new].tolist(), right[new].tolist()):
            i, j = top(i), top(j)
            parent[max(i, j)] = min(i, j)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[linked], nodes[parent[linked]]


def _compared(batches: Iterator[pa.RecordBatch], pairs: Pairs) -> Iterator[pa.RecordBatch]:
    """Forest links of each chunk of whole cells; the rows come sorted by cell."""

    def links(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, table.num_rows))
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] > 1]
        sizes, starts = sizes[order], starts[order]
        first = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        rows = first + np.arange(len(first))
        nodes = table["node"].to_numpy()[rows]
        values = table["value"].take(pa.array(rows))
        values = np.array(values.to_pylist(), dtype=object) if pa.types.is_binary(values.type) else values.to_numpy()
        left, right = _forest(nodes, values, sizes, pairs)
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["u", "v"])

    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = _starts(table)
        if starts[-1]:  # the last cell may go on in the next batch
            yield links(table.slice(0, starts[-1]), starts[:-1])
            held = table.slice(starts[-1]).to_batches()
            count = table.num_rows - int(starts[-1])
    if count:
        table = pa.Table.from_batches(held).combine_chunks()
        yield links(table, _starts(table))


def _starts(table: pa.Table) -> np.ndarray:
    """Where each run of rows of one cell begins."""
    cells = [table[c].to_numpy() for c in ("key", "a", "b")]
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[0] = True
    for column in cells:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def forest_links(rows: DataFrame, pairs: Pairs, capacity: int = CELL_ROWS) -> DataFrame:
    """Links (u, v) that connect the same rows as all links within the groups of ``rows`` do.

    ``rows`` has key (bigint, the group), node (bigint, a row's own number) and value (what
    ``pairs`` compares).
    """
    cells = _cells(rows, capacity).repartition("key", "a", "b").sortWithinPartitions("key", "a", "b", "node")
    return cells.mapInArrow(lambda batches: _compared(batches, pairs), "u bigint, v bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and root.

    The smallest neighbours are saved before they are joined, so that the join deals both sides anew and Spark can
    split a node with very many links.

    Rounds of two steps, each a grouping and a join: every node's larger neighbours are tied to its
    smallest neighbour, then its smaller ones. They end when the links form stars around the
    roots, after a number of rounds that grows with the logarithm of the longest chain.
    """

    def tied(edges: DataFrame) -> DataFrame:
        """Per row (u, v), the smallest v of its u as m."""
        return edges.join(saved(edges.groupBy("u").agg(F.min("v").alias("m")), "least-links"), "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = saved(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = tied(both).select("u", "v", F.least("u", "m").alias("m")).where("v > u")
        edges = saved(larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        smaller = tied(edges)
        edges = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = saved(edges.union(smaller.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
