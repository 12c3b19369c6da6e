"""Ranked search: the best documents for each query, by an index in layers of documents of equal length.

A document's length enters its score only through a whole number, its normaliser. Documents with the same normaliser
form a stratum. Within a stratum a term's score depends on how often the document holds it and on nothing else, so it
is computed once for each such count, and the highest count of each query term bounds the score of all documents of
the stratum. A query visits strata by falling bound, and stops when no other stratum can reach its list.

The index holds the terms that queries ask for, as one row for each document. Spark deals it by normaliser, so
that a task has few strata; a stratum that holds many documents is spread over several tasks. Each task keeps the best
documents for each query, and these lists are then merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credscore.llm.storage import saved, shuffle_partitions

#: Bytes of query text that are answered together. More queries are taken in several blocks.
BLOCK_BYTES = 32 << 20
#: Postings of documents that a task compares with the queries at once.
POSTINGS = 1 << 20
#: Pairs of a stratum and a query term that are looked up at once.
CELLS = 1 << 20
#: A term's weight counts this many thousandths at most, however often a document holds it.
SCALE = 1_000_000_000
#: Of a normaliser of 100 for a text of average length, the part that follows the length.
LENGTH_PART = 25

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; everything else separates terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (in lower case) and characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Queries:
    """A block of queries: each one's term numbers, sorted, with the sum of their weights."""

    vocabulary: dict[bytes, int]
    asked: list[Counter]
    terms: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        asked = [Counter(terms(t)) for t in texts]
        return cls({t: i for i, t in enumerate(sorted({t for a in asked for t in a}))}, asked)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Rare terms weigh more. ``holding`` counts the documents that hold a term; terms without any can't score."""
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in holding.items()}
        for asked in self.asked:
            own = sorted((self.vocabulary[t], n) for t, n in asked.items() if weight.get(self.vocabulary[t]))
            self.terms.append(np.array([t for t, _ in own], dtype=np.int64))
            self.weights.append(np.array([n * weight[t] for t, n in own], dtype=np.int64))


def _indexed(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per text with any term: id, length in terms, and the vocabulary's terms in it with their counts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found: list[tuple] = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = terms(text.as_py())
                if own:
                    held = Counter(known[t] for t in own if t in known)
                    found.append((i, len(own), list(held), list(held.values())))
            columns = zip(*found) if found else ([],) * 4
            types = (batch.schema.field(0).type, pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "length", "terms", "counts"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(rows, f"id {kind}, length bigint, terms array<int>, counts array<bigint>")


class _Strata:
    """Documents in order of their normaliser, with their postings by stratum, term and count."""

    def __init__(self, table: pa.Table, vocabulary: int) -> None:
        table = table.combine_chunks()
        self.docs = norm = table["norm"].to_numpy()
        self.norms, self.starts, stratum = np.unique(norm, return_index=True, return_inverse=True)
        self.sizes = np.diff(np.append(self.starts, len(norm)))
        lists = table["terms"].combine_chunks()
        doc = np.repeat(np.arange(len(norm)), lists.value_lengths().to_numpy())
        count = table["counts"].combine_chunks().flatten().to_numpy()
        self.vocabulary = vocabulary
        key = stratum[doc] * vocabulary + lists.flatten().to_numpy()
        order = np.lexsort((count, key))
        self.key, self.doc, count = key[order], doc[order], count[order]
        # the score of a count is computed once in each stratum
        pairs, which = np.unique(np.stack([self.key // vocabulary, count]), axis=1, return_inverse=True)
        worth = SCALE * pairs[1] // (1000 * pairs[1] + 12 * self.norms[pairs[0]])
        self.worth = worth[which.reshape(-1)]

    def best(self, query: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that may be among the best ``k``: those of at least ``least``."""
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        step = max(1, CELLS // max(1, len(query)))
        for first in range(0, len(self.norms), step):
            keys = np.arange(first, min(first + step, len(self.norms)))[:, None] * self.vocabulary + query
            begin, end = np.searchsorted(self.key, keys), np.searchsorted(self.key, keys, side="right")
            bounds = np.where(end > begin, self.worth[np.maximum(end, 1) - 1], 0) @ weights
            order = np.argsort(-bounds, kind="stable")
            sizes = self.sizes[first + order]
            at, wanted = 0, k
            while at < len(order) and bounds[order[at]] >= least:
                to = at + int(np.searchsorted(np.cumsum(sizes[at:]), wanted)) + 1
                hit, points = self._scored(begin[order[at:to]], end[order[at:to]], weights)
                docs, scores = np.append(docs, hit), np.append(scores, points)
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
                kept = scores >= least
                docs, scores = docs[kept], scores[kept]
                at, wanted = to, 2 * wanted
        return docs, scores

    def _scored(self, begin: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in ranges of postings (a row for each stratum, a column for each term) and their scores."""
        sizes = (end - begin).ravel()
        rows = np.repeat(begin.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        sums = np.zeros(len(self.docs), dtype=np.int64)
        np.add.at(sums, self.doc[rows], self.worth[rows] * np.repeat(np.tile(weights, len(begin)), sizes))
        hit = np.flatnonzero(sums)
        return hit, sums[hit]


def _ranked(batches: Iterator[pa.RecordBatch], queries: Queries, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query; the rows come in order of norm."""
    lists: list[list[tuple]] = [[] for _ in queries.terms]  # (-score, id is null, id), best first
    least = [1] * len(lists)
    kind = None

    def compare(held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held)
        strata, ids = _Strata(table, max(len(queries.vocabulary), 1)), table["id"].to_pylist()
        for q, own in enumerate(queries.terms):
            docs, scores = strata.best(own, queries.weights[q], k, least[q])
            if len(docs):
                found = lists[q] + [(-s, ids[d] is None, ids[d]) for d, s in zip(docs.tolist(), scores.tolist())]
                lists[q] = sorted(found, key=lambda f: f[:2] if f[1] else f)[:k]
                least[q] = max(1, -lists[q][-1][0]) if len(lists[q]) == k else 1

    held, count = [], 0
    for batch in batches:
        kind = batch.schema.field("id").type
        held.append(batch)
        count += batch.num_rows + len(batch["terms"].flatten())
        if count >= POSTINGS:
            compare(held)
            held, count = [], 0
    if count:
        compare(held)
    rows = [(q, i, -s) for q, found in enumerate(lists) for s, _, i in found]
    if rows:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), kind, pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])


def _answers(texts: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents for one block of queries."""
    spark = texts.sparkSession
    asked = queries.toArrow()
    block = Queries.of(asked["query_text"].to_pylist())
    index = saved(_indexed(texts, block.vocabulary), "search-index")
    documents, length = index.agg(F.count("*"), F.sum("length")).first()
    block.weigh(documents, dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()))
    part = F.expr(f"({LENGTH_PART} * CAST(length AS decimal(38,0)) * {documents}) div {length or 1}")
    rows = index.where(F.size("terms") > 0).withColumn("norm", part + (100 - LENGTH_PART))
    rows = rows.repartitionByRange(shuffle_partitions(spark), "norm", "id").sortWithinPartitions("norm")
    shared = spark.sparkContext.broadcast(block)
    kind = texts.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(lambda batches: _ranked(batches, shared.value, k), f"query int, id {kind}, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(asked)), pa.int32()), "query_id": asked["query_id"]}))
    return names.join(found, "query").select("query_id", "rank", "id", "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: query_id, rank (from 1), id and score.

    A document's score adds up, over the query's terms, the term's weight times a factor that rises with its count in
    the document and falls with the document's length. Only documents with a score above 0 are listed; equal
    scores go by id, those without one last.

    Whole texts count, however long. Null texts and texts without a term are no documents and count for nothing, and a
    query without a term has no rows. Repeated documents are ranked each; equal queries (id and text)
    count once, and different texts under one id are ranked on their own. Empty tables give an empty result, and other
    columns play no part. Queries are taken in blocks of about ``BLOCK_BYTES``; each block reads the documents once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query_text")).distinct()
    size = asked.agg(F.sum(F.coalesce(F.octet_length("query_text"), F.lit(0)) + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("query_id", "query_text"), F.lit(blocks))
    answers = [_answers(texts, asked.where(block == b), k) for b in range(blocks)]
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
