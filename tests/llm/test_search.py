"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from credscore.llm import queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def every_score(docs: list[tuple], asked: list[tuple], k: int) -> dict[tuple, list[tuple]]:
    held = [(i, Counter(split(t)), len(split(t))) for i, t in docs]
    held = [h for h in held if h[2]]
    total, documents = sum(h[2] for h in held), len(held)
    df = Counter(t for _, own, _ in held for t in own)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    answers = {}
    for item, text in set(asked):
        scores = []
        for i, own, n in held:
            m = 75 + 25 * n * documents // total
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in split(text) if t in own)
            if score:
                scores.append((-score, i is None, i or 0))
        answers[item, text] = [(rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return answers


def made_text(random: np.random.Generator) -> str:
    words = [f"w{int(w)}" for w in random.zipf(1.5, int(random.integers(1, 120))) % 300]
    return " ".join(words)


@pytest.fixture(scope="module")
def made():
    random = np.random.default_rng(3)
    docs = [(i, made_text(random)) for i in range(600)]
    docs += [(600 + i, docs[5][1]) for i in range(40)]  # repeated texts tie
    docs += [(700, None), (701, ""), (702, "... !"), (703, "Été W1,w1_W2 日本"), (None, "w1 w2 w299"), (704, "w7 " * 20_000)]
    asked = [(i, made_text(random)) for i in range(12)]
    asked += [(0, asked[0][1]), (20, None), (21, "?!"), (22, "nowhere"), (23, "été 日本 W1 w1"), (None, "w2"), (24, docs[5][1])]
    return docs, asked


def grouped(rows) -> dict[tuple, list[tuple]]:
    found: dict[tuple, list[tuple]] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    return found


@pytest.mark.parametrize("postings,cells", [(1 << 20, 1 << 20), (700, 60)])
def test_ranks_match_scoring_every_document(spark, made, monkeypatch, postings, cells):
    docs, asked = made
    monkeypatch.setattr(search, "POSTINGS", postings)
    monkeypatch.setattr(search, "CELLS", cells)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, norm string").repartition(4)
    got = grouped(search.search(table, spark.createDataFrame(asked, "item_id bigint, text string"), k=20).collect())
    expected = {item: rows for (item, _), rows in every_score(docs, asked, 20).items() if rows}
    assert got == expected and len(got[24]) == 20


def test_strata_out_of_reach_are_skipped(made):
    docs, _ = made
    block = search.Queries.of(["w250 w3"])
    held = [(i, search.terms(t)) for i, t in docs if i is not None and search.terms(t)]
    counts = [Counter(block.vocabulary[t] for t in own if t in block.vocabulary) for _, own in held]
    norms = [75 + len(own) // 2 for _, own in held]
    rows = sorted(zip(norms, counts), key=lambda r: r[0])
    table = search.pa.table({"norm": [n for n, _ in rows], "terms": [list(c) for _, c in rows], "counts": [list(c.values()) for _, c in rows]})
    strata = search._Strata(table.cast(search.pa.schema([("norm", "int64"), ("terms", search.pa.list_(search.pa.int32())), ("counts", search.pa.list_(search.pa.int64()))])), 2)
    visited = []
    scored = strata._scored
    strata._scored = lambda begin, *rest: visited.append(len(begin)) or scored(begin, *rest)
    strata.best(np.array([0, 1]), np.array([6000, 500]), 3, 1)
    assert 0 < sum(visited) < len(strata.norms)


def test_blocks_of_queries_and_empty_tables(spark, made, monkeypatch):
    docs, asked = made
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    questions = spark.createDataFrame(asked[:6], "item_id bigint, text string")
    whole = grouped(search.search(table, questions, k=3).collect())
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)
    assert grouped(search.search(table, questions, k=3).collect()) == whole
    assert search.search(table.limit(0), questions).collect() == [] == search.search(table, questions.limit(0)).collect()


def test_query_over_tables_with_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    asked = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got: dict = {}
    for r in queries.ranked_documents(spark, folder).collect():
        got.setdefault(r.item_id, set()).add((r["rank"], r.doc_id, r.score))
    expected: dict = {}
    for (item, _), rows in every_score(docs, asked, 20).items():
        expected.setdefault(item, set()).update(rows)
    assert got == {item: rows for item, rows in expected.items() if rows}
