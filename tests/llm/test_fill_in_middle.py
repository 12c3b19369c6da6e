"""Fill-in-the-middle texts against a plain version that takes one text at a time."""

from __future__ import annotations

import hashlib
import re

import pytest

from credscore.llm import fill_in_middle as fim
from credscore.llm import queries

WHITE = r"\x20\x09-\x0D"
TEXTS = [
    "one two  three\n", "", None, " ", "\n\t x", "é ü   日本 語\n\n", "a <P> b", "a < P> b <", "x" * 40_000, "word " * 30_000, "a\x00 b\x1c c", "<S", "\v\f\r end",
]


def plain_version(i: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+", text)
    digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", "y") for i in range(130)] + [(None, TEXTS[0], "x", "y"), (3, TEXTS[3], None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, draw0 string, `a.b` string").repartition(3)


def test_outputs_match_the_plain_version(docs):
    got = fim.fill_in_middle(docs).withColumn("restored", fim.restored(fim.F.col("output"), fim.F.col("form"))).collect()
    assert len(got) == 132 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = TEXTS[0 if r.id is None else r.id % len(TEXTS)]
        assert tuple(r)[1:6] == plain_version(r.id, text)
        assert r.restored == (text or "")


def test_small_blocks_change_nothing(docs, monkeypatch):
    whole = {tuple(r) for r in fim.fill_in_middle(docs).collect()}
    batch = fim.pa.RecordBatch.from_pylist([{"text": t} for t in TEXTS])
    monkeypatch.setattr(fim, "BLOCK_BYTES", 10)
    blocks = list(fim._blocks(batch))
    assert len(blocks) > 5 and fim.pa.Table.from_batches(blocks)["text"].to_pylist() == TEXTS
    assert len(whole) == 131  # the repeated row has an equal result


def test_empty_table_and_other_markers(docs):
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
    marks = fim.Markers("[pre|", "[suf|", "[mid|")
    got = fim.fill_in_middle(docs, rate=100, suffix_first=0, markers=marks)
    got = got.withColumn("restored", fim.restored(fim.F.col("output"), fim.F.col("form"), marks)).collect()
    assert {r.form for r in got} == {"plain", "psm"} and all(r.restored == (TEXTS[(r.id or 0) % len(TEXTS)] or "") for r in got)


def test_query_columns(spark, data_root):
    rows = {r.doc_id: r for r in queries.infilling_texts(spark, f"{data_root}/odd").collect()}
    texts = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    for i, text in texts:
        n, form, prefix, middle, output = plain_version(i, text)
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert tuple(rows[i]) == (i, n, form, prefix, middle, *sha)
