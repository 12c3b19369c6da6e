"""Finding passwords, keys and tokens in texts by rules.

The trigrams that a rule's matches must hold are derived from its pattern. Each block of texts gets an
inverted index of those trigrams; a rule's query on it gives the texts that can match, and only
these are searched. A rule without mandatory trigrams searches every text. The index covers one block
and lives as long as it, so memory is bounded and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscore.llm.spans import SPANS, in_order, span_batch, text_batches
from credscore.llm.trigrams import TrigramIndex, condition, trigrams_of


class Rule(NamedTuple):
    """Matches of ``pattern`` (ASCII rules) whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGNED = Rule(
    "assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", r"[0-9a-f]{24,}", 0, 24)
#: Formats that services publish for their tokens, and the first line of a private key.
SERVICE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abpr]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)
RULES = (ASSIGNED, ACCESS_KEY, HEX, *SERVICE_RULES)

#: Characters of a block of texts.
BLOCK = 4_000_000


def scan_texts(texts: list[str], rules: Sequence[Rule], index: TrigramIndex, queries: Sequence) -> list[list[tuple[str, int, int]]]:
    """The spans of each text. Matches of a rule don't overlap; one that is too short is dropped."""
    index.build(texts)
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for rule, query in zip(rules, queries):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in index.search(query).tolist():
            found[i] += [(rule.kind, *m.span()) for m in search(texts[i]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [in_order(f, [r.kind for r in rules]) if f else f for f in found]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document its id and spans, by start, then by the rules' order. A null text is empty."""
    queries = [condition(r.pattern) for r in rules]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(set().union(*map(trigrams_of, queries)))
        for ids, texts in text_batches(batches, BLOCK):
            yield span_batch(ids, spans=scan_texts(texts, rules, index, queries))

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scanned, f"id bigint, spans {SPANS}")
