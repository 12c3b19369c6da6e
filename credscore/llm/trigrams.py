"""Conditions on trigrams that every match of a regular expression meets, and an index to test them.

``condition`` gives a Boolean query: a trigram, ("and", ...) or ("or", ...) of queries, or ``ALL`` where
nothing can be required. Trigrams are three bytes of UTF-8 with ASCII letters lower-cased, so that a
condition also holds for patterns that ignore case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product

import numpy as np

ALL = ("and",)
#: Strings followed at once while walking over a pattern.
STRINGS = 64
#: Bytes whose trigrams are looked up at once.
SLICE = 1 << 22

Query = bytes | tuple


def _joined(kind: str, parts: Iterable[Query]) -> Query:
    parts = list(dict.fromkeys(p for p in parts if kind == "or" or p != ALL))
    if kind == "or" and ALL in parts:
        return ALL
    return parts[0] if len(parts) == 1 else (kind, *parts)


def _holding(strings: set[str]) -> Query:
    """The query for texts that hold one of the strings."""
    data = [s.encode().lower() for s in sorted(strings)]
    return _joined("or", (_joined("and", (d[i : i + 3] for i in range(len(d) - 2))) for d in data))


def _walk(items: Iterable) -> tuple[set[str] | None, Query]:
    """The strings that a parsed pattern matches, or None if they are many, and the query for it."""
    strings, parts, whole = {""}, [], True
    for op, arg in items:
        known, query = _one(str(op), arg)
        if known is not None and len(known) * len(strings) <= STRINGS:
            strings = {a + b for a, b in product(strings, known)}
            continue
        parts += [_holding(strings), query if known is None else ALL]
        strings, whole = known or {""}, False
    if whole:
        return strings, _holding(strings)
    return None, _joined("and", [*parts, _holding(strings)])


def _one(op: str, arg) -> tuple[set[str] | None, Query]:
    if op == "LITERAL":
        return {chr(arg)}, ALL
    if op == "IN" and len(arg) <= 4 and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(c) for _, c in arg}, ALL
    if op in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, ALL
    if op == "SUBPATTERN":
        return _walk(arg[3])
    if op == "ATOMIC_GROUP":
        return _walk(arg)
    if op == "BRANCH":
        found = [_walk(b) for b in arg[1]]
        if all(s is not None for s, _ in found) and sum(len(s) for s, _ in found) <= STRINGS:
            return set().union(*(s for s, _ in found)), ALL
        return None, _joined("or", (q for _, q in found))
    if op.endswith("_REPEAT"):
        least, most, inner = arg
        strings, query = _walk(inner)
        if least == 0:
            return (strings | {""}, ALL) if most == 1 and strings is not None else (None, ALL)
        return None, query
    return None, ALL


def condition(pattern: str) -> Query:
    """The trigram query that each text with a match of ``pattern`` meets."""
    return _walk(re._parser.parse(pattern))[1]  # the only public way to a parsed pattern is to print it


def trigrams_of(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(trigrams_of, query[1:]))


class TrigramIndex:
    """Postings of some trigrams over a block of texts: for each, the numbers of the texts with it."""

    def __init__(self, trigrams: Iterable[bytes]) -> None:
        self.trigrams = sorted(trigrams)
        self.number = np.zeros(1 << 24, dtype=np.uint16)
        for i, t in enumerate(self.trigrams, 1):
            self.number[int.from_bytes(t)] = i

    def build(self, texts: list[str]) -> None:
        self.count = len(texts)
        data = [t.encode().lower() for t in texts]
        ends = np.cumsum([len(d) + 2 for d in data])
        block = np.frombuffer(b"\xff\xff".join([*data, b""]), dtype=np.uint8)  # never part of UTF-8
        found = []
        for begin in range(0, max(0, len(block) - 2), SLICE):
            part = block[begin : begin + SLICE + 2].astype(np.uint32)
            number = self.number[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(number)
            texts_at = np.searchsorted(ends, at + begin, side="right")
            found.append(np.unique(number[at].astype(np.int64) * self.count + texts_at))
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        cuts = np.searchsorted(pairs, np.arange(1, len(self.trigrams) + 2) * self.count)
        self.postings = {t: pairs[a:b] % self.count for t, a, b in zip(self.trigrams, cuts, cuts[1:])}

    def search(self, query: Query) -> np.ndarray:
        """The numbers of the texts that meet the query."""
        if isinstance(query, bytes):
            return self.postings[query]
        if query == ALL:
            return np.arange(self.count)
        lists = [self.search(q) for q in query[1:]]
        if query[0] == "or":
            return np.unique(np.concatenate(lists))
        lists.sort(key=len)
        found = lists[0]
        for other in lists[1:]:
            found = found[np.isin(found, other, assume_unique=True)]
        return found
