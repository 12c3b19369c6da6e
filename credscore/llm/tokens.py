"""Encoding whole texts with a tokenizer file, each distinct word only once.

Tokenizers that split text into words before merging never merge across a space that is followed by
a character other than white space. Texts are therefore cut there, and around line ends and marks where that
is safe. Each distinct piece is encoded once by the tokenizers library, and the pieces' ids are put together again.
The ids equal those of the whole text. Names of control tokens in a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces kept in memory. When there are more, the least frequent ones go.
PIECES_KEPT = 450_000
#: Characters of texts that are encoded together.
CHARS = 2_500_000
#: New pieces that the tokenizer gets as one text.
JOINED = 1000
#: Characters of a long text that are cut into pieces at once.
STRETCH = 1_000_000

_CUT = re.compile(r"(?= \S)")
#: ASCII letters, then marks other than an apostrophe.
_WORD = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")
_INEXACT = re.compile(r" (?:\s|$)")
#: What keeps a line end from being a piece of its own: other white space beside it, or the mark below.
_NOT_ALONE = re.compile(r"\n(?:(?<!\S\n)|(?!\S))")
#: ASCII marks after a letter or digit, which begin a piece; an apostrophe may belong to the word.
_MARKS_AFTER = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[^\W_].)[!-&(-/:-@\[-`{-~]*")
#: Stands before a piece that has no leading space.
_MARK = "\0"
_MARKS = (" ", _MARK)


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordEncoder:
    """A tokenizer file with the ids of the pieces met so far."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control tokens' names in a text are ordinary text
        same = lambda a, b: self.tokenizer.encode(a, add_special_tokens=False).ids == self.tokenizer.encode(b, add_special_tokens=False).ids
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]  # how a word's leading space is written
        self.ignores_case = same(ascii_uppercase, ascii_uppercase.lower())
        self.ignores_lines = same("a\nb\n", "a b ")
        self.parts_lines = len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a\nb")) == 3
        vocabulary = self.tokenizer.get_vocab()
        # whether an id begins with a space, as the first one of a piece does
        self.starts = np.zeros(max(vocabulary.values()) + 1, dtype=bool) if self.space else None
        for token, i in vocabulary.items() if self.space else ():
            self.starts[i] = token.startswith(self.space)
        self.numbers = _Numbers()
        self.ids = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.met = np.zeros(0, dtype=np.int64)  # how often each piece came up

    def _thin_out(self) -> None:
        """Forget rare pieces, so that at most half of the room is taken."""
        often = np.bincount(np.minimum(self.met, 1000))
        least = len(often) - np.searchsorted(np.cumsum(often[::-1]), PIECES_KEPT // 2, side="right")
        kept = self.met >= least
        self.numbers = _Numbers(zip(compress(self.numbers, kept), range(kept.sum())))
        lengths = np.diff(self.ends)
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.ends = np.append(0, np.cumsum(lengths[kept]))
        self.met = self.met[kept] // 2  # what was frequent long ago may go later

    def _plain(self, text: str) -> str:
        """The text with everything made equal that the tokenizer doesn't tell apart, so that fewer pieces differ."""
        if self.ignores_case:
            text = text.encode().lower().decode()  # ASCII letters only
        return text.replace("\n", " ") if self.ignores_lines else text

    def _spaced(self, text: str) -> str | None:
        """A text whose pieces are what single spaces part, each without its leading space; None if that can't be.

        A piece without a leading space has a mark.
        """
        if _MARK in text or _INEXACT.search(text) or self.parts_lines and _NOT_ALONE.search(text):
            return None
        text = _MARKS_AFTER.sub(f" {_MARK}\\g<0>", text)
        if self.parts_lines:
            text = text.replace("\n", f" {_MARK}\n {_MARK}")
        return text[1:] if text[:1] == " " else _MARK + text

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The pieces of any text; here a space is the mark, as a text may hold the other one."""
        return [p[1:] if p[0] == " " and p[1:2] not in (" ", _MARK) else " " + p for p in _CUT.split(text) if p]

    def _encoded(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces in a row, and how many each piece has."""
        if self.starts is not None:
            # where a leading space shows in the ids, many pieces go as one text
            spaced = [k for k in keys if k and k[:1] not in _MARKS and not k.isspace()]
            texts = [" " + " ".join(spaced[i : i + JOINED]) for i in range(0, len(spaced), JOINED)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), dtype=np.int32)
            begins = np.flatnonzero(self.starts[ids])
            if len(begins) == len(spaced) and (not len(ids) or begins[0] == 0):
                rest = {k: i for i, k in enumerate(keys) if not k or k[:1] in _MARKS or k.isspace()}
                others = self._one_by_one(list(rest))
                lengths = np.zeros(len(keys), dtype=np.int64)
                at = np.array(list(rest.values()), dtype=np.int64)
                lengths[np.delete(np.arange(len(keys)), at)] = np.diff(np.append(begins, len(ids)))
                lengths[at] = [len(o) for o in others]
                joined = np.empty(lengths.sum(), dtype=np.int32)
                own = np.zeros(len(keys), dtype=bool)
                own[at] = True
                own = np.repeat(own, lengths)
                joined[own] = np.fromiter(chain.from_iterable(others), dtype=np.int32)
                joined[~own] = ids
                return joined, lengths
        found = self._one_by_one(keys)
        return np.fromiter(chain.from_iterable(found), dtype=np.int32), np.array([len(f) for f in found], dtype=np.int64)

    def _one_by_one(self, keys: list[str]) -> list[list[int]]:
        """The ids of each piece. A plain word goes straight to the tokenizer's merges, as it is split no further."""
        merged = self.tokenizer.model.tokenize
        found = [
            [t.id for part in (self.space + word[1], word[2]) if part for t in merged(part)] if (word := _WORD.fullmatch(k)) else None
            for k in keys
        ]
        others = [i for i, f in enumerate(found) if f is None]
        texts = [k[1:] if (k := keys[i])[:1] in _MARKS else " " + k for i in others]
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = encoding.ids
        return found

    def _joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece begins and ends."""
        if len(self.numbers) > PIECES_KEPT:
            self._thin_out()
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        if len(self.numbers) > known:
            ids, lengths = self._encoded(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
            self.ids = np.append(self.ids, ids)
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))
            self.met = np.append(self.met, np.zeros(len(lengths), dtype=np.int64))
        at = number[coded.indices.to_numpy()]
        self.met += np.bincount(at, minlength=len(self.met))
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(lengths)
        rows = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[rows], np.append(0, ends)

    def _together(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        texts = [self._plain(t) for t in texts]
        spaced = [self._spaced(t) for t in texts]
        found: dict[int, np.ndarray] = {}
        for easy in (True, False):
            at = [i for i, s in enumerate(spaced) if (s is not None) == easy]
            if not at:
                continue
            if easy:
                lists = pc.split_pattern(pa.array([spaced[i] for i in at], pa.large_string()), " ")
            else:
                lists = pa.array([self._cut(texts[i]) for i in at], pa.large_list(pa.large_string()))
            ids, ends = self._joined(lists.flatten())
            cuts = ends[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))]
            for i, a, b in zip(at, cuts, cuts[1:]):
                found[i] = ids[a:b]
        return [found[i] for i in range(len(texts))]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as int32."""
        held: list[str] = []
        last: list[bool] = []  # whether a stretch ends its text
        size = 0

        def put_together(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
            for ids, ends in zip(self._together(held), last):
                parts.append(ids)
                if ends:
                    yield np.concatenate(parts) if len(parts) > 1 else ids
                    parts.clear()
            held.clear()
            last.clear()

        parts: list[np.ndarray] = []  # of a text that goes on
        for text in texts:
            begin = 0
            while len(text) - begin > STRETCH and (cut := _CUT.search(text, begin + STRETCH)):
                held.append(text[begin : cut.start()])
                last.append(False)
                size += cut.start() - begin
                begin = cut.start()
                if size > CHARS:
                    yield from put_together(parts)
                    size = 0
            held.append(text[begin:] if begin else text)
            last.append(True)
            size += len(text) - begin
            if size > CHARS:
                yield from put_together(parts)
                size = 0
        yield from put_together(parts)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept from task to task."""
    return WordEncoder(path)
