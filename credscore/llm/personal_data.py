"""Finding personal data in texts: exact patterns, and a tagger for what is written otherwise.

The patterns find the plain forms. The character tagger is trained on made-up data of each kind, in plain
and in other forms (phone numbers without a plus sign, card numbers with unusual separators, spaced
or spelt-out addresses), set into stretches of the corpus. It reads every text whole, in overlapping windows. The
spans of all windows of a text are then reconciled: pieces of one span are joined, and among overlapping spans those
that cover most characters stay.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscore.llm import char_tagger
from credscore.llm.memory import thrifty
from credscore.llm.spans import SPANS, Span, in_order, span_batch, text_batches

KINDS = ("email", "ip", "card", "phone")

#: Characters of a window, and how many of them it shares with the next. Longer spans are joined from pieces.
WINDOW = 512
OVERLAP = 32
#: Training: characters of a window, texts that lend their surroundings, characters taken from each, and windows made.
TRAINING_WINDOW = 64
TRAINING_TEXTS = 400
TRAINING_CHARS = 2000
TRAINING_WINDOWS = 6000
#: Characters of texts whose windows are tagged together.
BLOCK = 2_000_000
#: Windows tagged at once.
WINDOWS = 512

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# a run of digits is tried from its first digit only, as later ones end alike
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_AT = r"(?:(?:@|[(\[{<]\s*+(?:at|@)\s*+[)\]}>])\s*+)+"
_DOT = r"(?:\.|\s*+[(\[{<]\s*+(?:dot|\.)\s*+[)\]}>]\s*+|\s++dot\s++)"
_SPELT = re.compile(rf"{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)*{_DOT}[A-Za-z][A-Za-z0-9-]*", re.IGNORECASE)
_AT_SIGN = re.compile(_AT, re.IGNORECASE)
_WRITTEN = re.compile(r"[0-9+()./\s-]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octets(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in parts)


def _is_card(text: str, least: int = 14) -> bool:
    return least <= len(digits := _NOT_DIGIT.sub("", text)) <= 19 and _luhn(digits)


def _is_phone(text: str, least: int = 10) -> bool:
    return least <= len(_NOT_DIGIT.sub("", text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Matches of a local part, an at sign and a domain; found from the at sign, in linear time."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield "email", start, end


def plain_spans(text: str) -> list[Span]:
    """The plain forms, leftmost and without overlaps for each kind, by start, then by kind."""
    if not _MARK.search(text):
        return []
    found = list(_emails(text)) if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if len(m[0]) >= 14 and _is_card(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if _is_phone(m[0])]
    return in_order(found, KINDS)


def _made_up(random: np.random.Generator) -> tuple[str | None, str]:
    """Invented data of a random kind, or other text with digits, which has none."""
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda most=8: "".join(random.choice(list("abcdefghilmnoprstu"), random.integers(3, most + 1)))
    pick = lambda *options: options[random.integers(len(options))]
    kind = pick(*KINDS, None, None)
    if kind == "email":
        name = word() + pick("", ".", "_") + pick(word(), digits(2), "")
        at, dot = pick(("@", "."), (" @ ", "."), ("(at)@", "."), spelt := pick(("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" (at) ", " dot ")), spelt)
        labels = [word(pick(8, 8, 40)) + pick("", digits(1)), *(word() for _ in range(pick(0, 0, 1, 2))), *pick(["com"], ["org"], ["net"], ["example", "com"])]
        return kind, name + at + dot.join(labels)
    if kind == "ip":
        return kind, pick(".", ".", " . ").join(map(str, random.integers(0, 256, 4)))
    if kind == "card":
        body = digits(15)
        number = next(body + str(d) for d in range(10) if _luhn(body + str(d)))
        gap = pick("", "", " ", "-", ".", " - ")
        return kind, gap.join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        area, first, last = digits(3), digits(3), digits(4)
        country = pick("+", "+", "", "00") + str(random.integers(1, 99)) + pick(" ", "-")
        return kind, pick(country, country, "") + pick(f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area} {first} {last}", f"{area}.{first}.{last}")
    year = str(random.integers(1900, 2030))
    return None, pick(
        year, digits(random.integers(1, 8)), f"{year}-{digits(2)}-{digits(2)}", f"{digits(2)}/{digits(2)}/{year}", f"{digits(3)}.{digits(2)}",
        "".join(random.choice(list("0123456789abcdef"), random.integers(16, 41))), f"{digits(1)}.{digits(1)}.{digits(2)}", word() + digits(3), f"{digits(2)}:{digits(2)}",
    )


def training_windows(texts: list[str], windows: int = TRAINING_WINDOWS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of windows made from stretches of ``texts`` and invented data."""
    random = np.random.default_rng(seed)
    texts = [t for t in texts if t] or [" "]
    chars = np.zeros((windows, TRAINING_WINDOW), dtype=np.uint8)
    tags = np.zeros((windows, TRAINING_WINDOW), dtype=np.int64)
    for row in range(windows):
        around = texts[random.integers(len(texts))]
        begin = random.integers(0, max(1, len(around) - TRAINING_WINDOW))
        left, _, right = around[begin : begin + TRAINING_WINDOW].partition(" ")
        kind, made = _made_up(random)
        left += " "
        text = left + made + " " + right
        spans = [(k, a, b) for k, a, b in plain_spans(text) if b <= len(left) or a >= len(left) + len(made)]
        spans += [(kind, len(left), len(left) + len(made))] if kind else []
        shift = int(random.integers(0, max(1, len(left) + len(made) - OVERLAP)))  # also windows that cut the data
        part = char_tagger.classes_of(text[shift : shift + TRAINING_WINDOW])
        chars[row, : len(part)] = part
        for k, a, b in spans:
            number = 2 * KINDS.index(k) + 1
            tags[row, max(0, a - shift) : max(0, b - shift)] = number + 1
            if 0 <= a - shift < TRAINING_WINDOW:
                tags[row, a - shift] = number
    return chars, tags


def train(docs: DataFrame, text_col: str = "text") -> char_tagger.Tagger:
    """A tagger trained in surroundings from some of the documents (at most ``TRAINING_TEXTS``)."""
    part = F.substring(F.col(text_col), 1, TRAINING_CHARS)
    texts = [r[0] for r in docs.where(F.length(text_col) > 0).select(part).limit(TRAINING_TEXTS).collect()]
    return char_tagger.train(*training_windows(texts), 2 * len(KINDS) + 1)


def _window_spans(tags: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """Window, kind, start and end of each run of tags of a kind."""
    kind = (tags + 1) // 2
    padded = np.pad(kind, ((0, 0), (1, 1)))
    begins = (padded[:, 1:-1] != padded[:, :-2]) | (tags % 2 == 1)
    for row, at in zip(*np.nonzero(begins & (kind > 0))):
        end = at + 1
        while end < tags.shape[1] and kind[row, end] == kind[row, at] and not begins[row, end]:
            end += 1
        yield int(row), KINDS[kind[row, at] - 1], int(at), int(end)


def reconciled(spans: Iterable[Span]) -> list[Span]:
    """Spans without overlaps from those of all windows of a text.

    Overlapping spans of one kind are pieces of one. Of the rest, the choice that covers most characters.
    """
    joined: list[Span] = []
    for kind in KINDS:
        last = None
        for _, a, b in sorted(s for s in spans if s[0] == kind):
            if last and a < last[2]:
                last = (kind, last[1], max(b, last[2]))
                joined[-1] = last
            else:
                joined.append(last := (kind, a, b))
    joined.sort(key=lambda s: (s[2], s[1]))
    ends = [s[2] for s in joined]
    best, taken = [0], []
    for i, (_, a, b) in enumerate(joined):
        before = bisect_right(ends, a, 0, i)
        taken.append((best[before] + b - a > best[i], before))
        best.append(max(best[i], best[before] + b - a))
    chosen, i = [], len(joined)
    while i:
        use, before = taken[i - 1]
        if use:
            chosen.append(joined[i - 1])
        i = before if use else i - 1
    return chosen[::-1]


def _addresses(text: str, a: int, b: int) -> Iterator[Span]:
    """The whole email addresses whose at signs lie in a tagged span, which may cover only a part of them."""
    while (sign := _AT_SIGN.search(text, a, b + OVERLAP)) and sign.start() < b:
        start = sign.start()
        while start and not _LOCAL.match(text, start - 1) and (start > a or text[start - 1].isspace()):
            start -= 1
        name_end = start
        while start and _LOCAL.match(text, start - 1):
            start -= 1
        address = _SPELT.match(text, sign.start())
        if address and start < name_end:
            yield "email", start, address.end()
        a = address.end() if address else sign.end()


def _holds(kind: str, around: str, a: int, b: int) -> bool:
    """What numbers of a kind always have, however they are written: no letters, and no part of a longer word or number."""
    text = around[a:b]
    if not _WRITTEN.fullmatch(text) or around[max(0, a - 1) : a].isalnum() or around[b : b + 1].isalnum():
        return False
    if kind == "ip":
        return bool(re.fullmatch(r"[0-9.\s]+", text)) and _octets(re.sub(r"\s", "", text))
    return _is_card(text) if kind == "card" else _is_phone(text)


def find(texts: list[str], model: char_tagger.Tagger) -> tuple[list[list[Span]], list[list[Span]]]:
    """The plain spans of each text; and all, with the tagger's where they don't overlap plain ones."""
    plain = [plain_spans(t) for t in texts]
    windows = [
        (i, at, text[at : at + WINDOW])
        for i, text in enumerate(texts)
        if text
        for at in range(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP)
    ]
    windows.sort(key=lambda w: -len(w[2]))  # windows of one length take no filling
    tagged: dict[int, list[Span]] = {}
    spans_of = list(plain)
    for first in range(0, len(windows), WINDOWS):
        part = windows[first : first + WINDOWS]
        length = len(part[0][2])
        chars = char_tagger.classes_of("".join(w.ljust(length, "\0") for *_, w in part)).reshape(-1, length)
        for row, kind, a, b in _window_spans(char_tagger.decode(model, chars)):
            i, at, own = part[row]
            if a < len(own):
                tagged.setdefault(i, []).append((kind, at + a, at + min(b, len(own))))
    for i, spans in tagged.items():
        text, known = texts[i], plain[i]
        more = []
        for kind, a, b in reconciled(spans):
            if kind == "email":
                found = list(_addresses(text, a, b))
            else:
                own = text[a:b].strip(" \t\r\n,;:.")
                a = text.index(own, a)
                found = [(kind, a, a + len(own))] if _holds(kind, text, a, a + len(own)) else []
            more += [(k, a, b) for k, a, b in found if not any(s < b and a < e for _, s, e in known)]
        spans_of[i] = in_order([*known, *reconciled(more)], KINDS)
    return plain, spans_of


def find_personal_data(docs: DataFrame, model: char_tagger.Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, plain (the spans of plain forms) and spans (all), by start, then by kind.

    A null text is empty. Repeated documents each get their row.
    """

    @thrifty
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches, BLOCK):
            plain, spans = find(texts, model)
            yield span_batch(ids, plain=plain, spans=spans)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(found, f"id bigint, plain {SPANS}, spans {SPANS}")


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with the type of each span in its place; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for kind, a, b in spans:
        if a >= at:
            parts += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, model: char_tagger.Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with masked texts; null texts and all other columns stay as they are."""
    at = docs.columns.index(text_col)

    @thrifty
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, begin = pa.RecordBatch.from_arrays([batch.column(at), batch.column(at)], ["id", "text"]), 0
            for _, own in text_batches([column], BLOCK):
                part = batch.slice(begin, len(own))
                begin += len(own)
                texts = [masked(t, s) if s else t for t, s in zip(own, find(own, model)[1])]
                new = pa.array(texts, part.column(at).type, mask=np.asarray(part.column(at).is_null()))
                yield part.set_column(at, part.schema.field(at), new)

    return docs.mapInArrow(replaced, docs.schema)
