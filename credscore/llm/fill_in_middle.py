"""Rearranging documents so that a model learns to fill in the middle, with Arrow's column functions.

A text is cut into units (a word with the white space before it; white space at the end is a unit of its own). Two
cuts make a prefix, a middle and a suffix. The training text has the middle last, with a marker before
each piece: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``). Other documents stay as they are (``plain``).

No text is handled on its own in Python: a batch's texts are split into lists of units, the units are numbered within
their text, dealt to the three pieces by number, and joined again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where a unit ends: between a character other than white space and white space.
UNIT_END = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
#: A byte that UTF-8 never holds, put between units.
CUT = b"\xff"
#: Bytes of text that are rearranged at once; a longer text is taken alone.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Markers:
    """What stands before each piece. No marker may end with the character that one begins with."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _joined(units: pa.Array, kept: np.ndarray, parents: np.ndarray, rows: int) -> pa.Array:
    """The kept units of each row, put together."""
    ends = np.append(0, np.cumsum(np.bincount(parents[kept], minlength=rows)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), units.filter(pa.array(kept))), b"")


def rearranged(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int, markers: Markers) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text; ``draws`` are four whole numbers for each."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    rows = len(texts)
    lists = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT_END, replacement=rb"\1" + CUT + rb"\2"), pattern=CUT)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    n = np.where(empty, 0, pc.list_value_length(lists).to_numpy()).astype(np.int64)
    units, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    sizes = np.maximum(n, 1)  # an empty text is one empty unit here
    number = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    first, second = cuts[0][parents], cuts[1][parents]
    prefix, middle, suffix = (
        _joined(units, kept, parents, rows) for kept in (number < first, (number >= first) & (number < second), number >= second)
    )
    plain = empty | (draws[2] % 100 >= rate)
    for marker in markers.all:
        plain |= pc.match_substring(texts, marker.encode()).to_numpy(zero_copy_only=False)
    spm = draws[3] % 100 < suffix_first
    mark = {m: pa.scalar(m.encode(), pa.binary()) for m in markers.all}
    start = [mark[markers.prefix], prefix]
    end = [mark[markers.suffix], suffix]
    last = [mark[markers.middle], middle, pa.scalar(b"", pa.binary())]
    output = pc.if_else(
        pa.array(plain), texts,
        pc.if_else(pa.array(spm), pc.binary_join_element_wise(*end, *start, *last), pc.binary_join_element_wise(*start, *end, *last)),
    )
    chars = [pc.if_else(pa.array(plain), None, pc.utf8_length(p.cast(pa.string())).cast(pa.int64())) for p in (prefix, middle)]
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    return [pa.array(n), pa.array(form, pa.string()), *chars, output.cast(pa.string())]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BLOCK_BYTES`` of text, in the column ``text``."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // BLOCK_BYTES
    edges = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block))
    for begin, end in zip(edges, edges[1:]):
        yield batch.slice(begin, end - begin)


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    rate: int = 50,
    suffix_first: int = 80,
    markers: Markers = Markers(),
) -> DataFrame:
    """Per document: id, n (units), form, prefix_chars and middle_chars (null if plain) and output, its training text.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of those with the suffix first. Which,
    and where they are cut, follows from the seed and the id alone. So repeated rows have equal results, as do all rows
    without an id that have equal texts. Null texts count as empty ones; these stay plain, as do texts that hold a
    marker. Very long texts are rearranged whole, one at a time. An empty table gives an empty result.
    Other columns of ``docs`` play no part, whatever their names.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), digest.alias("digest")).select("id", "text", *draws)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                numbers = [block[f"draw{i}"].to_numpy() for i in range(4)]
                columns = rearranged(block["text"], numbers, rate, suffix_first, markers)
                yield pa.RecordBatch.from_arrays([block["id"], *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(computed, f"id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    pieces = F.split(output, "|".join(re.escape(m) for m in markers.all))
    piece = lambda i: F.element_at(pieces, i + 1)
    return (
        F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
        .when(form == "spm", F.concat(piece(2), piece(3), piece(1)))
        .otherwise(output)
    )
