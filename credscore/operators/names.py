"""Pairs of companies with similar names in one town, found without comparing all names.

Two names match if one becomes the other by at most one edit for each ten characters. A name of n characters is cut
into one more segment than it may have edits, so one segment at least survives in any match, moved by no more places
than there are edits. Names are paired where such a segment agrees, and compared if their letters can match at all.
Long names would have very many shifted segments. They are paired where one of ``PAIRING`` min-hashes over their groups of
five characters agrees, and compared if at least ``ALIKE`` of all ``MIN_HASHES`` do. Matches share three in ten groups or
more, so that fewer than one in a thousand is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credscore.llm.storage import shuffle_partitions
from credscore.schemas import KEY

#: Characters for each allowed edit.
CHARS_PER_EDIT = 10
#: Names up to ``SEGMENTED`` characters are paired by segments, longer ones by min-hashes.
SEGMENTED = 66
MIN_HASHES = 256
PAIRING = 24
ALIKE = 48
GRAM = 5

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, MIN_HASHES), dtype=np.uint64) | np.uint64(1)


def core_name(name: str) -> Column:
    """A name in upper case with single blanks, without a legal form at its end."""
    text = F.regexp_replace(F.trim(F.upper(name)), " +", " ")
    return F.regexp_replace(text, "(^| )(LIMITED|LTD|LLP|PLC|CIC)\\z", "")


def _cuts(length: int, parts: int) -> list[int]:
    return [length * i // parts for i in range(parts + 1)]


def own_segments(name: str) -> set[str]:
    """The segments of a name as the shorter one of a pair."""
    n, found = len(name), set()
    for edits in {n // CHARS_PER_EDIT, (n + n // CHARS_PER_EDIT + 1) // CHARS_PER_EDIT}:
        cuts = _cuts(n, edits + 1)
        found |= {f"{n},{edits},{i},{name[a:b]}" for i, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    return found


def sought_segments(name: str) -> set[str]:
    """The segments that a shorter or equally long name may share with this one, wherever edits have moved them."""
    n, found = len(name), set()
    edits = n // CHARS_PER_EDIT
    for other in range(max(1, n - edits), n + 1):
        cuts, longer = _cuts(other, edits + 1), n - other
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            # with i edits before the segment at most, and edits - i after it
            first, last = max(0, a - i, a + longer - (edits - i)), min(n - (b - a), a + i, a + longer + edits - i)
            found |= {f"{other},{edits},{i},{name[s : s + b - a]}" for s in range(first, last + 1)}
    return found


def letter_bits(name: str) -> int:
    """Bits for the letters that a name holds an odd number of times. One edit changes two of them at most."""
    bits = 0
    for code in map(ord, name):
        bits ^= 1 << code % 63
    return bits


def min_hashes(name: str) -> np.ndarray:
    """Min-hashes over a name's groups of characters, of which repeated ones count as often as they occur."""
    seen, grams = Counter(), []
    for i in range(len(name) - GRAM + 1):
        gram = name[i : i + GRAM]
        grams.append(xxhash.xxh64_intdigest(gram, seed=seen[gram]))
        seen[gram] += 1
    lowest = np.full(MIN_HASHES, np.iinfo(np.uint64).max)
    for part in np.array_split(np.array(grams, dtype=np.uint64), len(grams) // 4096 + 1):
        mixed = part[:, None] * _SEEDS[0] + _SEEDS[1]
        lowest = np.minimum(lowest, (mixed ^ mixed >> np.uint64(29)).min(axis=0))
    return lowest.view(np.int64)


def _segments(segments: Callable[[str], set[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["core"].to_pylist()
            keys = pa.array([list(segments(n)) for n in names], pa.list_(pa.string()))
            bits = pa.array([letter_bits(n) for n in names], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["town"], batch["core"], bits, keys], ["town", "core", "bits", "keys"])

    return keyed


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = pa.array([min_hashes(n) for n in batch["core"].to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["town"], batch["core"], hashes], ["town", "core", "hashes"])


def _matching(core: DataFrame, other: DataFrame, likely: Column) -> DataFrame:
    """(town, core, other, edits) for matches that share a key and meet ``likely``, the shorter name as ``core``."""
    other = other.select("key", "town", *(F.col(c).alias(f"other_{c}") for c in other.columns if c not in ("key", "town")))
    pairs = core.join(other.withColumnRenamed("other_core", "other"), ["key", "town"])
    allowed = F.floor(F.length("other") / CHARS_PER_EDIT).cast("int")
    likely = (F.length("other") - F.length("core")).between(0, allowed) & (F.col("core") != F.col("other")) & likely
    # counting edits is slow; as a condition of its own, it could be evaluated before the others
    edits = F.when(likely, F.call_function("levenshtein", F.col("core"), F.col("other"), allowed))
    return pairs.select("town", "core", "other", edits.alias("edits")).where("edits > 0")


def _short_matches(names: DataFrame) -> DataFrame:
    names = names.where(F.length("core").between(CHARS_PER_EDIT - 1, SEGMENTED))
    schema = "town string, core string, bits long, keys array<string>"
    keyed = (names.mapInArrow(_segments(segments), schema) for segments in (own_segments, sought_segments))
    own, sought = (k.withColumn("key", F.explode("keys")).select("town", "core", "bits", F.xxhash64("key").alias("key")) for k in keyed)
    differing = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    return _matching(own, sought, differing <= 2 * F.floor(F.length("other") / CHARS_PER_EDIT))


def _long_matches(names: DataFrame) -> DataFrame:
    names = names.where(F.length("core") >= SEGMENTED - SEGMENTED // CHARS_PER_EDIT)
    # long names are few bytes for much work, so that Spark would put them into too few tasks
    names = names.repartition(shuffle_partitions(names.sparkSession), "core")
    names = names.mapInArrow(_hashes, "town string, core string, hashes array<long>")
    side = names.select("town", "core", "hashes", F.explode(F.slice("hashes", 1, PAIRING)).alias("key"))
    shared = F.array_intersect("hashes", "other_hashes")
    first = F.get(shared, F.lit(0)) == F.col("key")  # pairs often share several keys
    return _matching(side, side, (F.length("other") > SEGMENTED) & (F.size(shared) >= ALIKE) & first)


def similar_names(names: DataFrame) -> DataFrame:
    """(town, core, other, edits) for distinct ``names`` (town, core) that match; ``core`` is never longer than ``other``."""
    return _short_matches(names).unionByName(_long_matches(names)).distinct()


def same_firms(register: DataFrame, name_col: str = "companyname", town_col: str = "regaddress_posttown") -> DataFrame:
    """(companynumber, other_companynumber, edits): registered numbers whose rows have matching names in one town."""
    rows = register.select(KEY, core_name(name_col).alias("core"), F.trim(F.upper(town_col)).alias("town"))
    rows = rows.where(f"core <> '' AND town <> '' AND {KEY} IS NOT NULL").distinct()
    similar = similar_names(rows.select("town", "core").distinct())
    rows = rows.withColumn("several", F.count("*").over(Window.partitionBy(KEY)) > 1)
    two = rows.select(F.col(KEY).alias("number"), F.col("core").alias("other"), "town", F.col("several").alias("other_several"))
    equal = rows.join(two.withColumnRenamed("other", "core"), ["core", "town"]).where(F.col(KEY) < F.col("number"))
    close = similar.join(rows, ["core", "town"]).join(two, ["other", "town"]).where(F.col(KEY) != F.col("number"))
    close = close.select(F.least(KEY, "number").alias(KEY), F.greatest(KEY, "number").alias("number"), "edits")
    # most pairs are of equal names and of numbers with one row each, which no other rows can pair again
    again = F.col("several") | F.col("other_several")
    once, repeated = (equal.where(c).select(KEY, "number", F.lit(0).alias("edits")) for c in (~again, again))
    found = once.unionByName(repeated.unionByName(close).groupBy(KEY, "number").agg(F.min("edits").alias("edits")))
    return found.withColumnRenamed("number", "other_companynumber")
