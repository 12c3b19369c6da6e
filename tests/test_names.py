"""Similar company names against comparing every two names."""

from __future__ import annotations

import random
import re

import pytest

from credscore.operators.names import similar_names
from credscore.plans.quality import same_firm_pairs
from credscore.sources.tables import Inputs


def edits(a: str, b: str, most: int) -> int | None:
    """The fewest edits between two texts, or None above ``most``."""
    if abs(len(a) - len(b)) > most:
        return None
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > most:
            return None
    return row[-1] if row[-1] <= most else None


def edited(made: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = made.randrange(len(name))
        name = made.choice([name[:at] + name[at + 1 :], name[:at] + "é" + name[at:], name[:at] + "X" + name[at + 1 :]]) or "A"
    return name


def test_no_short_match_is_missed(spark):
    made = random.Random(2)
    names = {"".join(made.choices(["HAM", "LEY", "TON ", "É", "YAR", "A"], k=made.randint(2, 12))) for _ in range(60)}
    names |= {edited(made, n, made.randint(1, 4)) for n in list(names) for _ in range(3)}
    long = ["".join(made.choices("ABCDEFGH ", k=k)) for k in (64, 67, 300, 2000)]
    names |= {*long, *(edited(made, n, len(n) // 30) for n in long)}
    rows = [(town, n) for n in names for town in ("LEEDS", "YORK")]
    found = {tuple(r) for r in similar_names(spark.createDataFrame(rows, "town string, core string")).collect()}
    expected = set()
    for a in names:
        for b in names:
            if a != b and len(a) <= len(b) and (n := edits(a, b, len(b) // 10)) is not None:
                expected |= {(town, a, b, n) for town in ("LEEDS", "YORK")}
    assert len(expected) > 100
    assert found == expected


def test_long_names_that_repeat_themselves(spark):
    """Made-up names of few different words, whose many edits leave few of the different groups of characters alike."""
    made = random.Random(5)
    names = [f"{word} " * 60 for word in ("FENWICK", "YARLEY", "TONMERE", "ASHBROOK", "QUINDUN", "ROSKEL")]
    # every tenth character is replaced by one that depends on the place
    changed = ["".join(chr(0x4E00 + made.randrange(9999)) if i % 10 == 9 else c for i, c in enumerate(n)) for n in names]
    rows = [("LEEDS", n) for n in names + changed]
    found = {tuple(r)[1:] for r in similar_names(spark.createDataFrame(rows, "town string, core string")).collect()}
    assert found == {pair for a, b in zip(names, changed) for pair in ((a, b, len(a) // 10), (b, a, len(a) // 10))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pairs_of_the_register(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = set()
    for r in Inputs.from_folder(spark, folder).register.collect():
        core = re.sub(r"(^| )(LIMITED|LTD|LLP|PLC|CIC)\Z", "", re.sub(" +", " ", (r.companyname or "").upper().strip(" ")))
        town = (r.regaddress_posttown or "").upper().strip(" ")
        if core and town:
            rows.add((town, core, r.companynumber))
    expected: dict[tuple, int] = {}
    ordered = sorted(rows)
    for i, (town, core, number) in enumerate(ordered):
        for j in range(i):
            if ordered[j][0] == town and ordered[j][2] != number:
                n = edits(core, ordered[j][1], max(len(core), len(ordered[j][1])) // 10)
                if n is not None:
                    pair = tuple(sorted((number, ordered[j][2])))
                    expected[pair] = min(n, expected.get(pair, n))
    assert {(r[0], r[1]): r[2] for r in same_firm_pairs(spark, folder).collect()} == expected
