"""Near duplicates among vectors against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from credscore.llm import embeddings, queries

SCHEMA = "vec_id bigint, embedding array<float>, label int, node int, `a.b` string"


def every_pair(rows: list[tuple], least: float) -> list[tuple]:
    """(id, links, smallest id reachable, kept) of each row."""
    unit = []
    for _, vector, label in rows:
        usable = vector and label is not None and None not in vector and all(map(math.isfinite, vector)) and any(vector)
        unit.append(np.float32(vector).astype(float) / np.linalg.norm(np.float32(vector).astype(float)) if usable else None)
    linked = [set() for _ in rows]
    for i, a in enumerate(unit):
        for j, b in enumerate(unit[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= least:
                linked[i].add(j)
                linked[j].add(i)
    found = []
    for i, own in enumerate(linked):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(linked[j] for j in new)) - reached
            reached |= new
        least_id = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        found.append((rows[i][0], len(own), least_id, rows[i][0] == least_id))
    return found


def near(random: np.random.Generator, vector: list[float], noise: float) -> list[float]:
    return (np.array(vector) + noise * np.linalg.norm(vector) * random.normal(size=len(vector)) / math.sqrt(len(vector))).tolist()


@pytest.fixture(scope="module")
def made() -> list[tuple]:
    random = np.random.default_rng(5)
    middles = random.normal(size=(6, 16))
    rows = [(3000 - i, near(random, middles[i % 6], 0.6), int(i % 5 == 0)) for i in range(300)]
    rows += [(i, near(random, rows[i % 90][1], 0.35), rows[i % 90][2]) for i in range(200)]  # some just near enough
    rows += [(400 + i, rows[7][1], rows[7][2]) for i in range(60)]  # copies
    rows += [(500, [2 * x for x in rows[7][1]], rows[7][2]), (501, rows[7][1], 9), (502, rows[7][1], None), (503, None, 1), (504, [], 1)]
    rows += [(505, [0.0] * 16, 1), (506, [None, *rows[7][1][1:]], 0), (507, [math.nan] * 16, 0), (508, [math.inf, *[1.0] * 15], 0)]
    rows += [(509, [1.0, 0.0], 0), (510, [1.0, 0.1], 0), (None, rows[7][1], rows[7][2]), (None, [0.0, -1.0], 0), (511, [1e30] * 16, 3), (512, [1e-30] * 16, 3)]
    return rows + [rows[0], rows[0]]


@pytest.mark.parametrize("part_rows", [embeddings.PART_ROWS, 40])
def test_every_link_is_found(spark, made, monkeypatch, part_rows):
    monkeypatch.setattr(embeddings, "ROWS_PER_CELL", 50)
    table = spark.createDataFrame([(i, v, n, 0, "") for i, v, n in made], SCHEMA).repartition(5)
    found = embeddings.near_duplicates(table, 0.93, part_rows=part_rows).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(every_pair(made, 0.93), key=key)


def test_cells_are_used_and_lose_nothing(spark, made, monkeypatch):
    monkeypatch.setattr(embeddings, "ROWS_PER_CELL", 50)
    rows = [(i, v) for i, (_, v, _) in enumerate(made) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    classes = spark.createDataFrame([(len(v), v) for _, v in rows], "length int, vector array<float>")
    reach = math.sqrt(2 - 2 * 0.93)
    middle = embeddings.learned_centres(classes, reach)
    assert len(middle) > 1
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    home, visits = embeddings._homes(unit, middle, reach)
    close = np.argwhere(unit @ unit.T >= 0.93)
    assert all(home[i] == home[j] or visits[i, home[j]] or visits[j, home[i]] for i, j in close)


def test_empty_tables_and_the_query(spark, data_root):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in queries.table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, queries.near_duplicate_vectors(spark, folder).collect())) == sorted(every_pair(rows, 0.93))
