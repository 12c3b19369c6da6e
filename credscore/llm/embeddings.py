"""Near duplicates among embedding vectors, found within the cells of a spherical k-means.

Cluster centres are learned from a bounded sample of the vectors; every vector then belongs to the cell of its nearest
centre. Two near vectors can lie on both sides of a border, so a vector close to the border of a cell with a smaller
number visits that cell too, where it is compared with the cell's own vectors. Each pair is so compared at most once.
Equal vectors are compared as one, whatever their number.

Comparisons are matrix products over blocks of a cell. A cell of any size is cut into parts, and each pair of parts is a
task of its own. No pair leaves a task: what comes out is the number of links of each vector, and a forest
that connects the same vectors as all links do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscore.llm.links import components
from credscore.llm.storage import saved
from credscore.operators.sizing import checked_broadcast

#: Distinct vectors that the centres are learned from, about.
SAMPLE_ROWS = 20_000
#: Sampled vectors, and vectors of the whole table, that a centre needs at least.
SAMPLE_PER_CELL = 20
ROWS_PER_CELL = 8192
#: Cells are made smaller only while a vector visits no more than this many others on average.
VISITS = 1.0
#: Rounds of k-means.
ROUNDS = 10
#: Vectors of one part of a large cell, and of one matrix product.
PART_ROWS = 8192
BLOCK_ROWS = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix, scaled to length 1."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(lists), -1)
    # by the largest component first, so that squares neither overflow nor vanish
    return _unit(rows / np.abs(rows).max(axis=1, keepdims=True))


def centres(vectors: np.ndarray, cells: int, seed: int = 42) -> np.ndarray:
    """The centres of a spherical k-means: unit vectors, each in the mean direction of the rows nearest to it."""
    start = np.random.default_rng(seed).permutation(len(vectors))[:cells]
    found = vectors[start]
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.where(length > 0, length, 1), found)
    return found


def _homes(vectors: np.ndarray, middle: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and for all cells whether it visits them.

    Vectors at most ``reach`` apart are compared even across a border: the one in the cell with the greater number
    then lies at most that far beyond the border.
    """
    likeness = vectors @ middle.T
    home = np.argmax(likeness, axis=1)
    beyond = likeness[np.arange(len(vectors)), home][:, None] - likeness
    apart = np.linalg.norm(middle[:, None] - middle[None], axis=2)
    return home, (beyond <= reach * apart[home] + 1e-9) & (np.arange(len(middle)) < home[:, None])


def learned_centres(classes: DataFrame, reach: float) -> np.ndarray:
    """Centres learned from about ``SAMPLE_ROWS`` distinct vectors, chosen by a hash; those of the most frequent length count.

    Their number doubles while cells are large and few vectors lie near a border. Vectors without any
    grouping lie near all borders; they stay in few cells, and most pairs are compared.
    """
    lengths = classes.groupBy("length").count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return np.zeros((1, 0))
    length, rows = lengths[0]
    chosen = F.pmod(F.xxhash64("vector"), F.lit(1 << 50)) < int(min(1.0, SAMPLE_ROWS / rows) * (1 << 50))
    sample = _matrix(classes.where((F.col("length") == length) & chosen).select("vector").toArrow()["vector"])
    found = centres(sample, 1)
    while 2 * len(found) <= min(rows / ROWS_PER_CELL, len(sample) / SAMPLE_PER_CELL):
        finer = centres(sample, 2 * len(found))
        visits = sum(_homes(sample[i : i + BLOCK_ROWS], finer, reach)[1].sum() for i in range(0, len(sample), BLOCK_ROWS))
        if visits > VISITS * len(sample):
            break
        found = finer
    return found


def _placed(classes: DataFrame, middle: np.ndarray, reach: float) -> DataFrame:
    """``classes`` once for each cell that they belong to (own) or visit; vectors of another length share one cell."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(begin, BLOCK_ROWS)
                fits = batch["length"].to_numpy() == middle.shape[1]
                at, rows = np.flatnonzero(fits), np.flatnonzero(~fits)
                cell, own = np.full(len(rows), -1), np.ones(batch.num_rows, dtype=bool)
                if len(at):
                    home, visits = _homes(_matrix(batch["vector"].take(pa.array(at))), middle, reach)
                    guest, visited = np.nonzero(visits)
                    rows, cell = np.concatenate([rows, at, at[guest]]), np.concatenate([cell, home, visited])
                    own = np.append(own, np.zeros(len(guest), dtype=bool))
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell, pa.int32()), pa.array(own)], [*batch.schema.names, "cell", "own"])

    return classes.mapInArrow(cells, f"{_columns(classes)}, cell int, own boolean")


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _in_parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Rows with every pair (a, b) of parts of their cell that they belong to, as own part and other."""
    key = ["label", "length", "cell"]
    large = rows.groupBy(*key).count().where(F.col("count") > part_rows).withColumnsRenamed({k: f"large_{k}" for k in key})
    same = [F.col(k).eqNullSafe(F.col(f"large_{k}")) for k in key]
    parts = F.coalesce(F.ceil(F.col("count") / part_rows), F.lit(1)).cast("int")
    cut = rows.join(checked_broadcast(large), same[0] & same[1] & same[2], "left").withColumn("parts", parts)
    cut = cut.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return cut.select(*key, F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "node", "copies", "own", "vector")


def _linked(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks of ``left`` and ``right`` with a matrix that tells which rows are linked."""
    for i in range(0, len(left), BLOCK_ROWS):
        for j in range(0, len(right), BLOCK_ROWS):
            yield i, j, left[i : i + BLOCK_ROWS] @ right[j : j + BLOCK_ROWS].T >= least


def _compared(group: pa.Table, least: float) -> pa.Table:
    """Of one pair of parts, rows (node, other, links): a link of the forest, or a number of links (other is null)."""
    vectors = _matrix(group["vector"])
    node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    own = group["own"].to_numpy(zero_copy_only=False)
    part = group["part"].to_numpy()
    a, b = group["a"][0].as_py(), group["b"][0].as_py()
    left, right = np.flatnonzero(part == a), np.flatnonzero(part == b)
    links = np.zeros(len(node), dtype=np.int64)
    top = np.arange(len(node))
    forest: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = i = top[top[i]]
        return i

    for i, j, near in _linked(vectors[left], vectors[right], least):
        rows, others = left[i : i + len(near)], right[j : j + near.shape[1]]
        near &= own[rows][:, None] | own[others]
        if a == b:
            near &= rows[:, None] < others
        if not near.any():
            continue
        links[rows] += (near @ copies[others].astype(np.float64)).astype(np.int64)
        links[others] += (copies[rows].astype(np.float64) @ near).astype(np.int64)
        # a row's first link in the block ties it; further ones only count where they join other groups
        for r in np.flatnonzero(near.any(axis=1)):
            reached = others[near[r]]
            mine = root(rows[r])
            for other in reached[top[reached] != mine]:
                one, two = root(other), root(mine)
                if one != two:
                    top[max(one, two)] = min(one, two)
                    forest.append((rows[r], other))
                    mine = min(one, two)
    found = np.flatnonzero(links)
    ends = np.array(forest, dtype=np.int64).reshape(-1, 2)
    return pa.table({
        "node": np.concatenate([node[found], node[ends[:, 0]]]),
        "other": pa.array(np.concatenate([node[found], node[ends[:, 1]]]), mask=np.arange(len(found) + len(ends)) < len(found)),
        "links": np.concatenate([links[found], np.zeros(len(ends), dtype=np.int64)]),
    })


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and no component null or not finite."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(
    vectors: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Per row: id, n_links, component and kept, over links between vectors of one label with a cosine of ``least`` or more.

    ``n_links`` counts the other rows that a row is linked with, ``component`` is the smallest id that links lead to, and
    ``kept`` marks the row with that id, one for each group of near duplicates. No link is lost.

    Vectors that are null, empty, zero or hold a component that is null or not finite are linked with nothing, as are
    those without a label and those of different lengths; they are kept. Repeated rows are linked with each other.
    Rows that share an id are counted each, and kept together. A row without an id is kept only where
    its group has no id at all. An empty table gives an empty result, and other columns play no part.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    classes = rows.where(F.col("label").isNotNull() & usable(F.col("vector"))).groupBy("label", "vector")
    classes = classes.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # saved, so that a vector keeps its number
    classes = saved(classes.select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("length"), "*"), "vectors")
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))
    placed = _placed(classes.drop("id"), learned_centres(classes, reach), reach)
    groups = _in_parts(placed, part_rows).groupBy("label", "length", "cell", "a", "b")
    found = saved(groups.applyInArrow(lambda group: _compared(group, least), "node bigint, other bigint, links bigint"), "vector-links")

    counts = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    grouped = components(found.where("other is not null").select(F.col("node").alias("u"), F.col("other").alias("v")))
    grouped = grouped.union(grouped.select("root", "root").distinct()).join(classes.select("node", "id"), "node")
    # saved, so that the join deals both sides anew and Spark can split a large group
    first = saved(grouped.groupBy("root").agg(F.min("id").alias("component")), "vector-groups")
    named = grouped.join(first, "root").select("node", "component", F.lit(True).alias("linked"))
    known = classes.join(counts, "node", "left").join(named, "node", "left").select(
        "label", "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("linked"), F.col("component")).otherwise(F.col("id")).alias("component"),
        F.lit(True).alias("known"),
    )
    component = F.when(F.col("known"), F.col("component")).otherwise(F.col("id"))
    return rows.join(known, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component"), F.col("id").eqNullSafe(component).alias("kept")
    )
