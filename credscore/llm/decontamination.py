"""Finding benchmark passages in documents with a prefix-filtered join, in DataFrame functions only.

A document is hit wherever it holds a window of ``window`` consecutive words of a benchmark item (or
a whole shorter item). Words are ordered by how often the documents hold them. A window can only
occur where its rarest word does, so that word alone, its anchor, is joined with the documents.
Neighbouring windows share anchors, which keeps the join small even for a passage that many
documents quote. The words around each match are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscore.functions.sqltext import quote
from credscore.llm.storage import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words are runs of digits, ASCII letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, ASCII letters lower-cased; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _anchors(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """One row per (item, position) that is the rarest word of a window.

    Columns: word; around (the item's words that share a window with it); before (how many of them
    precede it); size (words of a window); items, as item_id. Windows with a word that no document
    holds can't occur and are left out.
    """
    size = F.least(F.size("words"), F.lit(window))
    placed = items.select("item", "words", size.alias("size"), F.posexplode("words").alias("at", "word"))
    seen = (
        docs.select(F.explode("words").alias("word"))
        .join(placed.select("word").distinct(), "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("seen"))
    )
    first = F.greatest(F.col("at") - F.col("size") + 1, F.lit(0))
    last = F.least(F.col("at"), F.size("words") - F.col("size"))
    rarest = (
        placed.join(seen, "word")
        .select("item", "size", "at", "word", "seen", F.explode(F.sequence(first, last)).alias("start"))
        .groupBy("item", "start", "size")
        .agg(F.min(F.struct("seen", "word", "at")).alias("rarest"), F.count("*").alias("known"))
        .where("known = size")
        .select("item", F.col("rarest.at").alias("at"))
        .distinct()
    )
    begin = F.greatest(F.col("at") - F.col("size") + 1, F.lit(0))
    return (
        placed.join(rarest, ["item", "at"])
        .select("item", "word", "size", (F.col("at") - begin).alias("before"),
                F.slice("words", begin + 1, F.col("at") + F.col("size") - begin).alias("around"))
    )


def _occurring(match: Column, doc_words: Column) -> Column:
    """Starts (in the document) of the windows around one match that occur there in full."""
    begin = match["at"] - match["before"]
    starts = F.sequence(F.lit(0), F.size(match["around"]) - match["size"])
    same = lambda i: (begin + i >= 0) & (begin + i + match["size"] <= F.size(doc_words)) & (
        F.slice(doc_words, F.greatest(begin + i, F.lit(0)) + 1, match["size"]) == F.slice(match["around"], i + 1, match["size"])
    )
    return F.transform(F.filter(starts, same), lambda i: F.struct((begin + i).alias("start"), match["size"].alias("size")))


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """item_id, words and item (the same for equal words) of the items that have words."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("words"))
    return items.where(F.size("words") > 0).withColumn("item", F.md5(F.array_join("words", " ")))


def _judged(texts: DataFrame, items: DataFrame, window: int, least_share: float) -> DataFrame:
    """``texts`` (id, text and any other columns) with n_words, n_hit, found (items that occur) and contaminated."""
    split = texts.select("id", words(F.col("text")).alias("words"))
    anchors = saved(_anchors(items.select("item", "words").distinct(), split, window), "anchors")
    matches = (
        split.select("id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
        .join(anchors, "word")
        .where("size <= n_words")
        .groupBy(F.col("id").alias("match_id"))
        .agg(F.collect_list(F.struct("at", "before", "size", "around", "item")).alias("matches"))
    )
    joined = texts.join(matches, F.col("id").eqNullSafe(F.col("match_id")), "left").drop("match_id")
    joined = joined.withColumns({"words": words(F.col("text")), "matches": F.coalesce("matches", F.array())})
    occurring = lambda m: F.struct(m["item"].alias("item"), _occurring(m, F.col("words")).alias("windows"))
    found = F.filter(F.transform("matches", occurring), lambda m: F.size(m["windows"]) > 0)
    covered = F.flatten(F.transform(
        F.array_distinct(F.flatten(F.col("found.windows"))), lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)
    ))
    judged = joined.withColumn("n_words", F.size("words").cast("bigint")).withColumn("found", found).drop("words", "matches")
    judged = judged.withColumn("n_hit", F.size(F.array_distinct(covered)).cast("bigint"))
    share = F.lit(least_share) * F.col("n_words")
    return judged.withColumns({
        "found": F.array_distinct(F.col("found.item")), "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") >= share)
    })


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    least_share: float = 0.05,
) -> DataFrame:
    """Per document: id, n_words, n_hit, n_items, items_sha256 and contaminated.

    n_hit counts the words inside any occurring window, n_items the items with one; items_sha256 is
    the digest of their ids as sorted text, joined with commas. A document is contaminated if at
    least ``least_share`` of its words are hit. Null texts and items without words hold nothing. Items
    without an id hit words but aren't counted as items. Repeated documents each get their row;
    rows that share an id but not the text share the items.
    """
    items = _items(benchmark, item_col, item_text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    judged = saved(_judged(texts, items, window, least_share).drop("text"), "judged")
    named = (
        judged.select("id", F.explode("found").alias("item"))
        .join(items.select("item", "item_id").where("item_id is not null"), "item")
        .groupBy(F.col("id").alias("named_id"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return judged.join(named, F.col("id").eqNullSafe(F.col("named_id")), "left").select(
        "id", "n_words", "n_hit",
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def uncontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    least_share: float = 0.05,
) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``contamination`` doesn't find contaminated."""
    whole = F.struct(*[F.col(quote(c)) for c in docs.columns]).alias("row")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), whole)
    judged = _judged(texts, _items(benchmark, item_col, item_text_col), window, least_share)
    # saved, as a filter on top would have Spark split the text again for each compared window
    return saved(judged.select("row", "contaminated"), "judged").where(~F.col("contaminated")).select("row.*")
