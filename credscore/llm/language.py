"""Predicting the language of texts with sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. The document frequencies count all
labelled texts. The weights are learned from a bounded sample of them by follow-the-regularised-leader
updates, whose two penalties keep most weights at zero; the probabilities are then calibrated
by a temperature fitted to sampled texts that were kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credscore.llm.memory import thrifty

FEATURES = 1 << 15
#: Labelled texts from which the weights are learned, over all languages.
TRAINING_TEXTS = 2400
UNDETERMINED = "und"

#: Characters whose n-grams are hashed at once.
_PART = 1 << 20


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray  # by feature
    weights: np.ndarray  # by feature and language
    bias: np.ndarray
    temperature: float


def counts(text: str) -> np.ndarray:
    """How often each feature occurs: hashed sequences of one, two and three lower-cased characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
    total = np.zeros(FEATURES, dtype=np.int64)
    for begin in range(0, len(codes), _PART):
        part = codes[begin : begin + _PART + 2]
        mixed = np.zeros(len(part), dtype=np.uint32)
        for n in range(1, 4):
            if len(part) < n:
                break
            mixed = (mixed[: len(part) - n + 1] + part[n - 1 :] + np.uint32(n)) * np.uint32(2654435761)
            mixed ^= mixed >> np.uint32(15)
            own = mixed[: min(len(mixed), _PART)]
            total += np.bincount(own >> np.uint32(17), minlength=FEATURES)
    return total


def _vector(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = found * idf
    return vector / max(np.sqrt(vector @ vector), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def learn(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    languages: int,
    passes: int = 5,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (by feature and language) and bias for examples of features, their values and the label."""
    z = np.zeros((FEATURES + 1, languages))  # the last row is the bias
    squares = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - l1, 0) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(examples)):
            at, values, label = examples[i]
            at, values = np.append(at, FEATURES), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / alpha
            z[at] += gradient - step * w
            squares[at] += gradient**2
    found = weights(slice(None))
    return found[:-1], found[-1]


def calibrated(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the scores' probabilities fit the labels best."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.05, 10, 80), key=loss))


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many hold each feature."""

    @thrifty
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += counts(text.as_py()) > 0
                rows += 1
        seen[-1] = rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(seen[at])], ["feature", "texts"])

    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for feature, texts_with in texts.mapInArrow(counted, "feature int, texts bigint").groupBy("feature").agg(F.sum("texts")).collect():
        total[feature] = texts_with
    return int(total[-1]), total[:-1]


def _sample(labelled: DataFrame, languages: dict[str, int], bound: int) -> list[tuple[str, np.ndarray, np.ndarray, bool]]:
    """Language, features and counts of at most about ``bound`` texts, chosen by a hash of the text, as
    many of each language as there are; and whether a text is kept for calibration."""
    share = F.lit(0.0)
    for language, texts in languages.items():
        share = F.when(F.col("lang") == language, bound / len(languages) / texts).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 50)) / (1 << 50)

    @thrifty
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counts(t.as_py()) for t in batch.column(1)]
            at = [np.flatnonzero(f).astype("<i4") for f in found]
            own = [f[a].astype("<i4").tobytes() for f, a in zip(found, at)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([a.tobytes() for a in at]), pa.array(own), batch.column(2)], ["lang", "at", "counts", "kept"])

    # a chosen text comes once, however many copies it has
    chosen = labelled.where(place < share).select("lang", "text").distinct().select("lang", "text", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0).alias("kept"))
    rows = chosen.mapInArrow(vectors, "lang string, at binary, counts binary, kept boolean").collect()
    rows.sort(key=lambda r: (r.lang, r.at, r.counts))
    return [(r.lang, np.frombuffer(r.at, "<i4"), np.frombuffer(r.counts, "<i4"), r.kept) for r in rows]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", training_texts: int = TRAINING_TEXTS) -> Model | None:
    """A model of the languages in ``labelled``; None without any labelled text that has a letter.

    Rows without a text or a language are left out. ``training_texts`` bounds what the weights are learned
    from; the document frequencies count all texts.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text rlike '\\\\p{L}' and lang is not null")
    languages = {r.lang: r["count"] for r in sorted(rows.groupBy("lang").count().collect())}
    if not languages:
        return None
    texts, frequencies = _document_frequencies(rows.select("text"))
    idf = np.log((texts + 1) / (frequencies + 1)) + 1
    names = list(languages)
    examples, held = [], []
    for language, at, found, kept in _sample(rows, languages, training_texts):
        values = found * idf[at]
        (held if kept else examples).append((at, values / np.sqrt(values @ values), names.index(language)))
    weights, bias = learn(examples or held, len(names))
    scores = np.array([v @ weights[at] + bias for at, v, _ in held]).reshape(-1, len(names))
    return Model(names, idf, weights, bias, calibrated(scores, np.array([label for *_, label in held], dtype=int)))


def _predicted(texts: pa.Array, model: Model | None) -> tuple[list[str], list[float]]:
    """Language and calibrated probability of each text."""
    languages, scores = [], []
    for text in texts:
        text = text.as_py() or ""
        if model is None or not any(map(str.isalpha, text)):
            languages.append(UNDETERMINED)
            scores.append(0.0)
            continue
        found = _softmax((_vector(counts(text), model.idf) @ model.weights + model.bias) / model.temperature)
        languages.append(model.languages[int(found.argmax())])
        scores.append(float(found.max()))
    return languages, scores


def predict(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, lang_pred and score, the calibrated probability.

    Null texts, texts without a letter, and all texts without a model are undetermined, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @thrifty
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _predicted(batch.column(1), shared.value)
            columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predicted, "id bigint, lang_pred string, score double")


def identified(docs: DataFrame, model: Model | None, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, whose language is determined with a probability of at least ``least``.

    Rows with a null text, or a text without a letter, go."""
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @thrifty
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _predicted(batch.column(at), shared.value)
            yield batch.filter(pa.array([x != UNDETERMINED and s >= least for x, s in zip(languages, scores)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
