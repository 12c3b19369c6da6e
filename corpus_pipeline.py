"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before left, and the folder of the input tables;
all but the last return documents with their columns unchanged. ``run`` applies them in order and keeps
each stage's result as a table, so that a stop or a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credscore.llm import decontamination, language, packing, personal_data, simhash
from credscore.llm.queries import table, tokenizer
from credscore.llm.storage import saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as empty ones and those without a letter."""
    return language.identified(docs, language.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=3)


def off_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return decontamination.uncontaminated(docs, table(spark, folder, "benchmark"))


def private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the type of each piece of personal data in its place."""
    return personal_data.mask_personal_data(docs, personal_data.train(docs))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), end_id=1).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", off_benchmark),
    ("personal data", private),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
