"""The operators applied to the tables of a folder, with the settings used in production.

Each function takes a session and the folder that holds ``documents``, ``pages``, ``benchmark`` and
``embeddings``. Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credscore.llm import (
    decontamination, edit_fingerprint, embeddings, fill_in_middle, language, packing, personal_data, search, secret_scan, sharding, simhash,
    token_files, warc,
)
from credscore.llm.spans import as_text, count_of, of_kinds
from credscore.llm.storage import new_folder, saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the plain forms, and all spans."""
    docs = table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    counts = [count_of(F.col("plain"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, _sha256(as_text(F.col("plain"))).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the written token files, with their checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_tokens(spark, path)).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The WARC records of all pages, read back from their bundles."""
    path = new_folder(spark, "warc")
    index = saved(warc.write_archives(table(spark, folder, "pages"), path), "warc-index")
    return warc.read_archives(spark, path, index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document, and the component of near duplicates that it belongs to."""
    found = simhash.near_duplicates(simhash.fingerprints(table(spark, folder, "documents"), "doc_id", "text"), radius=3)
    digits = F.lpad(F.lower(F.hex("value")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; shards have near-equal sizes, and equal texts share one."""
    placed = sharding.sharded(table(spark, folder, "documents"), shards=16)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and digest of the general rules, and all spans."""
    found = secret_scan.scan(table(spark, folder, "documents"))
    general = [r.kind for r in (secret_scan.ASSIGNED, secret_scan.ACCESS_KEY, secret_scan.HEX)]
    counts = [count_of(F.col("spans"), k).alias(f"n_{k}") for k in general]
    return found.select(F.col("id").alias("doc_id"), *counts, _sha256(as_text(of_kinds(F.col("spans"), general))).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's edit fingerprint, compared with those of an edited text and of the next document,
    and the class of documents that it is near to."""
    found = edit_fingerprint.with_edits(table(spark, folder, "documents"))
    digits = [F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return found.join(edit_fingerprint.near_classes(found), "fingerprint").select(
        F.col("id").alias("doc_id"), "n_chars", *digits, "near_edited", "near_next", "near_class"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out from all learning."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.predict(docs, language.train(docs.where(~held_out)), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents that fill training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1).withColumnRenamed("id", "doc_id")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for learning to fill in the middle, with digests of the result and of the
    text restored from it."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        _sha256(F.col("output")).alias("output_sha256"), _sha256(original).alias("restored_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near duplicates among embedding vectors of one label, and the vector that stands for each group."""
    found = embeddings.near_duplicates(table(spark, folder, "embeddings"), least=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
