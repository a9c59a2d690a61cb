"""The corpus jobs over a folder of stored tables, with the parameters used in production.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document or vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm import (
    curriculum,
    phrase_index,
    pseudonyms,
    quality,
    simhash,
    substrings,
    token_files,
    toxicity,
    vectors,
    warc,
)
from flatvault.session import run_dir
from flatvault.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Mean weights 5, 2 and 1: the first source fades, the second stays, the third grows.
SCHEDULE = [(6.0, 4.0), (2.0, 2.0), (0.5, 1.5)]


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as token files in doc_id order and report what a reader finds in them."""
    path = os.path.join(run_dir(spark, "token-files"), "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of all sources takes from each document, in training order."""
    plan = curriculum.mix(spark, read_table(spark, tables_dir, "documents"), SCHEDULE)
    first = F.element_at(F.when(F.size("positions") > 0, F.col("positions")), 1).alias("position")
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", first).orderBy(
        F.col("position").asc_nulls_last(), F.xxhash64("doc_id")  # documents not taken have no position: spread them
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group that near fingerprints put it in."""
    found = simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in phrases of ``benchmark``, and the items these come from."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return phrase_index.contamination(spark, docs, items).select(
        "doc_id", F.col("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def _scored(spark: SparkSession, tables_dir: str, fit, label: str, folds: int, held: int, threshold: float) -> DataFrame:
    """Score all of ``documents``, learning from labelled rows outside the held-out fold of doc_ids."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), fit(docs, labels)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document is written, judged by its nearest labelled neighbours."""
    return _scored(spark, tables_dir, quality.fit, "quality", 4, 2, 0.7)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic the worst passage of each document is."""
    return _scored(spark, tables_dir, toxicity.fit, "toxic", 5, 0, 0.5)


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    kept = substrings.remove_repeats(spark, read_table(spark, tables_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each vector at cosine 0.9, the group they form and whether the vector stands for it."""
    found = vectors.near_vectors(spark, read_table(spark, tables_dir, "embeddings"), cosine=0.9)
    return found.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def pseudonymised_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, under the key that PSEUDONYM_KEY holds."""
    key = os.environ.get("PSEUDONYM_KEY", "not secret: set PSEUDONYM_KEY")
    return pseudonyms.pseudonymise_texts(read_table(spark, tables_dir, "documents"), key)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``pages`` as WARC archives and report the record that a reader finds for each page."""
    path = os.path.join(run_dir(spark, "web-archives"), "pages")
    warc.write_archives(spark, read_table(spark, tables_dir, "pages"), path)
    found = warc.read_archives(spark, path, data=False)
    ids = [F.col(c).cast("long").alias(c) for c in ("page_id", "refers_to")]
    return found.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])
