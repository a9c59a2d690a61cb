"""Corpus pipeline: from raw documents to token files, one written table after the other.

Each stage takes the documents that the stage before kept, and its decisions hold
for all that follow. A table is written between stages, so a stage that fails is
repeated from the last table rather than from the start.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm import curriculum, phrase_index, queries, simhash, token_files, toxicity
from flatvault.llm.tables import broadcast_if_small, saved
from flatvault.session import run_dir
from flatvault.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject. Empty texts stay."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates. All texts without words are one group."""
    return simhash.drop_near_duplicates(spark, docs, shingle=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of phrases from ``benchmark``. Rows without doc_id stay."""
    found = phrase_index.contamination(spark, docs, read_table(spark, sf_dir, "benchmark"))
    bad = saved(spark, found.where("contaminated").select("doc_id"), "contaminated")
    return docs.join(broadcast_if_small(bad), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    return curriculum.in_training_order(docs, curriculum.mix(spark, docs, queries.SCHEDULE))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents in the order they were stored; returns where each document starts."""
    # Part numbers are compared as numbers: they have five digits only up to 99999.
    file = F.col("_metadata.file_name")
    order = (F.regexp_extract(file, r"^part-(\d{1,9})", 1).try_cast("long"), file, F.col("_metadata.row_index"))
    try:
        docs.select(*order)
    except AnalysisException:  # not read from files, so there is no stored order
        order = ("doc_id",)
    path = os.path.join(run_dir(spark, "training-tokens"), "tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_file(), queries.END_ID, order)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
