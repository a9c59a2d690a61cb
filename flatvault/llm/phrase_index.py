"""Benchmark decontamination with a distributed positional inverted index.

The index stores, for every term that the benchmark uses, where it occurs in the
training documents. A phrase is looked up by its rarest term first: that term's
short posting list gives candidate starts, the next list is intersected after
shifting it by the term's offset, and the remaining terms only meet candidates
that are left. All steps are joins and aggregates over the posting table.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatvault.llm.tables import broadcast_if_small, saved

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def term(word: Column) -> Column:
    """A word's id: the 64-bit hash of the word with A-Z lower-cased and nothing else."""
    return F.xxhash64(F.when(F.lower(word) == word, word).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase)))


def phrase_windows(spark: SparkSession, items: DataFrame, length: int) -> DataFrame:
    """``(phrase, item_id, terms)``: every run of ``length`` words of an item, or the whole of a shorter one."""
    spelled = items.select("item_id", F.transform(words(F.col("text")), term).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - length + 1))
    cut = spelled.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, length))).alias("terms"))
    return saved(spark, cut.select(F.xxhash64("terms").alias("phrase"), "item_id", "terms").distinct(), "phrases")


def build_index(spark: SparkSession, docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(doc_id, pos, term)`` for each occurrence of a phrase's term in ``docs``.

    Each document also has one posting of the empty word, whose position is the
    document's number of words.
    """
    vocabulary = phrases.select(F.explode("terms").alias("term")).union(spark.range(1).select(F.xxhash64(F.lit(""))))
    vocabulary = saved(spark, vocabulary.distinct(), "phrase-terms")
    spelled = docs.select("doc_id", F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("pos", "word"))
    return saved(spark, spelled.select("doc_id", "pos", term(F.col("word")).alias("term")).join(vocabulary, "term"), "postings")


def find_phrases(spark: SparkSession, index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """``(doc_id, start, phrase, length)``: where phrases occur.

    With ``slack`` 0 these are exact occurrences. Otherwise they are proximity
    matches: every term lies at most ``slack`` words from its place relative to the
    phrase's rarest term.
    """
    frequency = index.groupBy("term").count()
    spelled = phrases.select("phrase", "terms").distinct().select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = saved(spark, spelled.join(frequency, "term", "left").withColumn("turn", F.row_number().over(rarest)).drop("count"), "phrase-plan")

    found = index.join(broadcast_if_small(ranked.where(F.col("turn") == 1)), "term").select(
        "doc_id", (F.col("pos") - F.col("offset")).alias("start"), "phrase", "length"
    )
    if not slack:
        found = found.where(F.col("start") >= 0)
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    for turns in (F.col("turn") == 2, F.col("turn") > 2):
        found = saved(spark, found.distinct(), "phrase-candidates")
        sought = ranked.where(turns)
        places = found.join(broadcast_if_small(sought.select("phrase", "offset", "term")), "phrase", "left")
        places = places.withColumn("shift", shifts).withColumn("pos", F.col("start") + F.col("offset") + F.col("shift"))
        lists = index.join(broadcast_if_small(sought.select("term").distinct()), "term", "left_semi")
        lists = lists.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi").withColumn("there", F.lit(True))
        met = places.join(lists, ["doc_id", "pos", "term"], "left")
        offsets = met.groupBy("doc_id", "start", "phrase", "length").agg(
            F.count_distinct("offset").alias("asked"), F.count_distinct(F.when(F.col("there"), F.col("offset"))).alias("met")
        )
        found = offsets.where(F.col("asked") == F.col("met")).select("doc_id", "start", "phrase", "length")
    return found


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, length: int = 13, one_in: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for every doc_id.

    A word is hit when it lies inside any occurrence of a phrase of ``length``
    consecutive item words; ``items`` lists the items found. A document is
    contaminated when at least one in ``one_in`` of its words is hit. NULL and empty texts
    have no words; items without words are ignored. Rows that share a doc_id give
    one row. A NULL doc_id cannot be joined: such rows give one row without hits.
    """
    phrases = phrase_windows(spark, items, length)
    index = build_index(spark, docs, phrases)
    found = saved(spark, find_phrases(spark, index, phrases), "phrase-matches")
    hit = (
        found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos"))
        .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    named = found.select("doc_id", "phrase").distinct().join(phrases.select("phrase", "item_id"), "phrase")
    named = named.groupBy("doc_id").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    lengths = index.where(F.col("term") == F.xxhash64(F.lit(""))).groupBy("doc_id").agg(F.max("pos").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return lengths.join(hit.join(named, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
