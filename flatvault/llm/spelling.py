"""Spelling variants: words one letter apart, each led to the form that most texts use.

Words are compared over a bit-sliced index of the vocabulary: for each position and
letter, one bit for every word that has the letter there. A word is read letter by
letter against all others at once. One set of bits holds the words without a
difference so far, others those with one replaced or one added letter; an added letter
shifts the position at which the rest is looked up.

A large vocabulary is cut into blocks of bounded size. Two words with one difference
agree in everything before and after some range of positions, so blocks are keyed by
what surrounds the range, and a block that is too large has its range halved. However
many words begin alike, no block grows beyond the bound and no pair is lost.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.tables import broadcast_if_small, saved

WORD = r"[A-Za-zÀ-ÿ]+"
BLOCK_LETTERS = 1 << 18  # letters of all words in a block
CHUNK = 1 << 17  # 64-bit lanes of one set of bits for the words read together


def text_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``text``, A to Z in lower case; a NULL text has none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def near_words(words: list[str], length: int, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)``, in both orders, of words that differ by one replaced or added letter.

    ``words`` have ``length`` letters or one more, and agree in the first ``lo`` and in the last ``length - hi``.
    """
    span = hi - lo
    parts = [w[lo : len(w) - length + hi].ljust(span + 1, "\0") for w in words]
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), span + 1)
    lanes = -(-len(words) // 64)

    def bits(held: np.ndarray) -> np.ndarray:
        full = np.zeros((len(held), 64 * lanes), bool)
        full[:, : len(words)] = held
        return np.packbits(full, axis=1, bitorder="little").view("<u8")

    letters = np.arange(len(alphabet))[:, None]
    at = np.stack([bits(codes[:, i] == letters) for i in range(span + 1)])
    size = np.fromiter(map(len, words), np.int64, len(words))
    longer = bits((size > length)[None])[0]
    short = np.flatnonzero(size == length)
    found = []
    for start in range(0, len(short), rows := max(1, CHUNK // lanes)):
        read = short[start : start + rows]
        same = np.full((len(read), lanes), ~np.uint64(0))
        replaced, added = np.zeros_like(same), np.zeros_like(same)
        for i in range(span):
            here, after = at[i, codes[read, i]], at[i + 1, codes[read, i]]
            added = (added | same) & after
            replaced = replaced & here | same & ~here
            same &= here
        for hit, both in ((replaced & ~longer, False), ((added | same) & longer, True)):
            row, lane = np.nonzero(hit)
            which, bit = np.nonzero(hit[row, lane][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
            a, b = read[row[which]], 64 * lane[which] + bit
            inside = b < len(words)  # the last lane has bits beyond the words
            found += [(a[inside], b[inside])] + [(b[inside], a[inside])] * both
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def _blocks(spark: SparkSession, vocabulary: DataFrame, letters: int) -> DataFrame:
    """``(block, length, lo, hi, word, n)``: each pair of near words meets in one block at least."""
    size = F.length("word")
    before = F.substring("word", F.lit(1), F.col("lo"))
    after = F.substring("word", size - F.col("length") + F.col("hi") + 1, F.col("length") - F.col("hi"))
    block = F.xxhash64("length", "lo", "hi", before, after)
    rows = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    rows = rows.withColumns({"lo": F.lit(0), "hi": F.col("length")})
    done = None
    while True:
        rows = saved(spark, rows.select(block.alias("block"), "length", "lo", "hi", "word", "n"), "word-blocks")
        # A range of one position cannot be halved; as many words as there are pairs of letters fit into it.
        weight = F.sum(F.when(F.col("hi") - F.col("lo") > 1, size))
        large = saved(spark, rows.groupBy("block").agg(weight.alias("w")).where(F.col("w") > letters).select("block"), "large-blocks")
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        large = broadcast_if_small(large)
        small = rows.join(large, "block", "left_anti")
        done = small if done is None else done.unionByName(small)
        middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
        halves = F.array(F.struct("lo", middle.alias("hi")), F.struct(middle.alias("lo"), "hi"))
        rows = rows.join(large, "block", "left_semi").select("word", "n", "length", F.explode(halves).alias("_h"))
        rows = rows.select("word", "n", "length", "_h.lo", "_h.hi")


def near_pairs(spark: SparkSession, vocabulary: DataFrame, letters: int = BLOCK_LETTERS) -> DataFrame:
    """``(word, near, near_n)``: both orders of each pair of words in ``vocabulary(word, n)`` that are one letter apart."""

    def run(block: pa.Table) -> pa.Table:
        length, lo, hi = (block[c][0].as_py() for c in ("length", "lo", "hi"))
        a, b = near_words(block["word"].to_pylist(), length, lo, hi)
        word, near = block["word"].take(a), block["word"].take(b)
        return pa.table({"word": word, "near": near, "near_n": block["n"].take(b)})

    found = _blocks(spark, vocabulary, letters).groupBy("block").applyInArrow(run, "word string, near string, near_n long")
    # Blocks are known by a hash: should two ever share one, their words are told apart here.
    found = found.where(F.levenshtein("word", "near", 1) == 1)
    return found.groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms. Every round doubles the steps taken."""
    step = saved(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = step.join(onward, "root", "left")
        if longer.where(F.col("_next").isNotNull()).isEmpty():
            return step
        step = saved(spark, longer.select("word", F.coalesce("_next", "root").alias("root")), "roots")


def spelling_variants(
    spark: SparkSession, words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, letters: int = BLOCK_LETTERS
) -> DataFrame:
    """Each word's near words, usual form and root. ``words`` has one row with a ``word`` for each occurrence.

    Returns ``word, form, root, n, n_near, form_n`` for words of ``min_length`` letters or
    more that occur ``min_count`` times or more. Words are near if one inserted, deleted
    or replaced letter tells them apart. The form is the most frequent near word (ties:
    the first in code-point order) if it occurs at least ``ratio`` (above 1) times as often, else
    NULL; the root is where forms lead in the end, or the word itself. NULL words are
    ignored, other columns too; no words give no rows.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = saved(spark, counts.where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_b")
    near = near_pairs(spark, vocabulary, letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = F.col("near_n") >= ratio * F.col("n")
    found = vocabulary.join(near.select("word", "n_near", "_b.near", (-F.col("_b.less")).alias("near_n")), "word", "left")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
    )
    found = saved(spark, found, "forms")
    roots = _roots(spark, found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
