"""Toxicity from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so an unseen misspelling shares most
vectors with the word it hides. A text is scored passage by passage: the mean
vector of a passage goes through a linear softmax, and the worst passage speaks
for the text, which keeps a short insult visible in a very long document.
Embeddings and softmax are trained together in numpy on a bounded sample of
labelled texts. A trained model folds into one number per n-gram, so scoring needs
a small array on each executor, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
PASSAGE = 16  # words averaged together
WHOLE = 128  # words, evenly spread, that stand for a whole text in the first epochs
FEWEST = 64  # n-grams a mean is taken over at least, so that one odd word is not a verdict
LONGEST = 40  # bytes of a word that are looked at in one piece; longer words are cut into several
_MARKS = b'.,;:!?|()[]{}<>"#$%&*+=/\\_~'
_SPLIT = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words without punctuation, repeats in a row once; a word of more than LONGEST bytes counts as several."""
    found = text.lower().translate(_SPLIT).split()
    found = [w for w, before in zip(found, [b"", *found]) if w != before]
    if found and max(map(len, found)) > LONGEST:
        found = [w[i : i + LONGEST] for w in found for i in range(0, len(w), LONGEST)]
    return found


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of ``words``, and the position of the word it belongs to."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    chars = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    word, start = np.repeat(np.arange(len(words), dtype=np.int32), sizes), np.cumsum(sizes) - sizes
    left = np.repeat(start + sizes, sizes) - np.arange(len(chars))  # bytes from here to the word's end
    code, buckets, owner = np.zeros(len(chars), np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        code = code[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :] + np.uint64(n)
        if n in GRAMS:
            whole = np.flatnonzero(left[: len(code)] >= n)
            buckets.append((code[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int32) % BUCKETS)
            owner.append(word[whole])
    return np.concatenate(buckets), np.concatenate(owner)


class Bags:
    """Texts as word numbers, and each distinct word as its n-grams."""

    def __init__(self, texts: Iterable[bytes]):
        known: dict[bytes, int] = {}
        self.texts = [np.fromiter((known.setdefault(w, len(known)) for w in split_words(t)), np.int32) for t in texts]
        self.buckets, self.owner = subwords(list(known)) if known else (np.zeros(0, np.int32), np.zeros(0, np.int32))
        self.counts = np.bincount(self.owner, minlength=len(known))

    def passages(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the mean n-gram weight of its worst passage, and the word where that starts."""
        total = np.bincount(self.owner, weights[self.buckets], len(self.counts))
        worst, where = np.zeros(len(self.texts)), np.zeros(len(self.texts), np.int64)
        for i, words in enumerate(self.texts):
            if len(words):
                value, count = (np.concatenate([[0], np.cumsum(x[words])]) for x in (total, self.counts))
                last = np.minimum(np.arange(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2) + PASSAGE, len(words))
                first = np.maximum(last - PASSAGE, 0)
                mean = (value[last] - value[first]) / np.maximum(count[last] - count[first], FEWEST)
                at = int(mean.argmax())
                worst[i], where[i] = mean[at], first[at]
        return worst, where


def train(
    texts: list[bytes], labels: np.ndarray, dim: int = 8, epochs: int = 12, batch: int = 32, rate: float = 0.5, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax together; returns the weight of each n-gram and the bias of the log odds."""
    rng, bags, labels = np.random.default_rng(seed), Bags(texts), np.asarray(labels, np.int64)
    buckets, ends = bags.buckets[np.argsort(bags.owner, kind="stable")], np.cumsum(bags.counts)
    vectors = rng.normal(0, 0.1, (BUCKETS, dim))
    softmax, bias = rng.normal(0, 0.1, (dim, 2)), np.zeros(2)
    seen, seen_softmax = np.full(BUCKETS, 1e-3), 1e-3
    for epoch in range(epochs):
        _, where = bags.passages(vectors @ (softmax[:, 1] - softmax[:, 0]))
        for rows in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            grams, owner = [], []
            for k, i in enumerate(rows):
                # Whole texts first, to find out which words matter; then the worst passage of each.
                words = bags.texts[i] if epoch < 3 else bags.texts[i][where[i] : where[i] + PASSAGE]
                words = words[:: max(1, len(words) // WHOLE)]
                own = np.concatenate([buckets[ends[w] - bags.counts[w] : ends[w]] for w in words] or [buckets[:0]])
                grams.append(own)
                owner.append(np.full(len(own), k))
            grams, owner = np.concatenate(grams), np.concatenate(owner)
            size = np.maximum(np.bincount(owner, minlength=len(rows)), FEWEST)[:, None]
            mean = np.stack([np.bincount(owner, vectors[grams, d], len(rows)) for d in range(dim)], axis=1) / size
            odds = mean @ softmax + bias
            p = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True) - np.eye(2)[labels[rows]]
            pull = (error @ softmax.T / size)[owner]
            grad_softmax = mean.T @ error / len(rows)
            used, at = np.unique(grams, return_inverse=True)
            grad = np.stack([np.bincount(at, pull[:, d], len(used)) for d in range(dim)], axis=1)
            seen[used] += (grad**2).mean(axis=1)
            vectors[used] -= rate * grad / np.sqrt(seen[used])[:, None]
            seen_softmax += (grad_softmax**2).mean()
            softmax -= rate * grad_softmax / np.sqrt(seen_softmax)
            bias -= 0.1 * error.mean(axis=0)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])



def probabilities(texts: list[bytes], weights: np.ndarray, bias: float, chunk: int = 1 << 21) -> np.ndarray:
    """Probability of label 1 for each text, taking about ``chunk`` bytes at a time to bound memory."""
    if not texts:
        return np.zeros(0)
    group = np.cumsum([len(t) for t in texts]) // chunk
    cuts = np.flatnonzero(np.diff(group)) + 1
    odds = [Bags(texts[i:j]).passages(weights)[0] for i, j in zip([0, *cuts], [*cuts, len(texts)])]
    return 1 / (1 + np.exp(-np.clip(np.concatenate(odds) + bias, -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> list[tuple[bytes, int]]:
    """Texts and labels (0 or 1) of at most ``limit`` labelled documents, picked by hash of ``labels(doc_id, label)``."""
    some = labels.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", "label").collect()
    return [((r["text"] or "").encode(), r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"] or "", r["label"]))]


def fit(docs: DataFrame, labels: DataFrame, limit: int = 5000) -> Callable[[Column], Column]:
    """Learn from at most ``limit`` labelled documents; returns a function that scores a text column.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic). A score lies between 0 and 1; NULL and
    empty texts get the score of a text without words. Without any labelled
    document every score is 0.5. Whole texts are scored, however long.
    """
    sample = labelled_sample(docs, labels, limit)
    weights, bias = train([t for t, _ in sample], np.array([y for _, y in sample])) if sample else (np.zeros(BUCKETS), 0.0)
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probabilities([(t or "").encode() for t in texts], *model.value))

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those scored at or above ``threshold``; all columns and clean rows stay as they are."""
    return docs.where(fit(docs, labels)(F.col("text")) < threshold)
