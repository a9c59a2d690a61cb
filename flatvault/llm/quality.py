"""Text quality by nearest-neighbour voting in a latent-semantic space.

Terms describe how a text is written rather than what it is about: pairs of
character classes, words repeated in a row and lines that occur again. Labelled
texts span a latent space (truncated SVD of the weighted term counts) and are
broadcast as vectors; their number is a parameter. Every document is compared
with all of them by blocked matrix products, so neighbours are exact, and the
nearest vote for their label with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatvault.llm.toxicity import labelled_sample

# Class of each byte: small letters and bytes of other scripts 0, capitals 1, digits 2, white space 3 and 4, marks 5 and up.
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("A") : ord("Z") + 1], _CLASS[ord("0") : ord("9") + 1], _CLASS[:33], _CLASS[10] = 1, 2, 3, 4
_MARKS = [c for c in range(33, 128) if not chr(c).isalnum()]
_CLASS[_MARKS] = np.arange(5, 5 + len(_MARKS))
CLASSES = int(_CLASS.max()) + 1
TERMS = CLASSES * CLASSES + 3


def term_counts(text: bytes) -> np.ndarray:
    """Counts of class pairs, then words equal to the one before, bytes in repeated lines, and words seen before."""
    out = np.zeros(TERMS, np.float32)
    kinds = _CLASS[np.frombuffer(text, np.uint8)]
    out[: CLASSES * CLASSES] = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES)
    words, lines = text.split(), text.split(b"\n")
    out[-3] = sum(a == b for a, b in zip(words, words[1:])) * 5
    out[-2] = sum(map(len, lines)) - sum(map(len, set(lines)))
    out[-1] = len(words) - len(set(words))
    return out


def _terms(texts: Iterable[bytes]) -> np.ndarray:
    counts = np.stack([term_counts(t) for t in texts])
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    def __init__(self, texts: list[bytes], labels: np.ndarray, dim: int = 32, neighbours: int = 25):
        terms = _terms(texts)
        self.rarity = np.log((1 + len(texts)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        _, _, axes = np.linalg.svd(terms * self.rarity, full_matrices=False)
        self.axes = np.ascontiguousarray(axes[:dim].T)
        self.vectors = _unit(terms * self.rarity @ self.axes)
        self.labels, self.neighbours = np.asarray(labels, np.float32), min(neighbours, len(texts))

    def scores(self, texts: list[bytes], block: int = 512) -> np.ndarray:
        """Similarity-weighted share of neighbours with label 1, for one block of texts after the other."""
        out = np.zeros(len(texts))
        for i in range(0, len(texts), block):
            near = _unit(_terms(texts[i : i + block]) * self.rarity @ self.axes) @ self.vectors.T
            best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 8 + 1e-9
            out[i : i + block] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        out[[not t for t in texts]] = self.labels.mean()
        return np.clip(out, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, limit: int = 4000) -> Callable[[Column], Column]:
    """Learn from at most ``limit`` labelled documents; returns a function that scores a text column.

    ``labels`` has ``doc_id`` and ``label`` (1: good). A score lies between 0 and 1. NULL and
    empty texts have no neighbours: they score the share of label 1. Without any
    labelled document every score is 0.5. Whole texts are scored, however long.
    """
    sample = labelled_sample(docs, labels, limit)
    vote = NeighbourVote([t for t, _ in sample], np.array([y for _, y in sample])) if sample else None
    model = docs.sparkSession.sparkContext.broadcast(vote)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = model.value
        found = [(t or "").encode() for t in texts]
        return pd.Series(known.scores(found) if known else np.full(len(found), 0.5))

    return score
