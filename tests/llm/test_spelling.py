"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from flatvault.llm import spelling

ALPHABET = "abÀÿ"


def _near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying every deletion."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int], ratio: int) -> set[tuple]:
    form, rows = {}, set()
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return rows


def _words(rng: random.Random) -> list[str]:
    base = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(3, 9))) for _ in range(60)]
    base += ["aaaaab" + w for w in base[:40]] + ["a" * k for k in range(3, 9)] + ["ab" * 400, "ab" * 400 + "a"]
    out = []
    for w in base:
        for _ in range(4):
            i = rng.randrange(len(w))
            v = rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice(ALPHABET) + w[i:], w[:i] + rng.choice(ALPHABET) + w[i + 1 :]])
            out += [v] * rng.choice([1, 2, 3, 9])
        out += [w] * rng.choice([1, 2, 9, 60])
    return out


@pytest.mark.parametrize("letters", [200, 1 << 18])
def test_variants_match_brute_force(spark, letters):
    words = _words(random.Random(letters))
    rows = spark.createDataFrame([(w, 0, "x") for w in words + [None, ""]], "word string, block int, near string")
    found = spelling.spelling_variants(spark, rows, min_length=4, min_count=2, ratio=3, letters=letters)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in found.collect()]
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 4}
    assert len(got) == len(set(got)) and set(got) == _expected(counts, 3)
    assert any(r[1] and r[1] != r[2] for r in got)  # some forms lead on to another one


def test_more_words_than_one_lane():
    words = sorted({f"{a}{b}{c}" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"} | {"abcd", "aabc"})
    a, b = spelling.near_words(words, 3, 0, 3)
    found = list(zip(a.tolist(), b.tolist()))
    assert set(found) == {(i, j) for i, w in enumerate(words) for j, v in enumerate(words) if i != j and _near(w, v) and min(len(w), len(v)) == 3}
    assert len(np.unique(a)) == len(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Über-MÄSSIG, it's\n42x", "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.text_words(docs).collect()] == [(1, w) for w in ("Über", "mÄssig", "it", "s", "x")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([], "word string")).collect() == []
