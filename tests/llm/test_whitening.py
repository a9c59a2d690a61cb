"""Whitening against numpy's own eigensolver and exact integers. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from flatvault.llm import whitening

SCHEMA = "vec_id long, embedding array<bigint>, n int, component string"


def _spectra():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    return {
        "spread": np.linspace(1, 30, 30), "steep": 10.0 ** -np.arange(30), "close": 1 + 1e-9 * np.arange(30),
        "equal": np.repeat([5.0, 5.0, 2.0], 10), "flat": np.repeat(3.0, 30), "low rank": np.arange(30) // 25 * 4.0, "zero": np.zeros(30),
    }, q


@pytest.mark.parametrize("kind", ["spread", "steep", "close", "equal", "flat", "low rank", "zero"])
def test_eigenvectors(kind):
    spectra, q = _spectra()
    v = q * spectra[kind] @ q.T
    v = (v + v.T) / 2
    basis = whitening.eigenvectors(v)
    size = max(np.linalg.norm(v), 1e-300)
    assert np.abs(basis.T @ basis - np.eye(30)).max() < 1e-13
    inner = basis.T @ v @ basis
    assert np.abs(inner - np.diag(np.diag(inner))).max() < 1e-13 * size
    assert np.allclose(np.sort(np.diag(inner)), np.linalg.eigvalsh(v), atol=1e-13 * size)


def _whitened(spark, x, components):
    rows = spark.createDataFrame([(i, [int(c) for c in r], 0, "x") for i, r in enumerate(x)], SCHEMA)
    return whitening.whiten(spark, rows.repartition(3), components).collect()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((300, 6)) * [90, 70, 40, 20, 10, 5] @ np.linalg.qr(rng.standard_normal((6, 6)))[0]).astype(int) + 100_000
    found = _whitened(spark, x, 4)
    assert len(found) == 300 * 4
    n, sums = len(x), x.sum(axis=0)
    cov = np.cov(x.T, bias=True)
    e, q = np.linalg.eigh(cov)
    e, q = e[::-1], q[:, ::-1]
    want = (x - x.mean(axis=0)) @ q / np.sqrt(e)
    got = np.zeros((300, 4))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and int(r["deviation"]) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], sums))
        assert abs(r["explained"] / (e[r["component"] - 1] / e.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9
    signs = np.sign((got * want[:, :4]).sum(axis=0))
    assert np.allclose(got * signs, want[:, :4], atol=1e-9)


def test_huge_entries_stay_exact(spark):
    x = [[2**39, 5], [-(2**39), 7], [2**39 - 1, -9]]
    sums = [sum(c) for c in zip(*x)]
    for r in _whitened(spark, x, 1):
        assert int(r["deviation"]) == sum((3 * c - s) ** 2 for c, s in zip(x[r["vec_id"]], sums))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, -0.5], [0.25, 1.0], [-0.001, 2.0], None, [], [1.0, None], [nan, 1.0], [1.0, inf], [1e30, 1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = whitening.quantised(rows)
    assert {r["vec_id"]: r["embedding"] for r in whole.collect()} == {0: [512, -512], 1: [256, 1024], 2: [-2, 2048]}
    longer = whole.unionByName(spark.createDataFrame([(9, [1, 2, 3]), (None, [1, 1])], "vec_id long, embedding array<bigint>"))
    assert {r["vec_id"] for r in whitening.whiten(spark, longer, 8).collect()} == {0, 1, 2, None}
    assert _whitened(spark, [[3, 4]] * 5, 8) == []
    assert _whitened(spark, [], 8) == []
