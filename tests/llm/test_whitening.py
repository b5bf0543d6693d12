"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from outlay.llm import whitening
from outlay.sources import read_table


def matrix_with(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (turn * values) @ turn.T


SPECTRA = {
    "falling": 100.0 / np.arange(1, 65) ** 2,
    "equal": np.ones(64),
    "clusters": np.repeat([1e4, 1.0, 1 - 1e-9, 1e-3], 16),
    "few directions": np.r_[5.0, 4.0, np.zeros(62)],
    "one": np.array([3.0]),
    "even": np.linspace(1, 2, 100),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_equal_a_dense_solver(name):
    values = np.sort(SPECTRA[name])[::-1]
    a = matrix_with(values)
    for wanted in (1, 32, 200):
        got, vectors = whitening.components(a, wanted)
        want = values[:wanted][values[:wanted] > 1e-12 * values.sum()]
        assert np.allclose(got, want, rtol=1e-9, atol=1e-13 * values[0])
        assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-12
        assert np.abs(a @ vectors - vectors * got).max() < 1e-11 * values[0]


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 40):
        a = rng.normal(size=(size, size))
        a = a + a.T
        for at in (-100.0, -1.0, 0.0, 0.5, 3.0, 100.0):
            assert whitening.below(a, at) == (np.linalg.eigvalsh(a) < at).sum()
    assert whitening.below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert whitening.below(np.zeros((3, 3)), 0.0) == 0


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    usable = [(i % 50, rng.normal(size=5).tolist(), 1) for i in range(60)] + [(None, [0.0] * 5, 1)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0, 0.0], 1), (903, [float("nan")] * 5, 1), (904, [float("inf")] * 5, 1)]
    kind = "vec_id bigint, embedding array<double>, whitened int"
    found = whitening.whiten(spark.createDataFrame(usable + odd, kind)).collect()
    assert sorted(str(r["vec_id"]) for r in found) == sorted(str(r[0]) for r in usable)
    assert all(len(r["whitened"]) == 5 and r["n"] == 61 and r["identity_error"] < 1e-12 for r in found)
    huge = [(i, [1e300 * (-1) ** i, float(i)], 1) for i in range(4)]
    assert {r["deviation"] for r in whitening.whiten(spark.createDataFrame(huge, kind)).collect()} == {None}
    same = spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3, kind)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


def test_embeddings_table(spark, sf):
    rows = read_table(spark, sf, "embeddings").collect()
    kept = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    x = np.floor(64 * np.array(list(kept.values()), float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    white, exact = centred @ vectors / np.sqrt(values), ((n * x - sums) ** 2).sum(1)
    place = {v: i for i, v in enumerate(kept)}
    got = whitening.whiten_embeddings(spark, sf).collect()
    assert len(got) == 32 * n
    result = np.zeros((n, 32))
    for r in got:
        assert r["n"] == n and r["deviation"] == exact[place[r["vec_id"]]] and r["identity_error"] < 1e-10
        assert np.isclose(r["explained"], values[r["component"] - 1] / np.trace(centred.T @ centred / n), rtol=1e-9)
        result[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
    assert np.allclose(result * np.sign((result * white).sum(0)), white, atol=1e-8)
