"""Whitening against numpy's own eigenvectors, and the contour solver on hard spectra."""

import math
import random

import numpy as np
import pytest

from relayspark.llm import contour, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, component int, n string"


def _spectra():
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
    made = lambda values: turn @ np.diag(values) @ turn.T
    return {"spread": made(np.linspace(1, 9, 40)), "repeated": made(np.repeat([5.0, 3.0, 3.0, 0.5], 10)),
            "few": made(np.r_[np.ones(3), np.zeros(37)]), "steep": made(10.0 ** -np.arange(40)), "equal": np.eye(40)}


@pytest.mark.parametrize("name", _spectra())
def test_solver_finds_all_pairs(name):
    matrix = _spectra()[name]
    values, axes = contour.top_eigenpairs(matrix, 25)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, want[:25], atol=1e-12 * want[0])
    assert np.allclose(matrix @ axes, axes * values, atol=1e-11 * want[0])
    assert np.allclose(axes.T @ axes, np.eye(25), atol=1e-12)
    middle = (want[4] + want[20]) / 2
    assert contour.count_below(matrix + 1e-7 * np.eye(40), middle + 2e-7) in range(
        np.sum(want < middle - 1e-6), np.sum(want < middle + 1e-6) + 1)


def test_matches_numpy(spark):
    r = random.Random(1)
    rows = [(i, [r.gauss(0, 1 + d) for d in range(6)]) for i in range(300)]
    rows += [(5, list(rows[5][1])), (900, None), (901, [None] * 6), (902, [float("inf")] * 6), (903, [])]
    table = spark.createDataFrame([(i, v, None, 7, "x") for i, v in rows], SCHEMA)
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in rows[:301]])
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    found = whitening.whiten(table, components=4).toPandas()
    assert len(found) == 301 * 4 and set(found["n"]) == {301}
    deviation = dict(zip([i for i, _ in rows], ((len(x) * x - x.sum(0)) ** 2).sum(1)))
    assert all(int(d) == deviation[i] for i, d in zip(found["vec_id"], found["deviation"]))
    for k in range(4):
        part = found[found["component"] == k + 1].sort_values("vec_id")
        want = (centred @ axes[:, k] / np.sqrt(values[k]))[np.argsort([i for i, _ in rows[:301]], kind="stable")]
        assert np.allclose(part["whitened"], want, atol=1e-9) or np.allclose(part["whitened"], -want, atol=1e-9)
        assert np.allclose(part["explained"], values[k] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9 and found["identity_error"].nunique() == 1


def test_no_variance_and_empty_table(spark):
    same = spark.createDataFrame([(i, [0.5, 1.0], None, 1, "x") for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
