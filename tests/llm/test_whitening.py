"""Whitening against the covariance matrix built whole."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm import whitening
from farebox.llm.vectors import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string, component string"


def spectra():
    rng = np.random.default_rng(3)
    yield "even", np.linspace(1, 2, 90)
    yield "falling", 1000 * 0.9 ** np.arange(200)
    yield "steep", 10.0 ** -np.arange(60)
    yield "nearly flat", 1 + 0.01 * rng.random(64)
    yield "one very large", np.r_[1e6, rng.uniform(1, 2, 70)]
    yield "small", np.array([3.0, 2.0])


@pytest.mark.parametrize("name,values", list(spectra()), ids=lambda v: v if isinstance(v, str) else "")
def test_eigenvectors_of_known_matrices(name, values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    whole = (turn * values) @ turn.T
    wanted = min(4, len(values))
    found, vectors = whitening.leading_eigenvectors(lambda block: whole @ block, len(values), wanted)
    order = np.argsort(-values)[:wanted]
    assert np.allclose(found, values[order], rtol=1e-12, atol=1e-13 * values.max())
    cosines = np.abs((vectors * turn[:, order]).sum(axis=0))
    assert np.allclose(cosines, 1, atol=1e-12)


def test_equal_eigenvalues_and_no_variance_end():
    for whole in (np.eye(100), np.zeros((50, 50)), np.diag(np.r_[5.0, 5.0, np.zeros(80)])):
        found, vectors = whitening.leading_eigenvectors(lambda block, m=whole: m @ block, len(whole), 4)
        assert np.allclose(found, np.sort(np.diag(whole))[::-1][:4])
        assert np.allclose(vectors.T @ vectors, np.eye(4)) and np.allclose(whole @ vectors, vectors * found)


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_every_row_against_the_whole_covariance(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 40)) * np.linspace(0.3, 0.1, 40)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3, "x", "n", "c") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[5].tolist(), 0, "x", "n", "c") for i in range(50)] + [rows[9]] * 2  # repeated vectors and rows
    odd = [None, [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [], [1.0, 2.0]]
    got = whitening.whitened_embeddings(
        spark, write(spark, tmp_path, rows + [(-1 - i, v, None, None, None, None) for i, v in enumerate(odd)])).collect()
    assert len(got) == 4 * len(rows)

    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - total / n) @ components[:, ::-1] / np.sqrt(values[::-1])
    signs = {}
    for r in got:
        row = 5 if r.vec_id >= 1000 else r.vec_id
        assert r.n == n and r.deviation == sum((n * int(a) - int(t)) ** 2 for a, t in zip(x[row], total, strict=True))
        expected = want[row, r.component - 1]
        sign = signs.setdefault(r.component, np.sign(r.whitened * expected))
        assert r.whitened * sign == pytest.approx(expected, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-10)
        assert r.identity_error < 1e-10
    assert sorted(signs) == [1, 2, 3, 4]


def test_tables_without_spread(spark, tmp_path):
    assert whitening.whitened_embeddings(spark, write(spark, tmp_path / "none", [])).count() == 0
    same = [(i, [0.5, 0.25], 0, "x", "n", "c") for i in range(3)]
    assert whitening.whitened_embeddings(spark, write(spark, tmp_path / "same", same)).count() == 0
    line = [(i, [0.5 * i, 0.25], 0, "x", "n", "c") for i in range(3)]
    got = whitening.whitened_embeddings(spark, write(spark, tmp_path / "line", line)).collect()
    assert len(got) == 3 and all((r.component, r.explained) == (1, pytest.approx(1)) for r in got)


def test_whole_numbers_round_down(spark):
    row = spark.createDataFrame([(0, [-0.001, 0.0, 0.999, -1.0], 0, "", "", "")], SCHEMA)
    assert row.select(whole_numbers(row.embedding)).first()[0] == [-1, 0, 255, -256]
