"""The singular value solver against numpy, and whitening against its definition."""

import numpy as np
import pytest

from panewise.llm.whitening import right_singular, whiten_vectors


def matrices():
    rng = np.random.default_rng(3)
    signs = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1.0]])
    return {"usual": rng.normal(size=(40, 24)), "graded": rng.normal(size=(40, 24)) * 10.0 ** -np.arange(24),
            "graded up": rng.normal(size=(40, 24)) * 10.0 ** np.arange(-20, 4), "low rank": rng.normal(size=(5, 9)),
            "equal values": np.concatenate([signs, -signs]), "zero": np.zeros((3, 4)), "ones": np.ones((3, 4)),
            "one": np.array([[3.0]]),
            "groups": np.linalg.qr(rng.normal(size=(50, 24)))[0] * np.repeat([5.0, 1.0], 12)
                      @ np.linalg.qr(rng.normal(size=(24, 24)))[0]}


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    a = matrices()[name]
    r, d = np.linalg.qr(a, mode="r"), a.shape[1]
    squares, vectors = right_singular(np.concatenate([r, np.zeros((d - len(r), d))]))
    want = np.linalg.svd(np.concatenate([a, np.zeros((d, d))]), compute_uv=False)
    top = max(want[0], 1e-9)
    assert np.allclose(np.sqrt(squares), want, rtol=1e-10, atol=1e-14 * top)
    assert np.allclose(vectors @ vectors.T, np.eye(d), atol=1e-10)
    assert np.allclose(a.T @ (a @ vectors.T), vectors.T * squares, atol=1e-12 * top ** 2)


def test_whitening_by_its_definition(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-90, 90, (300, 6)) * np.array([9, 5, 3, 2, 1, 1])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, x[0].tolist(), "x"), (901, None, "x"), (902, [1, None], "x"),
                                                              (903, [], "x"), (None, x[1].tolist(), "x"), (904, [5, 5], "x")]
    got = whiten_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["vec_id"], []).append(r)
    assert set(by_id) == {*range(300), 900, None, 904}
    fit = np.unique(x, axis=0).astype(float)
    centred, n = fit - fit.mean(axis=0), len(fit)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    for i in (*range(300), 900):
        want = (x[i % 900] - fit.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
        found = sorted(by_id[i], key=lambda r: r["component"])
        assert [r["component"] for r in found] == [1, 2, 3, 4]
        assert np.allclose(np.abs([r["whitened"] for r in found]), np.abs(want), atol=1e-9)
        assert np.allclose([r["explained"] for r in found], values[:4] / values.sum())
        off = n * x[i % 900].astype(object) - np.unique(x, axis=0).sum(axis=0).astype(object)
        assert all(r["n"] == n and r["deviation"] == (off * off).sum() and r["identity_error"] < 1e-9 for r in found)
    alone = by_id[904]
    assert [(r["component"], r["whitened"], r["explained"], r["n"], r["deviation"]) for r in alone] == [
        (1, None, 0.0, 1, 0), (2, None, 0.0, 1, 0)]


def test_empty_table(spark):
    assert whiten_vectors(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0
