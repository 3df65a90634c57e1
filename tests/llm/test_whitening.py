"""Eigenvalue updates and whitening against a plain decomposition of the whole covariance."""
import numpy as np
import pytest

from lifelens.llm.whitening import Spectrum, fit_whitening, grid_vectors, whiten, whitened_embeddings

rng = np.random.default_rng(5)
CASES = {
    "spread": rng.normal(size=(200, 12)) * np.arange(1, 13),
    "equal eigenvalues": np.r_[np.eye(6), -np.eye(6)][rng.integers(0, 12, 90)] * 5,
    "fewer directions than columns": rng.integers(0, 4, (60, 3))[:, [0, 1, 2, 0, 1]],
    "fewer vectors than columns": rng.normal(size=(4, 9)) * 30,
    "constant": np.ones((20, 4)),
}


def spectrum_of(x):
    out = Spectrum.empty(x.shape[1])
    for v in x:
        out.add(v)
    return out


@pytest.mark.parametrize("case", CASES)
def test_updates_and_merges_give_the_scatter(case):
    x = CASES[case].astype(np.int64) + 1_000_000
    scatter = np.cov(x.T, bias=True) * len(x)
    parts = [spectrum_of(p) for p in np.array_split(x, 3)]
    for other in parts[1:]:
        parts[0].merge(other)
    for s in (spectrum_of(x), parts[0]):
        assert s.n == len(x) and (s.total == x.sum(0)).all()
        np.testing.assert_allclose(s.vectors.T @ s.vectors, np.eye(len(s.values)), atol=1e-12)
        np.testing.assert_allclose((s.vectors * s.values) @ s.vectors.T, scatter, atol=1e-9 * max(1, np.abs(scatter).max()))


def test_whitened_vectors(spark):
    x = np.unique(CASES["spread"].astype(np.int64), axis=0)
    rows = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "i long, x array<long>, whitened string").repartition(5)
    by = fit_whitening(rows, 7)
    out = np.array([r.whitened for r in whiten(rows, by).orderBy("i").collect()])
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, :-8:-1] / np.sqrt(variances[:-8:-1])
    np.testing.assert_allclose(out * np.sign((out * want).sum(0)), want, atol=1e-9)
    np.testing.assert_allclose(by.variances / by.trace, variances[:-8:-1] / variances.sum(), rtol=1e-10)
    assert by.identity_error < 1e-10


def test_odd_embeddings(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i), i * i / 9.0, -1.0]) for i in range(6)]
    odd = [(10, None), (11, []), (12, [1.0, None, 2.0]), (13, [nan, 1.0, 1.0]), (14, [1.0, -inf, 1.0]), (15, [1.0]), (None, good[2][1]), good[3]]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(64 * np.float32([v for _, v in good]).astype(float)) + 1_000_000
    deviation = {i: int(d) for i, d in enumerate(((6 * x - x.sum(0)) ** 2).sum(1))}
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.component) for r in out) == sorted((i, c) for i in [-1, 0, 1, 2, 3, 3, 4, 5] for c in (1, 2))
    assert all(r.n == 6 and r.deviation == deviation[2 if r.vec_id is None else r.vec_id] for r in out)
    assert sum({r.component: r.explained for r in out}.values()) == pytest.approx(1)


def test_nothing_to_whiten(spark, tmp_path):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert grid_vectors(none).count() == 0
    none.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
    one = spark.createDataFrame([(1, [5, 6])], "i long, x array<long>")
    assert whiten(one, fit_whitening(one)).first().whitened == []
