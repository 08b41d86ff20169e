"""Whitening against numpy's eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulebatch.llm.whitening import fit_whitening, usable_vectors, whiten, whitening_report


def made_up(count, size, seed=3):
    """Whole numbers around a million with strongly different variances, one dimension without any, and copies."""
    rng = np.random.default_rng(seed)
    spread = np.geomspace(2000, 20, size)
    x = np.rint(rng.normal(size=(count, size)) * spread @ np.linalg.qr(rng.normal(size=(size, size)))[0]).astype(int) + 10**6
    x[:, -1] = 7
    x[count // 2 : count // 2 + count // 3] = x[0]
    return x


@pytest.mark.parametrize("count,size", [(600, 20), (9, 12)])
def test_report_matches_a_direct_computation(spark, count, size):
    x = made_up(count, size)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(-1, None), (-2, []), (-3, [1, None] * (size // 2)), (-4, [1, 2])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(5)
    got = {(r.vec_id, r.component): r for r in whitening_report(frame).collect()}
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    used = min(16, size - 1, n - 1)
    values, vectors = values[::-1][:used], vectors[:, ::-1][:, :used]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    assert set(got) == {(i, c + 1) for i in range(count) for c in range(used)}
    for c in range(used):
        mine = np.array([got[i, c + 1].whitened for i in range(count)])
        assert min(np.abs(mine - want[:, c]).max(), np.abs(mine + want[:, c]).max()) < 1e-8
        assert got[0, c + 1].explained == pytest.approx(values[c] / np.trace(centred.T @ centred / n), rel=1e-9)
    for i in range(count):
        assert got[i, 1].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums))
        assert got[i, 1].n == n and got[i, 1].identity_error < 1e-9


def test_fractions_and_other_columns(spark):
    x = np.random.default_rng(1).normal(size=(300, 5)) * [1, 1e-6, 1, 1e3, 1]
    rows = [(v.tolist(), {"a": 1}, "w") for v in x] + [([float("nan")] * 5, None, None), ([float("inf")] * 5, None, None)]
    frame = usable_vectors(spark.createDataFrame(rows, "v array<double>, more map<string,int>, whitened string"), "v")
    result = whiten(frame, "v", fit_whitening(frame, "v"))
    white = np.array([r.whitened for r in result.collect()])
    assert result.columns == ["v", "more", "whitened"] and white.shape == (300, 5)
    # The spreads differ by a factor of a thousand million, which costs nine of sixteen digits.
    assert np.abs(white.T @ white / 300 - np.eye(5)).max() < 1e-6


def test_nothing_to_fit(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], "vec_id long, vector array<long>")
    assert whitening_report(frame).count() == 0
    assert whitening_report(frame.where(F.lit(False))).columns == whitening_report(frame).columns
