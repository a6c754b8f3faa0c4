"""Whitened vectors against plain numpy."""

import numpy as np
import pytest

from logweave.llm import whitening


@pytest.mark.parametrize("count_rows", [False, True])
def test_whitened_vectors_equal_numpy(spark, count_rows):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    vectors[::3] = vectors[0]
    odd = [(1000, None, 1), (1001, [float("nan")] * 6, 1), (1002, [None] * 6, 1), (1003, [float("inf")] * 6, 1), (1004, [1.0], 1), (1005, [], 1)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + odd + [(None, vectors[1].tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, digest int").repartition(5)
    made, fitted, error = whitening.whitened(frame, 3, count_rows)
    x = np.floor(256 * np.vstack([vectors, vectors[1]])).astype(int)
    known = x if count_rows else np.unique(x, axis=0)
    n, sums = len(known), known.sum(0)
    values, directions = np.linalg.eigh(np.cov(known.T, bias=True))
    assert fitted.weight == n and fitted.sums == sums.tolist() and error < 1e-9
    assert fitted.explained == pytest.approx(values[:2:-1] / values.sum())
    found = made.collect()
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == list(range(400)) and len(found) == 401
    for r in found:
        own = x[400 if r.vec_id is None else r.vec_id]
        assert r.deviation == ((n * own - sums) ** 2).sum()
        assert np.abs(r.whitened) == pytest.approx(np.abs((own - sums / n) @ directions[:, :2:-1] / np.sqrt(values[:2:-1])), abs=1e-9)


def test_few_equal_and_huge_vectors(spark):
    frame = lambda *rows: spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    assert whitening.whitening_report(frame()).count() == 0
    assert whitening.whitening_report(frame([1.0, 2.0], [1.0, 2.0])).count() == 0
    line = whitening.whitening_report(frame([1.0, 2.0], [2.0, 4.0])).collect()
    assert [(r.component, r.n, abs(r.whitened)) for r in line] == [(1, 2, pytest.approx(1))] * 2 and line[0].explained == pytest.approx(1)
    huge = whitening.whitening_report(frame([1e300, 0.0], [-1e300, 1.0], [0.0, 0.5])).collect()
    assert len(huge) >= 3 and huge[0].deviation is None
