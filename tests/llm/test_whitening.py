"""Whitening against numpy, and rows that take no part."""

import numpy as np

from birdlens.llm.whitening import whiten


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) * 1000).astype(int) + 10**9
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(x)]
    rows += [(900, None, ""), (901, [1, None, 3, 4, 5], ""), (902, [1, 2], ""), (903, [], None)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>, index string"))
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions / np.sqrt(values))[:, ::-1]
    got = {r.vec_id: r.whitened for r in found.rows.collect()}
    assert sorted(got) == list(range(300))
    got = np.array([got[i] for i in range(300)])
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-6
    assert found.identity_error < 1e-9
    assert np.allclose(found.explained, values[::-1] / values.sum())


def test_constant_entries_and_repeated_rows(spark):
    rows = [(1, [1.0, 7.0]), (1, [1.0, 7.0]), (2, [3.0, 7.0]), (3, [float("nan"), 7.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = whiten(vectors)
    assert found.n == 3 and len(found.explained) == 1            # the second entry never varies
    assert sorted(r.vec_id for r in found.rows.collect()) == [1, 1, 2]
    assert whiten(vectors.filter("vec_id = 1")) is None
    assert whiten(vectors.limit(0)) is None
