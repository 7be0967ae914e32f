import numpy as np

from birdlens.llm import vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    points = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:5] * 3, base[:5]])
    rows = [(i, x.astype("float32").tolist(), i % 5 % 2) for i, x in enumerate(points)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1),
             (104, rows[0][1], None), (105, [], 0)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([x for _, x, _ in rows[:70]], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([c for *_, c in rows[:70]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    near = np.arange(70)
    for _ in range(70):
        near = np.where(linked, near, 999).min(axis=1)
    assert [got[i] for i in range(70)] == [(int(linked[i].sum()) - 1, int(near[i])) for i in range(70)]
    assert all(got[i] == (0, i) for i in range(100, 106))
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_rows_that_share_an_id_are_vectors_of_their_own(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.01], 0), (2, [1.0, 0.02], 0), (2, [0.0, 1.0], 0), (3, [0.01, 1.0], 0),
            (4, [1.0, 0.0], 1)]
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1), (1, 2, 1), (2, 1, 2), (2, 2, 1), (3, 1, 2), (4, 0, 4)]


def test_large_groups_of_near_vectors_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(3)
    points = np.concatenate([[1, 0, 0, 0] + 0.01 * rng.standard_normal((150, 4)), rng.standard_normal((50, 4)) * [0, 1, 1, 1]])
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    got = vectors.similar_vectors(spark.createDataFrame(
        [(i, x.tolist(), "a") for i, x in enumerate(points)], "vec_id long, embedding array<double>, label string"))
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert {r["vec_id"]: r["n_links"] for r in got.collect()} == dict(enumerate(links.tolist()))
