"""The pivot index against all inner products."""

import numpy as np

from pyspark.sql import functions as F

from birdlens.llm import top_products
from birdlens.llm.top_products import greatest_products


def by_trial(rows, k):
    found = []
    for i, (id_, vector, asks) in enumerate(rows):
        if asks:
            others = sorted((-float(np.dot(vector, v)), other) for other, v, _ in rows if other != id_)
            found += [(id_, rank + 1, other, -score) for rank, (score, other) in enumerate(others[:k])]
    return sorted(found)


def test_equal_to_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "PASS_BYTES", 8 * 4 * 15)      # several passes
    monkeypatch.setattr(top_products, "SAMPLE", 20)
    monkeypatch.setattr(top_products, "ANNULUS", 16)
    rng = np.random.default_rng(5)
    centres = rng.integers(-200, 200, (5, 4))
    rows = [(i, (centres[i % 5] + rng.integers(-9, 9, 4)).tolist(), i % 7 == 0) for i in range(300)]
    rows += [(i, rows[0][1], i % 50 == 0) for i in range(300, 420)]      # many copies of one vector
    rows += [(7, rows[1][1], True), (500, [0, 0, 0, 0], True)]           # a repeated id, a zero vector
    odd = [(600, None, True), (601, [1, None, 2, 3], True), (602, [1, 2], True), (None, [1, 1, 1, 1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, asks boolean")
    got = greatest_products(vectors, F.col("asks"), 4)
    assert sorted(map(tuple, got.collect())) == by_trial(rows, 4)


def test_few_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in greatest_products(vectors, F.col("vec_id") == 1, 5).collect()] == [(1, 1, 2, 0.5)]
    assert greatest_products(vectors, F.lit(False), 5).collect() == []
    assert greatest_products(vectors.limit(0), F.lit(True), 5).collect() == []
