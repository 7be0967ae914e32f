"""Exact search for the vectors of greatest inner product, with a pivot-distance index.

One more coordinate gives all indexed vectors the same length.  The vectors of greatest
inner product with a query are then its nearest ones, and distances can be bounded:

1. A bounded sample gives the pivots.  Every vector is keyed by its nearest pivot and its
   distance from it, and the index is sorted by both, so neighbouring rows form an
   annulus around a pivot.  It is dealt out by ranges of that key and the id, so neither a
   crowded pivot nor a vector with many copies burdens one task.
2. A query goes through annuli from the nearest outwards.  By the triangle inequality no
   vector of an annulus is nearer than the gap between the query's distance from the
   pivot and the annulus; an annulus that can't improve on the query's k-th best is skipped.
   The k-th best among the sample is where a query starts.
3. Every task returns what may be among the k best of all; the few rows are ranked at last.

Queries are searched in passes of bounded size, each one scan of the index.

Defined results: vectors that are null, hold a null or non-finite entry or have fewer
entries than the longest one take no part; a query never finds rows with its own id;
ties go to the smaller id; rows that share an id are queries and candidates one by one, as
are equal vectors with different ids; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birdlens.llm.common import all_finite, full_vectors, numbered, shuffle_partitions, stored
from birdlens.session import new_work_dir
from birdlens.sources.tables import read_table

SAMPLE = 2048             # vectors at most, that the pivots and first bounds come from
PIVOTS = 64
ANNULUS = 1024            # vectors at most
PASS_BYTES = 16_000_000   # of query vectors sent to the tasks at once
TOGETHER = 2048           # queries multiplied with an annulus at once


def _matrix(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


class _Best:
    """The k best candidates of each query so far."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query = self.id = np.zeros(0, np.int64)
        self.score = np.zeros(0)
        self.least = np.full(len(ids), -np.inf)                             # score and id of the k-th
        self.last = np.full(len(ids), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores[i, j]`` of query ``queries[i]`` and candidate ``ids[j]``."""
        least = self.least[queries, None]
        a, b = np.nonzero(((scores > least) | (scores == least) & (ids < self.last[queries, None]))
                          & (ids != self.ids[queries, None]))
        if not len(a):
            return
        query, found, score = (np.concatenate(x) for x in (
            (self.query, queries[a]), (self.id, ids[b]), (self.score, scores[a, b])))
        order = np.lexsort((found, -score, query))
        query = query[order]
        first = np.searchsorted(query, query)
        place = np.arange(len(query)) - first
        kept = order[place < self.k]
        self.query, self.id, self.score = query[place < self.k], found[kept], score[kept]
        full = order[place == self.k - 1]
        self.least[query[place == self.k - 1]] = score[full]
        self.last[query[place == self.k - 1]] = found[full]


def _search(numbers: np.ndarray, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, radius: float, least: np.ndarray, k: int):
    """Rows (query, query_id, id, score) that may be among the k best, from index rows in sorted order."""
    # the pivots have the additional coordinate, the queries have zero there
    squares = (queries ** 2).sum(axis=1)
    away = np.sqrt(np.maximum(0, squares[:, None] + radius ** 2 - 2 * queries @ pivots[:, :-1].T))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(ids, k)
        best.least = least.copy()
        for batch in batches:
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            rows, row_ids = _matrix(batch).astype(np.float64), batch.column("id").to_numpy()
            cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot), ANNULUS), [len(pivot)]]))
            annuli = [(slice(a, b), np.maximum(0, np.maximum(distance[a] - away[:, pivot[a]], away[:, pivot[a]] - distance[b - 1])))
                      for a, b in zip(cuts, cuts[1:])]
            for rows_here, gap in sorted(annuli, key=lambda x: x[1].sum()):
                # the most that an inner product can be at this distance, with room for rounding
                most = (squares + radius ** 2 - gap ** 2) / 2 + 1e-9 * (squares + radius ** 2)
                asking = np.flatnonzero(most >= best.least)
                for i in range(0, len(asking), TOGETHER):
                    some = asking[i:i + TOGETHER]
                    best.offer(some, row_ids[rows_here], queries[some] @ rows[rows_here].T)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (numbers[best.query], ids[best.query], best.id, best.score)],
            names=["query", "query_id", "id", "score"])
    return search


def _keyed(pivots: np.ndarray, radius: float):
    """Adds the nearest pivot and the distance from it."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch).astype(np.float64)
            beyond = np.sqrt(np.maximum(0, radius ** 2 - (rows ** 2).sum(axis=1)))
            products = rows @ pivots[:, :-1].T + beyond[:, None] * pivots[:, -1]
            nearest = products.argmax(axis=1)
            distance = np.sqrt(np.maximum(0, 2 * radius ** 2 - 2 * products[np.arange(len(rows)), nearest]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["id", "vector", "pivot", "distance"])
    return key


def greatest_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the k greatest inner products of every query row with all other rows.

    Scores are in double precision, and exact for integer vectors of moderate size.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows, size = full_vectors(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                                             F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null"), "vector")
    if not size:
        return nothing
    rows = stored(rows, "product-rows")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    radius = float(np.sqrt(rows.agg(F.max(length)).first()[0])) * (1 + 1e-12)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").collect()
    sample_ids, sample = np.array([r.id for r in sample]), np.array([r.vector for r in sample])
    pivots = np.unique(sample[:PIVOTS], axis=0)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(0, radius ** 2 - (pivots ** 2).sum(axis=1)))])

    index = (rows.select("id", "vector").mapInArrow(_keyed(pivots, radius), "id long, vector array<double>, pivot int, distance double")
             .repartitionByRange(shuffle_partitions(rows), "pivot", "distance", "id")
             .sortWithinPartitions("pivot", "distance", "id"))
    index = stored(index, "pivot-index")
    queries = numbered(rows.filter("asks").select("id", "vector"))
    count, at_once = queries.count(), max(1, PASS_BYTES // (8 * size))
    found = new_work_dir(spark, "products")
    for start in range(0, count, at_once):
        asking = queries.filter(F.col("index").between(start, start + at_once - 1)).collect()
        numbers, ids, asked = (np.array([r[c] for r in asking]) for c in ("index", "id", "vector"))
        first = _Best(ids, k)
        for i in range(0, len(ids), TOGETHER):
            some = np.arange(i, min(i + TOGETHER, len(ids)))
            first.offer(some, sample_ids, asked[some] @ sample.T)
        (index.mapInArrow(_search(numbers, ids, asked, pivots, radius, first.least, k), "query long, query_id long, id long, score double")
         .write.parquet(f"{found}/pass={start}"))
    if not count:
        return nothing
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (spark.read.parquet(found).select("query_id", best.alias("rank"), F.col("id").alias(id_col), "score")
            .filter(F.col("rank") <= k))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five greatest inner products of every fiftieth of ``embeddings`` with all others.

    Entries are whole steps of 1/256, so scores are exact integers.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    vectors = read_table(spark, base, "embeddings").filter(all_finite(F.col("embedding")))
    found = greatest_products(vectors.select("vec_id", steps.alias("steps")), F.col("vec_id") % 50 == 0, 5, vector_col="steps")
    return found.withColumn("score", F.col("score").cast("long"))
