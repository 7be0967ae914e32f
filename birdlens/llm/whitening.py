"""Whitening of embeddings: uncorrelated components of variance one.

The centred vectors become the rows of a distributed block matrix.  Multiplying its
transpose with it gives the scatter matrix, whose size depends on the dimensions
alone; its eigenvectors are found locally.  A second block multiplication projects all
rows on them.

Sums are exact for integer vectors, and the whole part of each mean is taken off
before anything is rounded, so a common offset costs no precision.

Defined results: a vector that is null, holds a null or non-finite entry or has fewer
entries than the longest one takes no part and has no row in the result; repeated rows
and rows that share an id are projected one by one; components without variance are
left out, so equal vectors and an empty table give an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import all_finite, full_vectors, numbered, shuffle_partitions, stored
from birdlens.sources.tables import read_table

BLOCK_ROWS = 1024
FLAT = 1e-12     # share of the variance below which a component counts as constant


@dataclass
class Whitening:
    """``rows``: id, the vector and ``whitened``, an array with a value for each component."""
    rows: DataFrame
    n: int
    sums: list
    explained: list[float]       # share of the variance by component
    identity_error: float        # largest error in the covariance of the whitened rows


def _times(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """The product, with the inner dimension dealt over ``splits`` tasks.

    PySpark's own ``multiply`` has no such argument, and would bring all rows of a tall
    matrix to the one task that holds the small product.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _scatter(rows: BlockMatrix, splits: int) -> np.ndarray:
    product = _times(rows.transpose(), rows, splits).toLocalMatrix().toArray()
    return (product + product.T) / 2


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int | None = None) -> Whitening | None:
    """Fit on all vectors and project them on their ``components`` (default: all) of most variance.

    None if there is nothing to whiten.
    """
    rows, size = full_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    if not size:
        return None
    rows = numbered(rows)
    entries = rows.select(F.posexplode("vector").alias("place", "entry"))
    sums = entries.groupBy("place").agg(F.sum("entry").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    n, sums = sums[0]["n"], [r["total"] for r in sums]

    whole = [int(s // n) for s in sums]
    rest = [float(s - n * w) / n for s, w in zip(sums, whole)]
    means = F.arrays_zip(F.array(*map(F.lit, whole)).alias("whole"), F.array(*map(F.lit, rest)).alias("rest"))
    centred = F.zip_with("vector", means, lambda v, m: (v - m["whole"]).cast("double") - m["rest"])
    matrix = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    splits = shuffle_partitions(rows)
    blocks = IndexedRowMatrix(matrix, n, size).toBlockMatrix(BLOCK_ROWS, size)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)     # Spark frees it once the matrix is no longer in use

    scatter = _scatter(blocks, splits)
    values, directions = np.linalg.eigh(scatter)
    order = [i for i in np.argsort(-values) if values[i] > FLAT * np.trace(scatter)][:components]
    if not order:
        return None
    projection = directions[:, order] / np.sqrt(values[order] / n)
    spark = rows.sparkSession
    projection = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(size, len(order), projection.flatten("F")))], 1), size, len(order))
    whitened = _times(blocks, projection, 1)
    placed = whitened.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    placed = stored(spark.createDataFrame(placed, "index long, whitened array<double>"), "whitened")
    error = np.abs(_scatter(whitened, splits) / n - np.eye(len(order))).max()
    return Whitening(rows.join(placed, "index").select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), "whitened"),
                     n, sums, [float(values[i] / np.trace(scatter)) for i in order], float(error))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first eight whitened components of ``embeddings``, a row each.

    Entries are taken as whole steps of 1/1024 above an offset, a form in which sums are exact;
    ``deviation`` is the vector's squared distance from the mean, times n squared.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = read_table(spark, base, "embeddings").filter(all_finite(F.col("embedding")))
    found = whiten(vectors.select("vec_id", steps.alias("steps")), vector_col="steps", components=8)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    apart = F.zip_with("steps", F.array(*map(F.lit, found.sums)), lambda x, total: x * found.n - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    return (found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation",
                    "whitened", F.array(*map(F.lit, found.explained))[F.col("place")].alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))
