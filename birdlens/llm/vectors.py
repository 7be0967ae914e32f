"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, so a cosine of 0.98 is a distance of 0.2.  A table
projects them on random Gaussian directions, cuts each projection into cells and
uses the cells together as a bucket key; near vectors share a bucket in some of
the tables almost surely (see ``TABLES``).  In the buckets, exact cosines in
double precision decide.

Equal vectors are one entry with a count, so a vector repeated a million times is
compared once.  A pair that meets in several tables is counted in the first of
them only.  A task reads its rows sorted by bucket.  Large buckets are split into blocks that are compared two by two; a
task returns counts and component labels per vector, never pairs.

Defined results: vectors are compared only when their labels are equal and not
null.  A null vector, one of zeros, one with a null or non-finite component, and
a null label link with nothing.  Rows that share an id count as one vector per
row in the link counts.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import stored
from birdlens.llm.graph import components
from birdlens.sources.tables import read_table

# At distance 0.2 a cell of width 1.2 holds both vectors with probability 0.87, all
# ten cells of a table with 0.24, and one table of 40 at least with 0.99998.
TABLES = 40
PROJECTIONS = 10
WIDTH = 1.2
BLOCK = 1000   # vectors of a bucket compared at once


def _bucket_keys(vectors: DataFrame, seed: int) -> DataFrame:
    """Adds ``same`` (digest of label and vector, null if it links with nothing) and ``keys``, a bucket for each table."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            same, keys, units = [], [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist()):
                x = np.array([np.nan if v is None else v for v in vector or ()], np.float64)
                top = np.abs(x).max() if len(x) else 0.0
                if label is None or not np.isfinite(top) or top == 0:
                    same.append(None), keys.append(None), units.append(None)
                    continue
                x = x / top                       # no overflow in the squares
                x /= np.sqrt((x * x).sum())
                if len(x) not in drawn:
                    rng = np.random.default_rng([seed, len(x)])
                    drawn[len(x)] = (rng.standard_normal((len(x), TABLES * PROJECTIONS)),
                                     rng.uniform(0, WIDTH, TABLES * PROJECTIONS))
                directions, shift = drawn[len(x)]
                cells = np.floor((x @ directions + shift) / WIDTH).astype(np.int64).reshape(TABLES, PROJECTIONS)
                kind = f"{label}:{len(x)}:".encode()      # only vectors of one label and length meet
                key = np.frombuffer(hashlib.blake2b(kind, digest_size=8).digest(), np.uint64) + np.arange(TABLES, dtype=np.uint64)
                for i in range(PROJECTIONS):
                    key = (key ^ cells[:, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                keys.append(key.astype(np.int64))
                units.append(x.tobytes())
                same.append(hashlib.blake2b(kind + x.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(units, pa.binary())], names=["id", "same", "keys", "unit"])
    return vectors.mapInArrow(hash_rows, "id long, same binary, keys array<long>, unit binary")


def _links_in_bucket(x: np.ndarray, keys: np.ndarray, table: int, own: np.ndarray, split: bool,
                     copies: np.ndarray, lowest: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier table has found, and the first vector within reach of it."""
    n = len(x)
    linked = x @ x.T >= lowest
    np.fill_diagonal(linked, False)
    if split:                                            # pairs within one block are compared elsewhere
        linked &= own[:, None] != own
    label = np.arange(n)
    if not linked.any():
        return np.zeros(n, np.int64), label
    while True:
        step = np.minimum(label, np.where(linked, label, n).min(axis=1))
        if (step == label).all():
            break
        label = step
    rows = max(1, 4_000_000 // (n * TABLES))             # compared at once, to bound memory
    for i in range(0, n if table else 0, rows):
        linked[i:i + rows] &= ~(keys[i:i + rows, None, :table] == keys[None, :, :table]).any(axis=2)
    return linked @ copies, label


def _compare(lowest: float):
    """Link counts and component labels from rows sorted by bucket and pair of blocks."""
    place = ["key", "left", "right"]

    def found(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        same, units = rows.column("same").to_pylist(), rows.column("unit").to_pylist()
        keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        table, own, copies = (rows.column(c).to_numpy() for c in ("table", "own", "copies"))
        split = rows.column("left").to_numpy() != rows.column("right").to_numpy()
        links, near = np.zeros(len(same), np.int64), np.arange(len(same))
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 1:
                x = np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1)
                links[a:b], near[a:b] = _links_in_bucket(x, keys[a:b], table[a], own[a:b], split[a],
                                                              copies[a:b], lowest)
                near[a:b] += a
        told = np.flatnonzero((links > 0) | (near != np.arange(len(same))))
        return pa.RecordBatch.from_arrays([pa.array([same[i] for i in told], pa.binary()), pa.array(links[told]),
                                           pa.array([same[i] for i in near[told]], pa.binary())],
                                          names=["same", "links", "near"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            rows = pa.Table.from_batches([*held, *([batch] if batch else [])]) if held or batch else None
            if not rows:
                continue
            at = np.stack([rows.column(c).to_numpy() for c in place])
            starts = np.flatnonzero(np.concatenate([[True], (at[:, 1:] != at[:, :-1]).any(axis=0)]))
            if batch is None:
                starts = np.append(starts, len(rows))
            if len(starts) > 1:
                yield found(rows.slice(0, starts[-1]), starts)
            held = rows.slice(starts[-1]).to_batches()      # the last bucket may go on
    return walk


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", lowest: float = 0.98, seed: int = 0) -> DataFrame:
    """One row per input row: the id, ``n_links`` and ``component_id``."""
    rows = stored(_bucket_keys(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                              F.col(vector_col).alias("vector")), seed), "vector-keys")
    entries = stored(rows.filter("same is not null").groupBy("same")
                     .agg(F.min_by(F.struct("id", "keys", "unit"), "id").alias("e"), F.count(F.lit(1)).alias("copies"))
                     .select("same", "e.*", "copies"), "vector-entries")
    cells = entries.select("same", F.posexplode("keys").alias("table", "key"))
    buckets = (cells.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
               .select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    met = (cells.join(buckets, "key")
           .withColumn("own", F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
           .join(entries.drop("id"), "same"))
    found = stored(met.select("key", "left", "right", "table", "own", "same", "keys", "unit", "copies")
                   .repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
                   .mapInArrow(_compare(lowest), "same binary, links long, near binary"), "vector-links")
    counts = found.groupBy("same").agg(F.sum("links").alias("links"))
    named = (components(found.select(F.col("same").alias("a"), F.col("near").alias("b")))
             .select(F.col("id").alias("same"), F.col("component_id").alias("component")))
    entry = stored(entries.select("same", "id", "copies").join(counts, "same", "left").join(named, "same", "left"),
                   "vector-components")
    smallest = entry.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    entry = entry.withColumnRenamed("id", "entry").join(smallest, "component", "left")
    return (rows.select("id", "same").join(entry, "same", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component_id", "entry", "id").alias("component_id")))


def vector_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-equal ``embeddings`` with the same label."""
    found = similar_vectors(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
