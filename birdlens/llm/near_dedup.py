"""Near-duplicate documents by bottom-k sketches from one hash function.

1. Each text becomes a set of word shingles; a sketch keeps the set's smallest
   hashes.  Documents with equal sets are represented by one of them.
2. Inverted lists of retained values bring together documents that share one.
   A value that more than ``FREQUENT`` documents retain comes from a passage that many
   texts share, so each document is listed under its rarest values: sketches that have
   most values in common can't have all of their rarest ones apart.  A sketch that is
   the whole set is listed under as many as the threshold allows to differ, and a few
   more; a longer one under up to ``INDEXED``, or ``INDEXED_RARE`` if it holds frequent
   values.  A link at the threshold is lost with a probability of about 1 in 100,000.
3. Inside a list the sketch of the union estimates the similarity of two
   documents; what is clearly too low goes.
4. The exact Jaccard similarity of whole sets confirms each link.

Only documents made up mostly of shared passages are left in long lists.  They are compared
by their exact sets, in lists of similar set size, as sets of too different sizes cannot
reach the threshold.  A list is compared in blocks: first within each block, then every
document outside the list's main component against all blocks.  Both passes return
a spanning forest, not pairs, so the output grows with the documents and no link
that joins two components is missed.

Defined results: null texts and texts without words have an empty set and are
linked with nothing; rows that share an id count as one document, which has the
links of each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import stored
from birdlens.llm.graph import components
from birdlens.llm.shingles import shingle_sets
from birdlens.llm.tokenize import small_batches
from birdlens.sources.tables import read_table

SKETCH = 64      # retained values
INDEXED = 16     # of them in the inverted lists
INDEXED_RARE = 30        # if some are frequent
INDEXED_FREQUENT = 8     # frequent ones of a sketch, where the others don't suffice
FREQUENT = 200   # documents that make a value frequent
BLOCK = 500      # documents compared at once in a long list
BLOCK_HASHES = 250_000   # of these documents on average
BROADCAST_IDS = 2_000_000   # 16 MB of ids
LEEWAY = 0.18    # four standard deviations of an estimate from SKETCH values at most


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """id, n (set size), set_id (digest of the set), sketch (its smallest hashes)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))], names=["id", "n", "set_id", "sketch"])
    return docs.mapInArrow(sketch, "id long, n long, set_id binary, sketch array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """id and the whole shingle set as bytes."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "hashes"])
    return docs.mapInArrow(whole, "id long, hashes binary")


def _estimate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Similarity of sketches x[i] and y[i] from the smallest values of their union; -1 fills short ones."""
    both = np.sort(np.concatenate([x, y], axis=1), axis=1)
    filled = both >= 0
    again = np.zeros_like(filled)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & filled[:, 1:]
    rank = np.cumsum(filled & ~again, axis=1)
    counted = rank <= SKETCH
    return (again & counted).sum(axis=1) / np.maximum(1, np.minimum(rank[:, -1], SKETCH))


def _similar_in_lists(percent: int):
    """For rows sorted by ``value``: the pairs of each list that may reach the threshold."""
    lowest = percent / 100 - LEEWAY

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        value, ids, n = (rows.column(c).to_numpy() for c in ("value", "id", "n"))
        lists = rows.column("sketch").combine_chunks()
        sketch = np.full((len(ids), SKETCH), -1, np.int64)
        ends = lists.offsets.to_numpy()
        size = np.diff(ends)
        sketch[np.arange(SKETCH) < size[:, None]] = lists.values.to_numpy()[ends[0]:ends[-1]]
        first = np.arange(len(ids))
        for lag in range(1, len(ids)):
            first = first[first + lag < len(ids)]
            first = first[value[first] == value[first + lag]]
            if not len(first):
                break
            near = first[np.minimum(n[first], n[first + lag]) * 100 >= percent * np.maximum(n[first], n[first + lag])]
            near = near[ids[near] != ids[near + lag]]
            for i in range(0, len(near), 10_000):
                a = near[i:i + 10_000]
                a = a[_estimate(sketch[a], sketch[a + lag]) >= lowest]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[a + lag])),
                                                  pa.array(np.maximum(ids[a], ids[a + lag]))], names=["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            value = batch.column("value").to_numpy()
            cut = int(np.searchsorted(value, value[-1])) if len(value) else 0   # the last list may go on
            if cut:
                yield from pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            if len(value) > cut:
                held.append(batch.slice(cut))
        if held:
            yield from pairs(pa.Table.from_batches(held))
    return walk


def _common(asking: list[np.ndarray], others: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Number of hashes that each asking set shares with each other set of another id."""
    hashes = np.concatenate([*asking, *others])
    owner = np.repeat(np.arange(len(asking) + len(others)), [len(s) for s in (*asking, *others)])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    holder = ids[owner]
    # most hashes belong to one document only and are shared with none
    shared = np.minimum.reduceat(holder, starts) != np.maximum.reduceat(holder, starts)
    sizes = np.diff(np.append(starts, len(hashes)))
    owner = owner[np.repeat(shared, sizes)]
    column = np.repeat(np.arange(shared.sum()), sizes[shared])
    total = np.zeros((len(asking), len(others)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(asking) + len(others), 4096), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        total += holds[:len(asking)] @ holds[len(asking):].T
    return total


def _forest(percent: int):
    """Links that join the components of a block, from exact similarities.

    Rows with ``asks`` are compared with the rows without.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "asks"]).sort_values(["asks", "id"], ascending=[False, True])
        asking = int(rows["asks"].sum())
        ids = rows["id"].to_numpy()
        label = np.unique(rows["component_id"].to_numpy(), return_inverse=True)[1]
        found = []
        if 0 < asking < len(ids) and label.any():
            sets = [np.frombuffer(s, np.int64) for s in rows["hashes"]]
            n = np.array([len(s) for s in sets])
            common = _common(sets[:asking], sets[asking:], ids)
            linked = 100 * common >= percent * (n[:asking, None] + n[asking:] - common)
            for i in range(asking):
                for j in np.flatnonzero(linked[i] & (label[asking:] != label[i])) + asking:
                    if label[j] != label[i]:
                        found.append((ids[i], ids[j]))
                        label[label == label[j]] = label[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return join


def _size_bands(n: Column, percent: int) -> Column:
    """One or two numbers; sets whose sizes allow a similarity of ``percent`` have one in common."""
    steps = F.log(n) / math.log(100 / min(percent, 99))     # similar sets are one step apart at most
    return F.array_distinct(F.array(F.floor(steps / 2), F.floor((steps + 1.001) / 2)))


def _inverted_lists(leaders: DataFrame, percent: int) -> DataFrame:
    """id, n and value: each document under its rarest retained values."""
    values = leaders.select("id", F.explode("sketch").alias("value"))
    common = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("documents"))
                    .filter(F.col("documents") > FREQUENT), "common-values")
    held = values.join(common, "value").groupBy("id").agg(F.collect_list(F.struct("documents", "value")).alias("common"))
    rows = leaders.join(held, "id", "left").select(
        "id", "n", F.coalesce(F.array_sort("common")["value"], F.array().cast("array<bigint>")).alias("common"), "sketch")
    rows = rows.withColumn("rare", F.array_except("sketch", "common"))
    most = F.when(F.size("common") > 0, INDEXED_RARE).otherwise(INDEXED)
    rows = rows.withColumn("wanted", F.least(most, (F.floor(F.col("n") * (100 - percent) / 100) + 4).cast("int")))
    missing = F.greatest(F.lit(0), F.col("wanted") - F.size("rare"))
    missing = F.when(F.col("n") > SKETCH, F.least(F.lit(INDEXED_FREQUENT), missing)).otherwise(missing)
    listed = F.concat(F.slice("rare", F.lit(1), F.col("wanted")), F.slice("common", F.lit(1), missing))
    return rows.select("id", "n", F.explode(listed).alias("value"))


def _exact_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``.

    Documents are linked when ``percent`` or more of their joint shingles of
    ``width`` words are common; a component is named by its smallest id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, width), "sketches")
    leaders = stored(sketches.filter("n > 0").groupBy("set_id")
                     .agg(F.min_by(F.struct("id", "n", "sketch"), "id").alias("s")).select("s.*"), "leaders")

    # inverted lists
    index = stored(_inverted_lists(leaders, percent), "values")
    lists = stored(index.groupBy("value").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "lists")
    index = stored(index.join(lists, "value"), "index")
    rare = index.filter(F.col("members") <= FREQUENT).select("value", "id")
    pairs = (rare.join(leaders, "id").select("value", "id", "n", "sketch")
             .repartition("value").sortWithinPartitions("value")
             .mapInArrow(_similar_in_lists(percent), "a long, b long").distinct())
    pairs = stored(pairs, "pairs")
    frequent = stored(index.filter(F.col("members") > FREQUENT)
                      .select("id", "value", "n", F.explode(_size_bands(F.col("n"), percent)).alias("band"))
                      .select("id", "n", F.xxhash64("value", "band").alias("value")), "frequent")

    # exact similarities
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(frequent.select("id")).distinct()
    wanted = stored(wanted, "wanted")
    if wanted.count() <= BROADCAST_IDS:      # else both sides are shuffled
        wanted = F.broadcast(wanted)
    sets = stored(_full_sets(docs.join(wanted, "id", "left_semi"), width), "sets")
    links = stored(_exact_links(pairs, sets, percent), "links")
    for first_pass in (True, False):
        more = _frequent_links(frequent, sets, components(links), percent, first_pass)
        links = stored(links.union(more), "links")

    # equal sets follow their leader
    named = components(links).withColumnRenamed("id", "leader")
    members = sketches.select("id", "n", "set_id")
    leader = members.filter("n > 0").groupBy("set_id").agg(F.min("id").alias("leader"))
    return (members.join(leader, "set_id", "left").join(named, "leader", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", F.when(F.col("n") > 0, F.col("leader")), "id").alias("component_id")))


def _frequent_links(frequent: DataFrame, sets: DataFrame, found: DataFrame, percent: int,
                    first_pass: bool) -> DataFrame:
    """Links between components that documents in frequent lists add."""
    rows = (frequent.join(found, "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id")))
    # what a block may hold, in shares of a block: documents and hashes
    load = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_HASHES)
    sizes = rows.groupBy("value", "component_id").agg(load.alias("load"))
    main = (sizes.groupBy("value").agg(F.max_by("component_id", "load").alias("main"), F.max("load").alias("most"),
                                       F.sum("load").alias("all"), F.count(F.lit(1)).alias("components"))
            .filter("components > 1")
            .withColumn("blocks", F.ceil("all").cast("int"))
            .withColumn("ask_blocks", F.greatest(F.lit(1), F.ceil(F.col("all") - F.col("most"))).cast("int")))
    in_blocks = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = rows.join(main, "value")
    if first_pass:   # every block with itself
        rows = rows.withColumn("block", in_blocks("blocks")).withColumn("ask_block", F.col("block"))
        asking = others = rows
    else:            # what is outside the main component with every block
        rows = rows.filter("blocks > 1")
        asking = (rows.filter(F.col("component_id") != F.col("main"))
                  .withColumn("ask_block", in_blocks("ask_blocks")).withColumn("block", every("blocks")))
        others = rows.withColumn("block", in_blocks("blocks")).withColumn("ask_block", every("ask_blocks"))
    both = asking.withColumn("asks", F.lit(True)).unionByName(others.withColumn("asks", F.lit(False)))
    return (both.join(sets, "id").select("value", "ask_block", "block", "id", "component_id", "asks", "hashes")
            .groupBy("value", "ask_block", "block").applyInPandas(_forest(percent), "a long, b long").distinct())


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each component."""
    found = near_duplicates(docs, id_col, text_col, width, percent)
    dropped = found.filter(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Components of ``documents`` that share 85% of their three-word shingles."""
    found = near_duplicates(read_table(spark, base, "documents"), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
