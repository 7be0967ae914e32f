"""A seen-id Bloom filter as a small table of 64-bit words.

Building it is an aggregation: every id sets ``k`` bit positions in
``[0, m)``, each ``pmod(xxhash64(i, id), m)`` for hash number ``i``; bit
``p`` lives in word ``p div 64`` at bit ``p mod 64``.  The ids explode to
``k`` rows each, and a grouped ``bit_or`` per word combines them map-side,
so the shuffle carries at most ``m / 64`` rows per task whatever the input
size.  The result has at most ``m / 64`` rows (15,625 for the default
million bits), a proven bound that makes it safe to broadcast.

Probing joins each of the ``k`` word numbers of an id to the broadcast
filter -- ``k`` broadcast hash joins in one stage, no shuffle -- and an id
may have been seen when all ``k`` bits are set.  There are no false
negatives; false positives happen at about ``(1 - e^(-k n / m))^k`` for
``n`` ids, so callers that must not lose rows confirm every hit against the
real ids (:mod:`birdlens.streaming.ingest` does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 1_000_000
DEFAULT_HASHES = 10
# The probe broadcasts the filter only when its row bound m / 64 stays below this.
BROADCAST_WORDS = 4_000_000


def positions(key: Column, m: int, k: int) -> Column:
    """The ``k`` bit positions of ``key`` as an array of longs."""
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.pmod(F.xxhash64(i, key), F.lit(m)))


def bloom_build(ids: DataFrame, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES,
                key: str = "_id") -> DataFrame:
    """``word, bits`` rows of the filter over ``ids[key]`` (words with a set bit only)."""
    pos = ids.select(F.explode(positions(F.col(key), m, k)).alias("p"))
    return (pos.select((F.col("p") / 64).cast("long").alias("word"),
                       F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int")).alias("mask"))
               .groupBy("word").agg(F.bit_or("mask").alias("bits")))


def bloom_probe(rows: DataFrame, filt: DataFrame, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES,
                key: str = "_id") -> DataFrame:
    """``rows`` plus ``maybe_seen``: true when all ``k`` bits of the key are set."""
    if m // 64 + 1 > BROADCAST_WORDS:
        return _probe_shuffled(rows, filt, m, k, key)
    out = rows.withColumn("_pos", positions(F.col(key), m, k))
    # One broadcast of the filter, joined k times under aliases: the k joins
    # share a single broadcast exchange.
    small = F.broadcast(filt.select("word", "bits"))
    tests = []
    for i in range(k):
        w, b, side = f"_w{i}", f"_b{i}", f"_f{i}"
        out = out.withColumn(w, (F.col("_pos")[i] / 64).cast("long"))
        joined = out.join(small.alias(side), F.col(w) == F.col(f"{side}.word"), "left")
        out = joined.select(*[F.col(c) for c in out.columns], F.col(f"{side}.bits").alias(b))
        bit = (F.col("_pos")[i] % 64).cast("int")
        tests.append(F.coalesce(
            F.call_function("shiftright", F.col(b), bit).bitwiseAND(F.lit(1)) == 1, F.lit(False)))
    seen = tests[0]
    for t in tests[1:]:
        seen = seen & t
    return out.select(*rows.columns, seen.alias("maybe_seen"))


def _probe_shuffled(rows: DataFrame, filt: DataFrame, m: int, k: int, key: str) -> DataFrame:
    """Probe for filters too large to broadcast: explode, join on word, regroup per key.

    Equal keys have equal positions, so the flag is computed once per distinct key.
    """
    keys = rows.select(F.col(key).alias("_key")).distinct()
    pos = keys.select("_key", F.explode(positions(F.col("_key"), m, k)).alias("p"))
    pos = pos.select("_key", (F.col("p") / 64).cast("long").alias("word"),
                     (F.col("p") % 64).cast("int").alias("bit"))
    hit = pos.join(filt, "word", "left").select(
        "_key", F.coalesce(F.call_function("shiftright", F.col("bits"), F.col("bit")).bitwiseAND(F.lit(1)) == 1,
                           F.lit(False)).alias("hit"))
    flags = hit.groupBy("_key").agg(F.bool_and("hit").alias("maybe_seen"))
    return rows.join(flags, rows[key] == flags["_key"], "left").drop("_key")


def drop_seen(rows: DataFrame, filt: DataFrame | None, known_ids: DataFrame | None,
              m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES, key: str = "_id",
              confirm=None) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (new rows, probed rows) using the filter, confirming every hit.

    Rows the filter has never seen are new without further work; rows it may
    have seen are checked against ``known_ids`` (the truth), so a false
    positive never drops a row.  Without a filter every row is checked.  ``confirm(hits, known_ids)`` does that check
    (a left-anti join by default).  The probed rows are returned so a caller
    can persist and release them.
    """
    if filt is None:
        probed = rows.withColumn("maybe_seen", F.lit(True))
    else:
        probed = bloom_probe(rows, filt, m, k, key)
    fresh = probed.where(~F.col("maybe_seen")).drop("maybe_seen")
    hits = probed.where(F.col("maybe_seen")).drop("maybe_seen")
    if known_ids is None:
        return fresh.unionByName(hits), probed
    confirm = confirm or (lambda h, ids: h.join(ids.select(key), key, "left_anti"))
    return fresh.unionByName(confirm(hits, known_ids)), probed


def false_positive_bound(n: int, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES) -> float:
    """Expected false-positive rate after ``n`` distinct ids."""
    import math
    return (1.0 - math.exp(-k * n / m)) ** k
