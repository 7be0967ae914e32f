import math

from pyspark.sql import functions as F

from birdlens.operators import bloom as B


def test_build_sets_every_position_and_is_idempotent(spark):
    ids = spark.range(5000).select(F.col("id").cast("string").alias("_id"))
    m, k = 100_000, 7
    filt = B.bloom_build(ids, m, k)
    twice = B.bloom_build(ids.unionByName(ids), m, k)
    words = {r["word"]: r["bits"] & 0xFFFFFFFFFFFFFFFF for r in filt.collect()}
    assert words == {r["word"]: r["bits"] & 0xFFFFFFFFFFFFFFFF for r in twice.collect()}
    assert all(0 <= w < math.ceil(m / 64) for w in words)
    assert sum(bin(b).count("1") for b in words.values()) <= k * 5000
    pos = ids.select("_id", B.positions(F.col("_id"), m, k).alias("p")).collect()
    for row in pos[:500]:
        for p in row["p"]:
            assert words[p // 64] >> (p % 64) & 1 == 1


def test_probe_has_no_false_negatives_and_bounded_false_positives(spark):
    n = 20_000
    stored = spark.range(n).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("_id"))
    fresh = spark.range(n).select(F.concat(F.lit("f"), F.col("id").cast("string")).alias("_id"))
    filt = B.bloom_build(stored)
    seen = B.bloom_probe(stored, filt)
    assert seen.where(~F.col("maybe_seen")).count() == 0
    fp = B.bloom_probe(fresh, filt).where(F.col("maybe_seen")).count() / n
    assert fp <= B.false_positive_bound(n) + 0.01


def test_shuffled_probe_agrees_with_broadcast_probe(spark):
    ids = spark.range(3000).select(F.col("id").cast("string").alias("_id"))
    probe = spark.range(2000, 6000).select(F.col("id").cast("string").alias("_id"))
    m, k = 50_000, 5
    filt = B.bloom_build(ids, m, k)
    fast = {r["_id"]: r["maybe_seen"] for r in B.bloom_probe(probe, filt, m, k).collect()}
    slow = {r["_id"]: r["maybe_seen"] for r in B._probe_shuffled(probe, filt, m, k, "_id").collect()}
    assert fast == slow


def test_probe_plan_has_no_shuffle(spark):
    from tests.conftest import plan_text
    ids = spark.range(100).select(F.col("id").cast("string").alias("_id"))
    plan = plan_text(B.bloom_probe(ids, spark.createDataFrame([(0, 1)], "word long, bits long")))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_drop_seen_confirms_every_hit(spark):
    stored = spark.range(3000).select(F.col("id").cast("string").alias("_id"))
    incoming = spark.range(2500, 4000).select(F.col("id").cast("string").alias("_id"))
    filt = B.bloom_build(stored, 2048, 3)   # a tiny, saturated filter: many false positives
    new, _ = B.drop_seen(incoming, filt, stored, 2048, 3)
    assert sorted(int(r["_id"]) for r in new.collect()) == list(range(3000, 4000))
    unfiltered, _ = B.drop_seen(incoming, None, stored)
    assert unfiltered.count() == 1000
