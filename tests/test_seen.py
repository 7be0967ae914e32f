import pytest
from pyspark.sql import functions as F

from birdlens.operators import seen as S


def named(spark, prefix, n):
    return spark.range(n).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("_id"))


def test_two_million_ids_leave_few_false_hits(spark, tmp_dir):
    blocks = S.blocks_for(2_000_000)
    S.seen_filter(named(spark, "s", 2_000_000), blocks).write.parquet(tmp_dir + "/filter")
    seen = spark.read.parquet(tmp_dir + "/filter")
    fresh = S.maybe_seen(named(spark, "f", 200_000), seen, blocks, few=True).count()
    assert fresh < 0.02 * 200_000
    assert S.maybe_seen(named(spark, "s", 50_000), seen, blocks, few=True).count() == 50_000


@pytest.mark.parametrize("limit", [0, 10**6])
def test_every_hit_is_confirmed(spark, monkeypatch, limit):
    monkeypatch.setattr(S, "BROADCAST_ROWS", limit)
    known = named(spark, "s", 3000)
    blocks = 2                                    # far too few: nearly every id looks known
    rows = known.limit(500).unionByName(named(spark, "f", 700)).persist()
    nothing = known.limit(0)

    def left(rows, known, blocks):
        with S.without_known(rows, known, S.seen_filter(known, blocks), blocks) as new:
            return sorted(r["_id"] for r in new.collect())

    assert left(rows, known, blocks) == sorted(f"f{i}" for i in range(700))
    assert left(rows.limit(0), known, blocks) == []
    assert len(left(rows, nothing, 1)) == 1200
