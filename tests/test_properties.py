"""Property tests over generated tweets (all generated rows are made up)."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from birdlens.operators import bloom as B
from birdlens.operators import metrics as M
from birdlens.operators.current import merge_patches
from birdlens.operators.dedupe import keep_first
from birdlens.operators.filters import filter_keyword
from birdlens.schemas import PATCH_SCHEMA, STORED_SCHEMA
from tests.conftest import bag

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
WORDS = ["spark", "Spark", "café", "CAFÉ", "delay", "love", "x", "", " "]
START = datetime.datetime(2024, 1, 1)

tweet = st.tuples(
    st.integers(0, 40),                                            # id
    st.lists(st.sampled_from(WORDS), max_size=4).map(" ".join),    # text
    st.one_of(st.none(), st.integers(0, 60 * 24 * 40)),            # minutes after START
    st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=3)),
    st.sampled_from(["", "A", "B", None]),                         # country
    st.sampled_from([None, -1, 0, 1]),
)


def stored(spark, rows):
    data = [(str(i), t, None if m is None else START + datetime.timedelta(minutes=m), tags,
             0.0, 0.0, c, "", "", "", 0, s) for i, t, m, tags, c, s in rows]
    return spark.createDataFrame(data, STORED_SCHEMA)


@SETTINGS
@given(st.lists(tweet, max_size=30), st.sampled_from(["spark", "café", None, "x|love"]),
       st.sampled_from(["minute", "hour", "day", "week", "month", "year"]))
def test_trend_counts_sum_to_matches(spark, rows, keyword, unit):
    df = stored(spark, rows)
    total = sum(r["count"] for r in M.tweetstrend(df, keyword, unit).collect())
    assert total == filter_keyword(df, keyword).count()


@SETTINGS
@given(st.lists(tweet, max_size=30))
def test_hashtag_metrics_equal_text_metrics_without_keyword(spark, rows):
    df = stored(spark, rows)
    assert bag(M.hashtagstrend(df, None, "day").collect()) == bag(M.tweetstrend(df, None, "day").collect())
    assert bag(M.hashtagsbycountry(df, "  ").collect()) == bag(M.tweetsbycountry(df, "").collect())


@SETTINGS
@given(st.lists(tweet, max_size=30), st.sampled_from(["spark", "café", "delay"]))
def test_literal_keyword_matches_like_python(spark, rows, keyword):
    df = stored(spark, rows)
    got = bag((r["_id"],) for r in filter_keyword(df, keyword).select("_id").collect())
    pattern = re.compile(keyword, re.IGNORECASE)
    want = bag((str(i),) for i, t, *_ in rows if pattern.search(t))
    assert got == want


@SETTINGS
@given(st.lists(tweet, max_size=30))
def test_dedupe_is_idempotent(spark, rows):
    df = stored(spark, rows)
    once = keep_first(df, "_id", ["createdAtUTC", "fullText"])
    twice = keep_first(once, "_id", ["createdAtUTC", "fullText"])
    assert bag(once.collect()) == bag(twice.collect())
    assert once.count() == df.select("_id").distinct().count()


@SETTINGS
@given(st.lists(tweet, max_size=20),
       st.lists(st.tuples(st.integers(0, 50), st.sampled_from(WORDS), st.sampled_from([None, -1, 0, 1]),
                          st.integers(0, 5)), max_size=20))
def test_merge_is_idempotent_under_replay(spark, rows, patches):
    df = stored(spark, {r[0]: r for r in rows}.values())
    log = {}
    for i, t, s, b in patches:
        log[(str(i), b)] = (str(i), t, s, b)   # one row per id and batch
    p = spark.createDataFrame(list(log.values()), PATCH_SCHEMA)
    once = merge_patches(df, p)
    replayed = merge_patches(df, p.unionByName(p))
    assert bag(once.collect()) == bag(replayed.collect())
    ids = {str(r[0]) for r in rows} | {k[0] for k in log}
    assert {r["_id"] for r in once.select("_id").collect()} == ids


@SETTINGS
@given(st.sets(st.text(min_size=1, max_size=12), max_size=200))
def test_bloom_has_no_false_negatives(spark, ids):
    df = spark.createDataFrame([(i,) for i in sorted(ids)], "_id string")
    probed = B.bloom_probe(df, B.bloom_build(df, 4096, 4), 4096, 4)
    assert probed.where(~F.col("maybe_seen")).count() == 0
