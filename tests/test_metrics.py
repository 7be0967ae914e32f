import datetime

import pytest
from pyspark.sql import functions as F

from birdlens.functions.timebucket import resolve_unit
from birdlens.operators import metrics as M
from birdlens.operators.filters import filter_hashtag, filter_keyword
from birdlens.operators.tweets import lines_to_tweets
from tests.golden import BIG, GOLDEN_LINES

D = datetime.datetime


@pytest.fixture(scope="module")
def tweets(spark):
    lines = spark.createDataFrame([("g", i + 1, v) for i, v in enumerate(GOLDEN_LINES)],
                                  "path string, line_no bigint, value string")
    return lines_to_tweets(lines).cache()


def ids(df):
    return sorted(r["_id"] for r in df.select("_id").collect())


@pytest.mark.parametrize("kw,expected", [
    ("spark", ["1", "2", BIG]), (" SPARK ", ["1", "2", BIG]), ("café", ["4"]),
    ("love|hate", ["1", "3"]), ("", ["1", "2", "3", "4", BIG]), (None, ["1", "2", "3", "4", BIG]),
    ("   ", ["1", "2", "3", "4", BIG]),
])
def test_keyword_filter(tweets, kw, expected):
    assert ids(filter_keyword(tweets, kw)) == expected


@pytest.mark.parametrize("kw,expected", [
    ("spark", ["1", "3"]), ("spark|data", ["1", "2", "3", BIG]), ("#spark", []),
    ("", ["1", "2", "3", "4", BIG]),
])
def test_hashtag_filter(tweets, kw, expected):
    assert ids(filter_hashtag(tweets, kw)) == expected


def test_locations_quirk(tweets):
    assert ids(M.locations(tweets)) == ["1", "4"]
    assert ids(M.locations(tweets, keep_equator=True)) == ["1", "3", "4"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trends(tweets):
    assert rows(M.tweetstrend(tweets, None, "hour")) == [
        (D(2024, 1, 6, 23), 2), (D(2024, 1, 7, 0), 1), (D(2024, 1, 7, 9), 1), (D(2024, 1, 8, 17), 1)]
    assert rows(M.tweetstrend(tweets, None, "day")) == [
        (D(2024, 1, 6), 2), (D(2024, 1, 7), 2), (D(2024, 1, 8), 1)]
    assert rows(M.tweetstrend(tweets, None, "week")) == [(D(2023, 12, 31), 2), (D(2024, 1, 7), 3)]
    assert rows(M.hashtagstrend(tweets, "spark", "day")) == [(D(2024, 1, 6), 1), (D(2024, 1, 7), 1)]
    assert rows(M.tweetstrend(tweets, None, None)) == rows(M.tweetstrend(tweets, None, "hour"))


def test_null_time_is_its_own_bucket(spark, tweets):
    with_null = tweets.unionByName(tweets.limit(1).withColumn("_id", F.lit("x"))
                                   .withColumn("createdAtUTC", F.lit(None).cast("timestamp")))
    first = M.tweetstrend(with_null, None, "day").first()
    assert first["time"] is None and first["count"] == 1


def test_unknown_unit_is_refused():
    with pytest.raises(ValueError):
        resolve_unit("fortnight")
    with pytest.raises(ValueError):
        resolve_unit("HOUR")


def test_by_country(tweets):
    assert sorted(rows(M.tweetsbycountry(tweets))) == [("Uganda", 1), ("United Kingdom", 2)]
    assert sorted(rows(M.hashtagsbycountry(tweets))) == [("Uganda", 1), ("United Kingdom", 2)]
    assert sorted(rows(M.hashtagsbycountry(tweets, "spark"))) == [("Uganda", 1), ("United Kingdom", 1)]


def test_gauge(spark, tweets):
    labelled = tweets.withColumn("sentiment", F.element_at(
        F.create_map(F.lit("1"), F.lit(1), F.lit("2"), F.lit(1), F.lit("3"), F.lit(-1),
                     F.lit("4"), F.lit(0)), F.col("_id")))
    assert rows(M.sentiment_gauge(labelled)) == [(1, 1, 2)]
    assert rows(M.sentiment_gauge(labelled, "no such words")) == [(0, 0, 0)]


def test_registry(tweets):
    assert set(M.METRICS) == {"sentiment", "locations", "tweetstrend", "hashtagstrend",
                              "tweetsbycountry", "hashtagsbycountry"}
    assert rows(M.run_metric("tweetstrend", tweets, None, "day")) == rows(M.tweetstrend(tweets, None, "day"))
    with pytest.raises(M.UnknownMetric):
        M.run_metric("Sentiment", tweets)


def test_hashtag_metrics_equal_text_metrics_without_keyword(tweets):
    assert rows(M.hashtagstrend(tweets, "", "hour")) == rows(M.tweetstrend(tweets, "", "hour"))
    assert sorted(rows(M.hashtagsbycountry(tweets, None))) == sorted(rows(M.tweetsbycountry(tweets, None)))


def test_trend_counts_sum_to_matches(tweets):
    for unit in ("minute", "hour", "day", "week", "month", "quarter", "year"):
        assert sum(r["count"] for r in M.tweetstrend(tweets, "spark", unit).collect()) == 3


def test_dashboard_panels_hold_each_metric(tweets):
    dash = M.dashboard(tweets, "spark")
    by_panel = {}
    for r in dash.collect():
        by_panel.setdefault(r["panel"], []).append(r)
    assert set(by_panel) == set(M.PANELS)
    assert sorted(r["_id"] for r in by_panel["locations"]) == ids(M.locations(tweets, "spark"))
    assert [(r["time"], r["count"]) for r in by_panel["hashtags_day"]] == rows(M.hashtagstrend(tweets, "spark", "day"))
    assert len(by_panel["gauge"]) == 1
