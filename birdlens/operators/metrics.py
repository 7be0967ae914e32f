"""The dashboard metrics.

Six named metrics form the query API (``sentiment``, ``locations``,
``tweetstrend``, ``hashtagstrend``, ``tweetsbycountry``,
``hashtagsbycountry``); callers choose one by name through :data:`METRICS`
and pass a keyword and, for trends, a time unit.  The gauge, the sentiment
breakdowns and the eight-panel dashboard build on them.

Hashtag metrics count *tweets* whose tags match, not tags: a tweet counts once
however many of its tags match, and with no keyword they equal the text
metrics, tagless tweets included.

Each metric is a filter followed by at most one grouped count, which Spark
runs as a partial aggregation, one shuffle of small partial counts, and a
final aggregation: hot groups (a country with a tenth of all tweets, a burst
hour) are combined map-side and never gather into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdlens.functions.timebucket import resolve_unit, time_bucket
from birdlens.operators.filters import (filter_geotagged, filter_has_country, filter_hashtag,
                                        filter_keyword)

LABELS = {"negative": -1, "neutral": 0, "positive": 1}


# Aggregations over already-filtered tweets.

def order_by_time(trend: DataFrame) -> DataFrame:
    """Trend rows ascending by bucket (a null bucket first)."""
    return trend.orderBy(F.col("time").asc_nulls_first())


def count_by_time(tweets: DataFrame, unit: str | None = None) -> DataFrame:
    """``time, count`` per non-empty ``unit`` bucket of ``createdAtUTC``."""
    bucket = time_bucket(F.col("createdAtUTC"), resolve_unit(unit)).alias("time")
    return order_by_time(tweets.groupBy(bucket).agg(F.count(F.lit(1)).alias("count")))


def count_by_country(tweets: DataFrame) -> DataFrame:
    """``country, count``; the empty country is dropped, a null one is its own group."""
    return (filter_has_country(tweets).groupBy("country")
            .agg(F.count(F.lit(1)).alias("count")))


def label_counts() -> list:
    """``negative, neutral, positive`` counters; null (unscored) is not counted."""
    return [F.count_if(F.col("sentiment") == F.lit(v)).alias(n) for n, v in LABELS.items()]


def gauge_counts(tweets: DataFrame) -> DataFrame:
    """Exactly one row of label counts, zeros when nothing matches."""
    return tweets.agg(*label_counts())


def sentiment_counts_by(tweets: DataFrame, *keys) -> DataFrame:
    """Label counts per group, for groups with at least one scored tweet."""
    return tweets.where(F.col("sentiment").isNotNull()).groupBy(*keys).agg(*label_counts())


# The metric API over a tweets DataFrame.

def sentiment(tweets: DataFrame, keyword: str | None = None, unit: str | None = None) -> DataFrame:
    """``_id, sentiment`` of every matching tweet, unscored ones included."""
    return filter_keyword(tweets, keyword).select("_id", "sentiment")


def locations(tweets: DataFrame, keyword: str | None = None, unit: str | None = None,
              keep_equator: bool = False) -> DataFrame:
    """``_id, latitude, longitude`` of matching geotagged tweets; equal points stay."""
    return (filter_geotagged(filter_keyword(tweets, keyword), keep_equator)
            .select("_id", "latitude", "longitude"))


def tweetstrend(tweets: DataFrame, keyword: str | None = None, unit: str | None = None) -> DataFrame:
    """Matching tweets per time bucket, ascending; empty buckets are absent."""
    return count_by_time(filter_keyword(tweets, keyword), unit)


def hashtagstrend(tweets: DataFrame, keyword: str | None = None, unit: str | None = None) -> DataFrame:
    """Tweets with a matching hashtag per time bucket, ascending."""
    return count_by_time(filter_hashtag(tweets, keyword), unit)


def tweetsbycountry(tweets: DataFrame, keyword: str | None = None,
                    unit: str | None = None) -> DataFrame:
    """Matching tweets per country name, unordered."""
    return count_by_country(filter_keyword(tweets, keyword))


def hashtagsbycountry(tweets: DataFrame, keyword: str | None = None,
                      unit: str | None = None) -> DataFrame:
    """Tweets with a matching hashtag per country name, unordered."""
    return count_by_country(filter_hashtag(tweets, keyword))


def sentiment_gauge(tweets: DataFrame, keyword: str | None = None) -> DataFrame:
    """One row: numbers of matching tweets labelled -1, 0 and 1."""
    return gauge_counts(filter_keyword(tweets, keyword))


def sentiment_trend(tweets: DataFrame, keyword: str | None = None, unit: str = "day") -> DataFrame:
    """Label counts of matching tweets per time bucket."""
    bucket = time_bucket(F.col("createdAtUTC"), resolve_unit(unit)).alias("time")
    return order_by_time(sentiment_counts_by(filter_keyword(tweets, keyword), bucket))


def sentiment_by_country(tweets: DataFrame, keyword: str | None = None) -> DataFrame:
    """Label counts of matching tweets per country name."""
    return sentiment_counts_by(filter_has_country(filter_keyword(tweets, keyword)), "country")


MetricFn = Callable[..., DataFrame]

# The query API: metric name -> function(tweets, keyword, unit).
METRICS: dict[str, MetricFn] = {
    "sentiment": sentiment,
    "locations": locations,
    "tweetstrend": tweetstrend,
    "hashtagstrend": hashtagstrend,
    "tweetsbycountry": tweetsbycountry,
    "hashtagsbycountry": hashtagsbycountry,
}

TREND_METRICS = ("tweetstrend", "hashtagstrend")
COUNTRY_METRICS = ("tweetsbycountry", "hashtagsbycountry")
TAG_METRICS = ("hashtagstrend", "hashtagsbycountry")


class UnknownMetric(KeyError):
    """Raised for a metric name outside :data:`METRICS` (names are case-sensitive)."""


def run_metric(name: str, tweets: DataFrame, keyword: str | None = None,
               unit: str | None = None) -> DataFrame:
    """Run metric ``name`` over ``tweets``."""
    fn = METRICS.get(name)
    if fn is None:
        raise UnknownMetric(name)
    return fn(tweets, keyword, unit)


PANELS = ("locations", "tweets_hour", "tweets_day", "hashtags_hour", "hashtags_day", "gauge",
          "tweets_country", "hashtags_country")
PANEL_TYPES = [("_id", "string"), ("latitude", "double"), ("longitude", "double"),
               ("time", "timestamp"), ("country", "string"), ("count", "bigint"),
               ("negative", "bigint"), ("neutral", "bigint"), ("positive", "bigint")]


def panels(text_hits: DataFrame, tag_hits: DataFrame) -> DataFrame:
    """The eight dashboard panels as one table with a ``panel`` column.

    ``text_hits`` are the tweets matching the keyword in their text and
    ``tag_hits`` those matching it in a hashtag; columns a panel lacks are null.
    """
    parts = {
        "locations": filter_geotagged(text_hits).select("_id", "latitude", "longitude"),
        "tweets_hour": count_by_time(text_hits, "hour"),
        "tweets_day": count_by_time(text_hits, "day"),
        "hashtags_hour": count_by_time(tag_hits, "hour"),
        "hashtags_day": count_by_time(tag_hits, "day"),
        "gauge": gauge_counts(text_hits),
        "tweets_country": count_by_country(text_hits),
        "hashtags_country": count_by_country(tag_hits),
    }
    out = None
    for name, df in parts.items():
        df = df.select(F.lit(name).alias("panel"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in PANEL_TYPES])
        out = df if out is None else out.unionByName(df)
    return out


def dashboard(tweets: DataFrame, keyword: str | None = None) -> DataFrame:
    """The eight panel datasets for one keyword over ``tweets`` (persist it first when
    it is expensive to compute: every panel reads it)."""
    return panels(filter_keyword(tweets, keyword), filter_hashtag(tweets, keyword))
