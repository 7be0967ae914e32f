"""Row filters of the metric API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdlens.functions.keywords import normalize_keyword, tags_match, text_matches


def filter_keyword(tweets: DataFrame, keyword: str | None, column: str = "fullText") -> DataFrame:
    """Tweets whose text matches the keyword (unanchored, case folded); all with no keyword."""
    if normalize_keyword(keyword) is None:
        return tweets
    return tweets.where(text_matches(F.col(column), keyword))


def filter_hashtag(tweets: DataFrame, keyword: str | None, column: str = "hashTags") -> DataFrame:
    """Tweets with a hashtag matching ``^keyword$`` (case folded); all with no keyword."""
    if normalize_keyword(keyword) is None:
        return tweets
    return tweets.where(tags_match(F.col(column), keyword))


def filter_geotagged(tweets: DataFrame, keep_equator: bool = False) -> DataFrame:
    """Tweets on the map.

    By default a tweet is dropped when its latitude equals 0 (longitude is not
    tested, so (0, 32.5) is dropped and (51.5, 0) kept); a null latitude is
    kept.  ``keep_equator=True`` drops only the (0, 0) "no geo" sentinel.
    """
    lat_zero = F.col("latitude").eqNullSafe(0.0)
    if keep_equator:
        return tweets.where(~(lat_zero & F.col("longitude").eqNullSafe(0.0)))
    return tweets.where(~lat_zero)


def filter_has_country(tweets: DataFrame) -> DataFrame:
    """Drop tweets whose country is the empty "no place" sentinel; null is kept."""
    return tweets.where(~F.col("country").eqNullSafe(""))


def filter_unscored(tweets: DataFrame) -> DataFrame:
    """Tweets still waiting for a sentiment label."""
    return tweets.where(F.col("sentiment").isNull())
