"""Metric jobs over the current tweet store (``tweet_store`` + ``sentiment_patches``).

Every job reads the store and the patch log, merges them on ``_id`` and runs a
metric.  The keyword test runs on each side *before* the merge (see
:mod:`birdlens.operators.current`), so the one shuffle of the store carries
only the columns the metric needs plus a boolean, never the tweet text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.functions.keywords import normalize_keyword, tags_match, text_matches
from birdlens.operators import metrics as M
from birdlens.operators.current import current_tweets, merge_patches
from birdlens.operators.filters import filter_geotagged, filter_unscored
from birdlens.session import shared_dir, use_utc
from birdlens.sources.tables import read_table

TEXT_HIT = "text_hit"
TAG_HIT = "tag_hit"


def store_and_patches(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, base, "tweet_store"), read_table(spark, base, "sentiment_patches")


def current_view(spark: SparkSession, base: str, columns: Sequence[str],
                 text_keyword: str | None = None, tag_keyword: str | None = None) -> DataFrame:
    """Current tweets with ``columns`` and, when keywords are given, the flags
    ``text_hit`` (text keyword) and ``tag_hit`` (hashtag keyword)."""
    store, patches = store_and_patches(spark, base)
    text_flags, store_flags = {}, {}
    if normalize_keyword(text_keyword) is not None:
        text_flags[TEXT_HIT] = lambda text: text_matches(text, text_keyword)
    if normalize_keyword(tag_keyword) is not None:
        store_flags[TAG_HIT] = tags_match(F.col("hashTags"), tag_keyword)
    return current_tweets(store, patches, columns, text_flags, store_flags)


def _hits(df: DataFrame, flag: str) -> DataFrame:
    if flag in df.columns:
        return df.where(F.coalesce(F.col(flag), F.lit(False))).drop(flag)
    return df


def text_hits(spark: SparkSession, base: str, columns: Sequence[str], keyword: str | None) -> DataFrame:
    """Current tweets (with ``columns``) whose text matches ``keyword``."""
    return _hits(current_view(spark, base, columns, text_keyword=keyword), TEXT_HIT)


def tag_hits(spark: SparkSession, base: str, columns: Sequence[str], keyword: str | None) -> DataFrame:
    """Current tweets (with ``columns``) with a hashtag matching ``keyword``."""
    return _hits(current_view(spark, base, columns, tag_keyword=keyword), TAG_HIT)


def current_store(spark: SparkSession, base: str) -> DataFrame:
    """The current store: latest patch per id applied, unknown ids inserted."""
    return merge_patches(*store_and_patches(spark, base))


def text_sentiment(spark: SparkSession, base: str, keyword: str | None = "love") -> DataFrame:
    """Sentiment label of each current tweet whose text matches ``keyword``."""
    return text_hits(spark, base, ["_id", "sentiment"], keyword).select("_id", "sentiment")


def map_points(spark: SparkSession, base: str, keyword: str | None = "",
               keep_equator: bool = False) -> DataFrame:
    """Map coordinates of matching geotagged current tweets."""
    hits = text_hits(spark, base, ["_id", "latitude", "longitude"], keyword)
    return filter_geotagged(hits, keep_equator).select("_id", "latitude", "longitude")


def map_points_keep_equator(spark: SparkSession, base: str, keyword: str | None = "spark") -> DataFrame:
    """Map coordinates of matching current tweets, dropping only the (0, 0) sentinel."""
    return map_points(spark, base, keyword, keep_equator=True)


def text_trend(spark: SparkSession, base: str, keyword: str | None = "orbitfest",
               unit: str | None = "hour") -> DataFrame:
    """Current tweets whose text matches ``keyword``, counted per ``unit`` bucket."""
    return M.count_by_time(text_hits(spark, base, ["createdAtUTC"], keyword), unit)


def text_trend_day(spark: SparkSession, base: str, keyword: str | None = "love|hate") -> DataFrame:
    return text_trend(spark, base, keyword, "day")


def text_trend_week(spark: SparkSession, base: str, keyword: str | None = "delay") -> DataFrame:
    return text_trend(spark, base, keyword, "week")


def text_trend_minute(spark: SparkSession, base: str, keyword: str | None = "orbitfest") -> DataFrame:
    return text_trend(spark, base, keyword, "minute")


def text_trend_month(spark: SparkSession, base: str, keyword: str | None = "   ") -> DataFrame:
    return text_trend(spark, base, keyword, "month")


def tag_trend(spark: SparkSession, base: str, keyword: str | None = "orbitfest",
              unit: str | None = "hour") -> DataFrame:
    """Current tweets with a hashtag matching ``keyword``, counted per ``unit`` bucket."""
    return M.count_by_time(tag_hits(spark, base, ["createdAtUTC"], keyword), unit)


def tag_trend_day(spark: SparkSession, base: str, keyword: str | None = "spark|data") -> DataFrame:
    return tag_trend(spark, base, keyword, "day")


def text_by_country(spark: SparkSession, base: str, keyword: str | None = "spark") -> DataFrame:
    """Current tweets whose text matches ``keyword``, per country name."""
    return M.count_by_country(text_hits(spark, base, ["country"], keyword))


def tag_by_country(spark: SparkSession, base: str, keyword: str | None = "OrbitFest") -> DataFrame:
    """Current tweets with a hashtag matching ``keyword``, per country name."""
    return M.count_by_country(tag_hits(spark, base, ["country"], keyword))


def gauge(spark: SparkSession, base: str, keyword: str | None = "love|hate") -> DataFrame:
    """One row of negative / neutral / positive counts among matching current tweets."""
    return M.gauge_counts(text_hits(spark, base, ["sentiment"], keyword))


def text_search(spark: SparkSession, base: str, keyword: str | None = "terrible|awful") -> DataFrame:
    """Full current tweets whose text matches ``keyword``."""
    from birdlens.schemas import STORED_COLUMNS
    return text_hits(spark, base, STORED_COLUMNS, keyword)


def tag_search(spark: SparkSession, base: str, keyword: str | None = "café") -> DataFrame:
    """Full current tweets with a hashtag matching ``keyword``."""
    from birdlens.schemas import STORED_COLUMNS
    return tag_hits(spark, base, STORED_COLUMNS, keyword)


def unscored_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Current tweets waiting for a label, including those a patch reset to null."""
    cur = current_view(spark, base, ["_id", "fullText", "sentiment"])
    return filter_unscored(cur).select("_id", "fullText")


def daily_sentiment(spark: SparkSession, base: str, keyword: str | None = "orbitfest") -> DataFrame:
    """Per UTC day, label counts of matching scored current tweets."""
    hits = text_hits(spark, base, ["createdAtUTC", "sentiment"], keyword)
    bucket = F.date_trunc("day", F.col("createdAtUTC")).alias("time")
    return M.order_by_time(M.sentiment_counts_by(hits, bucket))


def country_sentiment(spark: SparkSession, base: str, keyword: str | None = "") -> DataFrame:
    """Per country name, label counts of matching scored current tweets."""
    from birdlens.operators.filters import filter_has_country
    hits = text_hits(spark, base, ["country", "sentiment"], keyword)
    return M.sentiment_counts_by(filter_has_country(hits), "country")


def export_country_json(spark: SparkSession, base: str, keyword: str | None = "spark") -> DataFrame:
    """The by-country metric written as a JSON-lines folder and read back, one object per row."""
    from birdlens.session import new_work_dir
    from birdlens.sources.export import export_json, read_json_lines
    path = f"{new_work_dir(spark, 'export-json')}/tweetsbycountry"
    export_json(text_by_country(spark, base, keyword), path)
    return read_json_lines(spark, path)


def dashboard(spark: SparkSession, base: str, keyword: str | None = "orbitfest") -> DataFrame:
    """The eight dashboard panels for one keyword, from one snapshot of the store.

    The snapshot holds only what the panels need (ids, coordinates, time,
    country, label and the two keyword flags) for tweets that match, is checkpointed once, and feeds
    all eight panels, so the store and patch log are read and merged once.
    """
    snap = current_view(spark, base,
                        ["_id", "latitude", "longitude", "createdAtUTC", "country", "sentiment"],
                        text_keyword=keyword, tag_keyword=keyword)
    for flag in (TEXT_HIT, TAG_HIT):
        if flag not in snap.columns:
            snap = snap.withColumn(flag, F.lit(True))
    # A reliable checkpoint in the shared dir: the panels read one written
    # snapshot, and a lost executor does not re-run the merge.
    shared_dir(spark)
    snap = snap.where(F.col(TEXT_HIT) | F.col(TAG_HIT)).checkpoint(eager=True)
    text = snap.where(F.coalesce(F.col(TEXT_HIT), F.lit(False)))
    tags = snap.where(F.coalesce(F.col(TAG_HIT), F.lit(False)))
    return M.panels(text, tags)


# Reference SQL (DuckDB dialect) over the tables registered under their names.

CURRENT_STORE_SQL = """
WITH latest AS (
  SELECT _id, fullText, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY batch_id DESC) AS rn
    FROM sentiment_patches) WHERE rn = 1
)
SELECT coalesce(s._id, p._id) AS _id,
       CASE WHEN p._id IS NOT NULL THEN p.fullText ELSE s.fullText END AS fullText,
       timezone('UTC', s.createdAtUTC) AS createdAtUTC, s.hashTags, s.latitude, s.longitude, s.country, s.countryCode,
       s.placeType, s.placeName, s.retweetCount,
       CASE WHEN p._id IS NOT NULL THEN p.sentiment ELSE s.sentiment END AS sentiment
FROM tweet_store s FULL OUTER JOIN latest p ON s._id = p._id
"""


def _text_where(keyword: str) -> str:
    return f"coalesce(regexp_matches(fullText, '{keyword}', 'i'), false)"


def _tags_where(keyword: str) -> str:
    return (f"coalesce(len(list_filter(hashTags, lambda x: "
            f"regexp_matches(x, '^{keyword}$', 'i'))) > 0, false)")


def _bucket(unit: str) -> str:
    ts = "createdAtUTC"  # already a UTC wall-clock timestamp in the current-store SQL
    if unit == "week":
        return f"date_trunc('week', {ts} + INTERVAL 1 DAY) - INTERVAL 1 DAY"
    return f"date_trunc('{unit}', {ts})"


def _trend_sql(where: str, unit: str) -> str:
    return (f"SELECT {_bucket(unit)} AS time, count(*) AS count FROM ({CURRENT_STORE_SQL}) c "
            f"WHERE {where} GROUP BY 1 ORDER BY 1 NULLS FIRST")


def _country_sql(where: str) -> str:
    return (f"SELECT country, count(*) AS count FROM ({CURRENT_STORE_SQL}) c "
            f"WHERE {where} AND country IS DISTINCT FROM '' GROUP BY 1")


_LABELS = ("CAST(count_if(sentiment = -1) AS BIGINT) AS negative, "
           "CAST(count_if(sentiment = 0) AS BIGINT) AS neutral, "
           "CAST(count_if(sentiment = 1) AS BIGINT) AS positive")

TEXT_SENTIMENT_SQL = f"SELECT _id, sentiment FROM ({CURRENT_STORE_SQL}) c WHERE {_text_where('love')}"
MAP_POINTS_SQL = (f"SELECT _id, latitude, longitude FROM ({CURRENT_STORE_SQL}) c "
                  "WHERE latitude IS DISTINCT FROM 0")
MAP_POINTS_KEEP_EQUATOR_SQL = (
    f"SELECT _id, latitude, longitude FROM ({CURRENT_STORE_SQL}) c WHERE {_text_where('spark')} "
    "AND NOT (latitude IS NOT DISTINCT FROM 0 AND longitude IS NOT DISTINCT FROM 0)")
TEXT_TREND_SQL = _trend_sql(_text_where("orbitfest"), "hour")
TEXT_TREND_DAY_SQL = _trend_sql(_text_where("love|hate"), "day")
TEXT_TREND_WEEK_SQL = _trend_sql(_text_where("delay"), "week")
TEXT_TREND_MINUTE_SQL = _trend_sql(_text_where("orbitfest"), "minute")
TEXT_TREND_MONTH_SQL = _trend_sql("true", "month")
TAG_TREND_SQL = _trend_sql(_tags_where("orbitfest"), "hour")
TAG_TREND_DAY_SQL = _trend_sql(_tags_where("spark|data"), "day")
TEXT_BY_COUNTRY_SQL = _country_sql(_text_where("spark"))
TAG_BY_COUNTRY_SQL = _country_sql(_tags_where("OrbitFest"))
GAUGE_SQL = (f"SELECT CAST(count_if(sentiment = -1) AS BIGINT) AS negative, "
             f"CAST(count_if(sentiment = 0) AS BIGINT) AS neutral, "
             f"CAST(count_if(sentiment = 1) AS BIGINT) AS positive "
             f"FROM ({CURRENT_STORE_SQL}) c WHERE {_text_where('love|hate')}")
TEXT_SEARCH_SQL = f"SELECT * FROM ({CURRENT_STORE_SQL}) c WHERE {_text_where('terrible|awful')}"
TAG_SEARCH_SQL = f"SELECT * FROM ({CURRENT_STORE_SQL}) c WHERE {_tags_where('café')}"
UNSCORED_BACKLOG_SQL = f"SELECT _id, fullText FROM ({CURRENT_STORE_SQL}) c WHERE sentiment IS NULL"
DAILY_SENTIMENT_SQL = (f"SELECT {_bucket('day')} AS time, {_LABELS} FROM ({CURRENT_STORE_SQL}) c "
                       f"WHERE {_text_where('orbitfest')} AND sentiment IS NOT NULL "
                       "GROUP BY 1 ORDER BY 1 NULLS FIRST")
COUNTRY_SENTIMENT_SQL = (f"SELECT country, {_LABELS} FROM ({CURRENT_STORE_SQL}) c "
                         "WHERE sentiment IS NOT NULL AND country IS DISTINCT FROM '' GROUP BY 1")


def _dashboard_sql(keyword: str) -> str:
    t, g = _text_where(keyword), _tags_where(keyword)
    cols = "_id, latitude, longitude, time, country, count, negative, neutral, positive"
    null = {"_id": "CAST(NULL AS VARCHAR)", "latitude": "CAST(NULL AS DOUBLE)",
            "longitude": "CAST(NULL AS DOUBLE)", "time": "CAST(NULL AS TIMESTAMP)",
            "country": "CAST(NULL AS VARCHAR)", "count": "CAST(NULL AS BIGINT)",
            "negative": "CAST(NULL AS BIGINT)", "neutral": "CAST(NULL AS BIGINT)",
            "positive": "CAST(NULL AS BIGINT)"}

    def panel(name: str, body: str, have: list[str]) -> str:
        sel = ", ".join(c if c in have else f"{null[c]} AS {c}" for c in cols.split(", "))
        return f"SELECT '{name}' AS panel, {sel} FROM ({body}) x"

    cur = f"({CURRENT_STORE_SQL}) c"
    parts = [
        panel("locations", f"SELECT _id, latitude, longitude FROM {cur} WHERE {t} "
                           "AND latitude IS DISTINCT FROM 0", ["_id", "latitude", "longitude"]),
        panel("tweets_hour", _trend_sql(t, "hour"), ["time", "count"]),
        panel("tweets_day", _trend_sql(t, "day"), ["time", "count"]),
        panel("hashtags_hour", _trend_sql(g, "hour"), ["time", "count"]),
        panel("hashtags_day", _trend_sql(g, "day"), ["time", "count"]),
        panel("gauge", f"SELECT {_LABELS} FROM {cur} WHERE {t}", ["negative", "neutral", "positive"]),
        panel("tweets_country", _country_sql(t), ["country", "count"]),
        panel("hashtags_country", _country_sql(g), ["country", "count"]),
    ]
    return "\nUNION ALL\n".join(parts)


DASHBOARD_SQL = _dashboard_sql("orbitfest")

SQL = {
    "merge_patches": CURRENT_STORE_SQL,
    "metric_sentiment": TEXT_SENTIMENT_SQL,
    "metric_locations": MAP_POINTS_SQL,
    "metric_locations_keep_equator": MAP_POINTS_KEEP_EQUATOR_SQL,
    "metric_tweets_trend": TEXT_TREND_SQL,
    "metric_tweets_trend_day": TEXT_TREND_DAY_SQL,
    "metric_tweets_trend_week": TEXT_TREND_WEEK_SQL,
    "metric_tweets_trend_minute": TEXT_TREND_MINUTE_SQL,
    "metric_tweets_trend_month": TEXT_TREND_MONTH_SQL,
    "metric_hashtags_trend": TAG_TREND_SQL,
    "metric_hashtags_trend_day": TAG_TREND_DAY_SQL,
    "metric_tweets_by_country": TEXT_BY_COUNTRY_SQL,
    "metric_hashtags_by_country": TAG_BY_COUNTRY_SQL,
    "metric_sentiment_gauge": GAUGE_SQL,
    "keyword_search": TEXT_SEARCH_SQL,
    "hashtag_search": TAG_SEARCH_SQL,
    "unscored_backlog": UNSCORED_BACKLOG_SQL,
    "sentiment_trend": DAILY_SENTIMENT_SQL,
    "sentiment_by_country": COUNTRY_SENTIMENT_SQL,
    "dashboard_panels": DASHBOARD_SQL,
}
