"""Jobs that summarise the tweet store, keep it up to date and compare it with its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.functions.parse import valid_tweets
from birdlens.operators.dedupe import order_rank
from birdlens.operators.summaries import map_tiles, related_hashtags, trending_hashtags
from birdlens.operators.tweets import LINE_ORDER, RECORD_ORDER, parse_lines, parse_records, spread
from birdlens.plans.ingest import FIELDS_SQL, LINE_CHECKS_SQL, RECORD_CHECKS_SQL, TOPIC_TWEETS_SQL, records
from birdlens.plans.store_metrics import CURRENT_STORE_SQL, current_store, store_and_patches
from birdlens.schemas import STORED_COLUMNS, TWEET_COLUMNS
from birdlens.session import new_work_dir
from birdlens.sources.tables import read_table


def daily_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """The ten most used hashtags of each day, worldwide and per country."""
    # Patches change neither hashtags, times nor countries, so the stored tweets suffice.
    return trending_hashtags(store_and_patches(spark, base)[0])


def hashtag_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For each hashtag the ten that are most often used with it, as further keywords to try."""
    # Patches don't change hashtags, so the stored tweets suffice.
    return related_hashtags(store_and_patches(spark, base)[0])


def tile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Geotagged tweets per map tile at every zoom level."""
    # Patches don't move tweets, and tweets known only to a patch have no place.
    return map_tiles(store_and_patches(spark, base)[0])


def refresh_retweet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current tweets with the retweet count of their latest delivery by the topic.

    The new counts are written as patches (``_id, retweetCount``) of their own; stored tweets
    and sentiment patches stay as they are.  Running it again gives the same patches.
    """
    delivered = valid_tweets(parse_records(records(spark, base)))
    latest = delivered.groupBy("_id").agg(
        F.max_by("retweetCount", F.struct(*RECORD_ORDER)).alias("latestCount"))
    store, patches = store_and_patches(spark, base)
    known = store.select("_id").unionByName(patches.select("_id"))
    path = f"{new_work_dir(spark, 'retweet-counts')}/patches"
    latest.join(known, "_id", "left_semi").write.parquet(path)
    refreshed = current_store(spark, base).join(spark.read.parquet(path), "_id", "left")
    return refreshed.withColumn("retweetCount", F.coalesce("latestCount", "retweetCount")) \
        .select(*STORED_COLUMNS)


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which of archive, topic and store hold each tweet, and the columns that changed on the way.

    ``changed`` compares the stored tweet with the one the topic delivered first or, if the topic
    lacks it, the archive; it is null when either side is missing.
    """
    row = F.struct(*TWEET_COLUMNS[1:]).alias("sent")
    topic = valid_tweets(parse_records(records(spark, base))).select("_id", row, *RECORD_ORDER)
    lines = valid_tweets(parse_lines(spread(read_table(spark, base, "tweet_lines"))))
    sent = (topic.withColumn("in_files", F.lit(False))
            .unionByName(lines.select("_id", row, *LINE_ORDER, F.lit(True).alias("in_files")),
                         allowMissingColumns=True))
    # false sorts before true, so a tweet that both delivered is the topic's
    delivered = sent.groupBy("_id").agg(
        F.min_by("sent", order_rank(["in_files", *RECORD_ORDER, *LINE_ORDER])).alias("sent"),
        F.bool_or("in_files").alias("in_files"), F.bool_or(~F.col("in_files")).alias("in_topic"))
    stored = read_table(spark, base, "tweet_store").select(
        "_id", F.struct(*TWEET_COLUMNS[1:]).alias("stored"))
    both = delivered.join(stored, "_id", "full")
    differing = [F.when(~F.col("sent")[c].eqNullSafe(F.col("stored")[c]), F.lit(c))
                 for c in sorted(TWEET_COLUMNS[1:], key=str.lower)]
    found_in_both = F.col("sent").isNotNull() & F.col("stored").isNotNull()
    return both.select(
        "_id", F.coalesce("in_files", F.lit(False)).alias("in_files"),
        F.coalesce("in_topic", F.lit(False)).alias("in_topic"),
        F.col("stored").isNotNull().alias("in_store"),
        F.when(found_in_both, F.array_compact(F.array(*differing))).alias("changed"))


# Reference SQL (DuckDB dialect).

TRENDING_HASHTAGS_SQL = """
WITH used AS (
  SELECT DISTINCT _id, date_trunc('day', timezone('UTC', createdAtUTC)) AS time, nullif(country, '') AS country,
         lower(tag) AS hashtag
  FROM (SELECT _id, createdAtUTC, country, unnest(hashTags) AS tag FROM tweet_store)
  WHERE tag IS NOT NULL AND createdAtUTC IS NOT NULL),
counted AS (
  SELECT time, country, hashtag, count(*) AS count FROM used WHERE country IS NOT NULL GROUP BY ALL
  UNION ALL SELECT time, NULL, hashtag, count(*) FROM used GROUP BY ALL)
SELECT time, country, hashtag, count, rank() OVER (PARTITION BY time, country ORDER BY count DESC) AS rank
FROM counted QUALIFY rank <= 10
"""

RELATED_HASHTAGS_SQL = """
WITH tweets AS (SELECT row_number() OVER () AS tweet, hashTags FROM tweet_store),
used AS (SELECT DISTINCT tweet, lower(tag) AS tag FROM (SELECT tweet, unnest(hashTags) AS tag FROM tweets)
         WHERE tag IS NOT NULL),
counts AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
pairs AS (SELECT a.tag AS hashtag, b.tag AS related, count(*) AS tweets
          FROM used a JOIN used b ON a.tweet = b.tweet AND a.tag <> b.tag GROUP BY ALL)
SELECT hashtag, related, tweets, tweets / (x.n + y.n - tweets) AS similarity,
       rank() OVER (PARTITION BY hashtag ORDER BY tweets / (x.n + y.n - tweets) DESC) AS rank
FROM pairs JOIN counts x ON x.tag = hashtag JOIN counts y ON y.tag = related QUALIFY rank <= 10
"""

MAP_TILES_SQL = """
SELECT zoom, CAST(floor(pow(2, zoom) * (longitude + 180) / 360) AS INTEGER) AS x,
       CAST(floor(pow(2, zoom) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2)
            AS INTEGER) AS y, count(*) AS count
FROM tweet_store, range(19) zooms(zoom)
WHERE latitude <> 0 AND latitude BETWEEN -85.05 AND 85.05 AND longitude >= -180 AND longitude < 180
GROUP BY ALL
"""

REFRESHED_COUNTS_SQL = f"""
SELECT c._id, c.fullText, c.createdAtUTC, c.hashTags, c.latitude, c.longitude, c.country, c.countryCode,
       c.placeType, c.placeName, coalesce(r.retweetCount, c.retweetCount) AS retweetCount, c.sentiment
FROM ({CURRENT_STORE_SQL}) c LEFT JOIN (
  SELECT {FIELDS_SQL} FROM ({RECORD_CHECKS_SQL}) v WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(s, '$.id_str')
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1) r
ON c._id = r._id
"""

_CHANGED = ", ".join(
    f"CASE WHEN d.{c} IS DISTINCT FROM {f'timezone($$UTC$$, s.{c})' if c == 'createdAtUTC' else f's.{c}'} "
    f"THEN '{c}' END" for c in sorted(TWEET_COLUMNS[1:], key=str.lower))
DELIVERED_SQL = f"""
WITH topic AS ({TOPIC_TWEETS_SQL}),
files AS (SELECT {FIELDS_SQL} FROM ({LINE_CHECKS_SQL}) v WHERE reason IS NULL
          QUALIFY row_number() OVER (PARTITION BY json_extract_string(s, '$.id_str') ORDER BY path, line_no) = 1),
delivered AS (SELECT * FROM topic UNION ALL SELECT * FROM files WHERE _id NOT IN (SELECT _id FROM topic))
"""
DELIVERY_AUDIT_SQL = f"""{DELIVERED_SQL}
SELECT coalesce(d._id, s._id) AS _id, coalesce(d._id, s._id) IN (SELECT _id FROM files) AS in_files,
       coalesce(d._id, s._id) IN (SELECT _id FROM topic) AS in_topic, s._id IS NOT NULL AS in_store,
       CASE WHEN d._id IS NOT NULL AND s._id IS NOT NULL
            THEN list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed
FROM delivered d FULL OUTER JOIN tweet_store s ON d._id = s._id
"""

SQL = {
    "trending_hashtags": TRENDING_HASHTAGS_SQL,
    "related_hashtags": RELATED_HASHTAGS_SQL,
    "map_tiles": MAP_TILES_SQL,
    "refresh_retweet_counts": REFRESHED_COUNTS_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
}
