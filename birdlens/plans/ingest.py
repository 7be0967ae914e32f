"""Jobs over the raw tweet topic (``tweet_records``) and line archives (``tweet_lines``).

Stream jobs run with an ``availableNow`` trigger in a fresh folder under the
session's shared checkpoint dir and return what they wrote, read back as a
batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.functions.keywords import text_matches
from birdlens.functions.parse import valid_tweets
from birdlens.operators import bloom as B
from birdlens.operators.metrics import count_by_time, order_by_time
from birdlens.operators.tweets import lines_to_rows, parse_records, records_to_tweets, spread
from birdlens.schemas import ENTITY_COLUMNS, PATCH_SCHEMA, STORED_COLUMNS, STORED_SCHEMA, TWEET_COLUMNS
from birdlens.session import new_work_dir, use_utc
from birdlens.sources.store import PATCH_COPY_SCHEMA, create_store, read_copies, scan_tweets, write_batch
from birdlens.sources.tables import read_table, stream_path, table_path
from birdlens.sources.topic import publish_records, read_topic, write_topic
from birdlens.streaming import ingest as I
from birdlens.streaming.live import latest_panels, start_live_dashboard

BACKFILL = {"availableNow": True}


def records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, base, "tweet_records"))


def topic_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Valid topic records, one per tweet id (batch form of the ingest)."""
    return records_to_tweets(records(spark, base))


def run_records_ingest(spark: SparkSession, base: str, name: str, **kw) -> str:
    """Stream the topic into a new store folder; returns the run folder."""
    use_utc(spark)
    work = new_work_dir(spark, name)
    source = read_topic(spark, table_path(base, "tweet_records"))
    I.run_to_end(I.start_ingest(source, f"{work}/store", f"{work}/checkpoint",
                                rejects_path=f"{work}/rejects", trigger=BACKFILL, **kw))
    return work


def ingest_records(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into the tweet store: one row per valid tweet id."""
    work = run_records_ingest(spark, base, "ingest-records")
    return scan_tweets(spark, f"{work}/store")


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record the ingest rejected, with the first broken rule."""
    work = run_records_ingest(spark, base, "ingest-rejects")
    return spark.read.parquet(f"{work}/rejects").select("partition", "offset", "value", "reason")


def ingest_drop_seen(spark: SparkSession, base: str) -> DataFrame:
    """Topic ingest that also drops ids already in ``tweet_store``.

    Each batch asks a filter of the store's ids and confirms every hit against the ids themselves.
    """
    use_utc(spark)
    work = new_work_dir(spark, "ingest-drop-seen")
    source = read_topic(spark, table_path(base, "tweet_records"))
    I.run_to_end(I.start_ingest(source, f"{work}/store", f"{work}/checkpoint",
                                trigger=BACKFILL, known=[table_path(base, "tweet_store")]))
    return scan_tweets(spark, f"{work}/store")


def ingest_within_watermark(spark: SparkSession, base: str, delay: str = "1 hour") -> DataFrame:
    """Topic ingest whose de-duplication state is bounded by an event-time watermark."""
    use_utc(spark)
    work = new_work_dir(spark, "ingest-watermark")
    source = read_topic(spark, table_path(base, "tweet_records"))
    q = I.start_ingest_within_watermark(source, f"{work}/store", f"{work}/checkpoint", delay,
                                        trigger=BACKFILL)
    I.run_to_end([q])
    return spark.read.parquet(f"{work}/store").select(*STORED_COLUMNS)


def run_live_dashboard(spark: SparkSession, base: str, keyword: str, seeded: bool) -> DataFrame:
    """Ingest the topic while a live dashboard runs beside it; returns its last panels.

    ``seeded`` starts from the rows of ``tweet_store`` and takes in ``sentiment_patches``.
    """
    use_utc(spark)
    work = new_work_dir(spark, "live-dashboard")
    create_store(spark, f"{work}/store")
    tweets, patches = read_copies(spark, f"{work}/store"), f"{work}/patches"
    if seeded:
        patches = stream_path(table_path(base, "sentiment_patches"))
        stored = spark.readStream.schema(STORED_SCHEMA).parquet(stream_path(table_path(base, "tweet_store")))
        tweets = tweets.unionByName(stored, allowMissingColumns=True)
    else:
        write_batch(spark.createDataFrame([], PATCH_COPY_SCHEMA), patches, -1)
    live = start_live_dashboard(tweets, spark.readStream.schema(PATCH_SCHEMA).parquet(patches),
                                f"{work}/live", f"{work}/live-checkpoint", keyword,
                                trigger={"processingTime": "2 seconds"})
    try:
        I.run_to_end(I.start_ingest(
            read_topic(spark, table_path(base, "tweet_records")), f"{work}/store", f"{work}/checkpoint",
            trigger=BACKFILL, known=[table_path(base, "tweet_store")] if seeded else None))
        live.processAllAvailable()
    finally:
        live.stop()
    return latest_panels(spark, f"{work}/live")


def live_metrics(spark: SparkSession, base: str, keyword: str = "orbitfest") -> DataFrame:
    """Hourly trend of matching tweets, kept current by a stream beside the ingest."""
    shown = run_live_dashboard(spark, base, keyword, seeded=False)
    return order_by_time(shown.where("panel = 'tweets_hour'").select("time", "count"))


def live_dashboard(spark: SparkSession, base: str, keyword: str = "orbitfest") -> DataFrame:
    """All dashboard panels over the store, its patches and the topic's new tweets, kept current."""
    return run_live_dashboard(spark, base, keyword, seeded=True)


def flagship_hourly_trend(spark: SparkSession, base: str, keyword: str = "orbitfest") -> DataFrame:
    """Distinct valid topic tweets matching ``keyword``, per UTC hour."""
    tweets = records_to_tweets(records(spark, base), columns={
        "hit": text_matches(F.col("fullText"), keyword), "createdAtUTC": F.col("createdAtUTC")})
    return count_by_time(tweets.where("hit"), "hour")


def extract_entities(spark: SparkSession, base: str) -> DataFrame:
    """Mentioned screen names, ticker symbols and link URLs of each topic tweet."""
    return records_to_tweets(records(spark, base), entities=True,
                             columns={c: F.col(c) for c in ENTITY_COLUMNS})


def record_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Valid topic records whose message key is not the tweet id's exact digits."""
    valid = valid_tweets(parse_records(records(spark, base)), with_sentiment=False)
    bad = valid.where(F.col("key_text").isNull() | (F.col("key_text") != F.col("_id")))
    return bad.select("partition", "offset", "key_text", "_id")


def dedupe_report(spark: SparkSession, base: str) -> DataFrame:
    """Per tweet id with several valid records: how many, and how many distinct rows.

    Two grouped counts, both combined map-side: first per (id, flattened row),
    then per id, so even an id repeated in a third of the topic never gathers
    its records into one task.
    """
    valid = valid_tweets(parse_records(records(spark, base)), with_sentiment=False)
    per_row = valid.groupBy(*TWEET_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("_id").agg(F.sum("n").alias("records"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("records") >= 2)


def parse_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every valid archive line as a tweet row, repeats kept."""
    return lines_to_rows(spread(read_table(spark, base, "tweet_lines")))


def publish_lines(spark: SparkSession, base: str) -> DataFrame:
    """Publish every archive line to the topic keyed by its numeric id; returns what was sent.

    The messages go to a topic folder (key and value as bytes, path and line
    number alongside like message headers) and are read back from it.
    """
    use_utc(spark)
    work = new_work_dir(spark, "publish-lines")
    lines = read_table(spark, base, "tweet_lines")
    messages = publish_records(lines, keep=["path", "line_no"])
    write_topic(messages, f"{work}/topic", headers=["path", "line_no"])
    sent = spark.read.parquet(f"{work}/topic")
    return sent.select("path", "line_no", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"))


def seen_filter(spark: SparkSession, base: str) -> DataFrame:
    """The seen-id Bloom filter over every stored tweet id."""
    return B.bloom_build(read_table(spark, base, "tweet_store", ["_id"]))


def probe_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each topic tweet flagged when its id may already be stored."""
    tweets = topic_tweets(spark, base).select("_id")
    return B.bloom_probe(tweets, seen_filter(spark, base))


# Reference SQL (DuckDB dialect): the same validity rules and fields, written
# independently of the Spark parser with DuckDB's JSON functions.

_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _checked(source: str) -> str:
    """``source`` must give columns ``s`` (text or NULL if not UTF-8) plus ids; adds ``reason``."""
    return f"""
SELECT *,
  CASE
    WHEN s IS NULL THEN 'not_utf8'
    WHEN NOT json_valid(s) OR json_type(s) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(s, '$.id_str') IS DISTINCT FROM 'VARCHAR' THEN 'id_str'
    WHEN json_type(s, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'text'
    WHEN json_type(s, '$.retweet_count') NOT IN {_NUMERIC}
      OR json_type(s, '$.retweet_count') IS NULL THEN 'retweet_count'
    WHEN json_type(s, '$.place') IS NULL THEN 'place'
    WHEN json_type(s, '$.place') <> 'NULL' AND json_type(s, '$.place.country') IS NULL THEN 'place_country'
    WHEN json_type(s, '$.geo') IS NULL THEN 'geo'
    WHEN json_type(s, '$.geo') <> 'NULL' AND NOT (
           coalesce(json_type(s, '$.geo.coordinates[0]') IN {_NUMERIC}, false)
       AND coalesce(json_type(s, '$.geo.coordinates[1]') IN {_NUMERIC}, false)) THEN 'geo_coordinates'
    WHEN json_type(s, '$.created_at') IS DISTINCT FROM 'VARCHAR'
      OR NOT regexp_full_match(json_extract_string(s, '$.created_at'),
           '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
      OR try_strptime(json_extract_string(s, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') IS NULL
      OR strftime(try_strptime(substr(json_extract_string(s, '$.created_at'), 5, 6) || ' '
                               || substr(json_extract_string(s, '$.created_at'), 27, 4), '%b %d %Y'), '%a')
         IS DISTINCT FROM substr(json_extract_string(s, '$.created_at'), 1, 3)
      THEN 'created_at'
    WHEN NOT (coalesce(json_type(s, '$.entities.hashtags') = 'ARRAY', false)
          AND coalesce(json_type(s, '$.entities.user_mentions') = 'ARRAY', false)
          AND coalesce(json_type(s, '$.entities.symbols') = 'ARRAY', false)
          AND coalesce(json_type(s, '$.entities.urls') = 'ARRAY', false)) THEN 'entities'
  END AS reason
FROM ({source}) src
"""


FIELDS_SQL = """
  json_extract_string(s, '$.id_str') AS _id,
  json_extract_string(s, '$.text') AS fullText,
  timezone('UTC', strptime(json_extract_string(s, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')) AS createdAtUTC,
  json_extract_string(s, '$.entities.hashtags[*].text') AS hashTags,
  CASE WHEN json_type(s, '$.geo') = 'NULL' THEN 0.0
       ELSE CAST(json_extract(s, '$.geo.coordinates[0]') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(s, '$.geo') = 'NULL' THEN 0.0
       ELSE CAST(json_extract(s, '$.geo.coordinates[1]') AS DOUBLE) END AS longitude,
  coalesce(json_extract_string(s, '$.place.country'), '') AS country,
  coalesce(json_extract_string(s, '$.place.country_code'), '') AS countryCode,
  coalesce(json_extract_string(s, '$.place.place_type'), '') AS placeType,
  coalesce(json_extract_string(s, '$.place.name'), '') AS placeName,
  CAST(greatest(least(trunc(CAST(json_extract(s, '$.retweet_count') AS DOUBLE)), 2147483647), -2147483648)
       AS INTEGER) AS retweetCount,
  CAST(NULL AS INTEGER) AS sentiment
"""

_RECORDS = ('SELECT "partition", "offset", "timestamp", try(decode(key)) AS key_text, '
            'try(decode(value)) AS s FROM tweet_records')
_LINES = "SELECT path, line_no, value AS s FROM tweet_lines"

RECORD_CHECKS_SQL = _checked(_RECORDS)
LINE_CHECKS_SQL = _checked(_LINES)

TOPIC_TWEETS_SQL = f"""
SELECT _id, fullText, createdAtUTC, hashTags, latitude, longitude, country, countryCode, placeType,
       placeName, retweetCount, sentiment
FROM (
  SELECT {FIELDS_SQL}, row_number() OVER (PARTITION BY json_extract_string(s, '$.id_str')
                                       ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ({RECORD_CHECKS_SQL}) c WHERE reason IS NULL) t
WHERE rn = 1
"""

INGEST_REJECTS_SQL = f"""
SELECT "partition", "offset", CAST(s AS VARCHAR) AS value, reason FROM ({RECORD_CHECKS_SQL}) c
WHERE reason IS NOT NULL
"""

INGEST_DROP_SEEN_SQL = f"""
SELECT * FROM ({TOPIC_TWEETS_SQL}) t WHERE _id NOT IN (SELECT _id FROM tweet_store)
"""

FLAGSHIP_TREND_SQL = f"""
SELECT date_trunc('hour', createdAtUTC) AS time, count(*) AS count FROM ({TOPIC_TWEETS_SQL}) t
WHERE regexp_matches(fullText, 'orbitfest', 'i') GROUP BY 1 ORDER BY 1
"""

ENTITIES_SQL = f"""
SELECT _id, mentions, symbols, urls FROM (
  SELECT json_extract_string(s, '$.id_str') AS _id,
         json_extract_string(s, '$.entities.user_mentions[*].screen_name') AS mentions,
         json_extract_string(s, '$.entities.symbols[*].text') AS symbols,
         json_extract_string(s, '$.entities.urls[*].url') AS urls,
         row_number() OVER (PARTITION BY json_extract_string(s, '$.id_str')
                            ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ({RECORD_CHECKS_SQL}) c WHERE reason IS NULL) t
WHERE rn = 1
"""

KEY_AUDIT_SQL = f"""
SELECT "partition", "offset", key_text, json_extract_string(s, '$.id_str') AS _id
FROM ({RECORD_CHECKS_SQL}) c
WHERE reason IS NULL AND (key_text IS NULL OR key_text <> json_extract_string(s, '$.id_str'))
"""

DEDUPE_REPORT_SQL = f"""
SELECT _id, CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_rows FROM (
  SELECT _id, fullText, createdAtUTC, hashTags, latitude, longitude, country, countryCode,
         placeType, placeName, retweetCount, count(*) AS n
  FROM (SELECT {FIELDS_SQL} FROM ({RECORD_CHECKS_SQL}) c WHERE reason IS NULL) f
  GROUP BY ALL) g
GROUP BY _id HAVING sum(n) >= 2
"""

PARSE_LINES_SQL = f"""
SELECT path, line_no, {FIELDS_SQL} FROM ({LINE_CHECKS_SQL}) c WHERE reason IS NULL
"""

PUBLISH_LINES_SQL = """
SELECT path, line_no,
       CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                 AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(value, '$.id') AS VARCHAR) END AS key,
       value
FROM tweet_lines
"""

SQL = {
    "ingest_records": TOPIC_TWEETS_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "ingest_drop_seen": INGEST_DROP_SEEN_SQL,
    "flagship_hourly_trend": FLAGSHIP_TREND_SQL,
    "live_metrics": FLAGSHIP_TREND_SQL,
    "extract_entities": ENTITIES_SQL,
    "record_key_audit": KEY_AUDIT_SQL,
    "dedupe_report": DEDUPE_REPORT_SQL,
    "parse_lines": PARSE_LINES_SQL,
    "publish_lines": PUBLISH_LINES_SQL,
}
