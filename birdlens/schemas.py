"""Schemas of the tweet data model, as Spark DDL strings and StructTypes."""

from __future__ import annotations

from pyspark.sql import types as T

# A message of the tweet topic, as a Kafka-style source delivers it.
RECORD_DDL = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
              "`timestamp` TIMESTAMP, timestampType INT")
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# One line of a JSON-lines archive.
LINE_DDL = "path STRING, line_no BIGINT, value STRING"

TWEET_FIELDS = [
    ("_id", T.StringType()),
    ("fullText", T.StringType()),
    ("createdAtUTC", T.TimestampType()),
    ("hashTags", T.ArrayType(T.StringType())),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("country", T.StringType()),
    ("countryCode", T.StringType()),
    ("placeType", T.StringType()),
    ("placeName", T.StringType()),
    ("retweetCount", T.IntegerType()),
]

# The flattened tweet (eleven columns) and the stored tweet (plus sentiment).
TWEET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TWEET_FIELDS])
STORED_SCHEMA = T.StructType(TWEET_SCHEMA.fields + [T.StructField("sentiment", T.IntegerType(), True)])
TWEET_COLUMNS = [n for n, _ in TWEET_FIELDS]
STORED_COLUMNS = TWEET_COLUMNS + ["sentiment"]

# A sentiment label patch: sets fullText and sentiment of one tweet id.
PATCH_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType(), False),
    T.StructField("fullText", T.StringType(), True),
    T.StructField("sentiment", T.IntegerType(), True),
    T.StructField("batch_id", T.LongType(), False),
])
PATCH_COLUMNS = ["_id", "fullText", "sentiment"]

# Opt-in entity columns that the parser can also produce.
ENTITY_COLUMNS = ["mentions", "symbols", "urls"]
