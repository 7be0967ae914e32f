"""The live dashboard: all panels for one keyword, kept current while tweets and patches arrive.

The live query reads the store folder and the patch log as file streams, so it
runs beside the ingest and the enrichment on its own checkpoint.  Its state
holds what the panels need of each tweet: the first copy's coordinates, time,
country, label and keyword flags, and the label and flag of the patch that
counts.  The text itself is neither shuffled nor kept.

At every trigger the tweets that changed are written to
``<result>/tweets/batch_id=<n>`` if they match the keyword or once did, and all
panels are restated from the newest row of each tweet there, to
``<result>/panels/batch_id=<n>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from birdlens.functions.keywords import normalize_keyword, tags_match, text_matches
from birdlens.operators.dedupe import keep_first, order_rank
from birdlens.operators.metrics import PANEL_TYPES, panels
from birdlens.sources.store import BATCH, ORIGIN, read_batches, with_origin, write_batch

SHOWN = ["latitude", "longitude", "createdAtUTC", "country"]
_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "timestamp": T.TimestampType(),
          "bigint": T.LongType()}
PANEL_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in [("panel", "string"), *PANEL_TYPES]])


def live_tweets(tweets: DataFrame, patches: DataFrame, keyword: str | None) -> DataFrame:
    """What the panels need of each tweet that matches ``keyword`` or once did, for ``update`` output.

    ``tweets`` are stored copies and ``patches`` rows of a patch log, in any order of arrival.
    """
    text_hit = text_matches(F.col("fullText"), keyword).alias("text_hit")
    tag_hit = tags_match(F.col("hashTags"), keyword).alias("tag_hit")
    copies = with_origin(tweets).select(
        "_id", order_rank(ORIGIN.names).alias("origin"),
        F.struct(*SHOWN, "sentiment", text_hit, tag_hit).alias("tweet"))
    labels = with_origin(patches).withColumn("age", -F.col(BATCH)).select(
        "_id", order_rank([*ORIGIN.names, "age"]).alias("patch_rank"),
        F.struct("sentiment", text_hit).alias("patch"))
    rows = copies.unionByName(labels, allowMissingColumns=True)
    hit = F.coalesce(F.col("tweet.text_hit") | F.col("tweet.tag_hit"), F.col("patch.text_hit"))
    now = rows.groupBy("_id").agg(F.min_by("tweet", "origin").alias("tweet"),
                                  F.min_by("patch", "patch_rank").alias("patch"),
                                  F.bool_or(hit).alias("ever_hit"))

    def patched(name: str):
        return F.when(F.col("patch").isNotNull(), F.col("patch")[name]).otherwise(F.col("tweet")[name])

    no_filter = F.lit(normalize_keyword(keyword) is None)
    return now.where("ever_hit").select(
        "_id", *[F.col("tweet")[c].alias(c) for c in SHOWN], patched("sentiment").alias("sentiment"),
        patched("text_hit").alias("text_hit"),
        F.coalesce(F.col("tweet.tag_hit"), no_filter).alias("tag_hit"))


class _Restate:
    """Writes the changed tweets and restates every panel (a picklable callable)."""

    def __init__(self, result: str):
        self.result = result.rstrip("/")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{self.result}/tweets", batch_id)
        kept = read_batches(changed.sparkSession, f"{self.result}/tweets", changed.schema)
        newest = keep_first(kept.withColumn("age", -F.col(BATCH)), "_id", ["age"], changed.columns).persist()
        try:
            write_batch(panels(newest.where("text_hit"), newest.where("tag_hit")),
                        f"{self.result}/panels", batch_id)
        finally:
            newest.unpersist()


def start_live_dashboard(tweets: DataFrame, patches: DataFrame, result: str, checkpoint: str,
                         keyword: str | None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the panels for ``keyword`` current under ``result``; 30-second trigger by default."""
    return (live_tweets(tweets, patches, keyword).writeStream.outputMode("update")
            .foreachBatch(_Restate(result)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def latest_panels(spark: SparkSession, result: str) -> DataFrame:
    """The newest restatement of the panels, as :func:`birdlens.operators.metrics.panels` gives them."""
    df = read_batches(spark, f"{result.rstrip('/')}/panels", PANEL_SCHEMA)
    if df is None:
        return spark.createDataFrame([], PANEL_SCHEMA)
    newest = df.agg(F.max(BATCH)).first()[0]
    return df.where(F.col(BATCH) == F.lit(newest)).drop(BATCH)
