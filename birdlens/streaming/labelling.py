"""Continuous labelling: every tweet without a sentiment gets one, whatever arrives when.

One stateful stream takes in stored tweets and the patch log that others write to.  Its
state knows, for each tweet id, which copy and which patch count, and the label that its
current text would get; the text itself is scored on arrival and never kept.  Whenever a
tweet changes and has no sentiment, its label goes to ``<labels>/batch_id=<n>``.

Labels are patches that set nothing but the sentiment, and only where it is null.  A
patch that sets one wins however late it arrives; one that resets it to null, or changes
the text of a tweet without one, leads to a new label.  The checkpoint lies inside the
label folder, so that both are kept and moved together; a batch that is run again after
a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from birdlens.functions.sentiment import Scorer, sentiment_label
from birdlens.operators.dedupe import keep_first, order_rank
from birdlens.sources.store import BATCH, ORIGIN, read_batches, with_origin, write_batch
from birdlens.streaming.enrich import checkpoint_of

LABEL_SCHEMA = T.StructType([T.StructField("_id", T.StringType(), True),
                             T.StructField("sentiment", T.IntegerType(), True)])


def missing_labels(tweets: DataFrame, patches: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """``_id, sentiment`` for each tweet that has none; on streams, for ``update`` output.

    ``tweets`` are stored copies and ``patches`` rows of a patch log, in any order of arrival.
    """
    def scored() -> Column:
        unset = F.col("sentiment").isNull()
        return F.struct(unset.alias("unset"), F.when(unset, sentiment_label(F.col("fullText"), scorer)).alias("label"))

    copies = with_origin(tweets).select("_id", order_rank(ORIGIN.names).alias("origin"), scored().alias("tweet"))
    others = patches.select("_id", (-F.col(BATCH)).alias("age"), scored().alias("patch"))
    now = (copies.unionByName(others, allowMissingColumns=True).groupBy("_id")
           .agg(F.min_by("tweet", "origin").alias("tweet"), F.min_by("patch", "age").alias("patch")))
    current = F.coalesce("patch", "tweet")
    return now.where(current["unset"]).select("_id", current["label"].alias("sentiment"))


class _WriteLabels:
    """The foreachBatch body (a picklable callable)."""

    def __init__(self, labels: str):
        self.labels = labels

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, self.labels, batch_id)


def start_labelling(tweets: DataFrame, patches: DataFrame, labels: str, scorer: Scorer | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Label tweets under ``labels`` as they and their patches arrive; 5-second trigger by default."""
    return (missing_labels(tweets, patches, scorer).writeStream.outputMode("update")
            .foreachBatch(_WriteLabels(labels)).option("checkpointLocation", checkpoint_of(labels))
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_labels(spark: SparkSession, labels: str) -> DataFrame:
    """The newest label of each tweet that ever lacked one."""
    log = read_batches(spark, labels, LABEL_SCHEMA)
    if log is None:
        return spark.createDataFrame([], LABEL_SCHEMA)
    return keep_first(log.withColumn("age", -F.col(BATCH)), "_id", ["age"], ["sentiment"])


def with_labels(current: DataFrame, labels: DataFrame) -> DataFrame:
    """``current`` tweets with a label where their sentiment is null."""
    labels = labels.select("_id", F.col("sentiment").alias("label"))
    return (current.join(labels, "_id", "left").withColumn("sentiment", F.coalesce("sentiment", "label"))
            .select(*current.columns))
