"""Putting a tweet store right from what its sources delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdlens.operators.dedupe import keep_first
from birdlens.operators.tweets import LINE_ORDER, RECORD_ORDER
from birdlens.schemas import STORED_COLUMNS, TWEET_COLUMNS


def deliveries(topic: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed topic messages and archive lines in one table, with ``in_files`` and ``refused``.

    The raw ``value`` stays with refused ones only.
    """
    both = (topic.withColumn("in_files", F.lit(False))
            .unionByName(lines.withColumn("in_files", F.lit(True)), allowMissingColumns=True))
    refused = F.col("reason").isNotNull()
    return both.withColumn("refused", refused).withColumn("value", F.when(refused, F.col("value")))


def first_deliveries(delivered: DataFrame) -> DataFrame:
    """One tweet per id: the first one of the topic or, if it has none, of the archive."""
    valid = delivered.where(~F.col("refused"))
    return keep_first(valid, "_id", ["in_files", *RECORD_ORDER, *LINE_ORDER], TWEET_COLUMNS)


def rebuilt(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` tweets with all columns but the sentiment as ``delivered``; lost tweets return.

    A label stays if the tweet's text is still the one that was delivered, else it becomes
    null.  Tweets that were not delivered stay as they are.
    """
    both = delivered.alias("sent").join(current.alias("held"), "_id", "full")
    sent = F.col("sent.fullText").isNotNull()    # a valid tweet always has a text
    same_text = F.col("sent.fullText") == F.col("held.fullText")
    return both.select(
        "_id", *[F.when(sent, F.col(f"sent.{c}")).otherwise(F.col(f"held.{c}")).alias(c)
                 for c in STORED_COLUMNS if c not in ("_id", "sentiment")],
        F.when(~sent | same_text, F.col("held.sentiment")).alias("sentiment")).select(*STORED_COLUMNS)
