"""Sentiment enrichment stream: unscored tweets in, label patches out.

The stream reads change rows (``_id, fullText, sentiment``), keeps those still
unscored, labels them and writes one patch batch per micro-batch to
``<patch log>/batch_id=<n>``, overwriting that batch on a replay.  It never
reads its own output, so it cannot re-score its own updates, and tweets are
queryable (unscored) before their patch lands.  The checkpoint lives inside
the patch log folder, so the two are always kept and moved together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from birdlens.functions.sentiment import Scorer, sentiment_label
from birdlens.operators.dedupe import keep_first
from birdlens.operators.filters import filter_unscored
from birdlens.sources.store import ORIGIN, with_origin, write_batch


def with_sentiment(tweets: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Overwrite ``sentiment`` with the label of ``fullText``."""
    return tweets.withColumn("sentiment", sentiment_label(F.col("fullText"), scorer))


def checkpoint_of(patch_log: str) -> str:
    return f"{patch_log.rstrip('/')}/_checkpoint"


class PatchBatch:
    """The foreachBatch body of the enrichment (a picklable callable)."""

    def __init__(self, patch_log: str, scorer: Scorer | None = None):
        self.patch_log, self.scorer = patch_log, scorer

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        todo = keep_first(filter_unscored(with_origin(changes)), "_id", [*ORIGIN.names, "fullText"],
                          ["fullText", *ORIGIN.names])
        patches = with_sentiment(todo, self.scorer).select("_id", "fullText", "sentiment", *ORIGIN.names)
        write_batch(patches, self.patch_log, batch_id)


def start_sentiment_stream(changes: DataFrame, patch_log: str, scorer: Scorer | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the enrichment over a stream of change rows; 5-second trigger by default."""
    trigger = trigger or {"processingTime": "5 seconds"}
    return (changes.writeStream.foreachBatch(PatchBatch(patch_log, scorer))
            .option("checkpointLocation", checkpoint_of(patch_log))
            .trigger(**trigger).start())
