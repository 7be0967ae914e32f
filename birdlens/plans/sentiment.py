"""Sentiment jobs over the current tweet store."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from birdlens.functions import sentiment as S
from birdlens.functions import sentiment_model
from birdlens.operators.current import merge_patches
from birdlens.plans.store_metrics import current_store, store_and_patches
from birdlens.schemas import STORED_COLUMNS, STORED_SCHEMA, PATCH_SCHEMA
from birdlens.session import new_work_dir, use_utc
from birdlens.sources.store import create_store, read_copies, scan_tweets
from birdlens.sources.tables import read_table, stream_path, table_path
from birdlens.sources.topic import read_topic
from birdlens.streaming.enrich import with_sentiment
from birdlens.streaming.ingest import run_to_end, start_ingest
from birdlens.streaming.labelling import read_labels, start_labelling, with_labels


def sentence_split(spark: SparkSession, base: str) -> DataFrame:
    """Each current tweet's text as sentences of tokens, as the scorer sees it."""
    cur = current_store(spark, base).select("_id", "fullText")
    return cur.select("_id", S.split_sentences(F.col("fullText")).alias("sentences"))


def sentence_classes(spark: SparkSession, base: str) -> DataFrame:
    """Class 0..4 of every sentence of each current tweet (default word-list scorer)."""
    split = sentence_split(spark, base)
    return split.select("_id", "sentences", S.score_sentences(F.col("sentences")).alias("classes"))


def lexicon_labels(spark: SparkSession, base: str) -> DataFrame:
    """The word-list scorer end to end: sentence classes, tweet class and label."""
    scored = sentence_classes(spark, base)
    tweet_class = S.max_sentence_score(F.col("classes"))
    return scored.select("_id", "classes", tweet_class.alias("tweet_class"),
                         S.normalize_sentiment(tweet_class).alias("sentiment"))


def backfill(spark: SparkSession, base: str, scorer: S.Scorer | None = None) -> DataFrame:
    """Every current tweet re-labelled; only ``sentiment`` changes."""
    return with_sentiment(current_store(spark, base), scorer).select(*STORED_COLUMNS)


def stored_streams(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """``tweet_store`` and ``sentiment_patches`` as streams."""
    read = lambda name, schema: spark.readStream.schema(schema).parquet(stream_path(table_path(base, name)))
    return read("tweet_store", STORED_SCHEMA), read("sentiment_patches", PATCH_SCHEMA)


def enrich(spark: SparkSession, base: str, scorer: S.Scorer | None = None) -> DataFrame:
    """Stream the store and its patch log through the scorer; returns the labels of unscored tweets."""
    labels = f"{new_work_dir(spark, 'sentiment-enrich')}/labels"
    run_to_end([start_labelling(*stored_streams(spark, base), labels, scorer, trigger={"availableNow": True})])
    unscored = current_store(spark, base).where(F.col("sentiment").isNull()).select("_id", "fullText")
    return unscored.join(read_labels(spark, labels), "_id")


def ingest_and_label(spark: SparkSession, base: str, scorer: S.Scorer | None = None) -> DataFrame:
    """The whole system: one stream stores the topic's new tweets while another labels what has no sentiment.

    The store starts with ``tweet_store``, and ``sentiment_patches`` is a log that others may
    write to meanwhile.  Returns the store once the topic is read and every tweet has a label.
    """
    use_utc(spark)
    work = new_work_dir(spark, "ingest-and-label")
    store, labels = f"{work}/store", f"{work}/labels"
    create_store(spark, store)
    stored, patches = stored_streams(spark, base)
    tweets = read_copies(spark, store).unionByName(stored, allowMissingColumns=True)
    labelling = start_labelling(tweets, patches, labels, scorer, trigger={"processingTime": "2 seconds"})
    try:
        run_to_end(start_ingest(read_topic(spark, table_path(base, "tweet_records")), store, f"{work}/checkpoint",
                                rejects_path=f"{work}/rejects", trigger={"availableNow": True},
                                known=[table_path(base, "tweet_store")]))
        labelling.processAllAvailable()
    finally:
        labelling.stop()
    first, log = store_and_patches(spark, base)
    current = merge_patches(first.unionByName(scan_tweets(spark, store)), log)
    return with_labels(current, read_labels(spark, labels))


def label_agreement(spark: SparkSession, base: str, scorer: S.Scorer | None = None) -> DataFrame:
    """How the scorer's labels agree with the labels already in the store.

    One row per (stored label, predicted label) with its count and the share
    of all labelled tweets; the diagonal is the accuracy.  The stored labels
    are held out: the scorer never sees them.
    """
    store, _ = store_and_patches(spark, base)
    labelled = store.where(F.col("sentiment").isNotNull()).select(
        F.col("sentiment").alias("stored"), S.sentiment_label(F.col("fullText"), scorer).alias("predicted"))
    counts = labelled.groupBy("stored", "predicted").agg(F.count(F.lit(1)).alias("count"))
    # at most nine (stored, predicted) rows, so one window over all of them is small
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("stored", "predicted", "count", (F.col("count") / total).alias("share"))


def model_labels(spark: SparkSession, base: str, model_folder: str | None = None) -> DataFrame:
    """Every stored tweet labelled by a classifier trained on ``labelled_sentences``.

    The model is saved to ``model_folder`` (default: a new folder under the shared
    dir); ``trained_scorer(PipelineModel.load(folder))`` is a scorer for ``enrich``.
    Labels held in the store are neither used nor copied.
    """
    folder = model_folder or new_work_dir(spark, "sentiment-model")
    sentiment_model.train(read_table(spark, base, "labelled_sentences")).save(folder)
    scorer = sentiment_model.trained_scorer(PipelineModel.load(folder))
    tweets = read_table(spark, base, "tweet_store", ["_id", "fullText"])
    return with_sentiment(tweets, scorer).select("_id", "sentiment")


def model_quality(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of the trained classifier and of the word list."""
    return sentiment_model.held_out_accuracy(read_table(spark, base, "labelled_sentences"))
