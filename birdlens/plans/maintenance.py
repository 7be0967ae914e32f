"""Upkeep of the tweet store: compaction while tweets and patches go on arriving, and repair after damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birdlens.operators.rebuild import deliveries, first_deliveries, rebuilt
from birdlens.operators.tweets import parse_lines, parse_records, spread
from birdlens.plans.ingest import BACKFILL, INGEST_DROP_SEEN_SQL, records
from birdlens.plans.store_metrics import CURRENT_STORE_SQL, current_store
from birdlens.plans.store_reports import DELIVERED_SQL
from birdlens.schemas import STORED_COLUMNS
from birdlens.session import new_work_dir, use_utc
from birdlens.sources.compaction import CompactedStore
from birdlens.sources.store import create_store
from birdlens.sources.tables import read_table, table_path
from birdlens.sources.topic import read_topic
from birdlens.sources.versions import publish, read_newest
from birdlens.streaming.ingest import run_to_end, start_ingest


def compacted_store(spark: SparkSession, base: str) -> DataFrame:
    """The current tweets, read from a base table that was compacted before, during and after an ingest.

    The store starts with ``tweet_store``; the topic's new tweets are stored beside it, and
    ``sentiment_patches`` is its patch log.
    """
    use_utc(spark)
    work = new_work_dir(spark, "compact-store")
    create_store(spark, f"{work}/store")
    store = CompactedStore([table_path(base, "tweet_store"), f"{work}/store"], [table_path(base, "sentiment_patches")],
                           f"{work}/base")
    store.compact(spark)
    ingest = start_ingest(read_topic(spark, table_path(base, "tweet_records")), f"{work}/store", f"{work}/checkpoint",
                          trigger=BACKFILL, known=[table_path(base, "tweet_store")])
    store.compact(spark)
    run_to_end(ingest)
    store.compact(spark)
    return store.current(spark)


def rebuilt_store(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The store put right from the topic and the archive, keeping the labels that still fit.

    Every message and line is parsed once, into ``<work>/deliveries``; those refused are there
    under ``refused=true``, with their reason.  The new store is published under ``<work>/store``.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "rebuild-store")
    parsed = deliveries(parse_records(records(spark, base)), parse_lines(spread(read_table(spark, base, "tweet_lines"))))
    parsed.write.mode("overwrite").partitionBy("refused").parquet(f"{work}/deliveries")
    delivered = first_deliveries(spark.read.parquet(f"{work}/deliveries"))
    publish(rebuilt(delivered, current_store(spark, base)), f"{work}/store")
    return read_newest(spark, f"{work}/store")


# DuckDB SQL: stored tweets and the topic's new ones, with their latest patches.
COMPACTED_STORE_SQL = CURRENT_STORE_SQL.replace(
    "FROM tweet_store s", f"FROM (SELECT * REPLACE (timezone('UTC', createdAtUTC) AS createdAtUTC) FROM tweet_store "
                          f"UNION ALL BY NAME {INGEST_DROP_SEEN_SQL}) s").replace(
    "timezone('UTC', s.createdAtUTC) AS createdAtUTC", "s.createdAtUTC")

_SENT_OR_HELD = ", ".join(f"CASE WHEN d._id IS NOT NULL THEN d.{c} ELSE c.{c} END AS {c}"
                          for c in STORED_COLUMNS if c != "sentiment")
REBUILT_STORE_SQL = f"""{DELIVERED_SQL}
SELECT {_SENT_OR_HELD}, CASE WHEN d._id IS NULL OR d.fullText = c.fullText THEN c.sentiment END AS sentiment
FROM delivered d FULL OUTER JOIN ({CURRENT_STORE_SQL}) c ON d._id = c._id
"""

SQL = {"compact_store": COMPACTED_STORE_SQL, "rebuild_store": REBUILT_STORE_SQL}
