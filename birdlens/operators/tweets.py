"""From raw messages and lines to tweet rows: decode, validate, flatten, de-duplicate.

These are the batch forms of the ingest; the streaming jobs in
:mod:`birdlens.streaming.ingest` run the same functions on every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdlens.functions.parse import parse_tweets, valid_tweets
from birdlens.operators.dedupe import keep_first
from birdlens.schemas import ENTITY_COLUMNS, STORED_COLUMNS

# Survivor order when one tweet id arrives several times.
RECORD_ORDER = ["timestamp", "partition", "offset"]
LINE_ORDER = ["path", "line_no"]
PARTS = 8   # a file partition of 128 MB holds about 1 GB of JSON


def spread(df: DataFrame) -> DataFrame:
    """Give the CPU-heavy parse at least one task per core.

    A batch input read as fewer partitions than the session has cores (a
    single small file with one row group) is spread round-robin first, each partition over ``PARTS`` tasks or more, so that what a
    task gets does not grow with the input; inputs of many files or topic partitions
    already have more partitions than cores and are left alone, so no shuffle is added
    at scale.  ``df`` must be a plain table scan: counting the partitions of a longer
    plan would run parts of it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts < cores:
        return df.repartition(max(cores, PARTS * parts))
    return df


def parse_records(records: DataFrame, entities: bool = False) -> DataFrame:
    """Topic messages parsed: metadata, decoded ``key_text``, ``value`` text,
    ``reason`` (NULL when valid) and the tweet columns."""
    staged = records.select("partition", "offset", "timestamp",
                            F.col("key").cast("string").alias("key_text"), "value")
    return parse_tweets(staged, keep=["partition", "offset", "timestamp", "key_text"],
                        entities=entities, binary=True, value="value", keep_value=True)


def parse_lines(lines: DataFrame, entities: bool = False) -> DataFrame:
    """Archive lines parsed: ``path``, ``line_no``, ``reason`` and the tweet columns."""
    return parse_tweets(lines, keep=["path", "line_no"], entities=entities, value="value",
                        keep_value=True)


def rejects(parsed: DataFrame, ids: list[str]) -> DataFrame:
    """Invalid rows with their identifying columns, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*ids, "value", "reason")


def records_to_tweets(records: DataFrame, entities: bool = False,
                      columns: dict[str, Column] | None = None) -> DataFrame:
    """Valid topic records, one per tweet id (smallest timestamp, partition, offset), unscored.

    ``columns`` names expressions over the tweet columns to return instead, beside ``_id``; only
    their values are shuffled, not the whole tweets.
    """
    valid = valid_tweets(parse_records(records, entities))
    if columns is not None:
        valid = valid.select("_id", *RECORD_ORDER, *[c.alias(n) for n, c in columns.items()])
    names = list(columns) if columns is not None else STORED_COLUMNS[1:] + (ENTITY_COLUMNS if entities else [])
    return keep_first(valid, "_id", RECORD_ORDER, columns=names)


def lines_to_tweets(lines: DataFrame) -> DataFrame:
    """Valid archive lines, one per tweet id (smallest path, line_no), unscored."""
    return keep_first(valid_tweets(parse_lines(lines)), "_id", LINE_ORDER, columns=STORED_COLUMNS)


def lines_to_rows(lines: DataFrame) -> DataFrame:
    """Every valid archive line as a tweet row, repeats kept."""
    valid = valid_tweets(parse_lines(lines))
    return valid.select("path", "line_no", *STORED_COLUMNS)
