"""Token ids of a corpus as ORC files, for training jobs that read by stripe.

Documents are range-partitioned by id and sorted, so each file and each stripe
covers a range of ids.  ORC stores the ids with integer run-length encoding and
keeps row indexes and a Bloom filter on the document id: a reader skips files,
stripes and row groups that cannot hold the ids it wants.

Every document ends with an end token, so no document is empty.

Defined results: null text counts as empty and gives just the end token; rows
that share an id are kept and ordered by their ids; an empty table gives a folder
without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birdlens.llm.common import shuffle_partitions, stored
from birdlens.llm.tokenize import BATCH_BYTES, encoder, sent_in_small_batches, small_batches, tokenizer_file
from birdlens.session import new_work_dir
from birdlens.sources.tables import read_table

STRIPE_BYTES = 64 * 1024 * 1024


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write (doc_id, ids) to ORC files in ascending doc_id order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in small_batches(batches, most_bytes=BATCH_BYTES):
            ids, borders = words.encode(batch.column("text"), end_id)
            lists = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(encode, "doc_id long, ids array<int>"))
    with sent_in_small_batches(docs.sparkSession):
        (rows.write.option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id")
         .option("orc.stripe.size", STRIPE_BYTES).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of the files; a filter on doc_id is answered from their metadata first."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        crc = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(ends).astype(np.int64)),
             pa.array(crc, pa.int64())], names=["doc_id", "file", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the token stream, read back from the files.

    Positions add up inside each file; the few files' totals are then added up in
    the order of their first ids.
    """
    rows = (read_token_files(spark, path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
            .mapInArrow(_digests, "doc_id long, file string, n_tokens long, ids_crc32 long"))
    rows = stored(rows, "token-counts")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_id"))
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    before = (Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .join(F.broadcast(files), "file")   # one row per file
            .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_files(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` as ORC files and index them from there."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path,
                      vocabulary or tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_index(spark, path)
