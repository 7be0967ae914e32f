"""JSON-lines archives: files of one raw tweet per line.

Files are read in splits, so one file can be larger than a task's memory.  Each line
still gets its number in the file: the lines of the splits before it are counted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _raw_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, value`` without numbers yet, and the split of each line."""
    meta = F.col("_metadata")
    return files.select(meta["file_path"].alias("path"), F.lit(None).cast("long").alias("line_no"), "value",
                        meta["file_block_start"].alias("split_start"), meta["file_size"].alias("file_size"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, value`` of raw lines, which must be just as they were read: whole files, in order.

    The reader leaves out a byte-order mark at the start of a file.  The mark belongs to the
    first line, so it is put back where a file is longer than its lines (not if it is compressed).
    """
    lines = lines.withColumn("row", F.monotonically_increasing_id())
    splits = lines.groupBy("path", "split_start").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"), F.first("file_size").alias("file_size"))
    file = Window.partitionBy("path")
    before = F.sum("lines").over(file.orderBy("split_start")) - F.col("lines")
    # the last line may lack its line feed
    unread = F.col("file_size") - F.sum("bytes").over(file)
    splits = splits.select("path", "split_start", (F.col("first_row") - before - 1).alias("shift"),
                           unread.isin(2, 3).alias("marked"))
    line_no = F.col("row") - F.col("shift")
    value = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return (lines.drop("line_no").join(splits, ["path", "split_start"])
            .select("path", line_no.alias("line_no"), value.alias("value")))


def read_lines(spark: SparkSession, folder: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, line_no, value`` for every line of the files under ``folder``.

    Lines end at ``\\n``; a carriage return or byte-order mark stays part of its line.
    A stream gives raw lines, with a null ``line_no``: the ingest numbers each
    micro-batch with :func:`number_lines`, since a file always arrives whole in one.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.option("recursiveFileLookup", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = _raw_lines(reader.text(folder, lineSep="\n"))
    return lines if stream else number_lines(lines)
