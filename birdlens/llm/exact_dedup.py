"""Exact de-duplication by sorting whole texts.

Texts are equal when they are identical after lower-casing A-Z.  Sampled
splitters range-partition the normalised texts, Spark's external sort puts equal
texts next to each other inside a partition, and the window that follows walks
each run of equal neighbours, comparing whole texts, not digests.  A splitter
holds a text's first characters and a digest for the rest, so that the sample of
splitters stays small however long the texts are.

A text with more copies than a partition should hold is dealt over several runs;
its runs are joined by digest afterwards.  There can be at most as many such
texts as partitions, so the table that joins them is small at any corpus size.

Defined results: a null text counts as empty, and all empty texts are equal;
repeated rows with one id count as copies, of which one row stays; a null id
never wins over another id; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birdlens.llm.common import lower_ascii, shuffle_partitions, stored
from birdlens.sources.tables import read_table


START = 32  # characters of a text that its splitter holds


def _runs(docs: DataFrame, id_col: str, text_col: str, keep: str) -> DataFrame:
    """Each row as struct ``row`` with what its run of equal texts says.

    Adds ``run_keep`` (id that stays within the run), ``run_size``, ``head``
    (true for one row per run), ``runs`` (runs this text is dealt over) and ``sha``.
    """
    parts = shuffle_partitions(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    most = max(1, docs.count() // parts)
    # Equal texts have equal lower() hashes, so no hot text escapes this count.
    hot = (docs.groupBy(F.xxhash64(F.lower(text)).alias("hot_key")).count()
           .filter(F.col("count") > most)
           .select("hot_key", F.ceil(F.col("count") / most).cast("int").alias("hot_runs")))
    rows = (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        lower_ascii(text).alias("norm"), F.xxhash64(F.lower(text)).alias("hot_key"))
            .join(F.broadcast(hot), "hot_key", "left")   # at most one row per partition
            .withColumn("runs", F.coalesce("hot_runs", F.lit(1)))
            .withColumn("salt", F.pmod(F.xxhash64("id"), F.col("runs")))
            .withColumn("start", F.left("norm", F.lit(START)))
            .withColumn("rest", F.xxhash64("norm")))
    order = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    run = Window.partitionBy("start", "rest", "norm", "salt").orderBy(order)
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.repartitionByRange(parts, "start", "rest", "salt")
            .select("row", "id", "runs", F.sha2("norm", 256).alias("sha"),
                    F.first("id").over(whole).alias("run_keep"),
                    F.count(F.lit(1)).over(whole).alias("run_size"),
                    (F.row_number().over(run) == 1).alias("head")))


def _joined_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Keep id and size of each text that is dealt over several runs."""
    best = F.max if keep == "largest" else F.min
    return (runs.filter("runs > 1").groupBy("sha")
            .agg(best("run_keep").alias("all_keep"), F.count(F.lit(1)).alias("all_size")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per input row: its id, the id that stays, group size, and the text's digest."""
    runs = _runs(docs.select(id_col, text_col), id_col, text_col, keep).drop("row")
    runs = stored(runs, "exact-runs")
    return (runs.join(F.broadcast(_joined_runs(runs, keep)), "sha", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("all_keep", "run_keep").alias("keep_id"),
                    F.coalesce("all_size", "run_size").alias("group_size"),
                    (F.col("head") & F.col("id").eqNullSafe(F.coalesce("all_keep", "run_keep")))
                    .alias("kept"),
                    F.col("sha").alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    heads = stored(_runs(docs, id_col, text_col, keep).filter("head"), "exact-heads")
    joined = _joined_runs(heads, keep)
    return (heads.join(F.broadcast(joined), "sha", "left")
            .filter(F.col("all_keep").isNull() | F.col("id").eqNullSafe(F.col("all_keep")))
            .select("row.*"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts in ``documents``; the largest doc_id of each stays."""
    return duplicate_groups(read_table(spark, base, "documents"), keep="largest")
