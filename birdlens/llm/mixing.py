"""Mixing sources to target weights by dependent rounding.

Each source gets a target number of words.  Its documents all have the same
expected number of copies, target / size; the whole part is taken outright and
the fraction is rounded by pivotal steps: two documents exchange word mass at
random until one of them is taken or left entirely, and the other goes on with
the rest.  Every exchange keeps the sum of expected words, so a source misses
its target by at most one document.

The steps run as a reduction tree: documents are grouped into small bundles, the
one unfinished document of each bundle moves up a level, until each source has
one left.  A source that holds most of the corpus only has more bundles.

Defined results: a null text has size 0 and takes nothing; null is a source of
its own, listed last; rows that share an id are rounded separately; an empty
table gives an empty result.  Equal input gives equal output on every run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birdlens.llm.common import stored, unit_hash
from birdlens.sources.tables import read_table

BUNDLE = 24          # documents that one step of the tree rounds together
MAX_COPIES = 3
WEIGHTS = (5, 2, 1)  # by source in code-point order, repeating


def count_words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed and the like."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source for ``sizes`` (source, source_size).

    Sources share the total by weight; one that would need more than
    ``max_copies`` of itself stops there and the rest goes to the others.  The
    stopping sources are those with the smallest size per weight, so running
    sums in that order find the common level without iterating.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(listed) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everyone = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # the level if all sources before this one had stopped at their cap
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    common = F.first(F.when(fits, F.col("level")), ignorenulls=True).over(everyone)
    return (rows.withColumn("common", common)
            .select("source", "source_size",
                    F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")))


def _exchange(seed: int):
    """The pivotal step between the unfinished document ``s`` and the next one ``x``."""
    def step(s: Column, x: Column) -> Column:
        up = F.least(s.size * (1 - s.share), x.size * x.share)      # words s can gain from x
        down = F.least(s.size * s.share, x.size * (1 - x.share))    # words s can give to x
        gains = unit_hash(F.lit(seed), s.row_id, x.row_id) * (up + down) < down
        s_full = gains & (s.size * (1 - s.share) <= x.size * x.share)
        x_none = gains & ~s_full
        s_none = ~gains & (s.size * s.share <= x.size * (1 - x.share))
        x_full = ~gains & ~s_none
        s_done = s_full | s_none
        left = F.when(s_full, x.share - up / x.size).when(s_none, x.share + down / x.size) \
            .when(x_none, s.share + up / s.size).otherwise(s.share - down / s.size)
        done = F.struct(F.when(s_done, s.row_id).otherwise(x.row_id).alias("row_id"),
                        (s_full | x_full).alias("taken"))
        following = F.struct(F.when(s_done, x.row_id).otherwise(s.row_id).alias("row_id"),
                             F.when(s_done, x.size).otherwise(s.size).alias("size"),
                             F.greatest(F.lit(0.0), F.least(F.lit(1.0), left)).alias("share"),
                             F.concat(s.done, F.array(done)).alias("done"))
        first = F.struct(x.row_id.alias("row_id"), x.size.alias("size"), x.share.alias("share"),
                         s.done.alias("done"))
        return F.when(s.row_id.isNull(), first).otherwise(following)
    return step


def round_shares(rows: DataFrame, largest: int, seed: int = 0, bundle: int = BUNDLE) -> DataFrame:
    """(row_id, taken) for rows (source, row_id, size > 0, 0 < share < 1).

    ``largest`` is the number of rows of the largest source; it sets the height
    of the tree.
    """
    empty = F.expr("named_struct('row_id', cast(null as bigint), 'size', cast(null as double), 'share', "
                   "cast(null as double), 'done', cast(array() as array<struct<row_id:bigint,taken:boolean>>))")
    finished, bundles = None, max(1, math.ceil(largest / bundle))
    while True:
        tied = (rows.groupBy("source", F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(bundles)).alias("bundle"))
                .agg(F.sort_array(F.collect_list(F.struct("row_id", "size", "share"))).alias("docs"))
                .select("source", F.aggregate("docs", empty, _exchange(seed)).alias("end")))
        tied = stored(tied, "mix-level")
        done = tied.select(F.explode("end.done").alias("d")).select("d.*")
        finished = done if finished is None else finished.unionByName(done)
        rows = tied.select("source", "end.row_id", "end.size", "end.share")
        if bundles == 1:
            last = rows.select("row_id", (unit_hash(F.lit(seed + 1), F.col("row_id")) < F.col("share")).alias("taken"))
            return finished.unionByName(last)
        bundles = math.ceil(bundles / bundle)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: how many copies of it the mix takes.

    Columns: the id, the ``carried`` columns of ``docs``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted).
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               count_words(F.col(text_col)).alias("size"),
                               F.xxhash64(text_col).alias("content"), *carried), "mix-sizes")
    per_source = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                       weights, max_copies), "mix-targets")
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rows = (sized.withColumnRenamed("source", "own").join(per_source, F.col("own").eqNullSafe(F.col("source")))
            .select("id", "source", "size", "content", *carried, "source_size", "target", F.floor(ratio).alias("whole"),
                    (ratio - F.floor(ratio)).alias("share")))
    # rows with one id differ in their number among the rows of that id
    nth = F.row_number().over(Window.partitionBy("id").orderBy("source", "size", "content"))
    rows = stored(rows.withColumn("row_id", F.xxhash64("id", nth)), "mix-rows")
    open_rows = rows.filter("size > 0 and share > 0").select(
        "source", "row_id", F.col("size").cast("double").alias("size"), "share")
    largest = open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    rounded = round_shares(open_rows, largest, seed).withColumnRenamed("row_id", "rounded_id")
    copies = F.col("whole") + F.when(F.col("taken"), 1).otherwise(0)
    return (rows.join(rounded, F.col("row_id") == F.col("rounded_id"), "left")
            .select(F.col("id").alias(id_col), *carried, "size", "source_size", "target",
                    F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a 5:2:1 mix takes from each of the ``documents``."""
    return mix_sources(read_table(spark, base, "documents"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with every row as many times as the mix takes it."""
    # stored, so that a row keeps its number
    rows = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "mix-documents")
    copies = (mix_sources(rows, id_col, text_col, source_col, weights, max_copies, seed, carried=("mix_row",))
              .filter("copies > 0").select(F.col("mix_row").alias("taken_row"), F.col("copies").alias("taken_copies")))
    return (rows.join(copies, F.col("mix_row") == F.col("taken_row"))
            .withColumn("taken_row", F.explode(F.sequence(F.lit(1), F.col("taken_copies")))).select(*docs.columns))
