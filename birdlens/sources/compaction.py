"""A base table that tweets and patches are folded into, so that reads stay fast as a store grows.

The store and its patch logs stay append-only; writers know nothing of the base.  For each
tweet id it holds the current tweet, where its copy came from and which patch it has.
That is enough to fold in any copy or patch later, in any order and as often as one
likes: the copy with the smallest origin and the patch with the greatest batch id win.

A compaction writes a new base and the list of files in it beside the old one, and then a
single small file that names them.  Readers follow the newest such file, so they switch over
all at once, and a compaction that breaks off changes nothing.  What was written since is
found by file name.

The base is bucketed by id: a read shuffles only the newer tweets and patches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from birdlens.operators.current import latest_patches
from birdlens.operators.dedupe import keep_first, order_rank
from birdlens.schemas import PATCH_SCHEMA, STORED_COLUMNS
from birdlens.sources.store import COPY_SCHEMA, ORIGIN

BASE_SCHEMA = T.StructType([*COPY_SCHEMA.fields, T.StructField("delivered", T.BooleanType(), True),
                            T.StructField("patch_batch", T.LongType(), True)])
MANIFEST_DDL = "version LONG, folder STRING, buckets INT"
PATCHED = ("fullText", "sentiment")


@dataclass
class CompactedStore:
    """Folders or files of tweet copies and of patches, and the folder that holds their base."""
    tweets: Sequence[str]
    patches: Sequence[str]
    base: str

    def current(self, spark: SparkSession) -> DataFrame:
        """The current tweets: the base and what was written since."""
        newest = self._newest(spark)
        return self._folded(spark, newest, *self._since(spark, newest)).select(*STORED_COLUMNS)

    def compact(self, spark: SparkSession, buckets: int | None = None) -> int:
        """Fold everything written so far into a new base; returns its version.

        ``buckets`` defaults to the session's shuffle partitions.  One compaction runs at a
        time; ingest, patches and reads go on meanwhile.
        """
        newest = self._newest(spark)
        tweets, patches = self._since(spark, newest)
        version = newest["version"] + 1 if newest else 1
        folder = f"{self.base}/{version}-{uuid.uuid4().hex[:12]}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"store_base_{uuid.uuid4().hex}"
        (self._folded(spark, newest, tweets, patches).repartition(buckets, "_id")
         .write.bucketBy(buckets, "_id").sortBy("_id").option("path", f"{folder}/tweets").saveAsTable(name))
        spark.sql(f"DROP TABLE {name}")          # the files stay; readers need no catalog
        files = spark.createDataFrame([(f,) for group in (tweets, patches) for some in group.values() for f in some], "file string")
        if newest:
            files = files.union(spark.read.parquet(f"{newest['folder']}/files"))
        files.write.parquet(f"{folder}/files")
        (spark.createDataFrame([(version, folder, buckets)], MANIFEST_DDL).coalesce(1)
         .write.mode("append").parquet(f"{self.base}/manifest"))
        return version

    def _newest(self, spark: SparkSession) -> dict | None:
        try:
            row = spark.read.schema(MANIFEST_DDL).parquet(f"{self.base}/manifest").orderBy(F.desc("version")).first()
        except AnalysisException:
            return None
        return row.asDict() if row else None

    def _since(self, spark: SparkSession, newest: dict | None) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
        """By source, the files of tweets and of patches that the base does not hold."""
        folded = {r["file"] for r in spark.read.parquet(f"{newest['folder']}/files").collect()} if newest else set()

        def new_files(source: str, schema: T.StructType) -> list[str]:
            try:
                return sorted(set(spark.read.schema(schema).parquet(source).inputFiles()) - folded)
            except AnalysisException:            # nothing written yet
                return []
        return ({s: new_files(s, COPY_SCHEMA) for s in self.tweets}, {s: new_files(s, PATCH_SCHEMA) for s in self.patches})

    def _folded(self, spark: SparkSession, newest: dict | None, tweets: dict[str, list[str]],
                patches: dict[str, list[str]]) -> DataFrame:
        copies = keep_first(_read(spark, COPY_SCHEMA, tweets), "_id", ORIGIN.names)
        fields = {c: F.col(c) for c in (*PATCHED, "batch_id")}
        since = copies.withColumn("delivered", F.lit(True)).join(
            latest_patches(_read(spark, PATCH_SCHEMA, patches), fields), "_id", "full")
        base = spark.createDataFrame([], BASE_SCHEMA) if newest is None else _bucketed(spark, newest)
        return fold(base, since)


def _read(spark: SparkSession, schema: T.StructType, sources: dict[str, list[str]]) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for source, files in sources.items():
        if files:
            reader = spark.read.schema(schema)
            if not files[0].endswith(source.rsplit("/", 1)[-1]):      # a folder, whose subfolders may hold the batch id
                reader = reader.option("basePath", source)
            out = out.unionByName(reader.parquet(*files).select(*schema.names))
    return out


def _bucketed(spark: SparkSession, newest: dict) -> DataFrame:
    """The base, with its buckets made known to Spark."""
    name = f"store_base_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BASE_SCHEMA)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (_id) SORTED BY (_id) "
              f"INTO {newest['buckets']} BUCKETS LOCATION '{newest['folder']}/tweets'")
    table = spark.table(name)
    table.schema                                 # resolved now; the entry is no longer needed
    spark.sql(f"DROP TABLE {name}")
    return table


def fold(base: DataFrame, since: DataFrame) -> DataFrame:
    """``base`` with newer copies and patches: one row per id of either.

    ``since`` has the columns of a tweet copy, ``delivered`` (null for a patch without a
    tweet) and ``p``, the newest patch, if any.
    """
    old, new = base.alias("old"), since.alias("new")
    rank = lambda side: F.when(F.col(f"{side}.delivered"), order_rank([f"{side}.{c}" for c in ORIGIN.names]))
    newer_tweet = F.coalesce(rank("new") < rank("old"), F.col("new.delivered") & rank("old").isNull(), F.lit(False))
    newer_patch = F.coalesce(F.col("new.p.batch_id") >= F.col("old.patch_batch"),
                             F.col("new.p").isNotNull() & F.col("old.patch_batch").isNull(), F.lit(False))

    def winner(name: str) -> Column:
        value = F.when(newer_tweet, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))
        if name in PATCHED:
            value = (F.when(newer_patch, F.col(f"new.p.{name}"))
                     .when(F.col("old.patch_batch").isNotNull(), F.col(f"old.{name}")).otherwise(value))
        return value.alias(name)

    columns = [c for c in COPY_SCHEMA.names if c != "_id"]
    return (old.join(new, F.col("old._id") == F.col("new._id"), "full")
            .select(F.coalesce("old._id", "new._id").alias("_id"), *map(winner, columns),
                    F.coalesce("old.delivered", "new.delivered").alias("delivered"),
                    F.when(newer_patch, F.col("new.p.batch_id")).otherwise(F.col("old.patch_batch")).alias("patch_batch")))
