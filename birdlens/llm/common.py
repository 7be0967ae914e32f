"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from birdlens.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks of the current stage, not
    the steps before it, and later readers do not repeat the work.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def unit_hash(*cols: Column) -> Column:
    """A reproducible number in [0, 1) drawn from the values of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)) / F.lit(float(1 << 52))


def extended_schema(df: DataFrame, columns: list[str], added: str) -> StructType:
    """Schema of ``columns`` of ``df``, whatever their names, and the columns ``added`` (name, type; ...)."""
    new = [pair.rsplit(" ", 1) for pair in added.split("; ")]
    return StructType([*df.select(*[f"`{c}`" for c in columns]).schema.fields,
                       *[StructField(name, StructType.fromDDL(f"x {kind}")["x"].dataType) for name, kind in new]])


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and every entry is a finite number."""
    size = lambda v: F.abs(v.cast("double"))
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (size(v) < float("inf"))), F.lit(False))


def full_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector is finite and has as many entries as the longest, and that number (0: no rows)."""
    rows = rows.filter(all_finite(F.col(vector_col)))
    size = rows.agg(F.max(F.size(vector_col))).first()[0] or 0
    return rows.filter(F.size(vector_col) == size), size


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, written once, with ``index`` from 0 without gaps."""
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = stored(rows.select("*", F.spark_partition_id().alias("part"), within.alias("place")), "numbered")
    before, offsets = 0, []
    for part, size in sorted(map(tuple, rows.groupBy("part").count().collect())):   # a row for each task
        offsets.append((part, before))
        before += size
    offsets = F.broadcast(rows.sparkSession.createDataFrame(offsets, "part int, before long"))
    return rows.join(offsets, "part").withColumn("index", F.col("before") + F.col("place")).drop("part", "place", "before")
