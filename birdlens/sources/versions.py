"""Tables that are replaced as a whole while others go on reading them.

A new version is written beside the old one, and then one small file that names it.
Readers follow the newest such file, so a write that breaks off changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_DDL = "version LONG, folder STRING"


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        row = spark.read.schema(MANIFEST_DDL).parquet(f"{root}/manifest").orderBy(F.desc("version")).first()
    except AnalysisException:                    # nothing published yet
        row = None
    return tuple(row) if row else (0, None)


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table under ``root``, which it may read; returns its number."""
    spark = df.sparkSession
    version = _newest(spark, root)[0] + 1
    folder = f"{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(version, folder)], MANIFEST_DDL).coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    return version


def read_newest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version; None if there is none."""
    _, folder = _newest(spark, root)
    return spark.read.parquet(f"{root}/{folder}") if folder else None
