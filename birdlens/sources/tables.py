"""Reading the stored tables of a dataset folder (one Parquet file or folder per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    File streams list a folder; a single file is matched through a one-file
    glob instead (the last character as a character class).
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Table ``name`` under ``base``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
