"""Serialising metric rows as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_rows(rows: DataFrame) -> DataFrame:
    """One ``json`` object per row; keys are the column names, nulls written out."""
    return rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns]),
                                 JSON_OPTIONS).alias("json"))


def export_json(rows: DataFrame, path: str) -> None:
    """Write the rows as a JSON-lines folder, nulls written out."""
    rows.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The objects of a JSON-lines folder, one ``json`` text per line."""
    return spark.read.text(path).select(F.col("value").alias("json"))
