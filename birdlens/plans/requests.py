"""Jobs over the dashboard's request log (``metric_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.operators import requests as R
from birdlens.operators.metrics import COUNTRY_METRICS, METRICS, TREND_METRICS
from birdlens.plans.store_metrics import store_and_patches
from birdlens.session import use_utc
from birdlens.sources.tables import read_table


def validated(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return R.validate_requests(read_table(spark, base, "metric_requests"))


def request_status(spark: SparkSession, base: str) -> DataFrame:
    """Each logged request classified as answerable ('ok') or the first failed check."""
    return validated(spark, base).select("request_id", "status", "unit_used", "keyword_used")


def trend_requests(spark: SparkSession, base: str, max_keys: int = R.MAX_KEYS_PER_PASS) -> DataFrame:
    """Every distinct valid trend request answered, many per pass over the store."""
    store, patches = store_and_patches(spark, base)
    return R.answer_in_passes(
        validated(spark, base), TREND_METRICS,
        "metric string, keyword string, unit string, time timestamp, count bigint",
        lambda keys, path: R.trend_matrix(store, patches, keys).write.parquet(path), max_keys)


def country_requests(spark: SparkSession, base: str, max_keys: int = R.MAX_KEYS_PER_PASS) -> DataFrame:
    """Every distinct valid by-country request answered, many per pass over the store."""
    store, patches = store_and_patches(spark, base)
    return R.answer_in_passes(
        validated(spark, base), COUNTRY_METRICS,
        "metric string, keyword string, country string, count bigint",
        lambda keys, path: R.country_matrix(store, patches, keys).write.parquet(path), max_keys)


def serve(spark: SparkSession, base: str) -> DataFrame:
    """Each logged request with the name of its answer, and each answer once.

    ``request_id, metric, status, answer, json``.  A request is one row with a null
    ``json``; ``answer`` names what it asked for (null if it is invalid).  The rows of
    that answer have the same ``answer``, a null ``request_id`` and one metric row each,
    as a JSON array.  However often a request repeats, its answer is written once.
    """
    requests = validated(spark, base)
    store, patches = store_and_patches(spark, base)
    answers = R.answer_in_passes(requests, METRICS, "answer string, json string",
                                 lambda keys, path: R.write_answers(store, patches, keys, path))
    asked = R.with_answer(requests).select("request_id", "metric", "status", "answer",
                                           F.lit(None).cast("string").alias("json"))
    return asked.unionByName(answers, allowMissingColumns=True)
