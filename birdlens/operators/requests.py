"""Dashboard requests: validation, and answering many requests in one pass.

A request names a metric (case-sensitive), a keyword and a unit.  It is
valid when the metric is one of the six, the unit is null, '' (hour) or one
of the nine units, and the trimmed keyword, unless blank, compiles as a
regular expression.

Many requests repeat the same (metric, keyword, unit).  Instead of running
one query per distinct request, up to ``MAX_KEYS_PER_PASS`` distinct keys are
taken at a time and every tweet is tested against all of them in a single scan:
one ``rlike`` per keyword with a literal pattern (compiled once per task),
collected into an array of the key numbers it matches.  The array is exploded
and counted per (key, bucket) or (key, country) with a partial aggregation.
Each pass writes its answers before the next one starts, so neither the plan
nor the driver ever holds more than one pass of keys, and no key is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from birdlens.functions.keywords import (is_valid_regex_col, tag_pattern, text_pattern,
                                         trim_keyword_col)
from birdlens.functions.timebucket import UNITS, DEFAULT_UNIT, time_bucket
from birdlens.operators.current import current_tweets
from birdlens.operators.filters import filter_geotagged, filter_has_country
from birdlens.operators.metrics import COUNTRY_METRICS, METRICS, TAG_METRICS, TREND_METRICS
from birdlens.session import new_work_dir

MAX_KEYS_PER_PASS = 512
STATUSES = ("ok", "unknown_metric", "bad_unit", "bad_keyword")


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, status, unit_used, keyword_used`` for every request.

    ``status`` is 'ok' or the first failing check: 'unknown_metric',
    'bad_unit', 'bad_keyword'.  ``unit_used`` is the unit a valid request runs
    with (hour for null or ''); ``keyword_used`` is the trimmed keyword, null
    when null or blank.
    """
    metric_ok = F.col("metric").isin(*METRICS)
    unit = F.col("unit")
    unit_ok = unit.isNull() | (unit == F.lit("")) | unit.isin(*UNITS)
    keyword = trim_keyword_col(F.col("keyword"))
    keyword_ok = is_valid_regex_col(keyword)
    status = (F.when(~metric_ok, F.lit("unknown_metric"))
               .when(~unit_ok, F.lit("bad_unit"))
               .when(~keyword_ok, F.lit("bad_keyword"))
               .otherwise(F.lit("ok")))
    unit_used = F.when(unit.isNull() | (unit == F.lit("")), F.lit(DEFAULT_UNIT)).otherwise(unit)
    staged = requests.select("request_id", "metric", keyword.alias("keyword_used"),
                             unit_used.alias("_unit"), status.alias("status"))
    return staged.select("request_id", "status",
                         F.when(F.col("status") == "ok", F.col("_unit")).alias("unit_used"),
                         "keyword_used", "metric")


def with_answer(validated: DataFrame) -> DataFrame:
    """Add ``unit_key`` (the unit, for trend metrics only) and ``answer``.

    ``answer`` names what a valid request asks for, as the JSON array
    ``[metric, keyword, unit]``; equal requests have equal names.  It is null for
    an invalid request.
    """
    unit = F.when(F.col("metric").isin(*TREND_METRICS), F.col("unit_used"))
    name = F.to_json(F.array(F.col("metric"), F.col("keyword_used"), unit))
    return validated.select("*", unit.alias("unit_key"),
                            F.when(F.col("status") == "ok", name).alias("answer"))


def _passes(keys: DataFrame, size: int) -> Iterator[list[tuple]]:
    """(answer, metric, keyword, unit) of ``keys`` in order of ``answer``, ``size`` at a time."""
    rest = keys
    while rows := rest.orderBy("answer").limit(size).collect():
        yield [tuple(r) for r in rows]
        rest = keys.where(F.col("answer") > F.lit(rows[-1]["answer"]))


def answer_in_passes(validated: DataFrame, metrics: Sequence[str], schema: str,
                     write: Callable[[list[tuple], str], None],
                     max_keys: int = MAX_KEYS_PER_PASS) -> DataFrame:
    """Answer every distinct valid request for one of ``metrics``.

    ``write(keys, path)`` writes the answers of one pass to ``path``, its keys being
    (metric, keyword, unit) tuples.  Returns all that was written, with ``schema``.
    """
    spark = validated.sparkSession
    work = new_work_dir(spark, "requests")
    wanted = with_answer(validated).where((F.col("status") == "ok") & F.col("metric").isin(*metrics))
    (wanted.select("answer", "metric", "keyword_used", "unit_key").distinct()
     .write.parquet(f"{work}/keys"))
    done = 0
    for done, rows in enumerate(_passes(spark.read.parquet(f"{work}/keys"), max_keys), start=1):
        write([r[1:] for r in rows], f"{work}/answers/pass={done}")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/answers").drop("pass")


def _hit_array(exprs: list[tuple[int, Column]]) -> Column:
    """Numbers of the keys whose condition holds; keys sharing one condition test it once."""
    if not exprs:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(i)) for i, cond in exprs]))


def _grouped_hits(numbered: list[tuple[int, str | None]], test) -> Column:
    """Like :func:`_hit_array` for (key number, keyword) pairs: each distinct keyword is
    matched once and its match lists every key that uses it."""
    by_keyword: dict[str | None, list[int]] = {}
    for i, kw in numbered:
        by_keyword.setdefault(kw, []).append(i)
    if not by_keyword:
        return F.array().cast("array<int>")
    empty = F.array().cast("array<int>")
    parts = []
    for kw, ids in by_keyword.items():
        ids_arr = F.array(*[F.lit(i) for i in ids])
        parts.append(ids_arr if kw is None else F.when(test(kw), ids_arr).otherwise(empty))
    return F.flatten(F.array(*parts))


def _key_hits(store: DataFrame, patches: DataFrame, keys: list[tuple], columns: list[str]) -> DataFrame:
    """Current tweets with ``columns`` plus ``keys_hit``: the numbers of the keys they match.

    Text keys are tested on both sides of the patch merge (the text may be
    patched), hashtag keys on the store side; either way before the shuffle.
    Each distinct keyword is matched once however many keys use it.
    """
    text_keys, tag_keys = [], []
    for i, key in enumerate(keys):
        metric, keyword = key[0], key[1]
        (tag_keys if metric in TAG_METRICS else text_keys).append((i, keyword))

    def text_hits(text: Column) -> Column:
        return _grouped_hits(text_keys, lambda kw: F.coalesce(text.rlike(text_pattern(kw)),
                                                              F.lit(False)))

    tags = F.col("hashTags")

    def tag_test(kw: str) -> Column:
        pattern = tag_pattern(kw)
        return F.coalesce(F.exists(tags, lambda t: t.rlike(pattern)), F.lit(False))

    tag_hits = _grouped_hits(tag_keys, tag_test)
    cur = current_tweets(store, patches, ["_id", *columns],
                         text_flags={"_text_keys": text_hits},
                         store_flags={"_tag_keys": tag_hits})
    # ids known only to a patch have no hashtags: no tag key, but "no keyword" keys match all.
    no_tag_filter = [i for i, kw in tag_keys if kw is None]
    tag_arr = F.coalesce(F.col("_tag_keys"), _hit_array([(i, F.lit(True)) for i in no_tag_filter]))
    return cur.select(*columns, F.concat(F.coalesce(F.col("_text_keys"), F.array().cast("array<int>")),
                                         tag_arr).alias("keys_hit"))


def _key_table(spark: SparkSession, keys: list[tuple], names: list[str]) -> DataFrame:
    fields = [T.StructField("key", T.IntegerType(), False)] + [
        T.StructField(n, T.StringType(), True) for n in names]
    rows = [(i, *k) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, T.StructType(fields))


def _trend_counts(exploded: DataFrame, keys: list[tuple]) -> DataFrame:
    """``key, time, count`` of (createdAtUTC, key) rows, in each key's own unit."""
    unit = F.element_at(F.array(*[F.lit(k[2]).cast("string") for k in keys]), F.col("key") + 1)
    bucket = F.lit(None).cast("timestamp")
    for u in sorted({k[2] for k in keys if k[2] is not None}):
        bucket = F.when(unit == F.lit(u), time_bucket(F.col("createdAtUTC"), u)).otherwise(bucket)
    return exploded.groupBy("key", bucket.alias("time")).agg(F.count(F.lit(1)).alias("count"))


def _country_counts(exploded: DataFrame) -> DataFrame:
    """``key, country, count`` of (country, key) rows that name a country."""
    return (filter_has_country(exploded).groupBy("key", "country")
            .agg(F.count(F.lit(1)).alias("count")))


def _named(rows: DataFrame, keys: list[tuple]) -> DataFrame:
    """Add metric, keyword and unit of each key; one pass of keys is small enough to broadcast."""
    table = _key_table(rows.sparkSession, keys, ["metric", "keyword", "unit"])
    return rows.join(F.broadcast(table), "key")


def trend_matrix(store: DataFrame, patches: DataFrame, keys: list[tuple]) -> DataFrame:
    """``metric, keyword, unit, time, count`` for one pass of (metric, keyword, unit) keys."""
    hits = _key_hits(store, patches, keys, ["createdAtUTC"])
    exploded = hits.select("createdAtUTC", F.explode("keys_hit").alias("key"))
    return _named(_trend_counts(exploded, keys), keys).select("metric", "keyword", "unit", "time", "count")


def country_matrix(store: DataFrame, patches: DataFrame, keys: list[tuple]) -> DataFrame:
    """``metric, keyword, country, count`` for one pass of (metric, keyword, None) keys."""
    hits = _key_hits(store, patches, keys, ["country"])
    exploded = hits.select("country", F.explode("keys_hit").alias("key"))
    return _named(_country_counts(exploded), keys).select("metric", "keyword", "country", "count")


def write_answers(store: DataFrame, patches: DataFrame, keys: list[tuple], path: str) -> None:
    """Write ``answer, json`` for one pass of keys: a row for each row of each key's metric.

    ``json`` is a JSON array holding that one row.  A key that matches nothing has no rows.  The
    keys are tested in one merged scan, kept until all metrics have read it.
    """
    columns = ["_id", "createdAtUTC", "country", "sentiment", "latitude", "longitude"]
    hits = _key_hits(store, patches, keys, columns).where(F.size("keys_hit") > 0)
    hits = hits.persist(StorageLevel.MEMORY_AND_DISK)
    exploded = hits.select(*columns, F.explode("keys_hit").alias("key"))

    def of(metrics: Sequence[str]) -> DataFrame:
        return exploded.where(F.col("key").isin([i for i, k in enumerate(keys) if k[0] in metrics]))

    parts = [(_trend_counts(of(TREND_METRICS), keys), ["time", "count"]),
             (_country_counts(of(COUNTRY_METRICS)), ["country", "count"]),
             (of(["sentiment"]), ["_id", "sentiment"]),
             (filter_geotagged(of(["locations"])), ["_id", "latitude", "longitude"])]
    rows = None
    for part, fields in parts:
        item = F.to_json(F.array(F.struct(*fields)), {"ignoreNullFields": "false"})
        part = part.select("key", item.alias("json"))
        rows = part if rows is None else rows.unionByName(part)
    try:
        named = _named(rows, keys)
        named.select(F.to_json(F.array("metric", "keyword", "unit")).alias("answer"), "json") \
            .write.parquet(path)
    finally:
        hits.unpersist()
