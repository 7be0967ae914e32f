"""Queries over the shared test tables, checked against reference SQL run by DuckDB."""

import json
import os

import pytest
from pyspark.sql import functions as F

from birdlens.plans import ingest as I
from birdlens.plans import requests as R
from birdlens.plans import store_metrics as S
from birdlens.plans import sentiment as SE
from birdlens.plans import store_reports as REPORTS
from tests.conftest import assert_same_rows, bag, duckdb_rows

JOBS = {
    "merge_patches": S.current_store, "metric_sentiment": S.text_sentiment,
    "metric_locations": S.map_points, "metric_locations_keep_equator": S.map_points_keep_equator,
    "metric_tweets_trend": S.text_trend, "metric_tweets_trend_day": S.text_trend_day,
    "metric_tweets_trend_week": S.text_trend_week, "metric_tweets_trend_minute": S.text_trend_minute,
    "metric_tweets_trend_month": S.text_trend_month, "metric_hashtags_trend": S.tag_trend,
    "metric_hashtags_trend_day": S.tag_trend_day, "metric_tweets_by_country": S.text_by_country,
    "metric_hashtags_by_country": S.tag_by_country, "metric_sentiment_gauge": S.gauge,
    "keyword_search": S.text_search, "hashtag_search": S.tag_search,
    "unscored_backlog": S.unscored_backlog, "sentiment_trend": S.daily_sentiment,
    "sentiment_by_country": S.country_sentiment, "dashboard_panels": S.dashboard,
    "ingest_records": I.ingest_records, "ingest_rejects": I.ingest_rejects,
    "ingest_drop_seen": I.ingest_drop_seen, "flagship_hourly_trend": I.flagship_hourly_trend,
    "live_metrics": I.live_metrics, "extract_entities": I.extract_entities,
    "record_key_audit": I.record_key_audit, "dedupe_report": I.dedupe_report,
    "parse_lines": I.parse_lines, "publish_lines": I.publish_lines,
    "trending_hashtags": REPORTS.daily_hashtags, "map_tiles": REPORTS.tile_counts,
    "related_hashtags": REPORTS.hashtag_suggestions,
    "refresh_retweet_counts": REPORTS.refresh_retweet_counts, "delivery_audit": REPORTS.delivery_audit,
}
SQL = {**S.SQL, **I.SQL, **REPORTS.SQL}


def folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    for base in folders(data_root):
        assert_same_rows(JOBS[name](spark, base), duckdb_rows(base, SQL[name]))


def test_flagship_slice_on_store_equals_batch_ingest(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    assert bag(I.ingest_records(spark, base).collect()) == bag(I.topic_tweets(spark, base).collect())


def test_bloom_probe_on_tables(spark, data_root):
    from birdlens.operators.bloom import false_positive_bound
    base = os.path.join(data_root, "sf0.01")
    probe = I.probe_seen(spark, base)
    store_ids = spark.read.parquet(f"{base}/tweet_store.parquet").select("_id").distinct()
    known = probe.join(store_ids, "_id", "left_semi")
    assert known.where(~F.col("maybe_seen")).count() == 0
    unknown = probe.join(store_ids, "_id", "left_anti")
    n = store_ids.count()
    if unknown.count():
        share = unknown.where("maybe_seen").count() / unknown.count()
        assert share <= false_positive_bound(n) + 0.01


def test_request_validation_statuses(spark):
    rows = [  # made-up request log rows
        (1, "sentiment", " coffee ", None), (2, "Sentiment", "x", None), (3, "locations", "x", "HOUR"),
        (4, "tweetstrend", "(", "day"), (5, "tweetstrend", "   ", ""), (6, "hashtags", "(", "fortnight"),
        (7, "tweetstrend", None, "week"), (8, "tweetsbycountry", "#café|x", "Day "),
    ]
    df = spark.createDataFrame(rows, "request_id long, metric string, keyword string, unit string")
    from birdlens.operators.requests import validate_requests
    got = {r["request_id"]: (r["status"], r["unit_used"], r["keyword_used"])
           for r in validate_requests(df).collect()}
    assert got == {1: ("ok", "hour", "coffee"), 2: ("unknown_metric", None, "x"),
                   3: ("bad_unit", None, "x"), 4: ("bad_keyword", None, "("),
                   5: ("ok", "hour", None), 6: ("unknown_metric", None, "("),
                   7: ("ok", "week", None), 8: ("bad_unit", None, "#café|x")}


def test_trend_matrix_equals_one_query_per_request(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    matrix = R.trend_requests(spark, base).collect()
    keys = {(r["metric"], r["keyword"], r["unit"]) for r in matrix}
    assert keys
    for metric, kw, unit in keys:
        job = S.text_trend if metric == "tweetstrend" else S.tag_trend
        want = bag((r["time"], r["count"]) for r in job(spark, base, kw, unit).collect())
        got = bag((r["time"], r["count"]) for r in matrix
                  if (r["metric"], r["keyword"], r["unit"]) == (metric, kw, unit))
        assert got == want, (metric, kw, unit)


def test_country_matrix_equals_one_query_per_request(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    matrix = R.country_requests(spark, base).collect()
    keys = {(r["metric"], r["keyword"]) for r in matrix}
    assert keys
    for metric, kw in keys:
        job = S.text_by_country if metric == "tweetsbycountry" else S.tag_by_country
        want = bag(job(spark, base, kw).collect())
        got = bag((r["country"], r["count"]) for r in matrix if (r["metric"], r["keyword"]) == (metric, kw))
        assert got == want, (metric, kw)


def test_small_passes_give_the_same_matrix(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert bag(R.country_requests(spark, base, max_keys=3).collect()) == \
        bag(R.country_requests(spark, base).collect())


def test_each_answer_is_served_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    served = R.serve(spark, base).collect()
    log = {r["request_id"]: r for r in spark.read.parquet(f"{base}/metric_requests.parquet").collect()}
    requests = [r for r in served if r["json"] is None]
    assert sorted(r["request_id"] for r in requests) == sorted(log)
    answers = {}
    for r in served:
        if r["json"] is not None:
            answers.setdefault(r["answer"], []).extend(json.loads(r["json"]))
    checks = {"sentiment": (S.text_sentiment, ("_id", "sentiment")),
              "tweetsbycountry": (S.text_by_country, ("country", "count")),
              "locations": (S.map_points, ("_id", "latitude", "longitude"))}
    asked = {r["answer"]: r for r in requests if r["status"] == "ok"}
    assert set(answers) <= set(asked)
    for metric, (job, fields) in checks.items():
        for name, r in [x for x in sorted(asked.items()) if x[1]["metric"] == metric][:3]:
            want = bag(job(spark, base, log[r["request_id"]]["keyword"]).collect())
            assert bag(tuple(i[f] for f in fields) for i in answers.get(name, [])) == want, name


def test_a_repeated_request_adds_one_row(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    for table in ("tweet_store", "sentiment_patches"):
        spark.read.parquet(f"{base}/{table}.parquet").write.parquet(f"{tmp_dir}/{table}.parquet")
    # made-up request log: the same question once, then three times
    counts = []
    for times in (1, 3):
        spark.createDataFrame([(i, "tweetstrend", "love", "day") for i in range(times)],
                              "request_id long, metric string, keyword string, unit string") \
            .write.mode("overwrite").parquet(f"{tmp_dir}/metric_requests.parquet")
        counts.append(R.serve(spark, tmp_dir).count())
    assert counts[0] > 1 and counts[1] == counts[0] + 2


def test_sentiment_backfill_labels_every_tweet(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = SE.backfill(spark, base)
    assert out.where(F.col("sentiment").isNull()).count() == 0
    assert out.count() == S.current_store(spark, base).count()


def test_enrich_scores_exactly_the_backlog(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    patches = SE.enrich(spark, base)
    backlog = S.unscored_backlog(spark, base)
    assert bag(patches.select("_id", "fullText").collect()) == bag(backlog.collect())
    assert patches.where(F.col("sentiment").isNull()).count() == 0
