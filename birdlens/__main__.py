"""Command line: run one job over a data folder and show or save its rows.

    python -m birdlens tweetstrend /data/tweets --keyword orbitfest --unit day
    python -m birdlens dashboard /data/tweets --keyword orbitfest --out /data/out/dash
    python -m birdlens ingest-records /data/tweets --out /data/out/store
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from birdlens.operators import metrics as M
from birdlens.plans import ingest, requests, sentiment, store_metrics
from birdlens.session import use_utc


def _metric(name: str):
    def run(spark: SparkSession, base: str, keyword: str | None, unit: str | None) -> DataFrame:
        return M.run_metric(name, store_metrics.current_store(spark, base), keyword, unit)
    return run


def _keyworded(fn):
    def run(spark, base, keyword, unit):
        return fn(spark, base, keyword)
    return run


def _plain(fn):
    def run(spark, base, keyword, unit):
        return fn(spark, base)
    return run


JOBS = {
    **{name: _metric(name) for name in M.METRICS},
    "gauge": _keyworded(store_metrics.gauge),
    "dashboard": _keyworded(store_metrics.dashboard),
    "keyword-search": _keyworded(store_metrics.text_search),
    "hashtag-search": _keyworded(store_metrics.tag_search),
    "sentiment-by-day": _keyworded(store_metrics.daily_sentiment),
    "sentiment-by-country": _keyworded(store_metrics.country_sentiment),
    "current-store": _plain(store_metrics.current_store),
    "unscored": _plain(store_metrics.unscored_backlog),
    "ingest-records": _plain(ingest.ingest_records),
    "ingest-rejects": _plain(ingest.ingest_rejects),
    "key-audit": _plain(ingest.record_key_audit),
    "duplicates": _plain(ingest.dedupe_report),
    "enrich": _plain(sentiment.enrich),
    "backfill": _plain(sentiment.backfill),
    "request-status": _plain(requests.request_status),
    "trend-requests": _plain(requests.trend_requests),
    "country-requests": _plain(requests.country_requests),
    "serve": _plain(requests.serve),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m birdlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data", help="folder holding the tweet tables (one Parquet each)")
    parser.add_argument("--keyword", default=None, help="regular expression; blank means no filter")
    parser.add_argument("--unit", default=None, help="time unit of trends (default hour)")
    parser.add_argument("--out", default=None, help="write the rows as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName(f"birdlens-{args.job}").getOrCreate())
    rows = JOBS[args.job](spark, args.data, args.keyword, args.unit)
    if args.out:
        rows.write.mode("overwrite").parquet(args.out)
    else:
        rows.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
