import os

from birdlens.__main__ import JOBS, main


def test_cli_writes_a_metric(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "trend")
    assert main(["tweetstrend", os.path.join(data_root, "sf0.001"), "--keyword", "orbitfest",
                 "--unit", "day", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r["count"] > 0 for r in rows)


def test_cli_knows_every_metric():
    for name in ("sentiment", "locations", "tweetstrend", "hashtagstrend", "tweetsbycountry",
                 "hashtagsbycountry", "dashboard", "ingest-records", "serve"):
        assert name in JOBS
