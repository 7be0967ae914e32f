"""Rebuilding a store from its sources, and tables that are replaced as a whole."""

import os

import pytest

from birdlens.operators.rebuild import rebuilt
from birdlens.plans import maintenance
from birdlens.schemas import STORED_SCHEMA
from birdlens.sources.versions import publish, read_newest
from tests.conftest import assert_same_rows, bag, duckdb_rows


def tweet(key, text, sentiment, country="France"):
    """A made-up stored tweet."""
    return (key, text, None, [], 0.0, 0.0, country, "", "", "", 0, sentiment)


def test_rebuilt_keeps_the_labels_that_still_fit(spark):
    frame = lambda rows: spark.createDataFrame(rows, STORED_SCHEMA)
    sent = frame([tweet("same", "a", None), tweet("changed", "b", None), tweet("lost", "c", None), tweet("unread", "", None)])
    held = frame([tweet("same", "a", 1, "Spain"), tweet("changed", "b ", -1), tweet("own", None, 0, None), tweet("unread", None, 1)])
    once = rebuilt(sent, held)
    assert bag(once.collect()) == bag([tweet("same", "a", 1), tweet("changed", "b", None), tweet("lost", "c", None),
                                       tweet("own", None, 0, None), tweet("unread", "", None)])
    assert bag(rebuilt(sent, once).collect()) == bag(once.collect())


def test_readers_see_complete_versions_only(spark, tmp_dir):
    assert read_newest(spark, tmp_dir) is None
    assert publish(spark.range(3), tmp_dir) == 1
    before = read_newest(spark, tmp_dir)
    with pytest.raises(Exception):
        publish(spark.range(5).selectExpr("raise_error('stopped') AS id"), tmp_dir)
    assert read_newest(spark, tmp_dir).count() == 3
    assert publish(read_newest(spark, tmp_dir).union(spark.range(1)), tmp_dir) == 2
    assert (before.count(), read_newest(spark, tmp_dir).count()) == (3, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_store_matches_reference_sql(spark, data_root, tmp_dir, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip("no such tables")
    assert_same_rows(maintenance.rebuilt_store(spark, base, tmp_dir), duckdb_rows(base, maintenance.REBUILT_STORE_SQL))
    refused = spark.read.parquet(f"{tmp_dir}/deliveries").where("refused = 'true'")
    assert refused.count() and refused.where("reason IS NULL OR value IS NULL AND in_files").isEmpty()
