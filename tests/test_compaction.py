"""Compaction at any moment, over small made-up tweets and patches."""

import random
import re

import pytest
from birdlens.plans import maintenance
from tests.conftest import assert_same_rows, duckdb_rows


def copy(id_, text, at, sentiment=None):
    return {"_id": id_, "fullText": text, "country": f"c{at}", "sentiment": sentiment, "origin_part": 0, "origin_pos": at}


def rows(spark, schema, values):
    return spark.createDataFrame([tuple(v.get(n) for n in schema.names) for v in values], schema).coalesce(1)


def test_compaction_beside_the_ingest(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert_same_rows(maintenance.compacted_store(spark, base), duckdb_rows(base, maintenance.COMPACTED_STORE_SQL))
