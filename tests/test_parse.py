import datetime

import pytest
from pyspark.sql import functions as F

from birdlens.functions.parse import parse_tweets, valid_tweets
from birdlens.operators.tweets import lines_to_tweets, parse_lines, records_to_tweets
from tests.golden import BIG, GOLDEN_LINES, INVALID, VALID_EDGES


def lines_df(spark, lines):
    return spark.createDataFrame([("f.jsonl", i + 1, v) for i, v in enumerate(lines)],
                                 "path string, line_no bigint, value string")


@pytest.fixture(scope="module")
def golden(spark):
    return {r["_id"]: r for r in lines_to_tweets(lines_df(spark, GOLDEN_LINES)).collect()}


def test_dedupe_keeps_one_row_per_id(spark, golden):
    parsed = valid_tweets(parse_lines(lines_df(spark, GOLDEN_LINES)))
    assert parsed.count() == 6
    assert sorted(golden) == ["1", "2", "3", "4", BIG]


def test_field_rules(golden):
    assert golden["3"]["retweetCount"] == 2
    assert [golden["2"][c] for c in ("country", "countryCode", "placeType", "placeName")] == [""] * 4
    assert golden["4"]["placeName"] == ""
    assert golden[BIG]["country"] == ""
    assert (golden["2"]["latitude"], golden["2"]["longitude"]) == (0.0, 0.0)
    assert golden["2"]["createdAtUTC"] == datetime.datetime(2024, 1, 6, 23, 45)
    assert golden[BIG]["createdAtUTC"] == datetime.datetime(2024, 1, 8, 17, 0)
    assert golden["1"]["hashTags"] == ["Spark", "data"]
    assert golden["3"]["hashTags"] == ["spark", "SPARK"]
    assert all(r["sentiment"] is None for r in golden.values())


def test_entities(spark):
    parsed = parse_tweets(lines_df(spark, GOLDEN_LINES[:1]), entities=True).first()
    assert parsed["mentions"] == ["user_a"]
    assert parsed["symbols"] == ["ACME"]
    assert parsed["urls"] == ["https://example.com/a"]
    empty = parse_tweets(lines_df(spark, GOLDEN_LINES[1:2]), entities=True).first()
    assert (empty["mentions"], empty["symbols"], empty["urls"]) == ([], [], [])


@pytest.mark.parametrize("line,reason", INVALID)
def test_invalid_lines_name_the_broken_rule(spark, line, reason):
    row = parse_lines(lines_df(spark, [line])).first()
    assert row["reason"] == reason


@pytest.mark.parametrize("line,field,value", VALID_EDGES)
def test_valid_edge_cases(spark, line, field, value):
    row = parse_lines(lines_df(spark, [line])).first()
    assert row["reason"] is None
    got = row[field]
    if isinstance(got, datetime.datetime):
        got = got.strftime("%Y-%m-%d %H:%M:%S")
    assert got == value


def test_binary_records_reject_bad_utf8(spark):
    recs = spark.createDataFrame(
        [(None, bytearray(b"\xc3\x28"), "t", 0, 0, datetime.datetime(2024, 1, 1), 0),
         (None, bytearray(GOLDEN_LINES[0].encode()), "t", 0, 1, datetime.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    from birdlens.operators.tweets import parse_records
    reasons = [r["reason"] for r in parse_records(recs).orderBy("offset").collect()]
    assert reasons == ["not_utf8", None]
    assert records_to_tweets(recs).count() == 1


def test_record_survivor_is_smallest_timestamp_partition_offset(spark):
    changed = GOLDEN_LINES[0].replace('"retweet_count":3', '"retweet_count":99')
    t = datetime.datetime
    recs = spark.createDataFrame(
        [(None, bytearray(changed.encode()), "t", 1, 5, t(2024, 1, 2), 0),
         (None, bytearray(GOLDEN_LINES[0].encode()), "t", 2, 7, t(2024, 1, 1), 0),
         (None, bytearray(changed.encode()), "t", 0, 9, t(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    assert records_to_tweets(recs).first()["retweetCount"] == 99
    recs2 = recs.where("partition != 0")
    assert records_to_tweets(recs2).first()["retweetCount"] == 3


def test_json_is_parsed_once_per_row(spark):
    from tests.conftest import plan_text
    plan = plan_text(parse_lines(lines_df(spark, GOLDEN_LINES)).where("reason is null"))
    assert plan.count("VariantExpressionEvalUtils.parseJson") == 1
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions, plan
    # the filter tests staged columns; the JSON lookups are not repeated in it
    assert all("schemaOfVariant" not in c and "variant_get" not in c for c in conditions)
