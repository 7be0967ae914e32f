"""Small hand-made tweets with known answers.

Every line below is made up for the tests; ids, names and places are invented.
Line 5 repeats line 1; the last id is 2^53 + 1, which a double cannot hold.
"""

BIG = "9007199254740993"

GOLDEN_LINES = [
    '{"id":1,"id_str":"1","text":"I love Spark!","created_at":"Sat Jan 06 23:30:00 +0000 2024","retweet_count":3,"geo":{"coordinates":[51.5,-0.25]},"place":{"country":"United Kingdom","country_code":"GB","place_type":"city","name":"London"},"entities":{"hashtags":[{"text":"Spark"},{"text":"data"}],"user_mentions":[{"screen_name":"user_a"}],"symbols":[{"text":"ACME"}],"urls":[{"url":"https://example.com/a"}]}}',
    '{"id":2,"id_str":"2","text":"Terrible sparkle. Great coffee.","created_at":"Sun Jan 07 01:45:00 +0200 2024","retweet_count":0,"geo":null,"place":null,"entities":{"hashtags":[{"text":"sparkle"}],"user_mentions":[],"symbols":[],"urls":[]}}',
    '{"id":3,"id_str":"3","text":"I hate delays.","created_at":"Sun Jan 07 00:00:00 +0000 2024","retweet_count":2.9,"geo":{"coordinates":[0.0,32.5]},"place":{"country":"Uganda","country_code":"UG","place_type":"admin","name":"Wakiso"},"entities":{"hashtags":[{"text":"spark"},{"text":"SPARK"}],"user_mentions":[],"symbols":[],"urls":[]}}',
    '{"id":4,"id_str":"4","text":"CAFÉ opens at nine.","created_at":"Sun Jan 07 09:10:00 +0000 2024","retweet_count":1,"geo":{"coordinates":[51.5,0.0]},"place":{"country":"United Kingdom","country_code":"GB","place_type":"city","name":null},"entities":{"hashtags":[],"user_mentions":[],"symbols":[],"urls":[]}}',
    '{"id":1,"id_str":"1","text":"I love Spark!","created_at":"Sat Jan 06 23:30:00 +0000 2024","retweet_count":3,"geo":{"coordinates":[51.5,-0.25]},"place":{"country":"United Kingdom","country_code":"GB","place_type":"city","name":"London"},"entities":{"hashtags":[{"text":"Spark"},{"text":"data"}],"user_mentions":[{"screen_name":"user_a"}],"symbols":[{"text":"ACME"}],"urls":[{"url":"https://example.com/a"}]}}',
    '{"id":9007199254740993,"id_str":"9007199254740993","text":"Spark is awful.","created_at":"Mon Jan 08 12:00:00 -0500 2024","retweet_count":0,"geo":null,"place":{"country":null,"country_code":null,"place_type":"poi","name":"At sea"},"entities":{"hashtags":[{"text":"bigdata"}],"user_mentions":[],"symbols":[],"urls":[]}}',
]


def variant(change_from: str, change_to: str) -> str:
    """Line 1 with one edit (made-up invalid input)."""
    line = GOLDEN_LINES[0]
    assert change_from in line
    return line.replace(change_from, change_to, 1)


# (line, expected reason): each breaks exactly one rule of the parser.
INVALID = [
    ("{bad", "not_json"),
    ("", "not_json"),
    ("   ", "not_json"),
    ("﻿" + GOLDEN_LINES[0], "not_json"),
    (GOLDEN_LINES[0] + " trailing", "not_json"),
    (GOLDEN_LINES[0] + " junk}", "not_json"),
    (GOLDEN_LINES[0] + GOLDEN_LINES[0], "not_json"),
    (GOLDEN_LINES[0] + "," + GOLDEN_LINES[0], "not_json"),
    (GOLDEN_LINES[0] + "]", "not_json"),
    (variant('"id":1,', '"id":1,"id":1,'), "not_json"),
    ("[1, 2]", "not_json"),
    (variant('"id_str":"1",', ''), "id_str"),
    (variant('"id_str":"1"', '"id_str":null'), "id_str"),
    (variant('"id_str":"1"', '"id_str":1'), "id_str"),
    (variant('"text":"I love Spark!",', ''), "text"),
    (variant('"text":"I love Spark!"', '"text":null'), "text"),
    (variant('"retweet_count":3', '"retweet_count":"100+"'), "retweet_count"),
    (variant('"place":{"country":"United Kingdom","country_code":"GB","place_type":"city","name":"London"},', ''), "place"),
    (variant('"country":"United Kingdom",', ''), "place_country"),
    (variant('"geo":{"coordinates":[51.5,-0.25]},', ''), "geo"),
    (variant('"coordinates":[51.5,-0.25]', '"coordinates":[51.5]'), "geo_coordinates"),
    (variant('"Sat Jan 06 23:30:00 +0000 2024"', '"2024-01-06T23:30:00Z"'), "created_at"),
    (variant('"Sat Jan 06 23:30:00 +0000 2024"', '"Sun Jan 06 23:30:00 +0000 2024"'), "created_at"),
    (variant(',"symbols":[{"text":"ACME"}]', ''), "entities"),
]

# Valid edge cases: (line, field, expected value).
VALID_EDGES = [
    (variant('"Sat Jan 06', '"Sat JAN 06'), "createdAtUTC", "2024-01-06 23:30:00"),
    (variant('"retweet_count":3', '"retweet_count":-2.9'), "retweetCount", -2),
    (variant('"retweet_count":3', '"retweet_count":3000000000'), "retweetCount", 2147483647),
    (variant('"retweet_count":3', '"retweet_count":-1e300'), "retweetCount", -2147483648),
    ("  " + GOLDEN_LINES[0] + "\r", "_id", "1"),
    (variant('"coordinates":[51.5,-0.25]', '"coordinates":[0,0]'), "latitude", 0.0),
]
