"""Patch merging against a brute-force model of the same rule."""

from pyspark.sql import functions as F

from birdlens.functions.keywords import text_matches
from birdlens.operators.current import current_tweets, merge_patches
from birdlens.schemas import PATCH_SCHEMA, STORED_SCHEMA
from tests.conftest import bag

STORE = [  # made-up stored tweets
    ("1", "happy day", None, ["a"], 1.0, 2.0, "X", "XX", "city", "p", 0, None),
    ("2", "sad day", None, [], 0.0, 0.0, "", "", "", "", 1, 1),
    ("3", "plain", None, None, 0.0, 0.0, "Y", "YY", "city", "q", 2, -1),
]
PATCHES = [  # made-up patch log: id, text, label, batch
    ("1", "happy day", 1, 0), ("1", "happy day!", 0, 3), ("1", "happy day!", 0, 3),
    ("2", "sad day", None, 5),          # reset to unscored
    ("7", "new one", 0, 2),             # unknown id: inserted
    ("3", "plain", 1, 1), ("3", "plain old", -1, 0),
]


def brute(store, patches):
    latest = {}
    for pid, text, label, batch in patches:
        if pid not in latest or batch > latest[pid][2]:
            latest[pid] = (text, label, batch)
    out = []
    seen = set()
    for row in store:
        seen.add(row[0])
        if row[0] in latest:
            t, s, _ = latest[row[0]]
            out.append((row[0], t) + row[2:11] + (s,))
        else:
            out.append(row)
    for pid, (t, s, _) in latest.items():
        if pid not in seen:
            out.append((pid, t) + (None,) * 9 + (s,))
    return out


def test_merge_matches_brute_force(spark):
    store = spark.createDataFrame(STORE, STORED_SCHEMA)
    patches = spark.createDataFrame(PATCHES, PATCH_SCHEMA)
    assert bag(merge_patches(store, patches).collect()) == bag(brute(STORE, PATCHES))


def test_replayed_batch_changes_nothing(spark):
    store = spark.createDataFrame(STORE, STORED_SCHEMA)
    once = spark.createDataFrame(PATCHES, PATCH_SCHEMA)
    twice = once.unionByName(once.where(F.col("batch_id") == 3))
    assert bag(merge_patches(store, once).collect()) == bag(merge_patches(store, twice).collect())


def test_text_flags_see_the_patched_text(spark):
    store = spark.createDataFrame(STORE, STORED_SCHEMA)
    patches = spark.createDataFrame(PATCHES, PATCH_SCHEMA)
    cur = current_tweets(store, patches, ["_id", "sentiment"],
                         text_flags={"hit": lambda t: text_matches(t, "old|new|!")})
    got = {r["_id"]: r["hit"] for r in cur.collect()}
    assert got == {"1": True, "2": False, "3": False, "7": True}
