"""Periodic runs against a search that tries every period at every position."""

import hashlib
import random

from birdlens.llm.periodic_runs import batch_runs, find_runs, run_summary


def runs_by_trial(words, length=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(length, repeats * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def looping_text(rng):
    words, kinds = [], rng.choice([1, 2, 3, 50])
    for _ in range(rng.randint(0, 8)):
        root = [str(rng.randrange(kinds)).encode() for _ in range(rng.randint(1, 5))]
        words += (root * rng.randint(1, 7))[:rng.randint(1, 30)]
    return words


def test_runs_equal_a_trial_of_all_periods():
    rng = random.Random(7)
    for length, repeats in ((6, 4), (4, 2), (9, 3)):
        for _ in range(400):
            texts = [looping_text(rng) for _ in range(rng.randint(1, 5))]
            assert batch_runs(texts, length, repeats) == [runs_by_trial(t, length, repeats) for t in texts]


def test_a_long_loop_is_one_run():
    assert batch_runs([[b"a", b"b", b"c"] * 20_000, [b"x"] * 5]) == [[(0, 60_000, 3)], []]


def test_summary_of_odd_rows(spark):
    texts = ["so so\tso so so so\nend", None, "", " \t ", "one two", "no break " * 7, "so so so so so so end"]
    docs = spark.createDataFrame([(i % 6, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = find_runs(docs)
    assert [r.collapsed for r in found.orderBy("doc_id", "collapsed").collect()] == \
        ["so end", "so end", "", "", "", "one two", "no break"]
    empty = hashlib.sha256(b"").hexdigest()
    rows = {r.doc_id: r for r in run_summary(found).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (1, 0, 6, 1, 6000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert (rows[1].n_runs, rows[1].start, rows[1].runs_sha256, rows[1].collapsed_sha256) == (0, None, empty, empty)
    assert run_summary(find_runs(docs.limit(0))).collect() == []
