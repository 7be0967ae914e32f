"""Stream scenarios over small made-up archive files."""

import os

import pytest
from birdlens.operators.tweets import PARTS, spread
from birdlens.sources.lines import number_lines, read_lines
from tests.golden import GOLDEN_LINES

NOW = {"availableNow": True}
# a new id dated a year earlier (Sun Jan 08 2023)
LATE = (GOLDEN_LINES[1].replace('"id":2,"id_str":"2"', '"id":8,"id_str":"8"')
        .replace("Sun Jan 07 01:45:00 +0200 2024", "Sun Jan 08 01:45:00 +0200 2023"))
CHANGED = GOLDEN_LINES[0].replace('"retweet_count":3', '"retweet_count":99')


_CLOCK = [1_700_000_000]


def write_file(folder, name, lines):
    """Write an archive file; each new file gets a later modification time,
    which is the order a file stream takes files in."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def test_tasks_of_a_spread_input_grow_in_number_with_it(spark):
    cores = spark.sparkContext.defaultParallelism
    for parts in range(1, cores):
        assert spread(spark.range(0, 100, 1, parts)).rdd.getNumPartitions() == max(cores, PARTS * parts)
    assert spread(spark.range(0, 100, 1, cores)).rdd.getNumPartitions() == cores


def test_lines_keep_their_numbers_in_files_read_in_splits(spark, tmp_dir):
    # made-up lines: a byte-order mark, carriage returns, empty lines, no line feed at the end
    files = {"a": "\ufeff" + "".join(f"line {i} é\r\n" if i % 3 else "\n" for i in range(500)) + "end",
             "b": "".join(f"{i}\n" for i in range(300)), "c": "\ufeffone\n", "d": "x", "e": ""}
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    want = {(name, i + 1, line) for name, text in files.items() if text
            for i, line in enumerate(text.removesuffix("\n").split("\n"))}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_lines(spark, tmp_dir)
        assert {(r["path"][-1], r["line_no"], r["value"]) for r in got.collect()} == want
        seen = []
        read_lines(spark, tmp_dir, stream=True).writeStream.foreachBatch(
            lambda batch, _: seen.extend([batch.rdd.getNumPartitions(), *number_lines(batch).collect()])
        ).trigger(**NOW).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert seen[0] > 10
    assert {(r["path"][-1], r["line_no"], r["value"]) for r in seen[1:]} == want
