"""Packing documents into fixed-length training sequences, best two fit.

A document longer than a sequence is cut into full pieces; only its first piece
may be shorter.  What is left to pack are the short pieces.  They are dealt at
random into groups of bounded size, which are packed independently: every group
has the same mix of lengths, and each wastes at most the end of its last few
sequences.

Inside a group a sequence is filled greedily with the longest piece that fits.
If a gap remains, its smallest piece is taken out again and replaced by the two
unpacked pieces that fill the widened gap best, if they fill it better.

Defined results: null text counts as empty and gives one piece with just the end
token; repeated rows and rows that share an id are packed one by one; an empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import stored
from birdlens.llm.tokenize import BATCH_BYTES, encoder, sent_in_small_batches, small_batches, tokenizer_file
from birdlens.sources.tables import read_table

GROUP = 50_000  # short pieces that one task packs together


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, length: int,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of at most ``length``: id, piece, start, length, ids_crc32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in small_batches(batches, most_bytes=BATCH_BYTES):
            rows = []
            ids, texts = words.encode(batch.column("text"), end_id)
            texts = texts.tolist()
            for doc_id, at, to in zip(batch.column("id").to_pylist(), texts, texts[1:]):
                n = to - at
                borders = [0, *range(n % length or length, n + 1, length)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[at + a:at + b]))
                         for i, (a, b) in enumerate(zip(borders, borders[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long"))


def _largest(available: int, most: int) -> int:
    """The largest size up to ``most`` in a bit set of sizes; 0 if none."""
    return max(0, (available & ((2 << most) - 1)).bit_length() - 1)


def _best_two(left: np.ndarray, available: int, room: int, more_than: int) -> tuple[int, int] | None:
    """Two available sizes whose sum is as near to ``room`` as can be, above ``more_than``."""
    for total in range(room, more_than, -1):
        a = _largest(available, total - 1)
        while a * 2 >= total:
            b = total - a
            if available >> b & 1 and (a != b or left[a] > 1):
                return a, b
            a = _largest(available, a - 1) if a else 0
            if not a:
                break
    return None


def best_two_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given sizes (1 to ``length``)."""
    order = np.argsort(sizes, kind="stable")
    left = np.bincount(sizes, minlength=length + 1)
    taken_to = np.cumsum(left)            # pieces of size s end here in ``order``
    available = sum(1 << int(s) for s in np.flatnonzero(left))

    def take(size: int) -> None:
        nonlocal available
        left[size] -= 1
        if not left[size]:
            available ^= 1 << size

    sequence, offset, number = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    while available:
        held, gap = [], length
        while size := _largest(available, gap):
            take(size)
            held.append(size)
            gap -= size
        if gap and available:
            smallest = held[-1]
            if two := _best_two(left, available, gap + smallest, smallest):
                held.pop()
                for size in two:
                    take(size)
                left[smallest] += 1
                available |= 1 << smallest
                held += two
        at = 0
        for size in held:
            taken_to[size] -= 1
            i = order[taken_to[size]]
            sequence[i], offset[i] = number, at
            at += size
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs columns id, piece, start, length."""
    with sent_in_small_batches(pieces.sparkSession):
        pieces = stored(pieces, "pack-pieces")
    groups = max(1, pieces.filter(F.col("length") < length).count() // group)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece", "start", "ids_crc32"], ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=sequence * groups + key[0], offset=offset)[fields]

    fields = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join([*[f"{n} {t}" for n, t in pieces.dtypes], "sequence_id long, offset long"])
    short = (pieces.filter(F.col("length") < length)
             .groupBy(F.pmod(F.xxhash64("id", "ids_crc32"), F.lit(groups)).alias("group"))
             .applyInPandas(pack, schema))
    # a full piece is a sequence of its own; its number is negative, so it never meets a packed one
    full = (pieces.filter(F.col("length") == length)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    return short.unionByName(full)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, length: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes; one row per piece."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    return (pack_pieces(cut_pieces(docs, vocabulary, end_id, length, id_col, text_col), length)
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, base, "documents"))
