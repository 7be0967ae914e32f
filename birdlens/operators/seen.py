"""Which ids of a small batch may be among very many known ones: a filter that grows with the ids.

The filter is a table of 256-bit blocks, sixteen bits for each known id.  One hash of an
id picks the block, another sets a bit in each of its eight words.  So an id is looked up
with a single join, and the filter never fills up however many ids there are: about one
new id in five hundred looks known.

The batch, not the filter, is what gets broadcast when it is small; the filter is scanned
where it lies, at a tenth or less of the size of the ids themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
IDS_PER_BLOCK = 16
BROADCAST_ROWS = 2_000_000


def blocks_for(ids: int) -> int:
    """Blocks of a filter for so many ids."""
    return max(1, math.ceil(ids / IDS_PER_BLOCK))


def _bits(key: Column) -> list[Column]:
    """The bit that an id sets in each word."""
    places = F.xxhash64(F.lit("bits"), key)
    return [F.call_function("shiftleft", F.lit(1), F.shiftright(places, 5 * w).bitwiseAND(31).cast("int")) for w in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def seen_filter(ids: DataFrame, blocks: int, key: str = "_id") -> DataFrame:
    """``block, word_0 .. word_7`` over all ids."""
    rows = ids.select(_block(F.col(key), blocks), *[b.alias(f"word_{w}") for w, b in enumerate(_bits(F.col(key)))])
    return rows.groupBy("block").agg(*[F.bit_or(f"word_{w}").alias(f"word_{w}") for w in range(WORDS)])


def maybe_seen(rows: DataFrame, seen: DataFrame, blocks: int, few: bool, key: str = "_id") -> DataFrame:
    """The ids of ``rows`` that may be in the filter; every id that is in it is among them.

    ``few`` says that ``rows`` are few enough to be sent to every task.
    """
    asked = rows.select(key, _block(F.col(key), blocks))
    found = seen.join(F.broadcast(asked) if few else asked, "block")
    for w, bit in enumerate(_bits(F.col(key))):
        found = found.where(F.col(f"word_{w}").bitwiseAND(bit) != 0)
    return found.select(key)


@contextmanager
def without_known(rows: DataFrame, known: DataFrame, seen: DataFrame, blocks: int, key: str = "_id") -> Iterator[DataFrame]:
    """``rows`` whose id is not in ``known``, of which ``seen`` is the filter; to be used within the context.

    What the filter reports is checked against the ids themselves, so no new row is lost.
    ``rows`` are read several times: persist them first.
    """
    few = rows.count() <= BROADCAST_ROWS
    hits = maybe_seen(rows, seen, blocks, few, key).persist()
    try:
        if hits.isEmpty():
            yield rows
        else:
            repeats = known.select(key).join(F.broadcast(hits) if few else hits, key, "left_semi")
            yield rows.join(repeats, key, "left_anti")
    finally:
        hits.unpersist()
