"""Keeping one row per tweet id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_rank(order: Sequence[str]) -> Column:
    """The ``order`` columns as one comparable value, nulls last."""
    return F.struct(*[c for name in order for c in (F.col(name).isNull(), F.col(name))])


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple (nulls last).

    Written as ``min_by`` in a grouped aggregation, so Spark combines rows
    map-side before the shuffle: a hot id that repeats in a third of the input
    still reaches the reducer as one row per input partition, never as one
    huge group.  A missing order value never counts as the smallest.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), order_rank(order))
    return (df.groupBy(*keys).agg(best.alias("_best"))
              .select(*keys, *[F.col("_best")[c].alias(c) for c in cols]))
