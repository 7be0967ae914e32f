"""The current tweet store: stored tweets with their latest sentiment patch applied.

The store and the patch log are both append-only.  A patch sets ``fullText``
and ``sentiment`` of one tweet id; for each id the patch with the greatest
``batch_id`` wins (rows of one batch and id are equal, so a replayed batch
changes nothing).  A patch for an id the store does not hold inserts a row
whose other columns are null.  A patch value is taken because a patch row
exists, not by ``coalesce``, so a patch can also reset a label to null.

Plan shape: the patch log is reduced to one row per id with a partial
(map-side) ``max_by`` aggregation, and joined to the store with one full
outer join on ``_id``.  Metrics rarely need the text itself, only whether it
matches a keyword; :func:`current_tweets` can compute such text flags on
each side *before* the join, so the shuffle carries a boolean instead of the
tweet text.  That is exact, because the current text is either the patch's
text or the store's, and the flag is a function of it alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from birdlens.schemas import STORED_COLUMNS

# Columns a patch may change.
PATCHED = ("fullText", "sentiment")


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                T.FloatType, T.DoubleType, T.DateType, T.TimestampType)


def latest_patches(patches: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """One row per ``_id``: struct ``p`` of ``fields`` from its greatest ``batch_id``.

    When every field is fixed-width (flags, labels, numbers) each is reduced
    with its own ``max_by`` plus a "patch exists" marker, which keeps the
    aggregation buffer fixed-width so Spark can hash-aggregate; otherwise one
    ``max_by`` over a struct is used (a sort-based aggregate).  Rows of one id
    and batch are equal, so both forms pick the same values.
    """
    staged = patches.select("_id", F.col("batch_id").alias("_batch"),
                            *[c.alias(n) for n, c in fields.items()])
    types = {f.name: f.dataType for f in staged.schema.fields}
    if all(isinstance(types[n], _FIXED_WIDTH) for n in fields):
        agg = staged.groupBy("_id").agg(
            F.max(F.lit(True)).alias("_has"),
            *[F.max_by(F.col(n), F.col("_batch")).alias(n) for n in fields])
        args = []
        for n in fields:
            args += [F.lit(n), F.col(n)]
        return agg.select("_id", F.when(F.col("_has"), F.named_struct(*args)).alias("p"))
    args = []
    for n in fields:
        args += [F.lit(n), F.col(n)]
    payload = F.named_struct(*args)
    return staged.groupBy("_id").agg(F.max_by(payload, F.col("_batch")).alias("p"))


def current_tweets(store: DataFrame, patches: DataFrame,
                   columns: Sequence[str] = STORED_COLUMNS,
                   text_flags: Mapping[str, Callable[[Column], Column]] | None = None,
                   store_flags: Mapping[str, Column] | None = None) -> DataFrame:
    """Current tweets with ``columns`` (``_id`` always first).

    ``text_flags`` maps a name to a function of the text column; the result is
    that function of the *current* text, computed before the join.
    ``store_flags`` maps a name to an expression over store columns that a
    patch never changes (null for ids only a patch knows).
    """
    text_flags = dict(text_flags or {})
    store_flags = dict(store_flags or {})
    cols = [c for c in columns if c != "_id"]
    plain = [c for c in cols if c not in PATCHED]
    patched = [c for c in cols if c in PATCHED]

    store_side = store.select(
        "_id", *plain, *patched,
        *[fn(F.col("fullText")).alias(n) for n, fn in text_flags.items()],
        *[expr.alias(n) for n, expr in store_flags.items()])
    patch_fields = {c: F.col(c) for c in patched}
    patch_fields.update({n: fn(F.col("fullText")) for n, fn in text_flags.items()})
    if not patch_fields:
        patch_fields = {"_seen": F.lit(True)}
    latest = latest_patches(patches, patch_fields)

    joined = store_side.join(latest, on="_id", how="full")
    has_patch = F.col("p").isNotNull()

    def winner(name: str) -> Column:
        return F.when(has_patch, F.col("p")[name]).otherwise(F.col(name)).alias(name)

    out = [F.col("_id")]
    for c in cols:
        out.append(winner(c) if c in PATCHED else F.col(c))
    out += [winner(n) for n in text_flags]
    out += [F.col(n) for n in store_flags]
    return joined.select(*out)


def merge_patches(store: DataFrame, patches: DataFrame) -> DataFrame:
    """All twelve columns of the current store."""
    return current_tweets(store, patches, STORED_COLUMNS)
