"""Stretches of a text that repeat one group of words many times over.

A run is a stretch of words with period q (words q apart are equal) that holds its
period several times and that no neighbouring word extends.  Loops of a text
generator, stuck keys and copied table rows look like this.

1. Where a long enough run can lie at all is found for a whole batch of texts at once:
   such a run repeats every short sequence of words in it at a small distance.  All
   other words are left out, which on ordinary prose is nearly everything.
2. Ukkonen's algorithm builds the suffix tree of the remaining words and that of their
   reversal.  An Euler tour of a tree gives the order of its suffixes and, through
   range minima, the common length of any two of them in constant time.
3. Each run contains a Lyndon word as long as its period.  The longest Lyndon word at
   each position, under the order of words and its reverse, is therefore a candidate
   for the root of a run; it is extended to both sides by common lengths.

Defined results: null texts and texts without words have no runs and an empty
collapsed text; repeated rows are handled one by one; an empty table gives an empty
result.  A worker holds one batch of texts, or one text that is longer than a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdlens.llm.common import extended_schema
from birdlens.llm.tokenize import small_batches

LENGTH = 6     # words of a run at least
REPEATS = 4    # times its period at least
ROUNDS = 30    # of narrowing down; more would only save time
TREE_WORDS = 5_000   # short stretches share a tree of about this size; a long one has its own

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixOrder:
    """Suffixes of a sequence in ascending order, and how much any two have in common.

    ``symbols`` are integers from 0 up; the last one occurs nowhere else.
    """

    def __init__(self, symbols: list[int]):
        order, common = self._tour(symbols, *self._tree(symbols))
        self.rank = np.empty(len(symbols), np.int64)
        self.rank[order] = np.arange(len(symbols))
        self.minima = [np.array(common, np.int32)]          # of 1, 2, 4 ... neighbours
        step = 1
        while 2 * step <= len(symbols):
            low = self.minima[-1]
            self.minima.append(np.minimum(low[:-step], low[step:]))
            step *= 2

    @staticmethod
    def _tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
        """Ukkonen's suffix tree: children by node and first symbol, and each edge's first and last position."""
        n, span = len(symbols), max(symbols) + 1
        child: dict[int, int] = {}
        start, stop, link = [0], [0], [0]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * span + symbols[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i), stop.append(n), link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[below]
                    size = stop[below] - first
                    if length >= size:                       # the active point lies further down
                        node, edge, length = below, edge + size, length - size
                        continue
                    if symbols[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(start)
                    child[key] = middle
                    start.append(first), stop.append(first + length), link.append(0)
                    start[below] = first + length
                    child[middle * span + symbols[first + length]] = below
                    child[middle * span + symbol] = middle + 1
                    start.append(i), stop.append(n), link.append(0)
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        return child, start, stop, span

    @staticmethod
    def _tour(symbols: list[int], child: dict[int, int], start: list[int], stop: list[int],
              span: int) -> tuple[list[int], list[int]]:
        """Leaves from left to right: where each suffix starts, and what it shares with the one before."""
        n = len(symbols)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))[np.argsort(keys)]
        bounds = np.searchsorted(np.sort(keys), np.arange(len(start) + 1) * span).tolist()
        below = below.tolist()
        depth = [0] * len(start)
        order, common = [], []
        lowest, stack = 0, [0]
        while stack:
            node = stack.pop()
            if node < 0:                                      # a later child: the tour came up to its parent
                node = -node
                lowest = depth[node] - (stop[node] - start[node])
            a, b = bounds[node], bounds[node + 1]
            if a == b:
                order.append(n - depth[node])
                common.append(lowest)
                continue
            here = depth[node]
            for next_node in below[a:b]:
                depth[next_node] = here + stop[next_node] - start[next_node]
            stack.extend([-x for x in below[b - 1:a:-1]])
            stack.append(below[a])
        return order, common

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of what suffixes i and j have in common at their start; i and j differ."""
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            some = level == k
            low = self.minima[k]
            out[some] = np.minimum(low[a[some]], low[b[some] - (1 << int(k))])
        return out


def _lyndon_lengths(rank: list[int]) -> tuple[list[int], list[int]]:
    """Positions where a longest Lyndon word starts that ends before the sequence does, and its length."""
    at, size, stack = [], [], []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            j = stack.pop()
            at.append(j), size.append(i - j)
        stack.append(i)
    return at, size


def runs_of(symbols: list[int], length: int = LENGTH, repeats: int = REPEATS) -> np.ndarray:
    """(start, end, period) of each run; the first and the last symbol occur nowhere else."""
    n = len(symbols)
    ahead, back = SuffixOrder(symbols), SuffixOrder(symbols[::-1])
    found = [_lyndon_lengths(r.tolist()) for r in (ahead.rank, -ahead.rank)]
    at, period = (np.array(x[0] + y[0], np.int64) for x, y in zip(*[[(a, ()) for a in f] for f in found]))
    some = (at > 0) & (at + period < n)
    at, period = at[some], period[some]
    end = at + period + ahead.common(at, at + period)
    start = at - back.common(n - at, n - at - period)
    runs = np.stack([start, end, period], axis=1)
    return np.unique(runs[end - start >= np.maximum(length, repeats * period)], axis=0)


def _possible(words: np.ndarray, borders: np.ndarray, length: int, repeats: int) -> list[tuple[int, int]]:
    """Stretches that contain every run of texts given as one array of word hashes.

    All sequences of ``width`` words in a run, but for the last period, come again one
    period later.  So a run shows as an unbroken row of positions whose sequence comes
    again soon, at a distance that the row's own length limits.
    """
    width = min(max(length, repeats * q) - q for q in range(1, length + 1))
    count = len(words) - width + 1
    if count < 1:
        return []
    text = np.repeat(np.arange(len(borders) - 1, dtype=np.uint64), np.diff(borders))
    grams = text[:count] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(width):
        grams = (grams ^ words[i:i + count]) * np.uint64(0xFF51AFD7ED558CCD)
        grams ^= grams >> np.uint64(32)
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    distance = np.zeros(count, np.int64)
    distance[order[again]] = order[again + 1] - order[again]
    distance[text[:count] != text[width - 1:]] = 0
    where = np.flatnonzero(distance)
    for _ in range(ROUNDS):
        row = np.cumsum(np.diff(where, prepend=-2) > 1) - 1
        size = np.bincount(row)
        near = distance[where] <= (size[row] + width - 1) // (repeats - 1) if len(where) else np.ones(0, bool)
        if near.all():
            break
        where = where[near]
    if not len(where):
        return []
    row = np.cumsum(np.diff(where, prepend=-2) > 1) - 1
    first = np.flatnonzero(np.diff(row, prepend=-1))
    last = np.append(first[1:], len(where)) - 1
    size = last - first + 1
    stop = where[last] + width + (size + width - 1) // (repeats - 1)
    stop = np.minimum(stop, borders[text[where[first]].astype(np.int64) + 1])
    out: list[tuple[int, int]] = []
    for a, b in zip(where[first].tolist(), stop.tolist()):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def batch_runs(texts: list[list[bytes]], length: int = LENGTH, repeats: int = REPEATS) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, given as its words: (start, length, period) by start and period."""
    borders = np.cumsum([0, *map(len, texts)])
    words = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, int(borders[-1])).view(np.uint64)
    parts = _possible(words, borders, length, repeats)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not parts:
        return found
    owner = (np.searchsorted(borders, [a for a, _ in parts], side="right") - 1).tolist()
    size = np.cumsum([b - a for a, b in parts]) // TREE_WORDS
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(parts)]
    for some in map(slice, cuts, cuts[1:]):
        _search(texts, borders, owner[some], parts[some], length, repeats, found)
    for runs_found in found:
        runs_found.sort(key=lambda r: (r[0], r[2]))
    return found


def _search(texts: list[list[bytes]], borders: np.ndarray, owner: list[int], parts: list[tuple[int, int]],
            length: int, repeats: int, found: list[list[tuple[int, int, int]]]) -> None:
    """Add the runs of some stretches to ``found``: all in one sequence, each between two symbols of its own."""
    number: dict[bytes, int] = {}
    symbols, at = [0], []
    for k, (a, b) in zip(owner, parts):
        at.append(len(symbols))
        shift = int(borders[k])
        symbols += [number.setdefault(w, len(number) + len(parts) + 1) for w in texts[k][a - shift:b - shift]]
        symbols.append(len(at))
    runs = runs_of(symbols, length, repeats)
    part = np.searchsorted(at, runs[:, 0], side="right") - 1
    for p, (start, end, period) in zip(part.tolist(), runs.tolist()):
        found[owner[p]].append((start - at[p] + parts[p][0] - int(borders[owner[p]]), end - start, period))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that any run holds after its first period."""
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, size, period in runs:
            drop[start + period] += 1
            drop[start + size] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              length: int = LENGTH, repeats: int = REPEATS) -> DataFrame:
    """Per row: the id, ``runs`` (start, length and period in words) and the ``collapsed`` text.

    Runs have ``length`` words and ``repeats`` periods at least.  The collapsed text keeps
    the first period of each run and puts one space between words.
    """
    if length < 2 or repeats < 2:
        raise ValueError("a run has two words and two periods at least")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.split() for t in batch.column("text").fill_null("").cast(pa.binary()).to_pylist()]
            runs = batch_runs(texts, length, repeats)
            collapsed = [_collapse(words, r) for words, r in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], RUNS),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    schema = extended_schema(rows, ["id"], "runs array<struct<start:bigint,length:bigint,period:bigint>>; collapsed string")
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of :func:`find_runs`: the number of runs, the longest one and two digests.

    ``runs_sha256`` covers ``start,length,period`` of every run, a line each;
    ``collapsed_sha256`` the collapsed text.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"),
                                                              r["period"].alias("period"))))
    return (found.withColumns({"best run": best, "run lines": F.concat_ws("", lines)})
            .select(id_col, F.size("runs").cast("long").alias("n_runs"),
                    F.col("best run.start").alias("start"), (-F.col("best run.size")).alias("length"),
                    F.col("best run.period").alias("period"),
                    F.floor(-F.col("best run.size") * 1000 / F.col("best run.period")).alias("exponent_milli"),
                    F.sha2(F.col("run lines").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
