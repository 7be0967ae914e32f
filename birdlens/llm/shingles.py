"""Sets of word shingles as 63-bit hashes, computed on whole Arrow columns.

Words are the runs of bytes other than space, tab, line feed and the like; A-Z
count as a-z.  Every word's hash comes from running sums over the text, so no
step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15           # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE ** i and its inverse for i < n."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts; null counts as empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    data, ends = column_bytes(texts)
    up, down = _power_table(len(data) + 1)
    data = _LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    starts = word[1:-1] & ~word[:-2]
    inner = ends[(ends > 0) & (ends < len(data))]
    starts[inner] = word[1:-1][inner]                       # a word never runs on into the next text
    stops = word[1:-1] & ~word[2:]
    stops[inner - 1] = word[1:-1][inner - 1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_mix(data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    words = _mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    joined = words
    for i in range(1, width):
        joined = _mix(joined[:-1] * np.uint64(_BASE) + words[i:]) if len(joined) else joined
    borders = np.searchsorted(starts, ends)
    for a, b in zip(borders, borders[1:]):
        if b - a >= width:
            hashes = joined[a:b - width + 1]
        elif b > a:
            whole = words[a:a + 1]
            for i in range(a + 1, b):
                whole = _mix(whole * np.uint64(_BASE) + words[i:i + 1])
            hashes = _mix(whole + np.uint64(b - a))
        else:
            hashes = words[:0]
        yield np.unique(hashes >> np.uint64(1)).astype(np.int64)
