"""Byte n-grams of text columns, computed on whole Arrow columns.

Letters are lower-cased, everything else counts as a space, so that quotes,
digits and marks around a word do not change its n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from birdlens.llm.shingles import column_bytes

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit codes of all n-grams of a column, and where each text's begin (with the end).

    Each text is read with a space before and after it; n-grams of two spaces
    or more at an end are left out by giving them code 0.
    """
    data, ends = column_bytes(texts)
    data = np.insert(_LETTERS[data], np.repeat(ends[1:], n - 1), 32)
    data = np.concatenate([np.full(1, 32, np.uint8), data])
    ends = ends + np.arange(len(ends)) * (n - 1)
    code = np.zeros(max(0, len(data) - n + 1), np.uint64)
    for i in range(n):
        code = (code << np.uint64(8)) | data[i:i + len(code)]
    code = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    blank = (data == 32)
    code[(blank[:-1] & blank[1:])[:len(code)]] = 0
    code[(blank[n - 2:-1] & blank[n - 1:])[:len(code)]] = 0
    return code, np.minimum(ends, len(code))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))
