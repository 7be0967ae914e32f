"""Token ids of whole texts, from a public tokenizer's vocabulary file.

Byte-pair encoding never crosses the border between a word and the white space or
punctuation after it, so a text can be encoded piece by piece.  Words repeat, and
each worker keeps the ids of those that it has met in two batches; the many that never
come again take no memory.  Texts are cut into pieces, the
pieces looked up and their ids put together for a whole batch at once; that is many
times faster than encoding every text from scratch and gives the same ids.  A text
with control characters, unusual spaces or the name of one of the tokenizer's special
tokens is encoded in one go instead.

The file is read on the executors, so its path must exist on every machine.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from birdlens.llm.shingles import column_bytes

KEEP_WORDS = 500_000     # words whose ids a worker holds before it forgets the rare ones
KEEP_IDS = 4_000_000     # and ids in all of them
BATCH_BYTES = 5_000_000  # of text cut and looked up at once
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MET = 1 << 23            # marks for words met once; words that share a mark are kept a batch too early

LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"   # without İ, whose lower case is two characters
PLAIN_WORD = re.compile(rf" ?[{LETTERS}]+\Z")
UNUSUAL = r"[\x00-\x08\x0b-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]"

_CLOSING = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))   # an apostrophe can start a piece like 's

_encoders: dict[str, "Encoder"] = {}
_BYTES = np.arange(256)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data == 10) | (data == 9)


def _is_letter(data: np.ndarray) -> np.ndarray:
    low = data | np.uint8(32)
    low -= np.uint8(97)
    return low < 26


def _in_letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to one of ``LETTERS``; those outside ASCII take two bytes."""
    out = _is_letter(data)
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC9))
    code = (data[lead].astype(np.int32) & 31) << 6 | data[lead + 1] & 63
    lead = lead[(code <= 0x24F) & ~np.isin(code, [0xD7, 0xF7, 0x130])]
    out[lead] = out[lead + 1] = True
    return out


def _pieces(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, given all their bytes and where each text starts.

    A piece is white space with what follows it up to the next white space; punctuation at
    its end is a piece of its own after a plain word, and so is a single line break before a
    letter.
    """
    n = len(data)
    first = np.zeros(n + 1, bool)                 # starts of texts
    first[ends] = True
    blank = np.ones(n + 2, bool)                  # blank[i + 1] is that of byte i
    blank[1:-1] = _is_blank(data)
    before, here = blank[:-2] | first[:-1], blank[1:-1]
    starts = first[:-1] | here & ~before
    # runs without white space
    run = np.flatnonzero(~here & before)
    after = np.flatnonzero(~here & (blank[2:] | first[1:])) + 1
    # the punctuation that ends a run, and whether the rest of it is letters
    closing = _CLOSING[data]
    stopped = closing[after - 1]
    begin, after = run[stopped], after[stopped]
    last = after.copy()
    going = np.arange(len(last))
    while len(going):
        last[going] -= 1
        going = going[(last[going] > begin[going]) & closing[last[going] - 1]]
    other = np.zeros(n + 1, bool)
    np.logical_not(_in_letters(data), out=other[:-1])
    word = last > begin
    if len(last):
        word &= ~np.logical_or.reduceat(other, np.stack([begin, last], axis=1).ravel())[::2]
    ended = np.isin(data[np.minimum(after, n - 1)], [10, 32]) | first[after]
    starts[last[word & ended]] = True
    # a line break alone before a letter
    alone = run[(run > 0) & ~first[run] & _is_letter(data[run])]
    alone = alone[(data[alone - 1] == 10) & ((alone < 2) | ~blank[alone - 1] | first[alone - 1])]
    starts[alone] = True
    return np.flatnonzero(starts)


class Encoder:
    """Ids of the texts of a column, as the tokenizer gives them without added tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([UNUSUAL, *map(re.escape, names)]), re.IGNORECASE)
        # bytes without which a text can't need that: control characters, starts of unusual spaces and of names
        self.suspect = (_BYTES < 9) | (_BYTES > 10) & (_BYTES < 32) | np.isin(_BYTES, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF])
        for name in names:
            self.suspect[[ord(c) for c in (name[0].lower(), name[0].upper()) if ord(c) < 128]] = True
            self.suspect[128:] |= ord(name[0]) >= 128
        self.comma = self._ids(",")
        # some tokenizers ignore white space between words and the case of letters
        self.folds = all(self._ids(odd).tolist() == self._ids(plain).tolist() for odd, plain in
                         ((" The", "the"), ("\n\n Qzxj", "qzxj"), ("LANGUAGE \t", "language"), (" \n", "")))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, "<u4")              # of all known pieces, one after the other
        self.ends = np.zeros(1, np.int64)
        self.used = np.zeros(0, np.int64)          # batches that a piece was in
        self.met = np.zeros(MET, bool)             # by hash, pieces met so far
        self.passing: list[str] = []               # pieces met for the first time, the last ones in ``known``

    def _tidy(self) -> None:
        """Keep the pieces that most batches had, half of what a worker may hold at most."""
        kept = np.argsort(-self.used, kind="stable")[:KEEP_WORDS // 2]
        kept = kept[np.cumsum(self.ends[kept + 1] - self.ends[kept]) <= KEEP_IDS // 2]
        kept = np.sort(kept[self.used[kept] > 1])
        first, size = self.ends[kept], self.ends[kept + 1] - self.ends[kept]
        names = list(self.known)
        self.known = {names[i]: k for k, i in enumerate(kept.tolist())}
        self.ends = np.concatenate([[0], np.cumsum(size)])
        self.ids = self.ids[np.repeat(first - self.ends[:-1], size) + np.arange(self.ends[-1])]
        self.used = self.used[kept] // 2           # words that have gone out of use make room in time
        self.met[:] = False

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _all_ids(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(list(chain.from_iterable(x.ids for x in found)), "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces; plain words are encoded together with commas between."""
        if not pieces:
            return
        words, others = [], []
        for p in pieces:
            (words if PLAIN_WORD.match(p) else others).append(p)
        # some words at a time, as the tokenizer takes longer over a long text
        texts = [",".join(words[i:i + 50]) + "," for i in range(0, len(words), 50)]
        parts, sizes = [np.zeros(0, "<u4")], []
        for i in range(0, len(texts), 100):
            ids = self._all_ids(texts[i:i + 100])
            commas = np.flatnonzero(ids == self.comma[0])
            if len(commas) != len(words[i * 50:(i + 100) * 50]):
                raise ValueError("the tokenizer joins words across commas")
            parts.append(np.delete(ids, commas))
            sizes.append(np.diff(commas, prepend=-1) - 1)
        for i in range(0, len(others), 5000):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(others[i:i + 5000], add_special_tokens=False)]
            parts.append(np.array(list(chain.from_iterable(found)), "<u4"))
            sizes.append(np.array([len(x) for x in found], np.int64))
        for p in (*words, *others):
            self.known[p] = len(self.known)
        self.ids = np.concatenate([self.ids, *parts])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.used = np.concatenate([self.used, np.zeros(len(pieces), np.int64)])

    def _look_up(self, pieces: list[str]) -> np.ndarray:
        """Number of each piece among the known ones."""
        new = set(pieces).difference(self.known)
        if len(self.known) > KEEP_WORDS or len(self.ids) > KEEP_IDS:
            self._tidy()
            new = set(pieces).difference(self.known)
        if new:
            new = list(new)
            marks = np.fromiter(map(hash, new), np.int64, len(new)) % MET
            again = self.met[marks].tolist()
            self.met[marks] = True
            self._learn([p for p, a in zip(new, again) if a])
            self.passing = [p for p, a in zip(new, again) if not a]
            self._learn(self.passing)
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        self.used[numbers] += 1
        return numbers

    def _drop_passing(self) -> None:
        """Forget the pieces that only the batch just encoded has had."""
        for p in self.passing:
            del self.known[p]
        self.passing = []
        kept = len(self.known)
        self.ids, self.ends, self.used = self.ids[:self.ends[kept]].copy(), self.ends[:kept + 1].copy(), self.used[:kept].copy()

    def _encoded_whole(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """Ids of the texts that can't be cut into pieces, by place."""
        data, ends = column_bytes(texts)
        marks = np.flatnonzero(self.suspect[data])
        some = np.unique(np.searchsorted(ends, marks, side="right") - 1)
        found = zip(some.tolist(), texts.take(pa.array(some)).to_pylist())
        return {i: self._ids(t) for i, t in found if self.whole.search(t)}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and where each text starts; null counts as empty."""
        texts = texts.fill_null("")
        apart = self._encoded_whole(texts)
        if apart:
            texts = pc.if_else(pa.array([i in apart for i in range(len(texts))]), "", texts)
        data, ends = column_bytes(texts)
        starts = _pieces(data, ends) if len(data) else np.zeros(0, np.int64)
        if self.folds:
            solid = ~_is_blank(data)
            place = np.zeros(len(data) + 1, np.int32)
            np.cumsum(solid, out=place[1:])
            data = data[solid]
            data += ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)
            starts, ends = place[starts], place[ends]
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        number = self._look_up(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        first, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        total = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(total[-1], dtype=np.int32)      # an array of the batch's ids is large, so it is reused
        place += np.repeat((first - total[:-1]).astype(np.int32), size)
        ids = self.ids[place]
        del place, first, size, number, pieces
        self._drop_passing()
        borders = total[np.searchsorted(starts, ends)]
        if apart:                                  # their places are still empty
            ids = np.insert(ids, np.repeat(borders[list(apart)], [len(x) for x in apart.values()]), np.concatenate(list(apart.values())))
            more = np.zeros(len(borders), np.int64)
            more[np.array(list(apart)) + 1] = [len(x) for x in apart.values()]
            borders = borders + np.cumsum(more)
        return np.insert(ids, borders[1:], end_id), borders + np.arange(len(borders))


def encoder(path: str) -> Encoder:
    """This worker's encoder for a file; it lives as long as the worker."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = Encoder(path)
    return _encoders[path]


@contextmanager
def sent_in_small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send texts to the workers in batches that they encode at once.

    By default 10,000 texts go together, however long; an executor holds such a batch several times.
    """
    before = spark.conf.get(ARROW_BYTES)
    spark.conf.set(ARROW_BYTES, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(ARROW_BYTES, before)


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        group = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
