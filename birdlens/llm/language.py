"""Language identification in two steps: the family, then the language within it.

Linear support vector machines read the frequencies of three-byte letter groups.
The first step separates language families from each other; within a family, one
machine for each pair of languages votes.  Training uses a bounded sample of
labelled texts per language; every text is then scored whole.

Defined results: a null text and one without letters get ``und`` with score 0; a
language outside ``FAMILIES`` is a family of its own; repeated rows are answered
one by one; an empty table gives an empty result.  Without any labelled text every
row is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import extended_schema, unit_hash
from birdlens.llm.letter_grams import grams, has_letter
from birdlens.llm.tokenize import small_batches
from birdlens.sources.tables import read_table

UNKNOWN = "und"
GRAM = 3
FEATURES = 4096
PER_LANGUAGE = 800   # training texts of a language, about

# Languages by family, ISO 639-1.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa sd si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
}


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members.split()), language)


class Model(NamedTuple):
    """Column i of ``weights`` and ``bias`` is the i-th family's machine, then those of ``pairs``."""
    languages: list[str]
    families: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def _frequencies(texts: pa.Array) -> np.ndarray:
    codes, ends = grams(texts, GRAM)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        counts = np.bincount(codes[a:b][codes[a:b] > 0] % FEATURES, minlength=FEATURES)
        out[i] = counts / max(1, counts.sum())
    return out


def _machine(x: np.ndarray, y: np.ndarray, rounds: int = 400, margin_weight: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine by subgradient steps; y is +1 or -1."""
    y = y.astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    mean_w, mean_b, counted = np.zeros_like(w), 0.0, rounds // 2
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))   # classes count alike
    for t in range(1, rounds + 1):
        wrong = ((y * (x @ w + b) < 1) * share * y).astype(np.float32)
        rate = 1 / (margin_weight * (t + 10))
        w += np.float32(rate) * (wrong @ x - np.float32(margin_weight) * w)
        b += rate * 0.01 * float(wrong.sum())
        if t > rounds - counted:                 # the mean of the later steps is steadier than the last
            mean_w, mean_b = mean_w + w / counted, mean_b + b / counted
    return mean_w, mean_b


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = PER_LANGUAGE) -> Model:
    """Train on about ``per_language`` texts of each language in ``lang_col``, chosen by id."""
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang")).filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], [], [], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)]), F.col("lang"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x = _frequencies(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())],
                                             names=["lang", "x"])

    sample = rows.filter(unit_hash(F.col("id")) < share).mapInArrow(read, "lang string, x binary").toArrow()
    lang = np.array(sample.column("lang").to_pylist(), dtype=object)
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
    scale = 1 / max(1e-9, float(np.median(np.linalg.norm(x, axis=1)))) if len(x) else 1.0
    x = x * np.float32(scale)                   # a typical text has length 1
    languages = sorted(set(lang))
    family = np.array([family_of(v) for v in lang], dtype=object)
    families = sorted(set(family))
    machines = [_machine(x, np.where(family == f, 1, -1)) for f in families] if len(families) > 1 \
        else [(np.zeros(FEATURES), 1.0)] * len(families)
    pairs = [(a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    for a, b in pairs:
        some = (lang == a) | (lang == b)
        machines.append(_machine(x[some], np.where(lang[some] == a, 1, -1)))
    return Model(languages, families, pairs, np.array([w * scale for w, _ in machines], np.float32).T.copy(),
                 np.array([b for _, b in machines]))


def _decide(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row of margins."""
    sure = 1 / (1 + np.exp(-np.clip(2 * margins, -50, 50)))
    column = {f: i for i, f in enumerate(model.families)}
    votes = np.zeros((len(margins), len(model.languages)))
    beats = np.ones_like(votes)
    at = {v: i for i, v in enumerate(model.languages)}
    for i, (a, b) in enumerate(model.pairs, len(model.families)):
        for v, p in ((a, sure[:, i]), (b, 1 - sure[:, i])):
            votes[:, at[v]] += (p >= 0.5) + 0.01 * p      # the margin only settles equal votes
            beats[:, at[v]] = np.minimum(beats[:, at[v]], p)
    of_family = np.array([column[family_of(v)] for v in model.languages])
    best_family = margins[:, :len(model.families)].argmax(axis=1)
    votes[of_family != best_family[:, None]] = -1
    best = votes.argmax(axis=1)
    rows = np.arange(len(margins))
    return np.array(model.languages, dtype=object)[best], beats[rows, best] * sure[rows, best_family]


def predict(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang_pred",
            score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score from 0 to 1."""
    kept = [c for c in docs.columns if c not in (lang_col, score_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)   # FEATURES rows, a column per machine

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = model.weights if model.languages else None
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col)
            lang, sure = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if table is not None:
                codes, ends = grams(texts, GRAM)
                used = codes > 0
                counts = np.diff(np.concatenate([[0], np.cumsum(used)])[ends])
                slot = codes % FEATURES
                margins = np.empty((len(texts), table.shape[1]))
                for i in range(table.shape[1]):
                    sums = np.concatenate([[0.0], np.cumsum(np.where(used, table[:, i][slot], 0), dtype=np.float64)])
                    margins[:, i] = np.diff(sums[ends]) / np.maximum(1, counts) + model.bias[i]
                lang, sure = _decide(model, margins)
                for i, text in enumerate(texts):
                    if not has_letter(text.as_py()):
                        lang[i], sure[i] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(lang, pa.string()),
                                              pa.array(sure, pa.float64())], names=[*kept, lang_col, score_col])

    schema = extended_schema(docs, kept, f"{lang_col} string; {score_col} double")
    return docs.select(*kept).mapInArrow(score, schema)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, from its id alone."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each of the ``documents``; a quarter of them is held out of training."""
    docs = read_table(spark, base, "documents")
    model = fit(docs.filter(fold("doc_id", 4) != 2))
    rows = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score")
