"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Most of a corpus has no label, and some of what has none is toxic.  The classifier
therefore minimises the non-negative positive-unlabelled risk: unlabelled texts
count as clean, the share of toxic ones among them is taken out again with the
class prior, and the corrected clean part may not fall below zero.

A text is described by the groups of five and eight bytes that occur in it.  Those that
tell toxic from unlabelled texts best are found on a bounded sample and weighted
by a logistic classifier; every text is then scored whole.

Defined results: a null or empty text gets the score of a text without any of the
telling groups; repeated rows are answered one by one; an empty table gives an
empty result.  Without a confirmed toxic text every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm.common import extended_schema, unit_hash
from birdlens.llm.language import fold
from birdlens.llm.letter_grams import grams
from birdlens.llm.tokenize import small_batches
from birdlens.sources.tables import read_table

GRAMS = (5, 8)            # a word's beginning, and nearly all of it
TOXIC_SAMPLE = 1500       # confirmed toxic texts to learn from, about
UNLABELLED_SAMPLE = 3000  # unlabelled texts, about
FEATURES = 1200


class Model(NamedTuple):
    codes: np.ndarray     # letter groups, ascending
    weights: np.ndarray
    bias: float


def _present(texts: pa.Array) -> list[np.ndarray]:
    found = [grams(texts, n) for n in GRAMS]
    return [np.unique(np.concatenate([codes[ends[i]:ends[i + 1]] for codes, ends in found]))
            for i in range(len(texts))]


def _telling_groups(toxic: list[np.ndarray], other: list[np.ndarray], prior: float) -> np.ndarray:
    """The letter groups that are frequent in toxic texts and rare in clean ones.

    How often clean texts have a group follows from the unlabelled ones, less
    the toxic share among them.
    """
    codes, counts = np.unique(np.concatenate(toxic), return_counts=True)
    common = (counts >= 3) & (codes > 0)
    codes, in_toxic = codes[common], counts[common] / len(toxic)
    found, n = np.unique(np.concatenate(other), return_counts=True)
    at = np.minimum(np.searchsorted(found, codes), len(found) - 1)
    in_other = np.where(found[at] == codes, n[at], 0) / len(other)
    in_clean = np.maximum(0, in_other - prior * in_toxic) / (1 - prior)
    telling = in_toxic > 10 * in_clean
    gain = in_toxic * np.log((in_toxic + 1 / len(toxic)) / (in_clean + 1 / len(toxic)))
    return np.sort(codes[telling][np.argsort(-gain[telling], kind="stable")[:FEATURES]])


def _matrix(texts: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    x = np.zeros((len(texts), len(codes)), np.float32)
    for i, own in enumerate(texts):
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        x[i, at[codes[at] == own]] = 1
    return x


def _minimise_risk(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 600,
                   rate: float = 0.05, shrink: float = 0.2) -> tuple[np.ndarray, float]:
    """Logistic weights under the non-negative positive-unlabelled risk (Adam steps)."""
    x = np.hstack([np.vstack([toxic, other]), np.ones((len(toxic) + len(other), 1), np.float32)])
    p, u = slice(0, len(toxic)), slice(len(toxic), None)
    w = np.zeros(x.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        g = x @ w.astype(np.float32)       # the matrix stays in single precision
        says_toxic = 1 / (1 + np.exp(-np.clip(g, -50, 50)))
        clean_loss = np.logaddexp(0, g)          # loss of calling a text clean
        clean_risk = clean_loss[u].mean() - prior * clean_loss[p].mean()
        slope = np.zeros(len(x))
        if clean_risk >= 0:
            slope[p] = -prior * (1 - says_toxic[p]) / len(toxic) - prior * says_toxic[p] / len(toxic)
            slope[u] = says_toxic[u] / len(other)
        else:                                    # over-fitted: step back from the clean part
            slope[p] = prior * says_toxic[p] / len(toxic)
            slope[u] = -says_toxic[u] / len(other)
        step = slope.astype(np.float32) @ x + shrink / len(toxic) * w
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step ** 2
        w -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id",
        text_col: str = "text") -> Model:
    """Learn from the texts of ``toxic_ids`` (one id column) and from any texts of ``docs``.

    ``prior`` is the share of toxic texts to expect among ``docs``.
    """
    def sample(rows: DataFrame) -> list[np.ndarray]:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.tobytes() for c in _present(batch.column("text"))], pa.binary())], names=["codes"])
        got = rows.mapInArrow(read, "codes binary").toArrow().column("codes")
        return [np.frombuffer(c.as_buffer(), np.uint32) for c in got]

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = toxic_ids.toDF("id").distinct()
    chosen = ids.filter(unit_hash(F.col("id")) < TOXIC_SAMPLE / max(1, ids.count()))
    toxic = sample(texts.join(F.broadcast(chosen), "id", "left_semi"))   # about TOXIC_SAMPLE ids
    other = sample(texts.filter(unit_hash(F.lit("unlabelled"), F.col("id")) < UNLABELLED_SAMPLE / max(1, docs.count())))
    if not toxic or not other or not 0 < prior < 1:
        return Model(np.zeros(1, np.uint32), np.zeros(1), -np.inf)
    codes = _telling_groups(toxic, other, prior)
    if not len(codes):
        return Model(np.zeros(1, np.uint32), np.zeros(1), -np.inf)
    x, y = _matrix(toxic, codes), _matrix(other, codes)
    weights, bias = _minimise_risk(x, y, prior)
    return Model(codes, weights, bias)


def predict(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1."""
    kept = [c for c in docs.columns if c != score_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)   # FEATURES weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, weights, bias = shared.value
        maybe = np.zeros(1 << 20, bool)          # most groups are ruled out by their last 20 bits
        maybe[codes & 0xFFFFF] = True
        for batch in small_batches(batches, text_col):
            present = []
            for n in GRAMS:
                found, ends = grams(batch.column(text_col), n)
                hits = np.flatnonzero(maybe[found & 0xFFFFF])
                at = np.minimum(np.searchsorted(codes, found[hits]), len(codes) - 1)
                real = codes[at] == found[hits]
                text = np.searchsorted(ends, hits[real], side="right") - 1
                present.append(text * len(codes) + at[real])
            once = np.unique(np.concatenate(present))
            margin = bias + np.bincount(once // len(codes), weights[once % len(codes)], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(1 / (1 + np.exp(-np.clip(margin, -700, 700))))],
                names=[*kept, score_col])

    schema = extended_schema(docs, kept, f"{score_col} double")
    return docs.select(*kept).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each of the ``documents``; a fifth of them is held out of training."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    labels = read_table(spark, base, "labels", ["doc_id", "toxic"]).filter((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit(docs.filter(fold("doc_id", 5) != 0), labels.filter("toxic = 1").select("doc_id"), prior)
    rows = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    return (predict(rows, model).select("doc_id", "held_out", "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
