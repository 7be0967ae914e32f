"""Sentiment labels as column expressions.

The label rule: a text is split into sentences of tokens; each sentence
gets a class from 0 (most negative) to 4 (most positive); the tweet's class is
its *highest* sentence class, so one positive sentence makes the tweet
positive; classes 0 and 1 map to -1, 2 to 0, 3 and 4 to 1.  A null, empty or
all-white-space text (no sentences) gets 0, so a null label always means "not
scored yet".

The default scorer is a word list: each token has a weight from -2 to 2, a
weight flips sign when the nearest word before it, articles and words of degree
aside, is a negator ("not a very good day"), the weights of a sentence are summed, clamped to [-2, 2] and shifted by 2.  It is
written with higher-order functions (``transform``, ``aggregate``) over a
literal map, so it runs in Spark's generated code with no Python worker.
Callers with a real model pass ``scorer=model_scorer(predict)``, which runs
the model in an Arrow-batched iterator pandas UDF, loaded once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sentence: a run of text up to and including its terminators.
SENTENCE = r"[^.!?\n\r]+[.!?]*"
# A token: letters, digits, underscore and apostrophes (straight or curly).
TOKEN = r"[\p{L}\p{N}_'’]+"

# Word weights of the default scorer, strongest first (our own list).
LEXICON = {
    # strongly positive
    "love": 2, "loved": 2, "loving": 2, "amazing": 2, "awesome": 2, "fantastic": 2,
    "wonderful": 2, "excellent": 2, "best": 2, "perfect": 2, "brilliant": 2, "outstanding": 2,
    # positive
    "good": 1, "great": 1, "nice": 1, "happy": 1, "glad": 1, "enjoy": 1, "enjoyed": 1, "like": 1,
    "liked": 1, "fun": 1, "cool": 1, "fine": 1, "pleased": 1, "thanks": 1, "thank": 1, "win": 1,
    "beautiful": 1, "better": 1, "fast": 1, "easy": 1, "helpful": 1, "smooth": 1, "support": 1,
    # negative
    "bad": -1, "poor": -1, "sad": -1, "slow": -1, "delay": -1, "delayed": -1, "delays": -1,
    "broken": -1, "annoying": -1, "disappointed": -1, "disappointing": -1, "problem": -1,
    "fail": -1, "failed": -1, "error": -1, "wrong": -1, "boring": -1, "angry": -1, "worse": -1,
    "cancelled": -1, "lost": -1, "ugly": -1, "expensive": -1,
    # strongly negative
    "hate": -2, "hated": -2, "terrible": -2, "awful": -2, "horrible": -2, "worst": -2,
    "disgusting": -2, "useless": -2, "pathetic": -2, "disaster": -2,
}

# Words that flip the weight of the word they stand before (our own list).
NEGATORS = (
    "not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "without", "cannot",
    "don't", "doesn't", "didn't", "isn't", "aren't", "wasn't", "weren't", "won't", "can't",
    "couldn't", "shouldn't", "wouldn't", "hardly",
)
# Articles and words of degree, which may stand between a negator and its word (our own list).
BETWEEN = ("a", "an", "the", "so", "very", "really", "too", "that", "all", "quite", "such", "much",
           "particularly", "exactly")

Scorer = Callable[[Column], Column]


def split_sentences(text: Column) -> Column:
    """``array<array<string>>``: the sentences of ``text``, each as its tokens.

    Sentences without a token are dropped; the text is not cleaned first.
    """
    sentences = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), 0)
    tokens = F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(TOKEN), 0))
    return F.filter(tokens, lambda t: F.size(t) > 0)


def _lexicon_map() -> Column:
    args = []
    for word, weight in LEXICON.items():
        args += [F.lit(word), F.lit(weight)]
    return F.create_map(*args)


def _lowered_class(words: Column) -> Column:
    """Class of one sentence whose tokens are in lower case, in one pass over them.

    The state is the sum so far and whether a negator is waiting for its word.
    """
    lex = _lexicon_map()

    def step(state: Column, word: Column) -> Column:
        weight = F.coalesce(F.try_element_at(lex, word), F.lit(0))
        total = state["total"] + F.when(state["negated"], -weight).otherwise(weight)
        negated = F.when(word.isin(*BETWEEN), state["negated"]).otherwise(word.isin(*NEGATORS))
        return F.struct(total.alias("total"), negated.alias("negated"))

    start = F.struct(F.lit(0).alias("total"), F.lit(False).alias("negated"))
    return F.aggregate(words, start, step, lambda state: F.least(
        F.greatest(state["total"], F.lit(-2)), F.lit(2)) + F.lit(2))


def lexicon_scorer(sentences: Column) -> Column:
    """``array<int>``: the word-list class of every sentence."""
    lowered = F.transform(sentences, lambda s: F.transform(
        s, lambda t: F.translate(F.lower(t), "’", "'")))
    return F.transform(lowered, _lowered_class)


def score_sentences(sentences: Column, scorer: Scorer | None = None) -> Column:
    """Class 0..4 of every sentence, by ``scorer`` (the word list by default)."""
    return (scorer or lexicon_scorer)(sentences)


def max_sentence_score(classes: Column) -> Column:
    """A tweet's class: its highest sentence class (NULL when it has no sentence)."""
    return F.array_max(classes)


def normalize_sentiment(cls: Column) -> Column:
    """Map a class to a label: 0, 1 -> -1; 2 -> 0; 3, 4 -> 1; anything else -> 0."""
    labels = F.array(*[F.lit(label) for label in (-1, -1, 0, 1, 1)])
    return F.coalesce(F.get(labels, cls), F.lit(0))   # names cls once, so a scorer runs once


def sentiment_label(text: Column, scorer: Scorer | None = None) -> Column:
    """The label -1, 0 or 1 of ``text``; never null."""
    return normalize_sentiment(max_sentence_score(score_sentences(split_sentences(text), scorer)))


def model_scorer(load_predict: Callable[[], Callable[[list[str]], list[int]]],
                 batch_size: int = 256) -> Scorer:
    """A scorer backed by the caller's model.

    ``load_predict()`` is called once per task and returns ``predict``, which
    maps a list of sentence texts to their classes 0..4.  Sentences travel to
    the Python worker in Arrow batches; tokens are re-joined with spaces.
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_predict()
        for series in batches:
            texts, owners = [], []
            for row, sentences in enumerate(series):
                for tokens in (sentences if sentences is not None else []):
                    texts.append(" ".join(tokens))
                    owners.append(row)
            classes = []
            for start in range(0, len(texts), batch_size):
                classes.extend(int(c) for c in predict(texts[start:start + batch_size]))
            out = [[] for _ in range(len(series))]
            for row, c in zip(owners, classes):
                out[row].append(c)
            yield pd.Series(out)

    return classify
