"""A sentence classifier trained on hand-labelled sentences, for use as a scorer.

A sentence becomes a bag of words in which the words behind a negator are marked,
and a multinomial logistic regression gives its class from 0 to 4.  The fitted
Spark ML pipeline is saved to a folder; ``trained_scorer`` reads it back and can be
passed wherever a scorer is taken, the enrichment stream included.

Sentences without a text or without a class from 0 to 4 teach nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from birdlens.functions.sentiment import BETWEEN, NEGATORS, TOKEN, Scorer, model_scorer, normalize_sentiment, sentiment_label

VOCABULARY = 50_000   # most frequent words that the model knows


def marked_words(text: str) -> list[str]:
    """The lower-case tokens of a sentence; ``not_`` marks a word whose nearest word before it is a negator.

    Articles and words of degree are left out, so they do not come between the two.
    """
    words = [w for w in text.lower().replace("’", "'").split() if w not in BETWEEN]
    return ["not_" + word if before in NEGATORS else word for before, word in zip(["", *words], words)]


@F.pandas_udf(ArrayType(StringType()))
def _marked(texts: pd.Series) -> pd.Series:
    return texts.map(marked_words)


def train(sentences: DataFrame, text_col: str = "sentence", class_col: str = "sentiment_class") -> PipelineModel:
    """Fit the classifier on sentences with a class from 0 to 4."""
    rows = (sentences.filter(F.col(class_col).between(0, 4) & F.col(text_col).isNotNull())
            .select(_marked(F.array_join(F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0)), " ")).alias("words"),
                    F.col(class_col).cast("double").alias("label")))
    return Pipeline(stages=[
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=2),
        LogisticRegression(family="multinomial", regParam=0.003, elasticNetParam=1.0, maxIter=100),
    ]).fit(rows)


def trained_scorer(model: PipelineModel) -> Scorer:
    """The model as a scorer of split sentences."""
    words, regression = model.stages
    index = {word: i for i, word in enumerate(words.vocabulary)}
    weights = np.ascontiguousarray(regression.coefficientMatrix.toArray().T)
    base = regression.interceptVector.toArray()

    def load():
        def predict(texts: list[str]) -> list[int]:
            known = ([index[w] for w in marked_words(text) if w in index] for text in texts)
            return [int(np.argmax(base + weights[k].sum(axis=0))) for k in known]
        return predict

    return model_scorer(load)


def held_out_accuracy(sentences: DataFrame, text_col: str = "sentence",
                      class_col: str = "sentiment_class") -> DataFrame:
    """Share of right labels on a fifth of the sentences, for a model trained on the others and for the word list.

    Returns ``scorer, sentences, share``.  Equal texts fall on the same side of the split.
    """
    held = F.pmod(F.crc32(F.lower(F.trim(text_col))), F.lit(5)) == 0
    model = train(sentences.filter(~held), text_col, class_col)
    judged = sentences.filter(held & F.col(class_col).between(0, 4))
    right = normalize_sentiment(F.col(class_col))

    def share(name: str, scorer: Scorer | None) -> DataFrame:
        hit = judged.select((sentiment_label(F.col(text_col), scorer) == right).cast("int").alias("hit"))
        return hit.agg(F.lit(name).alias("scorer"), F.count("hit").alias("sentences"), F.avg("hit").alias("share"))
    return share("model", trained_scorer(model)).unionByName(share("word list", None))
