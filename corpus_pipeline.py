"""The corpus pipeline: from raw documents to packed training sequences.

Every stage works on all that the one before kept and writes its result as
Parquet, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdlens.llm import exact_dedup, language, mixing, near_dedup, packing
from birdlens.llm.common import stored
from birdlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the predicted language; documents without a language go.

    If no document has a label to learn from, only those without letters go.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model, lang_col="predicted lang", score_col="lang score")
    return (found.filter(F.col("predicted lang") != language.UNKNOWN)
            .withColumn("lang", F.col("predicted lang")).select(*docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles stays."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, up to three times."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
