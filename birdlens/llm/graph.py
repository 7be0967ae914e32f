"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b), of any type with an order; the smallest id names a component.

    Each round every id takes the smallest label among its neighbours and then its
    label's label, which halves long chains; it ends when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = stored(both.filter("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near")))
        step = (labels.join(near, F.col("id") == F.col("a"))
                .select("id", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        far = labels.select(F.col("id").alias("label"), F.col("label").alias("far"))
        step = stored(step.join(far, "label", "left")
                      .select("id", "old", F.least("label", "far").alias("label")), "labels")
        labels = step.select("id", "label")
        if step.filter("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
