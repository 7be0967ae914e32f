"""birdlens: tweet ingestion, enrichment and dashboard metrics on Apache Spark.

Raw tweet JSON (from a message topic or JSON-lines archives) is validated and
flattened into a typed tweet table, de-duplicated by tweet id, labelled with a
sentiment, and queried through six keyword-filtered metrics.  Everything is
plain DataFrame / Structured Streaming code, so the same operators run in
batch and in streams, on one machine or on a cluster.
"""

__version__ = "0.1.0"
