"""Streaming jobs.

- :func:`birdlens.streaming.ingest.start_ingest`: topic or archive lines into the
  tweet store (decode, validate, flatten, one row per id, mark unscored, append),
  with a rejects query beside it.
- :func:`birdlens.streaming.enrich.start_sentiment_stream`: unscored tweets into
  sentiment label patches.
- :func:`birdlens.streaming.live.start_live_dashboard`: all dashboard panels kept
  current while tweets and patches arrive.
"""
