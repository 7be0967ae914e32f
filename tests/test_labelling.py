"""The labelling stream beside an ingest, over small made-up tweets and patches."""

import os


from birdlens.operators.current import merge_patches
from birdlens.plans import sentiment as SE
from birdlens.plans.ingest import ingest_drop_seen
from birdlens.plans.store_metrics import store_and_patches
from birdlens.streaming.enrich import with_sentiment
from tests.conftest import bag

OFTEN = {"processingTime": "1 second"}


def test_whole_system_labels_every_tweet(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = SE.ingest_and_label(spark, base)
    store, patches = store_and_patches(spark, base)
    merged = merge_patches(store.unionByName(ingest_drop_seen(spark, base)), patches)
    want = merged.where("sentiment is not null").unionByName(with_sentiment(merged.where("sentiment is null")))
    assert bag(got.collect()) == bag(want.collect())
    assert got.where("sentiment is null").isEmpty()
