import pytest
from pyspark.sql import functions as F

from birdlens.functions import sentiment as S


def labels(spark, texts, scorer=None):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["s"] for r in df.select("i", S.sentiment_label(F.col("t"), scorer).alias("s"))
            .orderBy("i").collect()]


def test_default_labels(spark):
    texts = ["I love Spark!", "Terrible sparkle. Great coffee.", "I hate delays.",
             "This is not good", "", "   ", None, "Page view."]
    assert labels(spark, texts) == [1, 1, -1, -1, 0, 0, 0, 0]


def test_split_sentences(spark):
    df = spark.createDataFrame([("Hi there. How are you?\nFine!!",)], "t string")
    got = df.select(S.split_sentences(F.col("t")).alias("s")).first()["s"]
    assert got == [["Hi", "there"], ["How", "are", "you"], ["Fine"]]


@pytest.mark.parametrize("classes,label", [([4], 1), ([0, 3], 1), ([1], -1), ([2], 0), ([0, 1], -1), ([], 0)])
def test_max_class_then_label(spark, classes, label):
    df = spark.createDataFrame([(classes,)], "c array<int>")
    got = df.select(S.normalize_sentiment(S.max_sentence_score(F.col("c"))).alias("s")).first()["s"]
    assert got == label


def test_lexicon_negation_and_clamp(spark):
    sentences = [["not", "good"], ["love", "love", "love"], ["no", "a", "very", "bad"], ["no", "b", "bad"]]
    df = spark.createDataFrame([(sentences,)], "t array<array<string>>")
    assert df.select(S.lexicon_scorer(F.col("t")).alias("c")).first()["c"] == [1, 4, 3, 1]


def test_a_negator_flips_only_its_own_word(spark):
    # made-up texts
    positive = ["I can't wait, love it!", "No doubt the best coffee ever", "never been so happy"]
    negative = ["not good", "I don’t like this", "This isn't a very good day"]
    assert labels(spark, positive + negative) == [1, 1, 1, -1, -1, -1]


def test_scoring_time_grows_with_the_text_not_its_square(spark):
    import time

    def seconds(words):
        df = spark.range(0, 400, 1, 4).select(F.concat(F.repeat(F.lit("plain words "), words), "id").alias("t"))
        start = time.monotonic()
        df.select(F.sum(S.sentiment_label(F.col("t")))).collect()
        return time.monotonic() - start

    seconds(100)
    assert seconds(4000) < 40 * max(seconds(400), 0.25)


def test_model_scorer_runs_in_arrow_batches(spark):
    def load():
        # a made-up model: positive when the sentence mentions coffee
        return lambda texts: [4 if "coffee" in t.lower() else 1 for t in texts]
    got = labels(spark, ["Coffee now. Bad day.", "Bad day.", ""], S.model_scorer(load))
    assert got == [1, -1, 0]


def test_trained_model_labels_new_sentences(spark, tmp_dir):
    from pyspark.ml import PipelineModel

    from birdlens.functions import sentiment_model as M
    # made-up sentences: one opinion word each among neutral words
    rows = [(f"{start} {word} {thing}", level) for start in ("the", "My", "our") for thing in ("bus", "film", "day", "song")
            for word, level in (("lovely", 4), ("dreadful", 0), ("not lovely", 1), ("usual", 2))]
    rows += [(None, 3), ("lovely day", None), ("", 2), ("usual", 9)]
    M.train(spark.createDataFrame(rows, "sentence string, sentiment_class int")).save(f"{tmp_dir}/model")
    scorer = M.trained_scorer(PipelineModel.load(f"{tmp_dir}/model"))
    texts = ["a lovely tram", "dreadful tram!", "Not a very lovely tram", "usual tram", "dreadful. lovely.", "", "  ", None]
    assert labels(spark, texts, scorer) == [1, -1, -1, 0, 1, 0, 0, 0]


def test_labels_of_stored_tweets_by_trained_model(spark, data_root):
    from birdlens.plans import sentiment as P
    base = f"{data_root}/sf0.001"
    rows = P.model_labels(spark, base).collect()
    ids = {r[0] for r in spark.read.parquet(f"{base}/tweet_store.parquet").select("_id").collect()}
    assert len(rows) == len(ids) and {r["_id"] for r in rows} == ids
    assert {r["sentiment"] for r in rows} <= {-1, 0, 1}
    shares = {r["scorer"]: r["share"] for r in P.model_quality(spark, base).collect()}
    assert shares["model"] >= 0.7 and set(shares) == {"model", "word list"}


def test_label_agreement_counts_known_labels(spark, tmp_dir):
    from birdlens.plans import sentiment as P
    from birdlens.schemas import PATCH_SCHEMA, STORED_SCHEMA
    stored = [("1", "I love it", 1), ("2", "I hate it", -1), ("3", "I love it", -1), ("4", "page", None), ("5", "page", 0)]
    rows = [{"_id": i, "fullText": t, "sentiment": s} for i, t, s in stored]
    spark.createDataFrame(rows, STORED_SCHEMA).write.parquet(f"{tmp_dir}/tweet_store.parquet")
    spark.createDataFrame([], PATCH_SCHEMA).write.parquet(f"{tmp_dir}/sentiment_patches.parquet")
    got = {(r["stored"], r["predicted"]): (r["count"], r["share"]) for r in P.label_agreement(spark, tmp_dir).collect()}
    assert got == {(1, 1): (1, 0.25), (-1, -1): (1, 0.25), (-1, 1): (1, 0.25), (0, 0): (1, 0.25)}
