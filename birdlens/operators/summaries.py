"""Summaries of the tweet store: trending and related hashtags, and map tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The web map's projection stops here, and its deepest zoom level.
MAX_LATITUDE = 85.05
MAX_ZOOM = 18


def _distinct_tags() -> Column:
    """A tweet's hashtags in lower case, each once."""
    return F.array_distinct(F.transform(F.array_compact("hashTags"), lambda t: F.lower(t)))


def trending_hashtags(tweets: DataFrame, top: int = 10) -> DataFrame:
    """``time, country, hashtag, count, rank``: the most used hashtags of each UTC day.

    Hashtags are compared in lower case and a tweet counts once for each.  They are
    ranked within each country and, with a null ``country``, over all tweets; ties
    share a rank and all stay.  Tweets without a time are left out; those
    without a country count in the ranking over all only.
    """
    used = tweets.where(F.col("createdAtUTC").isNotNull()).select(
        F.date_trunc("day", "createdAtUTC").alias("time"), F.nullif("country", F.lit("")).alias("country"),
        F.explode(_distinct_tags()).alias("hashtag"))
    # Counted per country first, so the worldwide counts add up a few rows per hashtag.
    by_country = used.groupBy("time", "country", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    world = by_country.groupBy("time", "hashtag").agg(F.sum("count").alias("count"))
    both = by_country.where(F.col("country").isNotNull()).unionByName(world, allowMissingColumns=True)
    order = Window.partitionBy("time", "country").orderBy(F.desc("count"))
    return (both.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
            .select("time", "country", "hashtag", "count", "rank"))


def related_hashtags(tweets: DataFrame, top: int = 10) -> DataFrame:
    """``hashtag, related, tweets, similarity, rank``: what each hashtag is most often used with.

    ``tweets`` carry both, and ``similarity`` is their share of the tweets that carry either.
    Hashtags are compared in lower case and a tweet counts once for each pair.  Ties share a
    rank and all stay; a hashtag that is only used alone has no row.
    """
    tags = tweets.select(F.array_sort(_distinct_tags()).alias("tags"))
    used = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # Each pair is counted once, in order; only then it is turned round.
    pairs = (tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "a"))
             .select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("tweets")))
    both = (pairs.join(used.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a")
            .join(used.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
            .withColumn("similarity", F.col("tweets") / (F.col("n_a") + F.col("n_b") - F.col("tweets"))))
    turned = both.select(F.explode(F.array(F.struct(F.col("a").alias("hashtag"), F.col("b").alias("related")),
                                           F.struct(F.col("b").alias("hashtag"), F.col("a").alias("related")))).alias("p"),
                         "tweets", "similarity").select("p.*", "tweets", "similarity")
    order = Window.partitionBy("hashtag").orderBy(F.desc("similarity"))
    return turned.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)


def map_tiles(tweets: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``zoom, x, y, count``: geotagged tweets per tile of a web map, zoom 0 to ``max_zoom``.

    Tweets are counted in the tiles of the deepest zoom; a tile further out adds up
    the tiles it covers, so every zoom has the same total.  Latitude 0 means
    "not geotagged"; places outside the map's square are left out.
    """
    lat, lon = F.radians("latitude"), F.col("longitude")
    size = float(2 ** max_zoom)
    x = F.floor(size * (lon + 180) / 360)
    y = F.floor(size * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    shown = tweets.where((F.col("latitude") != 0) & F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE)
                         & (lon >= -180) & (lon < 180))
    deepest = shown.groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("count"))
    zoomed = deepest.select("x", "y", "count", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))

    def covering(name: str):
        return F.floor(F.col(name) / F.pow(F.lit(2.0), max_zoom - F.col("zoom"))).cast("int").alias(name)

    return (zoomed.select("zoom", covering("x"), covering("y"), "count")
            .groupBy("zoom", "x", "y").agg(F.sum("count").alias("count")))
