"""Strict tweet JSON parsing as column expressions.

A raw line is parsed once into a VARIANT (``try_parse_json``).  Every check
and every flattened field is then a cheap lookup into that binary value, so
the whole parser stays inside Spark's generated code with no Python in the
loop.  The variant keeps the difference between an absent key and a JSON
``null``, and the JSON type of every value, which a schema-driven
``from_json`` would blur.

The validity rules (checked in this order; the first broken one names the
reason a line is rejected):

1. ``not_utf8``      the bytes are not UTF-8 (binary input only)
2. ``not_json``      not exactly one JSON object (JSON white space around it is
                     fine, a byte-order mark is not); an object that repeats a
                     key is ambiguous and refused too
3. ``id_str``        ``id_str`` is missing, null or not a string
4. ``text``          ``text`` is missing, null or not a string
5. ``retweet_count`` not a number (any size; stored as the nearest INT)
6. ``place``         the ``place`` key is absent (``null`` is allowed)
7. ``place_country`` a non-null ``place`` has no ``country`` key
8. ``geo``           the ``geo`` key is absent (``null`` is allowed)
9. ``geo_coordinates`` a non-null ``geo`` lacks two numeric coordinates
10. ``created_at``   not ``EEE MMM dd HH:mm:ss Z yyyy`` with the right weekday
                     (month case ignored)
11. ``entities``     ``entities`` lacks one of the hashtags, user_mentions,
                     symbols or urls arrays
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdlens.schemas import ENTITY_COLUMNS, TWEET_COLUMNS

INT_MIN = -2147483648
INT_MAX = 2147483647

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_CREATED_AT = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{2} "
               r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")
# An opening brace after JSON white space (space, tab, CR, LF).
_OPENS_OBJECT = r"^[ \t\r\n]*\{"


def _node(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def _json_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` ('STRING', 'BIGINT', 'VOID' for null...), NULL if absent."""
    return F.schema_of_variant(_node(v, path))


def _is(type_col: Column, name: str) -> Column:
    return F.coalesce(type_col == F.lit(name), F.lit(False))


def _is_numeric(type_col: Column) -> Column:
    return F.coalesce(type_col.rlike(_NUMERIC_TYPE), F.lit(False))


def _is_array(type_col: Column) -> Column:
    return F.coalesce(type_col.startswith("ARRAY"), F.lit(False))


def parse_object(text: Column) -> Column:
    """Parse a text that is exactly one JSON object into a VARIANT, NULL otherwise.

    ``try_parse_json`` ignores whatever follows a complete value.  So the text is
    parsed as the first of two array elements, the second being a hash of the
    text: only a text that is one whole value leaves the hash in second place.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    # transform binds the parsed pair, so the text is parsed once
    checked = F.transform(F.array(pair), lambda v: F.when(
        text.rlike(_OPENS_OBJECT) & (F.try_variant_get(v, "$[1]", "string") == mark), _node(v, "$[0]")))
    return checked[0]


def created_at_utc(created_at: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss Z yyyy`` to a UTC instant (month in any case).

    Spark refuses ``EEE`` when parsing, so the weekday is skipped here; the
    validity rules check it against the date as written, in the writer's offset.
    """
    month = F.initcap(F.lower(F.substring(created_at, 5, 3)))
    rest = F.substring(created_at, 8, 24)
    return F.try_to_timestamp(F.concat(month, rest), F.lit("MMM dd HH:mm:ss Z yyyy"))


def _facts(text: Column, v: Column, binary: bool) -> dict[str, Column]:
    """Every JSON fact the rules and fields need, each looked up once."""
    created = F.try_variant_get(v, "$.created_at", "string")
    month = F.initcap(F.lower(F.substring(created, 5, 3)))
    facts = {
        "_object": v.isNotNull(),
        "_t_id": _json_type(v, "$.id_str"),
        "_t_text": _json_type(v, "$.text"),
        "_t_rt": _json_type(v, "$.retweet_count"),
        "_rt": F.try_variant_get(v, "$.retweet_count", "double"),
        "_t_place": _json_type(v, "$.place"),
        "_no_country": _node(v, "$.place.country").isNull(),
        "_t_geo": _json_type(v, "$.geo"),
        "_t_c0": _json_type(v, "$.geo.coordinates[0]"),
        "_t_c1": _json_type(v, "$.geo.coordinates[1]"),
        "_t_created": _json_type(v, "$.created_at"),
        "_created": created,
        "_created_utc": created_at_utc(created),
        "_local_day": F.try_to_date(F.concat(month, F.substring(created, 8, 3), F.lit(" "),
                                             F.substring(created, 27, 4)), "MMM dd yyyy"),
        "_t_tags": _json_type(v, "$.entities.hashtags"),
        "_t_mentions": _json_type(v, "$.entities.user_mentions"),
        "_t_symbols": _json_type(v, "$.entities.symbols"),
        "_t_urls": _json_type(v, "$.entities.urls"),
    }
    if binary:
        facts["_utf8"] = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return facts


def _reason(f: dict[str, Column]) -> Column:
    """The first broken rule, from the facts of :func:`_facts` (as expressions or columns)."""
    created = f["_created"]
    created_ok = F.coalesce(
        _is(f["_t_created"], "STRING") & created.rlike(_CREATED_AT) & f["_created_utc"].isNotNull()
        & (F.date_format(f["_local_day"], "EEE") == F.substring(created, 1, 3)), F.lit(False))
    checks = []
    if "_utf8" in f:
        checks.append((~f["_utf8"], "not_utf8"))
    checks += [
        (~f["_object"], "not_json"),
        (~_is(f["_t_id"], "STRING"), "id_str"),
        (~_is(f["_t_text"], "STRING"), "text"),
        (~_is_numeric(f["_t_rt"]), "retweet_count"),
        (f["_t_place"].isNull(), "place"),
        (~_is(f["_t_place"], "VOID") & f["_no_country"], "place_country"),
        (f["_t_geo"].isNull(), "geo"),
        (~_is(f["_t_geo"], "VOID") & ~(_is_numeric(f["_t_c0"]) & _is_numeric(f["_t_c1"])),
         "geo_coordinates"),
        (~created_ok, "created_at"),
        (~(_is_array(f["_t_tags"]) & _is_array(f["_t_mentions"])
           & _is_array(f["_t_symbols"]) & _is_array(f["_t_urls"])), "entities"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _entity_list(v: Column, path: str, field: str) -> Column:
    items = F.try_variant_get(v, path, f"array<struct<{field}: string>>")
    return F.coalesce(items.getField(field), F.array().cast("array<string>"))


def extract_core(v: Column, retweet: Column | None = None) -> list[Column]:
    """``_id`` (the exact ``id_str``), ``fullText`` (plain ``text``) and ``retweetCount``
    (``retweet_count`` truncated toward zero, beyond INT the nearest INT)."""
    rt = retweet if retweet is not None else F.try_variant_get(v, "$.retweet_count", "double")
    return [F.try_variant_get(v, "$.id_str", "string").alias("_id"),
            F.try_variant_get(v, "$.text", "string").alias("fullText"),
            F.greatest(F.least(rt, F.lit(float(INT_MAX))), F.lit(float(INT_MIN))).cast("int")
            .alias("retweetCount")]


def extract_place(v: Column) -> list[Column]:
    """``country, countryCode, placeType, placeName``; '' for a null place or member."""
    def member(name: str, alias: str) -> Column:
        return F.coalesce(F.try_variant_get(v, f"$.place.{name}", "string"), F.lit("")).alias(alias)
    return [member("country", "country"), member("country_code", "countryCode"),
            member("place_type", "placeType"), member("name", "placeName")]


def extract_geo(v: Column, geo_type: Column | None = None) -> list[Column]:
    """``latitude, longitude`` from ``geo.coordinates`` (latitude first); (0, 0) for a null geo."""
    geo_null = _is(geo_type if geo_type is not None else _json_type(v, "$.geo"), "VOID")

    def coord(i: int, alias: str) -> Column:
        return F.when(geo_null, F.lit(0.0)).otherwise(
            F.try_variant_get(v, f"$.geo.coordinates[{i}]", "double")).alias(alias)
    return [coord(0, "latitude"), coord(1, "longitude")]


def parse_created_at(created_at: Column) -> Column:
    """``created_at`` text to a UTC instant (see :func:`created_at_utc`)."""
    return created_at_utc(created_at)


def extract_hashtags(v: Column) -> Column:
    """Hashtag texts in order, case and repeats kept."""
    return _entity_list(v, "$.entities.hashtags", "text")


def extract_mentions(v: Column) -> Column:
    """Mentioned screen names in order."""
    return _entity_list(v, "$.entities.user_mentions", "screen_name")


def extract_symbols(v: Column) -> Column:
    """Ticker symbols in order."""
    return _entity_list(v, "$.entities.symbols", "text")


def extract_urls(v: Column) -> Column:
    """Link URLs in order."""
    return _entity_list(v, "$.entities.urls", "url")


def tweet_columns(v: Column, entities: bool = False,
                  facts: dict[str, Column] | None = None) -> list[Column]:
    """The flattened tweet fields of a valid tweet variant, in tweet-table order.

    ``entities=True`` adds ``mentions``, ``symbols`` and ``urls``.  ``facts``
    reuses lookups already made by :func:`_facts`.
    """
    f = facts or {}
    created = f.get("_created_utc")
    if created is None:
        created = parse_created_at(F.try_variant_get(v, "$.created_at", "string"))
    _id, text, retweets = extract_core(v, f.get("_rt"))
    cols = [_id, text, created.alias("createdAtUTC"), extract_hashtags(v).alias("hashTags"),
            *extract_geo(v, f.get("_t_geo")), *extract_place(v), retweets]
    if entities:
        cols += [extract_mentions(v).alias("mentions"), extract_symbols(v).alias("symbols"),
                 extract_urls(v).alias("urls")]
    return cols


def parse_tweets(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                 entities: bool = False, binary: bool = False,
                 keep_value: bool = False) -> DataFrame:
    """Validate and flatten raw tweet JSON in column ``value``.

    Returns ``keep`` columns, ``value`` as text when ``keep_value``, ``reason``
    (NULL for valid lines) and the eleven tweet columns, which are only
    meaningful where ``reason`` is NULL.  The JSON is parsed exactly once per
    row: the variant is produced by a generator, which Catalyst does not
    inline into later filters or projections, and so are the facts the rules
    read.
    """
    keep = [c for c in (keep or []) if c != value]
    text = F.col(value).cast("string") if binary else F.col(value)
    staged = df.select(*keep, text.alias("_text"),
                       F.explode(F.array(parse_object(text))).alias("_v"))
    v = F.col("_v")
    facts = _facts(F.col("_text"), v, binary)
    # The lookups come out of a second generator, so each is computed once per
    # row: a later filter on ``reason`` is pushed down only as far as these
    # columns and tests them, instead of repeating every lookup.
    packed = F.named_struct(*[x for n, e in facts.items() for x in (F.lit(n), e)])
    staged = staged.select(*keep, "_text", "_v", F.inline(F.array(packed)))
    cols = {n: F.col(n) for n in facts}
    fields = tweet_columns(v, entities=entities, facts=cols)
    names = TWEET_COLUMNS + (ENTITY_COLUMNS if entities else [])
    extra = [F.col("_text").alias("value")] if keep_value else []
    return staged.select(*keep, *extra, _reason(cols).alias("reason"),
                         *[c.alias(n) for c, n in zip(fields, names)])


def valid_tweets(parsed: DataFrame, with_sentiment: bool = True) -> DataFrame:
    """Keep the valid rows of :func:`parse_tweets`, adding a null sentiment."""
    out = parsed.where(F.col("reason").isNull()).drop("reason")
    return out.withColumn("sentiment", F.lit(None).cast("int")) if with_sentiment else out
