r"""Personal-data spans in text.

Regular expressions propose spans, checks confirm them (Luhn for card numbers,
mod 97 for IBANs, value ranges for IP addresses, digit counts for phone numbers)
and words nearby raise the score.  The kinds email, ip, card and phone are
reported whenever their check holds; iban and national_id need a score of at
least ``MIN_SCORE``, so a bare nine-digit number only counts beside a word such
as "ssn".

Positions are code points, end exclusive.  Matches of one kind do not overlap; a
match that fails its check is dropped and not tried again from a later start.

The patterns are written so that each start is tried once and nothing is
re-tried (possessive quantifiers, and ``\G`` or a look-behind in front of a run),
so time grows in line with the text however long a run of digits or letters is.

Defined results: null and empty texts have no spans; repeated rows are answered
one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from birdlens.sources.tables import read_table

MIN_SCORE = 0.5
NEAR = 40  # characters before and after a match that are searched for context words


# Countries by the length of their account numbers (IBAN), country code and check digits included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """The country sets the length, so a match never runs on into the next word."""
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
             for length, codes in IBAN_LENGTHS.items()]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    name: str
    pattern: str
    score: float     # without context
    context: str     # words that raise the score by 0.4
    base: bool       # reported whatever the score


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, "mail|contact|write|reply", True),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address", True),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.6, "card|visa|credit|debit|pay", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax", True),
    Kind("iban", _iban_pattern(), 0.6, "iban|bank|account|konto|compte|cuenta", False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         0.3, "ssn|social|security|national", False),
)
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _entries(no: int) -> Column:
    """Array of (kind_no, nth, gap, value, near) for the matches of one kind.

    ``gap`` is the length of the text between the previous match and this one;
    adding up gaps and values gives the positions.
    """
    values, between = F.col(f"values_{no}"), F.col(f"between_{no}")
    n = F.size(values)
    zipped = F.arrays_zip(values, F.slice(between, F.lit(1), n),
                          F.slice(between, F.lit(2), n))
    return F.transform(zipped, lambda m, nth: F.struct(
        F.lit(no).alias("kind_no"), nth.alias("nth"), F.length(m["1"]).alias("gap"), m[f"values_{no}"].alias("value"),
        F.lower(F.concat(F.right(m["1"], F.lit(NEAR)), F.lit(" "), F.left(m["2"], F.lit(NEAR)))).alias("near")))


def _mod_97(value: Column) -> Column:
    """Remainder of an account number with its first four characters moved to the end."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    digits = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def step(rest: Column, c: Column) -> Column:
        number = F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55)
        return F.when(c == "", rest).otherwise(number % 97).cast("int")
    return F.aggregate(digits, F.lit(0), step)


def _confirmed() -> Column:
    value, kind = F.col("value"), F.col("kind_no")
    digits = F.regexp_replace(value, "[^0-9]", "")
    names = {k.name: i for i, k in enumerate(KINDS)}
    return (F.when(kind == names["ip"], value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"))
            .when(kind == names["card"], F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == names["phone"], F.length(digits).between(9, 15))
            .when(kind == names["iban"], _mod_97(value) == 1)
            .otherwise(F.lit(True)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array sorted by kind and start.

    A span has ``kind_no`` (place in ``KINDS``), ``start``, ``end``, ``kind``,
    ``score`` and ``base``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row_no"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"values_{i}")
                              for i, k in enumerate(KINDS)])
    rows = rows.select("*", *[F.when(F.size(f"values_{i}") > 0, F.split("text", k.pattern, -1)).alias(f"between_{i}")
                              for i, k in enumerate(KINDS)])
    # one row of kind -1 keeps documents without a match in the result
    none = F.expr("array(named_struct('kind_no', -1, 'nth', 0, 'gap', 0, 'value', '', 'near', ''))")
    found = F.concat(none, *[F.coalesce(_entries(i), F.expr("array()")) for i in range(len(KINDS))])
    rows = rows.select("id", "row_no", F.explode(found).alias("m")).select("id", "row_no", "m.*").repartition("row_no")
    before = Window.partitionBy("row_no", "kind_no").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    by_kind = lambda field: F.element_at(F.array(*[F.lit(getattr(k, field)) for k in KINDS]), F.col("kind_no") + 1)
    scored = (rows.withColumn("end", end)
              .withColumn("ok", (F.col("kind_no") >= 0) & _confirmed())
              .withColumn("score", F.when(F.col("ok"), F.least(F.lit(1.0), by_kind("score") + F.when(
                  F.regexp_count("near", by_kind("context")) > 0, 0.4).otherwise(0.0))))
              .withColumn("ok", F.col("ok") & (by_kind("base") | (F.col("score") >= MIN_SCORE))))
    span = F.struct("kind_no", (F.col("end") - F.length("value")).alias("start"), "end",
                    by_kind("name").alias("kind"), "score", by_kind("base").alias("base"))
    return (scored.groupBy("row_no").agg(F.first("id").alias(id_col),
                                         F.sort_array(F.collect_list(F.when(F.col("ok"), span))).alias("spans"))
            .drop("row_no"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and spans of personal data in each of the ``documents``."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
    return (find_personal_data(read_table(spark, base, "documents"))
            .select("doc_id", *[count(k.name).alias(f"n_{k.name}") for k in KINDS if k.base],
                    F.sha2(_joined(F.filter(spans, lambda s: s.base)), 256).alias("base_sha256"),
                    _joined(spans).alias("spans")))
