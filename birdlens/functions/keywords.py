"""Keyword handling shared by every metric.

A keyword is a regular expression (Java syntax, as Spark's ``rlike``).  It is
trimmed; a null or blank keyword means "no filter".  Text keywords match
anywhere in ``fullText``; hashtag keywords match a whole tag as
``'^' + keyword + '$'`` (the anchors are not grouped, so ``a|b`` means
"starts with a, or ends with b").  Matching ignores case with Unicode case
folding, so ``café`` matches ``CAFÉ``.  A leading ``#`` is not stripped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flags: case-insensitive with Unicode case folding.
CASE_FLAGS = "(?iu)"

# White space removed around a keyword: Unicode white space and the BOM.
_EDGE_SPACE = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def normalize_keyword(keyword: str | None) -> str | None:
    """Trim a keyword; None when it is null or blank (no filter)."""
    if keyword is None:
        return None
    kw = keyword.strip().strip("\ufeff").strip()
    return kw or None


def text_pattern(keyword: str) -> str:
    return CASE_FLAGS + keyword


def tag_pattern(keyword: str) -> str:
    return CASE_FLAGS + "^" + keyword + "$"


def text_matches(text: Column, keyword: str | None) -> Column:
    """True where ``text`` matches the keyword; always true with no keyword.

    A null text never matches a keyword.
    """
    kw = normalize_keyword(keyword)
    if kw is None:
        return F.lit(True)
    return F.coalesce(text.rlike(text_pattern(kw)), F.lit(False))


def tags_match(tags: Column, keyword: str | None) -> Column:
    """True where some tag matches the whole keyword; always true with no keyword.

    A null tag list never matches; a tweet counts once however many tags match.
    """
    kw = normalize_keyword(keyword)
    if kw is None:
        return F.lit(True)
    pattern = tag_pattern(kw)
    return F.coalesce(F.exists(tags, lambda t: t.rlike(pattern)), F.lit(False))


# Column forms, for keywords that arrive as data (one per row).

def trim_keyword_col(keyword: Column) -> Column:
    """Trimmed keyword column; NULL when null or blank."""
    trimmed = F.regexp_replace(keyword, "(?U)" + _EDGE_SPACE, "")
    return F.when(trimmed != F.lit(""), trimmed)


def is_valid_regex_col(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression.

    Evaluated on the JVM through ``try_reflect`` of ``Pattern.compile``, so it
    accepts exactly what ``rlike`` accepts.
    """
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                               F.lit("compile"), pattern)
    return compiled.isNotNull() | pattern.isNull()
