"""Column expressions over text: sentinels, author lists, encodings and patterns.

Everything here is a built-in Spark expression evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarframe.functions.columns import as_column
from scholarframe.schemas import SENTINELS


def is_sentinel(col: str | Column, sentinels: Iterable[str] = SENTINELS) -> Column:
    """True when the value is exactly one of the sentinels; NULL stays NULL (not missing)."""
    return as_column(col).isin(list(sentinels))


def is_missing_text(col: str | Column, null_is_missing: bool = False) -> Column:
    c = as_column(col)
    if null_is_missing:
        return c.isNull() | c.isin(SENTINELS)
    return F.coalesce(c.isin(SENTINELS), F.lit(False))


def author_count(col: str | Column = "author") -> Column:
    """Number of ``;`` in the value plus one; NULL and ``''`` both give 1."""
    c = as_column(col)
    semis = F.length(c) - F.length(F.regexp_replace(c, ";", ""))
    return (F.coalesce(semis, F.lit(0)) + F.lit(1)).cast("int")


def split_authors(col: str | Column = "author", sep: str = ";") -> Column:
    """Array of author pieces: no trimming, empty pieces kept, NULL for NULL."""
    return F.split(as_column(col), _regex_literal(sep), -1)


def like_any(col: str | Column, patterns: Iterable[str]) -> Column:
    """SQL ``LIKE ANY``: true when the value matches one of the patterns."""
    c = as_column(col)
    out = None
    for p in patterns:
        cond = c.like(p)
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def not_like_all(col: str | Column, patterns: Iterable[str]) -> Column:
    """True when the value matches none of the patterns; NULL values are not kept."""
    c = as_column(col)
    return c.isNotNull() & ~F.coalesce(like_any(c, patterns), F.lit(False))


def encoding_label(col: str | Column) -> Column:
    """Encoding of a text value: NULL for NULL or empty, else ``ascii``, ``utf-8`` or ``other``.

    ``other`` means the stored bytes are not valid UTF-8. A valid value is ASCII exactly when
    its byte length equals its character length.
    """
    c = as_column(col)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string"))
        .when(~F.is_valid_utf8(c), F.lit("other"))
        .when(F.octet_length(c) == F.length(c), F.lit("ascii"))
        .otherwise(F.lit("utf-8"))
    )


# Only characters U+0000..U+00FF, and at least one of them U+0080 or above.
LATIN1_ONLY = r"^[\x{00}-\x{FF}]*\z"
HAS_HIGH_LATIN1 = r"[\x{80}-\x{FF}]"


def is_garbled(col: str | Column) -> Column:
    """True when the value looks like UTF-8 text that was decoded as Latin-1.

    Every character is at most U+00FF, at least one is U+0080 or above, and the characters
    taken as Latin-1 bytes form valid UTF-8. The bytes are re-encoded only for values that
    pass the character test, so the encoder never meets a character it cannot map. NULL is
    never garbled.
    """
    c = as_column(col)
    candidate = F.coalesce(F.is_valid_utf8(c) & c.rlike(HAS_HIGH_LATIN1) & c.rlike(LATIN1_ONLY), F.lit(False))
    reencoded = F.encode(F.when(candidate, c), "ISO-8859-1").cast("string")
    return candidate & F.coalesce(F.is_valid_utf8(reencoded), F.lit(False))



def _regex_literal(text: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in text)
