"""Cleaning and narrowing of metadata observations.

Each function takes and returns a DataFrame, so they chain with ``DataFrame.transform``.
None of them collects data or reads the clock: the recent window takes ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarframe.functions.dates import date_format, year_corrected, year_of
from scholarframe.functions.text import (
    author_count,
    is_sentinel,
    like_any,
    not_like_all,
    split_authors,
)
from scholarframe.schemas import (
    CLEAN_COLUMNS,
    LOWERCASE_COLUMNS,
    PLACEHOLDER_AUTHOR_PATTERNS,
    RECENT_COLUMNS,
    SENTINELS,
)


def with_year(df: DataFrame, col: str = "pub_date", corrected: bool = False) -> DataFrame:
    """Add ``year`` from the date's first four characters (after leading blanks if corrected)."""
    return df.withColumn("year", year_corrected(col) if corrected else year_of(col))


def clean_metadata(meta: DataFrame, with_journal: bool = True) -> DataFrame:
    """``meta_clean_all``: every observation narrowed to six columns plus ``year``.

    Duplicates stay. The date audit builds the same table without ``journal``.
    """
    cols = [c for c in CLEAN_COLUMNS if with_journal or c != "journal"]
    return meta.select(*cols, year_of("pub_date").alias("year"))


def recent_metadata(meta: DataFrame, as_of: dt.date | str, years: int = 20) -> DataFrame:
    """``metadata_recent``: distinct observations whose age in years is 0 to ``years``.

    The window is inclusive at both ends, so 20 means 21 calendar years; NULL and future
    years drop out. The year filter only reads the distinct key, so Catalyst pushes it
    below the de-duplication and the shuffle carries recent rows only.
    """
    top = _year(as_of)
    distinct = distinct_rows(meta, CLEAN_COLUMNS)
    year = year_of("pub_date")
    return distinct.where(year.between(top - years, top)).select(
        *[c for c in RECENT_COLUMNS if c != "year"], year.alias("year")
    )


def with_lowercase(df: DataFrame, columns: dict[str, str] = LOWERCASE_COLUMNS) -> DataFrame:
    """Add lower-case copies (full Unicode mapping) of title, author and journal."""
    return df.withColumns({out: F.lower(F.col(src)) for out, src in columns.items()})


def missing_rows(
    df: DataFrame,
    col: str = "journal",
    show: Sequence[str] = (
        "doi",
        "isbn",
        "title",
        "meta_title",
        "doc_title",
        "doc_pub_date",
        "meta_pub_date",
        "pub_date",
        "insert_date",
        "multi_row_flag",
    ),
    n: int = 1000,
    sentinels: Iterable[str] = SENTINELS,
) -> DataFrame:
    """Up to ``n`` rows whose ``col`` is a sentinel, showing identifying columns.

    NULL does not match, as in the original audit. The limit is the feature here: it is an
    inspection sample, and Spark stops reading once it has ``n`` rows.
    """
    return df.where(is_sentinel(col, sentinels)).select(*show).limit(n)


def with_date_format(df: DataFrame, col: str = "pub_date", rules: str = "original") -> DataFrame:
    """Add ``format``, the shape label of the date under the chosen rule set."""
    return df.withColumn("format", date_format(col, rules))


def match_patterns(df: DataFrame, col: str, patterns: Iterable[str], upper: bool = False) -> DataFrame:
    """Keep rows whose value matches any ``LIKE`` pattern (upper-cased first if asked)."""
    c = F.upper(F.col(col)) if upper else F.col(col)
    return df.where(like_any(c, patterns))


def exclude_patterns(
    df: DataFrame, col: str = "author", patterns: Iterable[str] = PLACEHOLDER_AUTHOR_PATTERNS
) -> DataFrame:
    """Drop rows whose value matches any pattern; NULL drops too (``NOT LIKE ALL``)."""
    return df.where(not_like_all(col, patterns))


def explode_authors(df: DataFrame, col: str = "author", sep: str = ";", keep: Sequence[str] = ("dkey",)) -> DataFrame:
    """One row per author piece with its 1-based ``position``; pieces are not trimmed."""
    return df.select(
        *keep,
        F.posexplode(split_authors(col, sep)).alias("position", col),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def with_author_count(df: DataFrame, col: str = "author") -> DataFrame:
    """Add ``author_count``: semicolons plus one."""
    return df.withColumn("author_count", author_count(col))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projection; NULLs are equal."""
    return df.select(*cols).distinct()


def _year(as_of: dt.date | str) -> int:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of.year
