"""Edge cases of the column expressions: years, date shapes, authors, encodings, percentages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scholarframe.functions import (
    author_count,
    date_format,
    encoding_label,
    is_garbled,
    pct_half_up,
    year_corrected,
    year_of,
)
from scholarframe.operators.cleaning import exclude_patterns, explode_authors

# (pub_date, year, original label, catch-all label, corrected label, corrected year)
DATES = [
    ("2019", 2019, "YYYY", "YYYY", "YYYY", 2019),
    ("2019-3", 2019, "YYYY-M", "YYYY-M", "YYYY-M", 2019),
    ("2019-03", 2019, "YYYY-MM-DD", "YYYY-MM-DD", "YYYY-MM", 2019),
    ("2019-3-7", 2019, "other", "YYYY-X", "YYYY-M-D", 2019),
    ("2019-3-07", 2019, "YYYY-M-DD", "YYYY-M-DD", "YYYY-M-DD", 2019),
    ("2019-03-7", 2019, "YYYY-MM-D", "YYYY-MM-D", "YYYY-MM-D", 2019),
    ("2019-03-07", 2019, "YYYY-MM-DD", "YYYY-MM-DD", "YYYY-MM-DD", 2019),
    ("2019-99-99", 2019, "YYYY-MM-DD", "YYYY-MM-DD", "YYYY-MM-DD", 2019),
    ("2019-Spring", 2019, "other", "YYYY-X", "other", 2019),
    ("20190307", 2019, "other", "other", "other", 2019),
    ("2019\n", 2019, "other", "other", "other", 2019),
    ("0000", 0, "YYYY", "YYYY", "YYYY", 0),
    (" 2019", None, "YYYY", "YYYY", "YYYY", 2019),
    ("\t2019-03", None, "other", "other", "other", 2019),
    ("~2019-3-7", None, "YYYY-M-D", "YYYY-M-D", "other", None),
    ("/s2019", None, "other", "other", "other", None),
    ("07/03/2019", None, "other", "other", "other", None),
    ("N/A", None, "other", "other", "other", None),
    ("", None, "other", "other", "other", None),
    (None, None, "other", "other", "other", None),
]


def test_dates(spark):
    df = spark.createDataFrame([(d[0],) for d in DATES], "pub_date string")
    got = df.select(
        "pub_date",
        year_of("pub_date").alias("y"),
        date_format("pub_date", "original").alias("o"),
        date_format("pub_date", "catch_all").alias("c"),
        date_format("pub_date", "corrected").alias("r"),
        year_corrected("pub_date").alias("yc"),
    ).collect()
    by_value = {r["pub_date"]: (r["y"], r["o"], r["c"], r["r"], r["yc"]) for r in got}
    for value, year, original, catch_all, corrected, year_fixed in DATES:
        assert by_value[value] == (year, original, catch_all, corrected, year_fixed), value


AUTHORS = [
    ("Ann Lee", 1, ["Ann Lee"], True),
    ("Ann Lee; Bo Kim", 2, ["Ann Lee", " Bo Kim"], True),
    ("Ann Lee;", 2, ["Ann Lee", ""], True),
    ("Lee, A.", 1, ["Lee, A."], False),
    ("blank", 1, ["blank"], False),
    ("Blank", 1, ["Blank"], True),
    ("A ... B", 1, ["A ... B"], False),
    ("X &NA", 1, ["X &NA"], False),
    ("", 1, [""], False),
    (None, 1, [], False),
]


def test_authors(spark):
    rows = [(str(i), a[0]) for i, a in enumerate(AUTHORS)]
    df = spark.createDataFrame(rows, "dkey string, author string")
    counts = {r["dkey"]: r["n"] for r in df.select("dkey", author_count("author").alias("n")).collect()}
    pieces = {}
    for r in explode_authors(df).orderBy("dkey", "position").collect():
        pieces.setdefault(r["dkey"], []).append(r["author"])
    kept = {r["dkey"] for r in exclude_patterns(df, "author").collect()}
    for i, (_, count, expected_pieces, is_kept) in enumerate(AUTHORS):
        assert counts[str(i)] == count
        assert pieces.get(str(i), []) == expected_pieces
        assert (str(i) in kept) == is_kept


def test_encoding_labels_and_garbled_text(spark):
    # Made-up values: plain, accented, empty, NULL and UTF-8 text misread as Latin-1.
    values = ["abc", "café", "", None, "cafÃ©", "Ã", "naïve"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["label"], r["garbled"]) for r in df.select("v", encoding_label("v").alias("label"), is_garbled("v").alias("garbled")).collect()}
    assert got["abc"] == ("ascii", False)
    assert got["café"] == ("utf-8", False)
    assert got[""] == (None, False)
    assert got[None] == (None, False)
    assert got["cafÃ©"] == ("utf-8", True)
    assert got["Ã"] == ("utf-8", False)
    assert got["naïve"] == ("utf-8", False)


@pytest.mark.parametrize(
    "part,whole,decimals,expected",
    [(1, 800, 2, 0.13), (1, 3, 2, 33.33), (2, 3, 2, 66.67), (0, 5, 2, 0.0), (5, 5, 2, 100.0), (1, 0, 2, None), (1, 8000, 4, 0.0125), (1, 16000, 2, 0.01)],
)
def test_pct_half_up(spark, part, whole, decimals, expected):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(pct_half_up(F.col("p"), F.col("w"), decimals).alias("x")).first()["x"] == expected


def test_percentages_are_exact_for_large_counts(spark):
    from fractions import Fraction

    from scholarframe.functions.columns import pct_half_up

    wholes = [10**12 - 7 * n for n in range(200)]
    rows = [(w // 3 + 12345 * n, w) for n, w in enumerate(wholes)]
    df = spark.createDataFrame(rows, "part long, whole long")
    got = df.select("part", "whole", pct_half_up(F.col("part"), F.col("whole"), 4).alias("p")).collect()
    for r in got:
        assert r.p == int(Fraction(r.part * 10**6, r.whole) + Fraction(1, 2)) / 10**4
