"""Edge cases of the quality, statistics and coverage operators on small built inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from scholarframe.operators import keywords, publications, quality
from scholarframe.operators.cleaning import recent_metadata
from scholarframe.schemas import KEYWORDS_SCHEMA, METADATA_COLUMNS, METADATA_SCHEMA


def metadata_rows(spark, rows: list[dict]):
    full = [tuple(r.get(c) for c in METADATA_COLUMNS) for r in rows]
    return spark.createDataFrame(full, METADATA_SCHEMA)


def keyword_rows(spark, rows: list[dict]):
    full = [tuple(r.get(c) for c in KEYWORDS_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, KEYWORDS_SCHEMA)


def test_missing_profile_original_and_corrected(spark):
    meta = metadata_rows(spark, [{"journal": "x"}, {"journal": "N/A"}, {"journal": ""}, {"journal": None}])
    original = dict(quality.metadata_missing_profile(meta).collect())
    corrected = dict(quality.metadata_missing_profile(meta, corrected=True).collect())
    assert original["journal"] == 50.0
    assert corrected["journal"] == 75.0
    assert all(corrected[c] >= original[c] for c in METADATA_COLUMNS)


def test_keyword_consistency(spark):
    kw = keyword_rows(
        spark,
        [
            {"dkey": "a" * 32, "keywords": "DNA", "keywords_lc": "dna"},
            {"dkey": "b" * 32, "keywords": "rna", "keywords_lc": "rna"},
            {"dkey": "c" * 32, "keywords": None, "keywords_lc": None},
            {"dkey": None, "keywords": "X", "keywords_lc": "y"},
        ],
    )
    assert quality.keyword_consistency(kw).first()["inconsistent_rows"] == 1
    assert quality.keyword_consistency(kw, corrected=True).first()["inconsistent_rows"] == 0


def test_key_uniqueness(spark):
    kw = keyword_rows(spark, [{"dkey": "a"}, {"dkey": "a"}, {"dkey": "b"}, {"dkey": None}])
    row = quality.key_uniqueness(kw).first()
    assert row["distinct_keys"] == 2
    assert round(row["pct_distinct"], 2) == 66.67


def test_duplicates(spark):
    kw = keyword_rows(spark, [{"dkey": "r"}, {"dkey": "r"}, {"dkey": "r"}, {"dkey": "s"}])
    row = quality.keyword_duplicates(kw).first()
    assert (row["duplicate_rows"], row["first_copies"]) == (2, 2)
    meta = metadata_rows(spark, [{"dkey": "k", "isbn": "1"}, {"dkey": "k", "isbn": "2"}])
    assert quality.metadata_duplicates(meta).first()["duplicate_rows"] == 1
    none = metadata_rows(spark, [{"dkey": "k"}, {"dkey": "m"}])
    assert quality.metadata_duplicates(none).first()["duplicate_rows"] == 0


def test_copy_numbers_split_hot_groups(spark):
    # One group holds most rows; a chunk of 7 forces it over several tasks.
    rows = [{"dkey": "hot"}] * 40 + [{"dkey": "x"}] * 3 + [{"dkey": None}] * 2 + [{"dkey": "y"}]
    kw = keyword_rows(spark, rows)
    got = quality.with_copy_number(kw, chunk=7).select("dkey", "copy_number").collect()
    by_key: dict = {}
    for r in got:
        by_key.setdefault(r["dkey"], []).append(r["copy_number"])
    assert sorted(by_key["hot"]) == list(range(1, 41))
    assert sorted(by_key["x"]) == [1, 2, 3]
    assert sorted(by_key[None]) == [1, 2]
    assert by_key["y"] == [1]


def test_recent_window(spark):
    meta = metadata_rows(
        spark, [{"dkey": str(y), "pub_date": None if y is None else f"{y}-01-01"} for y in (2002, 2003, 2023, 2024, None)]
    )
    got = sorted(r["year"] for r in recent_metadata(meta, dt.date(2023, 6, 30)).collect())
    assert got == [2003, 2023]


def test_totals_and_distributions(spark):
    meta = metadata_rows(spark, [{"title": "t"}, {"title": ""}, {"title": None}])
    assert publications.publication_total(meta).first()["publications"] == 2
    kw = keyword_rows(spark, [{"keyword_score": Decimal("0.1")}, {"keyword_score": Decimal("0.10")}, {"keyword_score": None}])
    got = {r["keyword_score"]: r["frequency"] for r in keywords.keyword_score_distribution(kw).collect()}
    assert got == {Decimal("0.100000000000000000"): 2, None: 0}


def test_selected_and_canonical_authors(spark):
    meta = metadata_rows(
        spark,
        [
            {"dkey": "1", "author": "Ann Lee; Bo Kim"},
            {"dkey": None, "author": "Ann Lee"},
            {"dkey": "3", "author": "Ann Leeds;Bo Kim"},
            {"dkey": "4", "author": None},
        ],
    )
    names = spark.createDataFrame([(" Ann Lee ",), ("Bo Kim",), ("Nobody",)], "author string")
    selected = dict(publications.selected_author_counts(meta, names).collect())
    assert selected == {"Ann Lee": 1, " Bo Kim": 1, "Ann Leeds": 1, "Bo Kim": 1}
    canonical = dict(publications.canonical_author_counts(meta, names).collect())
    assert canonical == {"Ann Lee": 2, "Bo Kim": 2}


def test_isbn_shapes_and_check_digits(spark):
    # Textbook check-digit examples and deliberately broken variants of them.
    values = ["978-0-306-40615-7", "9780306406157", "9780306406158", "0-306-40615-2", "030640615X", "", None, "12-34", "blank"]
    meta = metadata_rows(spark, [{"isbn": v} for v in values])
    got = {(r["shape"], r["rows"], r["valid_check_digit"]) for r in quality.isbn_shape_audit(meta).collect()}
    assert got == {
        ("isbn13_hyphenated", 1, 1),
        ("isbn13", 2, 1),
        ("isbn10_hyphenated", 1, 1),
        ("isbn10", 1, 0),
        ("missing", 3, None),
        ("other", 1, None),
    }


def test_author_name_variants(spark):
    meta = metadata_rows(spark, [{"author": "Ann  Lee; Ann Lee"}, {"author": " Ann Lee"}, {"author": "Bo Kim"}, {"author": None}])
    got = {(r["normalised"], r["author"], r["rows"]) for r in publications.author_name_variants(meta).collect()}
    assert got == {("Ann Lee", "Ann  Lee", 1), ("Ann Lee", " Ann Lee", 2)}


def test_journal_selection_uses_full_upper_case_mapping(spark):
    # Made-up journal names: the sharp s upper-cases to two letters.
    meta = metadata_rows(spark, [{"journal": "Straße Review", "title": "t"}, {"journal": "Strase Review", "title": "t"}])
    names = spark.createDataFrame([("STRASSE",)], "journal string")
    got = {r["journal"] for r in publications.selected_journal_counts(meta, names).collect()}
    assert got == {"Straße Review"}
