"""Laws that hold for any input: counts add up, copies number 1..n, partitioning is irrelevant."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from scholarframe.operators import quality
from scholarframe.schemas import KEYWORDS_SCHEMA

KEYS = st.sampled_from(["a", "b", "N/A", "", None])
WORDS = st.sampled_from(["DNA", "dna", "x y", "", None])
TOKENS = st.sampled_from([1, 2, -1, None])
KEYWORD_ROWS = st.lists(st.tuples(KEYS, WORDS, WORDS, TOKENS), min_size=0, max_size=40)

DATE_PARTS = st.sampled_from(["2019", "-", "3", "03", "7", "07", " ", "~", "\n", "x", "0000"])
DATES = st.lists(st.one_of(st.none(), st.lists(DATE_PARTS, max_size=6).map("".join)), max_size=40)


def keyword_frame(spark, rows):
    full = [(k, w, lc, t, None, None, None) for k, w, lc, t in rows]
    return spark.createDataFrame(full, KEYWORDS_SCHEMA)


@settings(max_examples=15, deadline=None)
@given(KEYWORD_ROWS)
def test_surplus_plus_first_copies_is_the_row_count(spark, rows):
    got = quality.keyword_duplicates(keyword_frame(spark, rows)).first()
    assert got["duplicate_rows"] + got["first_copies"] == len(rows)
    assert got["first_copies"] == len(set(rows))


@settings(max_examples=10, deadline=None)
@given(KEYWORD_ROWS, st.integers(min_value=1, max_value=5))
def test_copy_numbers_run_from_one_to_the_group_size(spark, rows, chunk):
    numbered = quality.with_copy_number(keyword_frame(spark, rows), chunk=chunk).collect()
    groups: dict = {}
    for r in numbered:
        groups.setdefault(tuple(r)[:-1], []).append(r["copy_number"])
    expected = Counter((k, w, lc, t, None, None, None) for k, w, lc, t in rows)
    assert {key: len(v) for key, v in groups.items()} == dict(expected)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in groups.values())


@settings(max_examples=15, deadline=None)
@given(DATES)
def test_date_shape_counts_add_up(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "pub_date string")
    for rules in ("original", "corrected"):
        counts = quality.date_format_counts(df, rules=rules).collect()
        assert sum(r["rows"] for r in counts) == len(dates)


@settings(max_examples=8, deadline=None)
@given(KEYWORD_ROWS, st.integers(min_value=1, max_value=7))
def test_partitioning_never_changes_a_result(spark, rows, parts):
    df = keyword_frame(spark, rows)
    spread = df.repartition(parts)
    for op in (quality.keyword_duplicates, quality.key_uniqueness, quality.keyword_missing_profile):
        assert sorted(map(tuple, op(df).collect())) == sorted(map(tuple, op(spread).collect()))
    assert sorted(map(tuple, quality.flag_share(df, "dkey").collect()), key=str) == sorted(
        map(tuple, quality.flag_share(spread, "dkey").collect()), key=str
    )
