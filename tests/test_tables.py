"""Jobs on the sf0.01 tables that have no expected-result SQL: lower-casing, approximations,
samples, lookups, legacy encodings and reports."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal
from math import ceil

import duckdb
from scholarframe.plans import keyword_jobs as kj
from scholarframe.plans import metadata_jobs as mj
from scholarframe.plans import reports
from scholarframe.sources.tables import read_keywords, read_metadata


def test_lowercase_columns_use_full_case_mapping(spark, sf001):
    rows = mj.add_lowercase_columns(spark, sf001).collect()
    recent = mj.recent_view(spark, sf001).count()
    assert len(rows) == recent
    for r in rows:
        for out, src in (("title_lwr", "title"), ("author_lwr", "author"), ("journal_lwr", "journal")):
            assert r[out] == (None if r[src] is None else r[src].lower())
            assert r[out] is None or r[out].lower() == r[out]


def test_consistency_corrected_matches_python(spark, sf001):
    kw = read_keywords(spark, sf001).select("dkey", "keywords", "keywords_lc").collect()
    keyed = [r for r in kw if r["dkey"] is not None]
    broken = sum(
        1
        for r in keyed
        if len(r["dkey"]) != 32 or (r["keywords"] is not None and r["keywords_lc"] is not None and r["keywords_lc"] != r["keywords"].lower())
    )
    row = kj.keyword_consistency_corrected(spark, sf001).first()
    assert row["inconsistent_rows"] == broken
    assert abs(row["pct_inconsistent"] - 100 * broken / len(keyed)) < 1e-9


def test_approx_key_uniqueness_within_bound(spark, sf001):
    keys = [r["dkey"] for r in read_keywords(spark, sf001).select("dkey").collect()]
    exact = len({k for k in keys if k is not None})
    row = kj.approx_key_uniqueness(spark, sf001).first()
    assert abs(row["est_distinct_keys"] - exact) <= 0.05 * exact
    assert row["keyed_rows"] == sum(k is not None for k in keys)


def test_approx_top_keywords_within_bound(spark, sf001):
    words = [r["keywords"] for r in read_keywords(spark, sf001).select("keywords").collect() if r["keywords"] is not None]
    counts = Counter(words)
    n = len(words)
    got = kj.approx_top_keywords(spark, sf001).collect()
    assert len(got) == min(10, len(counts))
    assert len({r["keywords"] for r in got}) == len(got)
    for r in got:
        assert abs(r["est_rows"] - counts[r["keywords"]]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    listed = {r["keywords"] for r in got}
    assert all(k in listed for k, c in counts.items() if c > tenth + 0.002 * n)


def test_approx_score_quantiles_within_rank_bound(spark, sf001):
    scores = sorted(float(r["keyword_score"]) for r in read_keywords(spark, sf001).select("keyword_score").collect() if r["keyword_score"] is not None)
    n = len(scores)
    for r in kj.approx_score_quantiles(spark, sf001).collect():
        target = ceil(r["quantile"] * n)
        ranks = [i + 1 for i, s in enumerate(scores) if s == r["score"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_preview_and_missing_journal_sample(spark, sf001):
    meta = Counter(tuple(r) for r in read_metadata(spark, sf001).collect())
    preview = Counter(tuple(r) for r in mj.metadata_preview(spark, sf001).collect())
    assert sum(preview.values()) == min(10, sum(meta.values()))
    assert all(meta[row] >= c for row, c in preview.items())
    sample = mj.missing_journal_rows(spark, sf001).collect()
    matching = duckdb.sql(
        f"SELECT count(*) FROM '{sf001}/metadata.parquet' WHERE journal IN ('N/A', '', 'blank', '-1')"
    ).fetchall()[0][0]
    assert len(sample) == min(1000, matching)


def test_legacy_encodings_cover_invalid_lines(spark, sf001):
    rows = mj.detect_legacy_encodings(spark, sf001).collect()
    lines = duckdb.sql(f"SELECT line FROM '{sf001}/dump_lines.parquet'").fetchall()
    invalid = Counter()
    for (raw,) in lines:
        try:
            bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            invalid[bytes(raw)] += 1
    dump = [r for r in rows if r["source"] == "dump_lines"]
    assert sum(r["rows"] for r in dump) == sum(invalid.values())
    assert sum(r["distinct_values"] for r in dump) == len(invalid)
    assert all(r["encoding"] for r in rows)


def plain(value) -> str:
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def test_many_lookup_keys_skip_row_groups(spark):
    from scholarframe.sources.tables import lookup, write_keyed

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/keyed"
    write_keyed(spark.range(100_000).selectExpr("lpad(id, 32, '0') AS dkey", "id"), path, rows_per_file=2_000)
    keys = [f"{n:032d}" for n in (*range(6), *range(99_990, 99_996))]
    found = lookup(spark, path, keys)
    assert sorted(r.dkey for r in found.collect()) == keys
    plan = found._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scan = plan.collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 20_000
