"""Empty tables: every operator returns its documented shape instead of failing."""

from __future__ import annotations

from scholarframe.operators import encoding, keywords, publications, quality
from scholarframe.operators.cleaning import recent_metadata
from scholarframe.schemas import KEYWORDS_SCHEMA, METADATA_SCHEMA


def test_empty_tables(spark):
    meta = spark.createDataFrame([], METADATA_SCHEMA)
    kw = spark.createDataFrame([], KEYWORDS_SCHEMA)
    profile = quality.metadata_missing_profile(meta).collect()
    assert len(profile) == 21 and all(r["pct_missing"] is None for r in profile)
    assert all(r["pct_missing"] is None for r in quality.keyword_missing_profile(kw, corrected=True).collect())
    assert quality.flag_share(meta).count() == 0
    assert quality.date_validity(meta).first()["invalid_share"] is None
    assert quality.keyword_consistency(kw).first()["pct_inconsistent"] is None
    assert quality.key_uniqueness(kw).first()["pct_distinct"] is None
    assert quality.metadata_duplicates(meta).first()["duplicate_rows"] == 0
    assert quality.unrecognised_dates(meta).count() == 0
    assert quality.with_copy_number(kw).count() == 0
    assert encoding.encoding_profile(meta).count() == 0
    assert {r["garbled_rows"] for r in encoding.garbled_counts(meta).collect()} == {0}
    assert publications.publication_total(meta).first()["publications"] == 0
    assert publications.top_journals(meta).count() == 0
    assert publications.most_authored(recent_metadata(meta, "2021-12-31")).count() == 0
    assert keywords.keywords_per_document(kw).first()["avg_keywords"] is None
    assert keywords.approx_top_keywords(kw).count() == 0
    quantiles = keywords.approx_score_quantiles(kw).collect()
    assert len(quantiles) == 7 and all(r["score"] is None for r in quantiles)
    assert quality.approx_key_uniqueness(kw).first()["keyed_rows"] == 0
