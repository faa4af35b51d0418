"""Jobs over the ``keywords`` table: quality audits and descriptive statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarframe.operators import keywords, quality
from scholarframe.plans.sql import lower_full_sql, pct_half_up_sql, pct_sql
from scholarframe.schemas import KEYWORDS_COLUMNS
from scholarframe.sources.tables import read_keywords

KW_COLS = ", ".join(KEYWORDS_COLUMNS)


def keyword_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent missing per keyword column under the original rules."""
    return quality.keyword_missing_profile(read_keywords(spark, tables_dir))


def keyword_missing_profile_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent missing per keyword column, NULL and negative numbers counted as missing."""
    return quality.keyword_missing_profile(read_keywords(spark, tables_dir), corrected=True)


def _keyword_missing_sql(corrected: bool, table: str = "keywords") -> str:
    rules = {}
    for name in ("dkey", "keywords", "keywords_lc"):
        sentinel = f"{name} IN ('N/A', '', 'blank', '-1')"
        rules[name] = f"({name} IS NULL OR {sentinel})" if corrected else f"coalesce({sentinel}, false)"
    for name in ("keyword_tokens", "keyword_score"):
        rules[name] = f"({name} IS NULL OR {name} < 0)" if corrected else f"coalesce({name} < 0, false)"
    rules["doc_count"] = "(doc_count IS NULL OR doc_count < 0)" if corrected else "doc_count IS NULL"
    rules["insert_date"] = "insert_date IS NULL"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, {pct_half_up_sql(f'count(*) FILTER (WHERE {rules[name]})', 'count(*)')} AS pct_missing FROM {table}"
        for name in KEYWORDS_COLUMNS
    )


KEYWORD_MISSING_PROFILE_SQL = _keyword_missing_sql(False)
KEYWORD_MISSING_PROFILE_CORRECTED_SQL = _keyword_missing_sql(True)


def keyword_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rows whose key is malformed or whose keyword differs from its lower-case column."""
    return quality.keyword_consistency(read_keywords(spark, tables_dir))


def keyword_consistency_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same, comparing the lower-case column with the lower-cased keyword."""
    return quality.keyword_consistency(read_keywords(spark, tables_dir), corrected=True)


KEYWORD_CONSISTENCY_SQL = f"""
SELECT count(*) FILTER (WHERE length(dkey) <> 32 OR coalesce(keywords <> keywords_lc, false)) AS inconsistent_rows,
       {pct_sql("count(*) FILTER (WHERE length(dkey) <> 32 OR coalesce(keywords <> keywords_lc, false))", "count(dkey)")} AS pct_inconsistent
FROM keywords WHERE dkey IS NOT NULL
"""


_BROKEN_CORRECTED = f"length(dkey) <> 32 OR coalesce(keywords_lc <> {lower_full_sql('keywords')}, false)"
KEYWORD_CONSISTENCY_CORRECTED_SQL = f"""
SELECT count(*) FILTER (WHERE {_BROKEN_CORRECTED}) AS inconsistent_rows,
       {pct_sql(f"count(*) FILTER (WHERE {_BROKEN_CORRECTED})", "count(dkey)")} AS pct_inconsistent
FROM keywords WHERE dkey IS NOT NULL
"""


def keyword_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct document keys in keywords and their percent of keyed rows."""
    return quality.key_uniqueness(read_keywords(spark, tables_dir))


KEYWORD_KEY_UNIQUENESS_SQL = f"""
SELECT count(DISTINCT dkey) AS distinct_keys, {pct_sql("count(DISTINCT dkey)", "count(dkey)")} AS pct_distinct FROM keywords
"""


def approx_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct document keys, with the exact keyed rows."""
    return quality.approx_key_uniqueness(read_keywords(spark, tables_dir))


def keyword_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies and first copies of keyword rows over all columns."""
    return quality.keyword_duplicates(read_keywords(spark, tables_dir))


KEYWORD_DUPLICATES_SQL = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {KW_COLS} FROM keywords)) AS BIGINT) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {KW_COLS} FROM keywords)) AS first_copies
FROM keywords
"""


def keyword_copy_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword row with its copy number within its group of identical rows."""
    return quality.with_copy_number(read_keywords(spark, tables_dir))


KEYWORD_COPY_NUMBERS_SQL = f"""
SELECT {KW_COLS}, CAST(row_number() OVER (PARTITION BY {KW_COLS}) AS INTEGER) AS copy_number FROM keywords
"""


def keywords_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean number of distinct keywords per document."""
    return keywords.keywords_per_document(read_keywords(spark, tables_dir))


KEYWORDS_PER_DOCUMENT_SQL = """
SELECT avg(n) AS avg_keywords FROM (SELECT dkey, count(DISTINCT keywords) AS n FROM keywords GROUP BY dkey)
"""


def keyword_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest keyword score."""
    return keywords.keyword_score_range(read_keywords(spark, tables_dir))


KEYWORD_SCORE_RANGE_SQL = "SELECT min(keyword_score) AS min_score, max(keyword_score) AS max_score FROM keywords"


def document_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest keyword score per document."""
    return keywords.keyword_score_range(read_keywords(spark, tables_dir), by="dkey")


DOCUMENT_SCORE_RANGE_SQL = (
    "SELECT dkey, min(keyword_score) AS min_score, max(keyword_score) AS max_score FROM keywords GROUP BY dkey"
)


def keyword_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact keyword score."""
    return keywords.keyword_score_distribution(read_keywords(spark, tables_dir))


KEYWORD_SCORE_DISTRIBUTION_SQL = (
    "SELECT keyword_score, count(keyword_score) AS frequency FROM keywords GROUP BY keyword_score"
)


def keyword_token_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per keyword length in tokens."""
    return keywords.keyword_token_distribution(read_keywords(spark, tables_dir))


KEYWORD_TOKEN_DISTRIBUTION_SQL = (
    "SELECT keyword_tokens, count(keyword_tokens) AS frequency FROM keywords GROUP BY keyword_tokens"
)


def top_documents_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 documents with the highest mean score, as the original ranks them."""
    return keywords.top_documents_by_score(read_keywords(spark, tables_dir), k=1000)


TOP_DOCUMENTS_BY_SCORE_SQL = """
SELECT dkey, CAST(avg(keyword_score) AS DOUBLE) AS avg_score FROM keywords GROUP BY dkey
ORDER BY avg(keyword_score) DESC NULLS FIRST, dkey ASC NULLS FIRST LIMIT 1000
"""


def most_relevant_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 documents with the lowest (most relevant) mean present score."""
    return keywords.most_relevant_documents(read_keywords(spark, tables_dir), k=1000)


MOST_RELEVANT_DOCUMENTS_SQL = """
SELECT dkey, CAST(avg(keyword_score) AS DOUBLE) AS avg_score FROM keywords WHERE keyword_score >= 0 GROUP BY dkey
ORDER BY avg(keyword_score) ASC, dkey ASC NULLS FIRST LIMIT 1000
"""


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent keywords."""
    return keywords.top_keywords(read_keywords(spark, tables_dir), k=10)


TOP_KEYWORDS_SQL = """
SELECT keywords, count(keywords) AS rows FROM keywords GROUP BY keywords
ORDER BY rows DESC, keywords ASC NULLS LAST LIMIT 10
"""


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent keywords with estimated counts, from a one-pass sketch."""
    return keywords.approx_top_keywords(read_keywords(spark, tables_dir), k=10)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate keyword score quantiles."""
    return keywords.approx_score_quantiles(read_keywords(spark, tables_dir))


def keyword_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword spellings that differ only by case or blanks, with their rows."""
    return keywords.keyword_case_variants(read_keywords(spark, tables_dir))


KEYWORD_CASE_VARIANTS_SQL = f"""
WITH c AS (SELECT keywords, count(*) AS rows FROM keywords WHERE keywords IS NOT NULL GROUP BY keywords),
n AS (SELECT {lower_full_sql("regexp_replace(trim(keywords), ' +', ' ', 'g')")} AS normalised, keywords, rows FROM c),
k AS (SELECT *, count(*) OVER (PARTITION BY normalised) AS spellings FROM n WHERE normalised <> '')
SELECT normalised, keywords, rows FROM k WHERE spellings > 1
"""
