"""Descriptive statistics of per-document keywords.

Scores are YAKE scores: lower is more relevant. Exact statistics group on the key and
combine partial aggregates before the shuffle, so the sentinel key ``'N/A'``, which can
hold a large share of all rows, is reduced map-side. The approximate ones use mergeable
sketches (HyperLogLog, frequent items, quantile summaries) for one pass at corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarframe.session import stage

# Quantiles reported for the score distribution.
SCORE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def keywords_per_document(kw: DataFrame) -> DataFrame:
    """Mean over documents (NULL key included) of the number of distinct keywords."""
    per_doc = kw.groupBy("dkey").agg(F.count_distinct("keywords").alias("n"))
    return per_doc.agg(F.avg("n").alias("avg_keywords"))


def keyword_score_range(kw: DataFrame, by: str | None = None) -> DataFrame:
    """Lowest and highest score, overall or per ``by`` (for example per document)."""
    measures = [F.min("keyword_score").alias("min_score"), F.max("keyword_score").alias("max_score")]
    return kw.groupBy(by).agg(*measures) if by else kw.agg(*measures)


def value_frequencies(kw: DataFrame, col: str) -> DataFrame:
    """Frequency of each exact value; the NULL group shows 0."""
    return kw.groupBy(col).agg(F.count(col).alias("frequency"))


def keyword_score_distribution(kw: DataFrame) -> DataFrame:
    return value_frequencies(kw, "keyword_score")


def keyword_token_distribution(kw: DataFrame) -> DataFrame:
    return value_frequencies(kw, "keyword_tokens")


def document_scores(kw: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Mean score per document; ``skip_missing`` leaves out negative (missing) scores.

    The mean is kept exact (decimal) for ranking and reported as a double.
    """
    score = F.col("keyword_score")
    if skip_missing:
        score = F.when(score >= 0, score)
    return kw.groupBy("dkey").agg(F.avg(score).alias("__exact"))


def top_documents_by_score(kw: DataFrame, k: int = 1000) -> DataFrame:
    """Documents by mean score, highest first and all-NULL documents at the top."""
    ranked = document_scores(kw).orderBy(F.desc_nulls_first("__exact"), F.asc_nulls_first("dkey")).limit(k)
    return ranked.select("dkey", F.col("__exact").cast("double").alias("avg_score"))


def most_relevant_documents(kw: DataFrame, k: int = 1000) -> DataFrame:
    """Documents whose present (non-negative) scores are lowest on average: the most relevant."""
    scored = document_scores(kw, skip_missing=True).where(F.col("__exact").isNotNull())
    ranked = scored.orderBy(F.asc("__exact"), F.asc_nulls_first("dkey")).limit(k)
    return ranked.select("dkey", F.col("__exact").cast("double").alias("avg_score"))


def top_keywords(kw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords by rows, case-sensitive, ties by keyword."""
    counts = kw.groupBy("keywords").agg(F.count("keywords").alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc_nulls_last("keywords")).limit(k)


def approx_top_keywords(kw: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """Frequent keywords with estimated counts from a mergeable frequent-items sketch.

    One pass, no shuffle of keywords: each task builds a sketch of at most
    ``max_items_tracked`` items and the sketches are merged. Where frequencies are so flat that
    the sketch cannot tell ``k`` frequent keywords, they are counted exactly instead.
    """
    top = kw.where(F.col("keywords").isNotNull()).agg(
        F.expr(f"approx_top_k(keywords, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    top = stage(top, "top-keywords")
    if top.select(F.coalesce(F.size("top"), F.lit(0))).first()[0] < k:
        exact = top_keywords(kw.where(F.col("keywords").isNotNull()), k)
        return exact.select("keywords", F.col("rows").cast("double").alias("est_rows"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("keywords"), F.col("t.count").cast("double").alias("est_rows")
    )


def approx_score_quantiles(kw: DataFrame, quantiles: Sequence[float] = SCORE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles; each is a score from the column within 1/accuracy of rank."""
    qs = [float(q) for q in quantiles]
    # With no score at all the summary is NULL; each quantile is then reported as NULL.
    no_scores = F.array_repeat(F.lit(None).cast("double"), len(qs))
    one = kw.agg(
        F.coalesce(F.percentile_approx(F.col("keyword_score").cast("double"), qs, accuracy), no_scores).alias("scores")
    )
    return one.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("scores").alias("score"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.score").alias("score"))


def keyword_case_variants(kw: DataFrame) -> DataFrame:
    """Keyword spellings that become the same keyword once lower-cased (full Unicode mapping),
    trimmed and with runs of blanks collapsed, with the rows of each spelling.

    Keywords are counted first; grouping by the normalised form runs on distinct keywords.
    """
    counts = kw.where(F.col("keywords").isNotNull()).groupBy("keywords").agg(F.count(F.lit(1)).alias("rows"))
    normalised = F.lower(F.regexp_replace(F.trim(F.col("keywords")), " +", " "))
    named = counts.withColumn("normalised", normalised).where(F.col("normalised") != "")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalised"))
    return named.withColumn("__n", spellings).where(F.col("__n") > 1).select("normalised", "keywords", "rows")
