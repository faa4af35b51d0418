"""Operators that link rows: observations to publications, authors to co-authors, keywords to documents.

Hot keys (a DOI, author or keyword in a third of all rows) are counted before they are shuffled,
and nothing is gathered per key, so no task depends on the size of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarframe.functions.columns import as_column, share
from scholarframe.functions.dates import year_of
from scholarframe.functions.text import is_missing_text, not_like_all, split_authors
from scholarframe.operators.components import connected
from scholarframe.schemas import PLACEHOLDER_AUTHOR_PATTERNS
from scholarframe.session import stage

# Author lists are paired in pieces of so many names, each pair of pieces in a row of its own.
PIECE_AUTHORS = 100

DESCRIBING_COLUMNS = ["title", "author", "journal", "pub_date"]


def document_identifier(col: str | Column = "dkey") -> Column:
    """A document key of 32 hexadecimal digits in lower case; NULL for anything else."""
    c = as_column(col)
    return F.when(c.rlike(r"^[0-9a-fA-F]{32}\z"), F.lower(c))


def doi_identifier(col: str | Column = "doi") -> Column:
    """A DOI in lower case without outer blanks and the address of a resolver; NULL for anything else."""
    bare = F.regexp_replace(F.lower(F.trim(as_column(col))), r"^https?://[^/]+/", "")
    return F.when(bare.rlike(r"^10\.[0-9]"), bare)


def most_frequent(count: Column, value: Column, where: Column) -> Column:
    """Aggregate: the value with the highest count, ties to the smallest; values outside ``where`` do not count."""
    return F.min(F.when(where, F.struct((-count).alias("n"), value.alias("value"))))["value"]


def consolidate_publications(meta: DataFrame, columns: Sequence[str] = DESCRIBING_COLUMNS) -> DataFrame:
    """One record per publication: all observations linked by document key or DOI, directly or in chains.

    ``publication_id`` is the smallest identifier, ``observations`` the number of rows, and every
    other column holds its own most frequent value; missing-value markers never count. Rows without
    an identifier are left out.
    """
    rows = meta.select(document_identifier().alias("key"), doi_identifier().alias("doi"), *(F.col(c).alias(f"c{n}") for n, c in enumerate(columns)))
    rows = rows.where("key IS NOT NULL OR doi IS NOT NULL")
    values = [f"c{n}" for n in range(len(columns))]
    # Repeated observations are one row with a count before anything is joined.
    counted = stage(rows.groupBy("key", "doi", *values).agg(F.count("*").alias("n")), "observations")
    groups = connected(counted.where("key IS NOT NULL AND doi IS NOT NULL").select("key", "doi").distinct())
    node = F.coalesce("key", "doi")
    placed = counted.withColumn("node", node).join(groups, "node", "left").withColumn("id", F.coalesce("component", "node"))
    votes = F.explode(F.array(*(F.struct(F.lit(n).alias("at"), F.col(c).alias("value")) for n, c in enumerate(values)))).alias("vote")
    votes = placed.select("id", "n", votes).groupBy("id", "vote.at", "vote.value").agg(F.sum("n").alias("n"))
    known = ~is_missing_text("value", null_is_missing=True)
    return votes.groupBy(F.col("id").alias("publication_id")).agg(
        F.sum(F.when(F.col("at") == 0, F.col("n"))).alias("observations"),
        *(most_frequent(F.col("n"), F.col("value"), known & (F.col("at") == n)).alias(c) for n, c in enumerate(columns)),
    )


def coauthor_pairs(meta: DataFrame, piece: int = PIECE_AUTHORS) -> DataFrame:
    """``author_a``, ``author_b`` (the larger name) and ``documents``: how many documents list both in one row.

    Names are compared without outer blanks. Rows without a document key, and placeholder author
    strings, are left out. A long author list is cut into pieces, and each pair of pieces is a row
    that is shuffled on its own, so the pairs of thousands of authors are made by many tasks.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform(split_authors("author"), lambda a: F.trim(a)), lambda a: a != "")))
    rows = meta.where(~is_missing_text("dkey", null_is_missing=True) & not_like_all("author", PLACEHOLDER_AUTHOR_PATTERNS))
    rows = rows.select("dkey", names.alias("names")).where(F.size("names") > 1)

    def part(at: Column) -> Column:
        return F.slice("names", at * piece + 1, F.lit(piece))

    last = F.floor((F.size("names") - 1) / piece).cast("int")
    pieces = rows.withColumn("p", F.explode(F.sequence(F.lit(0), last))).withColumn("q", F.explode(F.sequence(F.col("p"), last)))
    pieces = pieces.select("dkey", part(F.col("p")).alias("left"), part(F.col("q")).alias("right")).distinct()
    # The names are sorted, so every later name is a partner.
    pairs = pieces.select("dkey", "right", F.explode("left").alias("author_a"))
    pairs = pairs.select("dkey", "author_a", F.explode(F.filter("right", lambda a: a > F.col("author_a"))).alias("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count_distinct("dkey").alias("documents"))


def document_keywords(kw: DataFrame) -> DataFrame:
    """``keyword`` (lower-cased), ``dkey`` and ``keyword_score`` of the rows that name both."""
    rows = kw.select(F.lower("keywords").alias("keyword"), "dkey", "keyword_score")
    named = F.col("keyword").isNotNull() & ~F.col("keyword").isin("n/a", "", "blank", "-1")
    return rows.where(named & ~is_missing_text("dkey", null_is_missing=True))


def keyword_trends(meta: DataFrame, kw: DataFrame) -> DataFrame:
    """Documents of each publication year that carry a keyword, and their share of the year's documents with any.

    A document whose observations give several years counts in each.
    """
    carried = stage(document_keywords(kw).select("keyword", "dkey").distinct(), "document-keywords")
    years = meta.select("dkey", year_of().alias("year")).where("year IS NOT NULL").distinct()
    years = stage(years.join(carried.select("dkey").distinct(), "dkey", "left_semi"), "document-years")
    # Years have four digits, so there are at most 10,000 totals.
    totals = F.broadcast(years.groupBy("year").agg(F.count("*").alias("all_documents")))
    counts = carried.join(years, "dkey").groupBy("keyword", "year").agg(F.count("*").alias("documents"))
    joined = counts.join(totals, "year")
    return joined.select("keyword", "year", "documents", share(F.col("documents"), F.col("all_documents")).alias("share"))


def keyword_index(meta: DataFrame, kw: DataFrame) -> DataFrame:
    """Every document a keyword occurs in, with its best (lowest) score and its most frequent title.

    Negative scores and missing-value markers do not count. Documents without a title stay.
    """
    score = F.min(F.when(F.col("keyword_score") >= 0, F.col("keyword_score"))).alias("score")
    found = document_keywords(kw).groupBy("keyword", "dkey").agg(score)
    titled = meta.where(~is_missing_text("title", null_is_missing=True) & ~is_missing_text("dkey", null_is_missing=True))
    counted = titled.groupBy("dkey", "title").agg(F.count("*").alias("n"))
    titles = counted.groupBy("dkey").agg(most_frequent(F.col("n"), F.col("title"), F.lit(True)).alias("title"))
    return found.join(titles, "dkey", "left").select("keyword", "dkey", "score", "title")
