"""Descriptive statistics of publications: totals, years, journals and authors.

A publication is counted as ``count(title)``: a NULL title is skipped, a sentinel title or a
repeated row counts. A NULL grouping key is its own group. Aggregations run before any
filtering by name lists, so the name matching sees distinct journals or author pieces, not
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarframe.functions.dates import year_of
from scholarframe.functions.text import author_count, split_authors
from scholarframe.operators.cleaning import exclude_patterns
from scholarframe.operators.joins import containment_pairs
from scholarframe.schemas import PLACEHOLDER_AUTHOR_PATTERNS


def publication_total(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count("title").alias("publications"))


def publications_by_year(clean: DataFrame) -> DataFrame:
    """Publications per year; takes ``year`` from the table or derives it from ``pub_date``."""
    year = F.col("year") if "year" in clean.columns else year_of("pub_date")
    return clean.groupBy(year.alias("year")).agg(F.count("title").alias("publications"))


def publications_by_journal(meta: DataFrame) -> DataFrame:
    return meta.groupBy("journal").agg(F.count("title").alias("publications"))


def publications_by_journal_year(clean: DataFrame) -> DataFrame:
    year = F.col("year") if "year" in clean.columns else year_of("pub_date")
    return clean.groupBy("journal", year.alias("year")).agg(F.count("title").alias("publications"))


def selected_journal_counts(
    meta: DataFrame, names: DataFrame, name_col: str = "journal", years: tuple[int, int] | None = None
) -> DataFrame:
    """Publications per stored journal whose upper-cased name contains a selected name.

    Names are upper-cased with blanks kept. Rows are first counted per journal (a partial
    aggregate), then the distinct journals are matched against the names.
    """
    rows = meta
    if years is not None:
        rows = rows.where(year_of("pub_date").between(years[0], years[1]))
    return journals_matching(publications_by_journal(rows), names, name_col)


def journals_matching(counts: DataFrame, names: DataFrame, name_col: str = "journal") -> DataFrame:
    """Rows of a per-journal count frame whose upper-cased journal contains an upper-cased name."""
    matched = containment_pairs(
        counts.select(F.upper("journal").alias("u")), "u", names.select(F.upper(name_col).alias("n")), "n"
    ).select(F.col("value").alias("__u")).distinct()
    return counts.join(matched, F.upper(F.col("journal")) == F.col("__u"), "left_semi")


def author_piece_counts(meta: DataFrame, col: str = "author") -> DataFrame:
    """Rows with a non-NULL key per raw author piece (pieces are not trimmed)."""
    return (
        meta.select("dkey", F.explode(split_authors(col)).alias("author"))
        .groupBy("author")
        .agg(F.count("dkey").alias("publications"))
    )


def pieces_matching(pieces: DataFrame, names: DataFrame, name_col: str = "author") -> DataFrame:
    """Author pieces (with their counts) that contain a trimmed name, case-sensitively."""
    matched = containment_pairs(pieces, "author", names.select(F.trim(name_col).alias("n")), "n")
    keep = matched.select(F.col("value").alias("author")).distinct()
    return pieces.join(keep, "author", "left_semi")


def credit_pieces(pieces: DataFrame, names: DataFrame, name_col: str = "author") -> DataFrame:
    """Sum the counts of the pieces containing each trimmed name; a piece may credit several."""
    pairs = containment_pairs(pieces, "author", names.select(F.trim(name_col).alias("n")), "n")
    credited = pieces.join(pairs, pieces["author"] == pairs["value"])
    return credited.groupBy(F.col("name").alias("author")).agg(F.sum("publications").cast("long").alias("publications"))


def selected_author_counts(meta: DataFrame, names: DataFrame, name_col: str = "author") -> DataFrame:
    """Publications per raw author piece that contains a selected name (case-sensitive).

    Names are trimmed of blanks. Pieces are counted first, then the distinct pieces are
    matched against the names.
    """
    return pieces_matching(author_piece_counts(meta), names, name_col)


def canonical_author_counts(meta: DataFrame, names: DataFrame, name_col: str = "author") -> DataFrame:
    """Credit each raw author piece to every selected name it contains and sum per name."""
    return credit_pieces(author_piece_counts(meta), names, name_col)


def author_journal_counts(recent: DataFrame, patterns: Sequence[str] = PLACEHOLDER_AUTHOR_PATTERNS) -> DataFrame:
    """Rows per author piece and journal, after dropping placeholder authors and missing journals.

    The placeholder test runs on the unsplit author string.
    """
    kept = exclude_patterns(recent, "author", patterns).where(F.col("journal").isNotNull() & (F.col("journal") != ""))
    return (
        kept.select(F.explode(split_authors("author")).alias("author"), "journal")
        .groupBy("author", "journal")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def most_authored(recent: DataFrame, k: int = 100, width: int = 24) -> DataFrame:
    """The ``k`` rows with most listed authors, with title and author cut to ``width`` characters.

    Ties are broken on the remaining columns so the result is deterministic.
    """
    ranked = recent.select("dkey", "title", "author", "doi", "journal", "pub_date", author_count("author").alias("author_count"))
    top = ranked.orderBy(
        F.desc("author_count"),
        *[F.asc_nulls_first(c) for c in ("dkey", "title", "author", "doi", "journal", "pub_date")],
    ).limit(k)
    return top.select(
        "dkey",
        F.substring("title", 1, width).alias(f"title_{width}"),
        F.substring("author", 1, width).alias(f"author_{width}"),
        "author_count",
    )


def top_years(clean: DataFrame, k: int = 10) -> DataFrame:
    by_year = publications_by_year(clean).where(F.col("year").isNotNull())
    return by_year.orderBy(F.desc("publications"), F.asc("year")).limit(k)


def top_journals(meta: DataFrame, k: int = 25) -> DataFrame:
    """The largest journals by publications. Only ``''`` is removed, so NULL and other
    sentinels can rank, as in the original ranking."""
    counts = publications_by_journal(meta).where(~F.col("journal").eqNullSafe(""))
    return counts.orderBy(F.desc("publications"), F.asc_nulls_last("journal")).limit(k)


def top_journal_history(meta: DataFrame, k: int = 25, journals: DataFrame | None = None) -> DataFrame:
    """Yearly publications of the top ``k`` journals (or a given list), without NULL years.

    The computed top list holds at most ``k`` rows, so it is broadcast; a caller's list is
    joined normally and left to adaptive execution. NULL matches NULL.
    """
    if journals is None:
        top = F.broadcast(top_journals(meta, k).select(F.col("journal").alias("__j")))
    else:
        top = journals.select(F.col("journal").alias("__j"))
    per_year = publications_by_journal_year(meta.where(year_of("pub_date").isNotNull()))
    return per_year.join(top, F.col("journal").eqNullSafe(F.col("__j")), "left_semi")


def journal_case_variants(meta: DataFrame) -> DataFrame:
    """Journal spellings that differ only by case or surrounding blanks, with their counts.

    Journals are counted first; the grouping by normalised name then runs on distinct
    journals only. Candidates for the alias table.
    """
    counts = publications_by_journal(meta).where(F.col("journal").isNotNull())
    norm = F.lower(F.trim(F.col("journal")))
    spelled = counts.withColumn("normalised", norm)
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalised"))
    return spelled.withColumn("__n", spellings).where(F.col("__n") > 1).select("normalised", "journal", "publications")


def author_name_variants(meta: DataFrame, col: str = "author") -> DataFrame:
    """Raw author pieces that become the same name once blanks are trimmed and runs of blanks
    collapsed, with the rows of each spelling.

    Pieces are counted first; grouping by the normalised name then runs on distinct pieces.
    Candidates for merging author spellings before counting per author.
    """
    pieces = meta.select(F.explode(split_authors(col)).alias("author")).groupBy("author").agg(
        F.count(F.lit(1)).alias("rows")
    )
    normalised = F.regexp_replace(F.trim(F.col("author")), " +", " ")
    named = pieces.withColumn("normalised", normalised).where(F.col("normalised") != "")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalised"))
    return named.withColumn("__n", spellings).where(F.col("__n") > 1).select("normalised", "author", "rows")
