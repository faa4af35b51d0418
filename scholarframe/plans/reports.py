"""Whole reports: every audit or statistic of a notebook or script in one run.

A report is one long table ``(section, item, measure, value)``: ``section`` names the
statistic, ``item`` the group it describes (a column, a label, a journal, ...; several key
values are joined with ``" | "``; NULL keys read ``<null>``), ``measure`` the quantity and
``value`` its number. Grouped sections are the same DataFrames the single jobs return;
the whole-table counts of the metadata audit come from one shared aggregate, so the table is
read once for all of them. Spark plans the whole union as one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarframe.functions.columns import pct, pct_half_up, share
from scholarframe.functions.dates import date_format, year_of
from scholarframe.functions.text import encoding_label, is_garbled
from scholarframe.operators import cleaning, coverage, encoding, keywords, publications, quality
from scholarframe.schemas import ENCODING_COLUMNS
from scholarframe.session import stage
from scholarframe.sources.tables import read_keywords, read_metadata, read_table

REPORT_COLUMNS = ["section", "item", "measure", "value"]
NULL_ITEM = "<null>"


def to_report(df: DataFrame, section: str, items: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Reshape a result into report rows: one row per (result row, measure)."""
    if items:
        item = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_ITEM)) for c in items])
    else:
        item = F.lit("all")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(pairs).alias("p")).select(
        "section", "item", "p.measure", "p.value"
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _report_row(section: str, item: str, measure: str, value) -> F.Column:
    return F.struct(
        F.lit(section).alias("section"), F.lit(item).alias("item"), F.lit(measure).alias("measure"), value.cast("double").alias("value")
    )


def metadata_whole_table_sections(meta: DataFrame) -> DataFrame:
    """Missing values (both rule sets), date validity and garbled text from one aggregate.

    These sections are whole-table counts, so a single pass over the table computes all of
    them; the results are the same as those of the single jobs.
    """
    original = quality.metadata_missing_rules(False)
    corrected = quality.metadata_missing_rules(True)
    year = year_of("pub_date")
    measures = [F.count(F.lit(1)).alias("__rows")]
    measures += [F.sum(F.when(rule, 1).otherwise(0)).alias(f"__mo{i}") for i, rule in enumerate(original.values())]
    measures += [F.sum(F.when(rule, 1).otherwise(0)).alias(f"__mc{i}") for i, rule in enumerate(corrected.values())]
    measures += [F.count_if(year.isNull()).alias("__invalid"), F.count_if(year.isNotNull()).alias("__valid")]
    measures += [F.count_if(is_garbled(c)).alias(f"__g{i}") for i, c in enumerate(ENCODING_COLUMNS)]
    one = meta.agg(*measures)
    rows = F.col("__rows")
    entries = [_report_row("missing_values", c, "pct_missing", pct_half_up(F.col(f"__mo{i}"), rows)) for i, c in enumerate(original)]
    entries += [_report_row("missing_values_corrected", c, "pct_missing", pct_half_up(F.col(f"__mc{i}"), rows)) for i, c in enumerate(corrected)]
    entries += [
        _report_row("date_validity", "all", "invalid_dates", F.col("__invalid")),
        _report_row("date_validity", "all", "valid_dates", F.col("__valid")),
        _report_row("date_validity", "all", "invalid_share", share(F.col("__invalid"), rows)),
    ]
    for i, c in enumerate(ENCODING_COLUMNS):
        entries += [
            _report_row("garbled_text", c, "garbled_rows", F.col(f"__g{i}")),
            _report_row("garbled_text", c, "pct_of_rows", pct(F.col(f"__g{i}"), rows)),
        ]
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _grouping_id(all_cols: Sequence[str], grouped: Sequence[str]) -> int:
    # Spark's grouping id sets a bit, first column highest, for every column not grouped.
    n = len(all_cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in grouped)


def metadata_grouped_sections(meta: DataFrame, k: int = 100) -> DataFrame:
    """Multi-row share, date shapes, unrecognised dates, key uniqueness and encodings from
    one grouping-sets aggregate, plus duplicates.

    One scan feeds four narrow grouping sets (flag; raw date; key; the three encoding
    labels), each combined map-side before a single shuffle. The grouped rows are written
    once as a small table in the shared folder, and every section is a small step over it;
    date shapes are labelled per distinct raw date. Duplicates group on thirteen columns,
    about one group per row, so they keep their own pass rather than being staged.
    """
    labels = {f"__enc_{c}": encoding_label(c) for c in ENCODING_COLUMNS}
    sets = [["multi_row_flag"], ["pub_date"], ["dkey"], list(labels)]
    all_cols = list(dict.fromkeys(c for group in sets for c in group))
    base = meta.select("multi_row_flag", "pub_date", "dkey", *[expr.alias(name) for name, expr in labels.items()])
    grouped = stage(
        base.groupingSets(sets, *all_cols).agg(
            F.count(F.lit(1)).alias("__n"), F.count("dkey").alias("__keyed"), F.grouping_id().alias("__gid")
        ),
        "report-metadata-groups",
    )

    def groups(of: list[str]) -> DataFrame:
        return grouped.where(F.col("__gid") == _grouping_id(all_cols, of))

    flags = groups(sets[0]).select("multi_row_flag", F.col("__n").alias("rows"))
    total = flags.agg(F.sum("rows").alias("__total"))
    flag_share = quality.with_total(flags, total).select(
        "multi_row_flag", "rows", pct_half_up(F.col("rows"), F.col("__total")).alias("pct_of_total")
    )

    dates = groups(sets[1]).select("pub_date", "__n", "__keyed")
    shapes = [
        dates.groupBy(date_format("pub_date", rules).alias("format")).agg(F.sum("__n").alias("rows"))
        for rules in ("original", "corrected")
    ]
    other = dates.where(date_format("pub_date", "catch_all") == F.lit("other"))
    unrecognised = (
        quality.with_total(other, total)
        .select("pub_date", F.col("__keyed").alias("frequency"), pct_half_up(F.col("__keyed"), F.col("__total"), 4).alias("pct_of_total"))
        .orderBy(F.desc("frequency"), F.asc_nulls_first("pub_date"))
        .limit(k)
    )

    keys = groups(sets[2]).where(F.col("dkey").isNotNull()).agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.sum("__n").alias("__keyed_rows")
    )
    uniqueness = keys.select("distinct_keys", pct(F.col("distinct_keys"), F.col("__keyed_rows")).alias("pct_distinct"))

    complete = groups(sets[3]).dropna(subset=list(labels))
    long = complete.select(
        "__n", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__enc_{c}").alias("encoding")) for c in ENCODING_COLUMNS])).alias("l")
    ).groupBy("l.column_name", "l.encoding").agg(F.sum("__n").alias("rows"))
    encodings = long.select(
        "column_name", "encoding", "rows", share(F.col("rows"), F.sum("rows").over(Window.partitionBy("column_name"))).alias("share")
    )

    return _union(
        [
            to_report(quality.metadata_duplicates(meta), "duplicates", [], ["duplicate_rows"]),
            to_report(flag_share, "multi_row_share", ["multi_row_flag"], ["rows", "pct_of_total"]),
            to_report(shapes[0], "date_formats", ["format"], ["rows"]),
            to_report(shapes[1], "date_formats_corrected", ["format"], ["rows"]),
            to_report(unrecognised, "unrecognised_dates", ["pub_date"], ["frequency", "pct_of_total"]),
            to_report(uniqueness, "key_uniqueness", [], ["distinct_keys", "pct_distinct"]),
            to_report(encodings, "encodings", ["column_name", "encoding"], ["rows", "share"]),
        ]
    )


def metadata_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, duplicates, multi-row share, date shapes, unrecognised dates, date
    validity, key uniqueness and encodings of the metadata table, in three passes over it."""
    meta = read_metadata(spark, tables_dir)
    return _union([metadata_whole_table_sections(meta), metadata_grouped_sections(meta)])


def keyword_whole_table_sections(kw: DataFrame) -> DataFrame:
    """Missing values and consistency (both rule sets each) and key uniqueness in one pass.

    The distinct-key count is de-duplicated map-side by key first, so the sentinel key that
    holds many rows is combined before the shuffle.
    """
    original = quality.keyword_missing_rules(False)
    corrected = quality.keyword_missing_rules(True)
    kwd, lc = F.col("keywords"), F.col("keywords_lc")
    bad_key = F.length("dkey") != 32
    broken = {
        "consistency": bad_key | F.coalesce(lc != kwd, F.lit(False)),
        "consistency_corrected": bad_key | F.coalesce(lc != F.lower(kwd), F.lit(False)),
    }
    measures = [F.count(F.lit(1)).alias("__rows"), F.count("dkey").alias("__keyed"), F.count_distinct("dkey").alias("__distinct")]
    measures += [F.sum(F.when(rule, 1).otherwise(0)).alias(f"__mo{i}") for i, rule in enumerate(original.values())]
    measures += [F.sum(F.when(rule, 1).otherwise(0)).alias(f"__mc{i}") for i, rule in enumerate(corrected.values())]
    measures += [F.count(F.when(test, F.col("dkey"))).alias(f"__b{i}") for i, test in enumerate(broken.values())]
    one = kw.agg(*measures)
    rows, keyed = F.col("__rows"), F.col("__keyed")
    entries = [_report_row("missing_values", c, "pct_missing", pct_half_up(F.col(f"__mo{i}"), rows)) for i, c in enumerate(original)]
    entries += [_report_row("missing_values_corrected", c, "pct_missing", pct_half_up(F.col(f"__mc{i}"), rows)) for i, c in enumerate(corrected)]
    for i, section in enumerate(broken):
        entries += [
            _report_row(section, "all", "inconsistent_rows", F.col(f"__b{i}")),
            _report_row(section, "all", "pct_inconsistent", pct(F.col(f"__b{i}"), keyed)),
        ]
    entries += [
        _report_row("key_uniqueness", "all", "distinct_keys", F.col("__distinct")),
        _report_row("key_uniqueness", "all", "pct_distinct", pct(F.col("__distinct"), keyed)),
    ]
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def keyword_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, duplicates, consistency and key uniqueness of the keywords table, in
    two passes over it."""
    kw = read_keywords(spark, tables_dir)
    return _union(
        [
            keyword_whole_table_sections(kw),
            to_report(quality.keyword_duplicates(kw), "duplicates", [], ["duplicate_rows", "first_copies"]),
        ]
    )


def keyword_descriptive_report(spark: SparkSession, tables_dir: str, k_documents: int = 1000, k_keywords: int = 10) -> DataFrame:
    """Mean scores per document, keywords per document, score range, top keywords and the
    score and token distributions, in two passes over the table.

    One grouped pass per document gives both mean scores, the distinct keyword count and the
    score range; one grouping-sets pass counts rows per score, per token count and per
    keyword. Both results are written once to the shared folder and the sections are small
    steps over them.
    """
    kw = read_keywords(spark, tables_dir)
    score = F.col("keyword_score")
    per_doc = stage(
        kw.groupBy("dkey").agg(
            F.avg(score).alias("__all"),
            F.avg(F.when(score >= 0, score)).alias("__present"),
            F.count_distinct("keywords").alias("__distinct"),
            F.min(score).alias("__min"),
            F.max(score).alias("__max"),
        ),
        "report-documents",
    )
    top = per_doc.orderBy(F.desc_nulls_first("__all"), F.asc_nulls_first("dkey")).limit(k_documents)
    relevant = per_doc.where(F.col("__present").isNotNull()).orderBy(F.asc("__present"), F.asc_nulls_first("dkey")).limit(k_documents)
    whole = per_doc.agg(
        F.avg("__distinct").alias("avg_keywords"), F.min("__min").alias("min_score"), F.max("__max").alias("max_score")
    )

    value_sets = [["keyword_score"], ["keyword_tokens"], ["keywords"]]
    value_cols = ["keyword_score", "keyword_tokens", "keywords"]
    counted = stage(
        kw.select(*value_cols)
        .groupingSets(value_sets, *value_cols)
        .agg(
            F.count("keyword_score").alias("__score_rows"),
            F.count("keyword_tokens").alias("__token_rows"),
            F.count("keywords").alias("__keyword_rows"),
            F.grouping_id().alias("__gid"),
        ),
        "report-keyword-values",
    )

    def of(group: list[str]) -> DataFrame:
        return counted.where(F.col("__gid") == _grouping_id(value_cols, group))

    scores = of(["keyword_score"]).select("keyword_score", F.col("__score_rows").alias("frequency"))
    tokens = of(["keyword_tokens"]).select("keyword_tokens", F.col("__token_rows").alias("frequency"))
    top_words = (
        of(["keywords"])
        .select("keywords", F.col("__keyword_rows").alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_last("keywords"))
        .limit(k_keywords)
    )
    return _union(
        [
            to_report(top.select("dkey", F.col("__all").cast("double").alias("avg_score")), "top_documents_by_score", ["dkey"], ["avg_score"]),
            to_report(relevant.select("dkey", F.col("__present").cast("double").alias("avg_score")), "most_relevant_documents", ["dkey"], ["avg_score"]),
            to_report(whole, "keywords_per_document", [], ["avg_keywords"]),
            to_report(whole, "score_range", [], ["min_score", "max_score"]),
            to_report(top_words, "top_keywords", ["keywords"], ["rows"]),
            to_report(scores, "score_distribution", ["keyword_score"], ["frequency"]),
            to_report(tokens, "token_distribution", ["keyword_tokens"], ["frequency"]),
        ]
    )


def metadata_descriptive_report(spark: SparkSession, tables_dir: str, as_of: str = "2021-12-31") -> DataFrame:
    """Totals, yearly and journal counts, top lists, selected journals and authors, the
    comparisons with the external catalogue and the most-authored records.

    Three passes over the table: publications per (journal, year), from which every journal
    and year statistic follows; publications per raw author piece, from which every author
    statistic follows; and the recent table for the most-authored records. The two count
    tables are staged in the shared folder; they hold one row per journal and year and
    one per distinct author piece.
    """
    meta = read_metadata(spark, tables_dir)
    journals_cat = read_table(spark, tables_dir, "catalogue_journals")
    authors_cat = read_table(spark, tables_dir, "catalogue_authors")
    aliases = read_table(spark, tables_dir, "journal_aliases")

    per_journal_year = stage(publications.publications_by_journal_year(meta), "report-journal-years")
    pubs = F.sum("publications").cast("long").alias("publications")
    total = per_journal_year.agg(F.coalesce(pubs, F.lit(0).cast("long")).alias("publications"))
    by_year = per_journal_year.groupBy("year").agg(pubs)
    top_years = by_year.where(F.col("year").isNotNull()).orderBy(F.desc("publications"), F.asc("year")).limit(10)
    by_journal = per_journal_year.groupBy("journal").agg(pubs)
    top_journals = by_journal.where(~F.col("journal").eqNullSafe("")).orderBy(
        F.desc("publications"), F.asc_nulls_last("journal")
    ).limit(25)
    history = per_journal_year.where(F.col("year").isNotNull()).join(
        F.broadcast(top_journals.select(F.col("journal").alias("__j"))), F.col("journal").eqNullSafe(F.col("__j")), "left_semi"
    )
    selected = publications.journals_matching(by_journal, journals_cat)
    recent_years = per_journal_year.where(F.col("year").between(2018, 2021)).groupBy("journal").agg(pubs)
    selected_recent = publications.journals_matching(recent_years, journals_cat)
    merged = coverage.merge_aliases(selected, "journal", aliases)

    pieces = stage(publications.author_piece_counts(meta), "report-author-pieces")
    canonical = publications.credit_pieces(pieces, authors_cat)
    recent = cleaning.recent_metadata(meta, as_of)
    return _union(
        [
            to_report(total, "publication_total", [], ["publications"]),
            to_report(by_year, "publications_by_year", ["year"], ["publications"]),
            to_report(top_years, "top_years", ["year"], ["publications"]),
            to_report(top_journals, "top_journals", ["journal"], ["publications"]),
            to_report(history, "top_journal_history", ["journal", "year"], ["publications"]),
            to_report(selected, "selected_journals", ["journal"], ["publications"]),
            to_report(selected_recent, "selected_journals_2018_2021", ["journal"], ["publications"]),
            to_report(coverage.compare_journal_coverage(merged, journals_cat), "journal_coverage", ["journal", "source"], ["publications"]),
            to_report(publications.pieces_matching(pieces, authors_cat), "selected_authors", ["author"], ["publications"]),
            to_report(canonical, "canonical_authors", ["author"], ["publications"]),
            to_report(coverage.compare_author_coverage(canonical, authors_cat), "author_coverage", ["author", "source"], ["publications"]),
            to_report(publications.most_authored(recent), "most_authored", ["dkey", "title_24"], ["author_count"]),
        ]
    )
