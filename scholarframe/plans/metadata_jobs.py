"""Jobs over the ``metadata`` table: derived tables, cleaning views, audits and statistics.

Each job takes a session and the folder holding the Parquet tables and returns a lazy
DataFrame. Jobs that must persist a table write it under the shared work area (a new
folder per run) and return the stored table. The ``*_SQL`` constants state each result in
DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarframe.functions.dates import date_format, year_corrected
from scholarframe.functions.text import HAS_HIGH_LATIN1, author_count
from scholarframe.operators import cleaning, encoding, publications, quality
from scholarframe.operators.reshape import preview
from scholarframe.plans.sql import (
    LATIN1_BYTES_FORM_UTF8,
    author_count_sql,
    date_format_sql,
    encoding_label_sql,
    lower_full_sql,
    upper_full_sql,
    pct_half_up_sql,
    pct_sql,
    year_sql,
)
from scholarframe.schemas import METADATA_COLUMNS, METADATA_DUPLICATE_KEYS
from scholarframe.session import fresh_path
from scholarframe.sources.tables import materialize, read_metadata, read_table, write_keyed, lookup

log = logging.getLogger(__name__)

# The recent table is built as of this date unless a job is given another one.
AS_OF = "2021-12-31"

YEAR = year_sql()
META_COLS = ", ".join(METADATA_COLUMNS)


# ---------------------------------------------------------------------------------------
# Derived tables


def populate_clean_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``meta_clean_all`` (six columns and ``year`` for every row) and return it."""
    clean = cleaning.clean_metadata(read_metadata(spark, tables_dir))
    return materialize(clean, fresh_path(spark, "meta_clean_all"))


POPULATE_CLEAN_META_SQL = f"SELECT dkey, title, doi, author, journal, pub_date, {YEAR} AS year FROM metadata"


def populate_recent_meta(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Write ``metadata_recent`` partitioned by year and return it."""
    recent = cleaning.recent_metadata(read_metadata(spark, tables_dir), as_of)
    stored = materialize(recent, fresh_path(spark, "metadata_recent"), partition_by=["year"])
    return stored.select(*recent.columns)


POPULATE_RECENT_META_SQL = f"""
SELECT DISTINCT dkey, title, doi, author, pub_date, journal, {YEAR} AS year
FROM metadata WHERE {YEAR} BETWEEN 2001 AND 2021
"""


def recent_view(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The recent table as a view (not stored): distinct observations of the 21 years up to ``as_of``."""
    return cleaning.recent_metadata(read_metadata(spark, tables_dir), as_of)


def add_lowercase_columns(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rewrite ``metadata_recent`` with lower-case title, author and journal and return it."""
    recent = cleaning.with_lowercase(recent_view(spark, tables_dir, as_of))
    stored = materialize(recent, fresh_path(spark, "metadata_recent"), partition_by=["year"])
    return stored.select(*recent.columns)


ADD_LOWERCASE_COLUMNS_SQL = f"""
SELECT *, {lower_full_sql("title")} AS title_lwr, {lower_full_sql("author")} AS author_lwr,
       {lower_full_sql("journal")} AS journal_lwr
FROM ({POPULATE_RECENT_META_SQL})
"""


def publication_year_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication year after skipping leading white space, for every row."""
    meta = read_metadata(spark, tables_dir)
    return meta.select("dkey", "pub_date", year_corrected("pub_date").alias("year"))


PUBLICATION_YEAR_CORRECTED_SQL = f"""
SELECT dkey, pub_date, {year_sql("regexp_replace(pub_date, '^[ \\t\\n\\r]+', '')")} AS year FROM metadata
"""


def date_format_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-shape labels of every row under the original, catch-all and corrected rules."""
    meta = read_metadata(spark, tables_dir)
    return meta.select(
        "dkey",
        "pub_date",
        date_format("pub_date", "original").alias("format"),
        date_format("pub_date", "catch_all").alias("format_catch_all"),
        date_format("pub_date", "corrected").alias("format_corrected"),
    )


DATE_FORMAT_LABELS_SQL = f"""
SELECT dkey, pub_date, {date_format_sql(rules="original")} AS format,
       {date_format_sql(rules="catch_all")} AS format_catch_all,
       {date_format_sql(rules="corrected")} AS format_corrected
FROM metadata
"""


def missing_journal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1000 rows whose journal is a missing-value sentinel, to see where journals are lost."""
    return cleaning.missing_rows(read_metadata(spark, tables_dir), "journal")


def match_journal_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose upper-cased journal contains an upper-cased catalogue journal name."""
    from scholarframe.operators.joins import containment_pairs

    meta = read_metadata(spark, tables_dir)
    names = read_table(spark, tables_dir, "catalogue_journals").select(F.upper("journal").alias("n"))
    journals = meta.select(F.upper("journal").alias("u"))
    matched = containment_pairs(journals, "u", names, "n").select(F.col("value").alias("__u")).distinct()
    return meta.join(matched, F.upper(meta["journal"]) == matched["__u"], "left_semi")


MATCH_JOURNAL_PATTERNS_SQL = f"""
SELECT {META_COLS} FROM metadata m
WHERE EXISTS (SELECT 1 FROM catalogue_journals c
              WHERE contains({upper_full_sql("m.journal")}, {upper_full_sql("c.journal")}))
"""


def match_author_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose author string contains a (trimmed) catalogue author name, case-sensitively."""
    from scholarframe.operators.joins import containment_pairs

    meta = read_metadata(spark, tables_dir)
    names = read_table(spark, tables_dir, "catalogue_authors").select(F.trim("author").alias("n"))
    matched = containment_pairs(meta, "author", names, "n").select(F.col("value").alias("__a")).distinct()
    return meta.join(matched, meta["author"] == matched["__a"], "left_semi")


MATCH_AUTHOR_PATTERNS_SQL = f"""
SELECT {META_COLS} FROM metadata m
WHERE EXISTS (SELECT 1 FROM catalogue_authors c WHERE contains(m.author, trim(c.author)))
"""


def exclude_placeholder_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose author string is a real list of names, not a placeholder."""
    return cleaning.exclude_patterns(read_metadata(spark, tables_dir), "author")


EXCLUDE_PLACEHOLDER_AUTHORS_SQL = f"""
SELECT {META_COLS} FROM metadata
WHERE author IS NOT NULL AND author <> ''
  AND NOT (author LIKE '%blank%' OR author LIKE '%...%' OR author LIKE '%&NA%' OR author LIKE '%,%')
"""


def explode_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed author piece, with its 1-based position."""
    return cleaning.explode_authors(read_metadata(spark, tables_dir))


EXPLODE_AUTHORS_SQL = """
SELECT dkey, CAST(unnest(range(1, len(parts) + 1)) AS INTEGER) AS position, unnest(parts) AS author
FROM (SELECT dkey, string_split(author, ';') AS parts FROM metadata WHERE author IS NOT NULL)
"""


def author_counts_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of listed authors of every row."""
    meta = read_metadata(spark, tables_dir)
    return meta.select("dkey", "author", author_count("author").alias("author_count"))


AUTHOR_COUNTS_PER_ROW_SQL = f"SELECT dkey, author, {author_count_sql()} AS author_count FROM metadata"


def metadata_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A handful of rows to look at (the limit is the point of a preview)."""
    return preview(read_metadata(spark, tables_dir), n)


def lookup_by_dkey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay metadata out by key, then fetch the rows of every document key found in keywords."""
    meta = read_metadata(spark, tables_dir)
    path = fresh_path(spark, "metadata_by_dkey")
    write_keyed(meta, path, "dkey")
    keys = read_table(spark, tables_dir, "keywords").select("dkey")
    return lookup(spark, path, keys, "dkey").select(*METADATA_COLUMNS)


LOOKUP_BY_DKEY_SQL = f"""
SELECT {META_COLS} FROM metadata WHERE dkey IN (SELECT dkey FROM keywords WHERE dkey IS NOT NULL)
"""


# ---------------------------------------------------------------------------------------
# Quality audits


def metadata_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent missing per metadata column under the original rules (NULL is not missing)."""
    return quality.metadata_missing_profile(read_metadata(spark, tables_dir))


def metadata_missing_profile_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent missing per metadata column, NULL counted as missing."""
    return quality.metadata_missing_profile(read_metadata(spark, tables_dir), corrected=True)


def _metadata_missing_sql(corrected: bool) -> str:
    parts = []
    for name in METADATA_COLUMNS:
        if name in ("raw_id", "doc_size"):
            rule = f"({name} IS NULL OR {name} < 0)" if corrected else f"coalesce({name} < 0, false)"
        elif name == "insert_date":
            rule = "insert_date IS NULL"
        else:
            sentinel = f"{name} IN ('N/A', '', 'blank', '-1')"
            rule = f"({name} IS NULL OR {sentinel})" if corrected else f"coalesce({sentinel}, false)"
        parts.append(
            f"SELECT '{name}' AS column_name, {pct_half_up_sql(f'count(*) FILTER (WHERE {rule})', 'count(*)')} AS pct_missing FROM metadata"
        )
    return "\nUNION ALL\n".join(parts)


METADATA_MISSING_PROFILE_SQL = _metadata_missing_sql(False)
METADATA_MISSING_PROFILE_CORRECTED_SQL = _metadata_missing_sql(True)


def metadata_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of observations over the thirteen identifying columns."""
    return quality.metadata_duplicates(read_metadata(spark, tables_dir))


METADATA_DUPLICATES_SQL = f"""
SELECT CAST((SELECT count(*) FROM metadata) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(METADATA_DUPLICATE_KEYS)} FROM metadata)) AS BIGINT) AS duplicate_rows
"""


def multi_row_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percent of all rows per multi-row flag value."""
    return quality.flag_share(read_metadata(spark, tables_dir), "multi_row_flag")


MULTI_ROW_SHARE_SQL = f"""
SELECT multi_row_flag, count(*) AS rows, {pct_half_up_sql("count(*)", "(SELECT count(*) FROM metadata)")} AS pct_of_total
FROM metadata GROUP BY multi_row_flag
"""


def metadata_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct document keys in metadata and their percent of keyed rows."""
    return quality.key_uniqueness(read_metadata(spark, tables_dir))


METADATA_KEY_UNIQUENESS_SQL = f"""
SELECT count(DISTINCT dkey) AS distinct_keys, {pct_sql("count(DISTINCT dkey)", "count(dkey)")} AS pct_distinct FROM metadata
"""


def date_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with and without a usable publication year, and the share without."""
    return quality.date_validity(read_metadata(spark, tables_dir))


DATE_VALIDITY_SQL = f"""
SELECT count(*) FILTER (WHERE {YEAR} IS NULL) AS invalid_dates,
       count(*) FILTER (WHERE {YEAR} IS NOT NULL) AS valid_dates,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE {YEAR} IS NULL) AS DOUBLE) / count(*) END AS invalid_share
FROM metadata
"""


def date_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw date that gives no year, with its titled rows.

    The counts of rows with and without a year (one small aggregate) are reported in the
    log as the audit starts; ``date_validity`` returns them as a table.
    """
    meta = read_metadata(spark, tables_dir)
    counts = quality.date_validity(meta).first()
    log.info(
        "publication dates: %s rows with a year, %s without (share without %s)",
        counts["valid_dates"],
        counts["invalid_dates"],
        counts["invalid_share"],
    )
    return quality.invalid_date_values(meta)


DATE_QUALITY_AUDIT_SQL = f"""
SELECT pub_date, count(title) AS frequency FROM metadata WHERE {YEAR} IS NULL GROUP BY pub_date
"""


def date_format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date shape under the original labelling rules."""
    return quality.date_format_counts(read_metadata(spark, tables_dir), rules="original")


def date_format_counts_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date shape under the repaired labelling rules."""
    return quality.date_format_counts(read_metadata(spark, tables_dir), rules="corrected")


DATE_FORMAT_COUNTS_SQL = f"SELECT {date_format_sql(rules='original')} AS format, count(*) AS rows FROM metadata GROUP BY 1"
DATE_FORMAT_COUNTS_CORRECTED_SQL = (
    f"SELECT {date_format_sql(rules='corrected')} AS format, count(*) AS rows FROM metadata GROUP BY 1"
)


def unrecognised_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 commonest raw dates that no date shape recognises, with their share."""
    return quality.unrecognised_dates(read_metadata(spark, tables_dir), k=100)


UNRECOGNISED_DATES_SQL = f"""
SELECT pub_date, count(dkey) AS frequency,
       {pct_half_up_sql("count(dkey)", "(SELECT count(*) FROM metadata)", 4)} AS pct_of_total
FROM metadata WHERE {date_format_sql(rules="catch_all")} = 'other'
GROUP BY pub_date ORDER BY frequency DESC, pub_date ASC NULLS FIRST LIMIT 100
"""


# ---------------------------------------------------------------------------------------
# Encodings


def encoding_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding labels of title, author and journal for every row."""
    labelled = encoding.with_encoding(read_metadata(spark, tables_dir))
    return labelled.select("dkey", *[encoding.label_column(c) for c in ("title", "author", "journal")])


ENCODING_LABELS_SQL = f"""
SELECT dkey, {encoding_label_sql("title")} AS predicted_encoding_title,
       {encoding_label_sql("author")} AS predicted_encoding_author,
       {encoding_label_sql("journal")} AS predicted_encoding_journal
FROM metadata
"""


def encoding_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per combination of title, author and journal encodings."""
    return encoding.encoding_combinations(read_metadata(spark, tables_dir))


ENCODING_COMBINATIONS_SQL = f"""
SELECT t AS title_encoding, a AS author_encoding, j AS journal_encoding, count(*) AS rows FROM (
  SELECT {encoding_label_sql("title")} AS t, {encoding_label_sql("author")} AS a, {encoding_label_sql("journal")} AS j FROM metadata)
WHERE t IS NOT NULL AND a IS NOT NULL AND j IS NOT NULL GROUP BY t, a, j
"""


def encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each encoding per column, over rows where all three columns are labelled."""
    return encoding.encoding_profile(read_metadata(spark, tables_dir), complete_rows=True)


def encoding_profile_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each encoding per column, each column over its own labelled rows."""
    return encoding.encoding_profile(read_metadata(spark, tables_dir), complete_rows=False)


_LABELS = f"""SELECT {encoding_label_sql("title")} AS title, {encoding_label_sql("author")} AS author,
  {encoding_label_sql("journal")} AS journal FROM metadata"""

ENCODING_PROFILE_SQL = f"""
WITH l AS ({_LABELS}), c AS (SELECT * FROM l WHERE title IS NOT NULL AND author IS NOT NULL AND journal IS NOT NULL),
long AS (SELECT 'title' AS column_name, title AS encoding FROM c UNION ALL SELECT 'author', author FROM c
         UNION ALL SELECT 'journal', journal FROM c)
SELECT column_name, encoding, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM long GROUP BY column_name, encoding
"""

ENCODING_PROFILE_BY_COLUMN_SQL = f"""
WITH l AS ({_LABELS}),
long AS (SELECT 'title' AS column_name, title AS encoding FROM l UNION ALL SELECT 'author', author FROM l
         UNION ALL SELECT 'journal', journal FROM l)
SELECT column_name, encoding, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM long WHERE encoding IS NOT NULL GROUP BY column_name, encoding
"""


def garbled_text_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per column whose text looks like UTF-8 misread as Latin-1."""
    return encoding.garbled_counts(read_metadata(spark, tables_dir))


def _garbled_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE regexp_matches({col}, '{HAS_HIGH_LATIN1}') "
        f"AND regexp_matches({col}, '{LATIN1_BYTES_FORM_UTF8}')) AS garbled_rows, "
        f"{pct_sql(f'count(*) FILTER (WHERE regexp_matches({col}, {chr(39)}{HAS_HIGH_LATIN1}{chr(39)}) AND regexp_matches({col}, {chr(39)}{LATIN1_BYTES_FORM_UTF8}{chr(39)}))', 'count(*)')} AS pct_of_rows "
        f"FROM metadata"
    )


GARBLED_TEXT_DETECTION_SQL = "\nUNION ALL\n".join(_garbled_sql(c) for c in ("title", "author", "journal"))


def detect_legacy_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guess the legacy character set of text that is not valid UTF-8, in metadata text
    columns and in the raw dump lines, as ``(source, column_name, encoding, rows,
    distinct_values)``."""
    meta = read_metadata(spark, tables_dir)
    cols = ("title", "author", "journal")
    meta_long = meta.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("v")
    ).select(F.lit("metadata").alias("source"), "v.column_name", "v.value")
    dump = read_table(spark, tables_dir, "dump_lines").select(
        F.lit("dump_lines").alias("source"), F.lit("line").alias("column_name"), F.col("line").cast("string").alias("value")
    )
    return encoding.legacy_encodings(meta_long.unionByName(dump), "value", ["source", "column_name"])


# ---------------------------------------------------------------------------------------
# Descriptive statistics


def publication_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of titled observations."""
    return publications.publication_total(read_metadata(spark, tables_dir))


PUBLICATION_TOTAL_SQL = "SELECT count(title) AS publications FROM metadata"


def publications_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications per publication year."""
    return publications.publications_by_year(cleaning.clean_metadata(read_metadata(spark, tables_dir)))


PUBLICATIONS_BY_YEAR_SQL = f"SELECT {YEAR} AS year, count(title) AS publications FROM metadata GROUP BY 1"


def publications_by_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications per journal as stored."""
    return publications.publications_by_journal(read_metadata(spark, tables_dir))


PUBLICATIONS_BY_JOURNAL_SQL = "SELECT journal, count(title) AS publications FROM metadata GROUP BY journal"


def publications_by_journal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications per journal and publication year."""
    return publications.publications_by_journal_year(cleaning.clean_metadata(read_metadata(spark, tables_dir)))


PUBLICATIONS_BY_JOURNAL_YEAR_SQL = (
    f"SELECT journal, {YEAR} AS year, count(title) AS publications FROM metadata GROUP BY journal, {YEAR}"
)


def top_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten years with the most publications."""
    return publications.top_years(cleaning.clean_metadata(read_metadata(spark, tables_dir)), k=10)


TOP_YEARS_SQL = f"""
SELECT {YEAR} AS year, count(title) AS publications FROM metadata WHERE {YEAR} IS NOT NULL
GROUP BY 1 ORDER BY publications DESC, year ASC LIMIT 10
"""


def top_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 largest journals, ranked as the original ranks them."""
    return publications.top_journals(read_metadata(spark, tables_dir), k=25)


TOP_JOURNALS_SQL = """
SELECT journal, count(title) AS publications FROM metadata WHERE journal IS DISTINCT FROM ''
GROUP BY journal ORDER BY publications DESC, journal ASC NULLS LAST LIMIT 25
"""


def top_journal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly publications of the 25 largest journals."""
    return publications.top_journal_history(read_metadata(spark, tables_dir), k=25)


TOP_JOURNAL_HISTORY_SQL = f"""
WITH top AS ({TOP_JOURNALS_SQL})
SELECT journal, {YEAR} AS year, count(title) AS publications FROM metadata
WHERE {YEAR} IS NOT NULL AND EXISTS (SELECT 1 FROM top t WHERE t.journal IS NOT DISTINCT FROM metadata.journal)
GROUP BY journal, {YEAR}
"""


def most_authored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 recent observations with the most listed authors."""
    return publications.most_authored(recent_view(spark, tables_dir), k=100)


MOST_AUTHORED_SQL = f"""
WITH r AS ({POPULATE_RECENT_META_SQL})
SELECT dkey, substring(title, 1, 24) AS title_24, substring(author, 1, 24) AS author_24, {author_count_sql()} AS author_count
FROM r ORDER BY author_count DESC, dkey ASC NULLS FIRST, title ASC NULLS FIRST, author ASC NULLS FIRST,
  doi ASC NULLS FIRST, journal ASC NULLS FIRST, pub_date ASC NULLS FIRST LIMIT 100
"""


def author_journal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent rows per author piece and journal, placeholders and missing journals dropped."""
    return publications.author_journal_counts(recent_view(spark, tables_dir))


AUTHOR_JOURNAL_COUNTS_SQL = f"""
WITH r AS ({POPULATE_RECENT_META_SQL}),
k AS (SELECT * FROM r WHERE author IS NOT NULL AND author <> ''
      AND NOT (author LIKE '%blank%' OR author LIKE '%...%' OR author LIKE '%&NA%' OR author LIKE '%,%')
      AND journal IS NOT NULL AND journal <> '')
SELECT author, journal, count(*) AS rows FROM (SELECT unnest(string_split(author, ';')) AS author, journal FROM k)
GROUP BY author, journal
"""


# ---------------------------------------------------------------------------------------
# Identifier and spelling audits


def doi_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the three DOI columns agree, as stored and once normalised."""
    return quality.doi_agreement(read_metadata(spark, tables_dir))


def _doi_norm_sql(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NOT NULL AND {col} NOT IN ('N/A', '', 'blank', '-1') "
        f"THEN lower(regexp_replace(trim({col}), '^(https?://)?(dx\\.)?doi\\.org/', '')) END)"
    )


DOI_AGREEMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS left_column, '{b}' AS right_column,
  count(*) FILTER (WHERE {_doi_norm_sql(a)} IS NOT NULL AND {_doi_norm_sql(b)} IS NOT NULL) AS rows_with_both,
  count(*) FILTER (WHERE {_doi_norm_sql(a)} IS NOT NULL AND {_doi_norm_sql(b)} IS NOT NULL AND {a} = {b}) AS equal_as_stored,
  count(*) FILTER (WHERE {_doi_norm_sql(a)} IS NOT NULL AND {_doi_norm_sql(b)} IS NOT NULL AND {_doi_norm_sql(a)} = {_doi_norm_sql(b)}) AS equal_normalised,
  {pct_sql(f"count(*) FILTER (WHERE {_doi_norm_sql(a)} IS NOT NULL AND {_doi_norm_sql(b)} IS NOT NULL AND {_doi_norm_sql(a)} = {_doi_norm_sql(b)})", f"count(*) FILTER (WHERE {_doi_norm_sql(a)} IS NOT NULL AND {_doi_norm_sql(b)} IS NOT NULL)")} AS pct_equal_normalised
FROM metadata"""
    for a, b in (("doc_doi", "meta_doi"), ("doc_doi", "doi"), ("meta_doi", "doi"))
)


def journal_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal spellings that differ only by case or blanks, with their publications."""
    return publications.journal_case_variants(read_metadata(spark, tables_dir))


JOURNAL_CASE_VARIANTS_SQL = """
WITH c AS (SELECT journal, count(title) AS publications FROM metadata WHERE journal IS NOT NULL GROUP BY journal),
n AS (SELECT lower(trim(journal)) AS normalised, journal, publications,
             count(*) OVER (PARTITION BY lower(trim(journal))) AS spellings FROM c)
SELECT normalised, journal, publications FROM n WHERE spellings > 1
"""


def isbn_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per ISBN shape and how many of them carry a valid check digit."""
    return quality.isbn_shape_audit(read_metadata(spark, tables_dir))


_DIGITS = "replace(isbn, '-', '')"
_ISBN_SHAPE_SQL = f"""(CASE WHEN isbn IS NULL OR isbn IN ('N/A', '', 'blank', '-1') THEN 'missing'
  WHEN regexp_matches(isbn, '^[0-9]{{13}}$') AND length({_DIGITS}) = 13 THEN 'isbn13'
  WHEN regexp_matches(isbn, '^[0-9]+(-[0-9]+)+$') AND length({_DIGITS}) = 13 THEN 'isbn13_hyphenated'
  WHEN regexp_matches(isbn, '^[0-9]{{9}}[0-9X]$') AND length({_DIGITS}) = 10 THEN 'isbn10'
  WHEN regexp_matches(isbn, '^[0-9]+(-[0-9]+)*-[0-9X]$') AND length({_DIGITS}) = 10 THEN 'isbn10_hyphenated'
  ELSE 'other' END)"""
_ISBN13_OK = (
    f"list_sum(list_transform(range(13), lambda i: CAST(substr({_DIGITS}, i + 1, 1) AS INTEGER)"
    " * CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)) % 10 = 0"
)
_ISBN10_OK = (
    f"list_sum(list_transform(range(10), lambda i: (10 - i) * CASE WHEN substr({_DIGITS}, i + 1, 1) = 'X' THEN 10"
    f" ELSE CAST(substr({_DIGITS}, i + 1, 1) AS INTEGER) END)) % 11 = 0"
)

ISBN_SHAPE_AUDIT_SQL = f"""
WITH l AS (SELECT {_ISBN_SHAPE_SQL} AS shape, isbn FROM metadata),
c AS (SELECT shape, CASE WHEN shape LIKE 'isbn13%' THEN {_ISBN13_OK} WHEN shape LIKE 'isbn10%' THEN {_ISBN10_OK} END AS ok FROM l)
SELECT shape, count(*) AS rows, CASE WHEN count(ok) > 0 THEN count(*) FILTER (WHERE ok) END AS valid_check_digit
FROM c GROUP BY shape
"""


def author_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author pieces that differ only by surrounding or repeated blanks, with their rows."""
    return publications.author_name_variants(read_metadata(spark, tables_dir))


AUTHOR_NAME_VARIANTS_SQL = """
WITH p AS (SELECT author, count(*) AS rows FROM (SELECT unnest(string_split(author, ';')) AS author FROM metadata) GROUP BY author),
n AS (SELECT regexp_replace(trim(author), ' +', ' ', 'g') AS normalised, author, rows FROM p),
k AS (SELECT *, count(*) OVER (PARTITION BY normalised) AS spellings FROM n WHERE normalised <> '')
SELECT normalised, author, rows FROM k WHERE spellings > 1
"""


def document_observation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with several observations, the distinct titles, journals, authors and dates."""
    return quality.document_observation_counts(read_metadata(spark, tables_dir))


DOCUMENT_OBSERVATION_COUNTS_SQL = """
SELECT dkey, count(*) AS observations, count(DISTINCT title) AS titles, count(DISTINCT journal) AS journals,
       count(DISTINCT author) AS authors, count(DISTINCT pub_date) AS pub_dates
FROM metadata WHERE dkey IS NOT NULL GROUP BY dkey HAVING count(*) > 1
"""
