"""Jobs that link the corpus: publications, co-authors, keywords and their documents, slices and ingestion.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarframe.operators import linking
from scholarframe.plans.sql import lower_full_sql, year_sql
from scholarframe.session import fresh_path
from scholarframe.sources.tables import read_keywords, read_metadata, read_table, write_keyed

_NONE = "('N/A', '', 'blank', '-1')"


def consolidate_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record for each publication, merged from all observations that share a document key or DOI."""
    return linking.consolidate_publications(read_metadata(spark, tables_dir))


_BARE_DOI = r"regexp_replace(lower(trim(doi)), '^https?://[^/]+/', '')"
_DESCRIBED = "\n".join(
    f"""LEFT JOIN (SELECT root, arg_min({c}, (-n, {c})) AS {c} FROM (
  SELECT root, {c}, count(*) AS n FROM placed WHERE {c} NOT IN {_NONE} GROUP BY ALL) GROUP BY root) USING (root)"""
    for c in linking.DESCRIBING_COLUMNS
)
CONSOLIDATE_PUBLICATIONS_SQL = f"""
WITH RECURSIVE ids AS (
  SELECT *, CASE WHEN regexp_full_match(dkey, '[0-9a-fA-F]{{32}}') THEN lower(dkey) END AS k,
    CASE WHEN regexp_matches({_BARE_DOI}, '^10\\.[0-9]') THEN {_BARE_DOI} END AS d FROM metadata),
links AS (SELECT DISTINCT k AS a, d AS b FROM ids WHERE k IS NOT NULL AND d IS NOT NULL),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT a, a AS b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
roots AS (SELECT a, min(b) AS root FROM reach GROUP BY a),
placed AS (
  SELECT coalesce(root, k, d) AS root, title, author, journal, pub_date
  FROM ids LEFT JOIN roots ON a = coalesce(k, d) WHERE k IS NOT NULL OR d IS NOT NULL)
SELECT root AS publication_id, observations, title, author, journal, pub_date
FROM (SELECT root, count(*) AS observations FROM placed GROUP BY root)
{_DESCRIBED}
"""


def coauthor_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents each pair of authors wrote together."""
    return linking.coauthor_pairs(read_metadata(spark, tables_dir))


COAUTHOR_NETWORK_SQL = f"""
WITH names AS (
  SELECT DISTINCT dkey, author AS list, trim(unnest(string_split(author, ';'))) AS name FROM metadata
  WHERE dkey NOT IN {_NONE} AND author <> '' AND author NOT LIKE '%blank%' AND author NOT LIKE '%...%'
    AND author NOT LIKE '%&NA%' AND author NOT LIKE '%,%')
SELECT x.name AS author_a, y.name AS author_b, count(DISTINCT x.dkey) AS documents
FROM names x JOIN names y ON x.dkey = y.dkey AND x.list = y.list AND x.name < y.name
WHERE x.name <> '' GROUP BY ALL
"""


def keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and share of documents per keyword and publication year."""
    return linking.keyword_trends(read_metadata(spark, tables_dir), read_keywords(spark, tables_dir))


_CARRIED = f"""carried AS (
  SELECT * FROM (SELECT {lower_full_sql("keywords")} AS keyword, dkey, keyword_score FROM keywords)
  WHERE dkey NOT IN {_NONE} AND keyword NOT IN ('n/a', '', 'blank', '-1'))"""
KEYWORD_TRENDS_SQL = f"""
WITH {_CARRIED},
years AS (SELECT DISTINCT dkey, {year_sql()} AS year FROM metadata WHERE {year_sql()} IS NOT NULL),
found AS (SELECT DISTINCT keyword, dkey, year FROM carried JOIN years USING (dkey)),
totals AS (SELECT year, count(DISTINCT dkey) AS n FROM found GROUP BY year)
SELECT keyword, year, count(*) AS documents, count(*) / any_value(n) AS share FROM found JOIN totals USING (year) GROUP BY ALL
"""


def keyword_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index from keywords to documents, laid out by keyword for ``lookup``, and return it."""
    index = linking.keyword_index(read_metadata(spark, tables_dir), read_keywords(spark, tables_dir))
    return write_keyed(index, fresh_path(spark, "keyword_index"), key="keyword")


KEYWORD_DOCUMENT_INDEX_SQL = f"""
WITH {_CARRIED},
found AS (SELECT keyword, dkey, min(keyword_score) FILTER (WHERE keyword_score >= 0) AS score FROM carried GROUP BY ALL),
counted AS (SELECT dkey, title, count(*) AS n FROM metadata WHERE title NOT IN {_NONE} GROUP BY ALL),
titles AS (SELECT dkey, arg_min(title, (-n, title)) AS title FROM counted GROUP BY dkey)
SELECT keyword, dkey, score, title FROM found LEFT JOIN titles USING (dkey)
"""


def slice_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the files of each slice arrived, how late after all slices before it, and whether runs took them."""
    files = read_table(spark, tables_dir, "dump_files").where("slice <> '-'")
    taken = read_table(spark, tables_dir, "ingest_log").where("taken_at IS NOT NULL")
    taken = taken.select("file_name", F.lit(1).alias("taken")).distinct()
    slices = files.join(taken, "file_name", "left").groupBy("target", "slice").agg(
        F.count("*").alias("files"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count("taken").alias("taken_files"),
    )
    # One row per slice: a target has a few dozen of them.
    before = Window.partitionBy("target").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    late = F.unix_micros("last_arrived_at") - F.unix_micros(F.max("last_arrived_at").over(before))
    return slices.select(
        "target", "slice", "files", "first_arrived_at", "last_arrived_at", (late / 1_000_000).alias("lag_seconds"),
        "taken_files", (F.col("taken_files") == F.col("files")).alias("taken"),
    )


SLICE_ARRIVAL_REPORT_SQL = """
WITH s AS (
  SELECT target, slice, count(*) AS files, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    count(*) FILTER (WHERE file_name IN (SELECT file_name FROM ingest_log WHERE taken_at IS NOT NULL)) AS taken_files
  FROM dump_files WHERE slice <> '-' GROUP BY ALL)
SELECT target, slice, files, first_arrived_at, last_arrived_at,
  (SELECT epoch_us(s.last_arrived_at) - max(epoch_us(b.last_arrived_at)) FROM s b WHERE b.target = s.target AND b.slice < s.slice)
    / 1000000 AS lag_seconds,
  taken_files, taken_files = files AS taken
FROM s
"""
