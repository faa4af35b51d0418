"""End-to-end builds: dump slices to typed tables and their derived tables.

Both builds are safe to rerun: every table is replaced as a whole when its job commits,
so a rerun, or a restart after a stop, leaves the same tables and no duplicated parts.
Rejected data lines and files without a COPY block are written to a quarantine table with
the reason for each; accepted plus rejected data lines always equal all data lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarframe.operators.cleaning import clean_metadata, recent_metadata, with_lowercase
from scholarframe.plans.dump_jobs import CONVERT_ROWS_PER_FILE
from scholarframe.schemas import KEYWORDS_SCHEMA, METADATA_SCHEMA
from scholarframe.sources.dumps import (
    FIELD_COUNT,
    INVALID_UTF8,
    classify_lines,
    dump_data_lines,
    files_without_blocks,
    reject_reason,
    require_columns,
    value_column,
    with_values,
)
from scholarframe.sources.releases import publish
from scholarframe.sources.tables import load_typed, materialize, write_keyed


@dataclass
class MetadataBuild:
    metadata: DataFrame
    meta_clean_all: DataFrame
    metadata_recent: DataFrame
    rejects: DataFrame


@dataclass
class CorpusBuild:
    metadata: MetadataBuild
    keywords: KeywordBuild

    def rows(self) -> DataFrame:
        """The rows of both tables together, with their ``target``; columns a table lacks are NULL."""
        meta = self.metadata.metadata.select(F.lit("metadata").alias("target"), "*")
        return meta.unionByName(self.keywords.keywords.select(F.lit("keywords").alias("target"), "*"), allowMissingColumns=True)


@dataclass
class KeywordBuild:
    keywords: DataFrame
    parts: DataFrame
    rejects: DataFrame


def _table(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _staging(out: str, name: str) -> str:
    # Underscore folders are skipped by Spark's readers when the build folder is listed.
    return f"{out.rstrip('/')}/_staging/{name}"


def build_metadata(spark: SparkSession, dumps: Sequence[str] | str, out: str, as_of: dt.date | str) -> MetadataBuild:
    """Load metadata dump slices into ``metadata`` and derive ``meta_clean_all`` and
    ``metadata_recent`` (with lower-case columns, partitioned by year) under ``out``.

    The dump text is read twice: once for the split summaries and once to parse and classify
    every data line, which is stored as Parquet staging. The typed table, its key layout and
    the rejects all read that staging, not the text. ``metadata`` is laid out by ``dkey``
    (range-partitioned and sorted) so lookups by key read few files; the derived tables are
    computed from the stored table.
    """
    lines, blocks = dump_data_lines(spark, dumps)
    require_columns(blocks, METADATA_SCHEMA)
    staged = materialize(classify_lines(lines, METADATA_SCHEMA), _staging(out, "metadata_lines"))
    typed = staged.where(F.col("reason").isNull()).select(*METADATA_SCHEMA.fieldNames())
    metadata = write_keyed(typed, _table(out, "metadata"), "dkey")
    line_rejects = staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    rejects = materialize(line_rejects.unionByName(files_without_blocks(spark, dumps, blocks)), _table(out, "metadata_rejects"))
    clean = materialize(clean_metadata(metadata), _table(out, "meta_clean_all"))
    recent = with_lowercase(recent_metadata(metadata, as_of))
    stored_recent = materialize(recent, _table(out, "metadata_recent"), partition_by=["year"]).select(*recent.columns)
    return MetadataBuild(metadata.select(*METADATA_SCHEMA.fieldNames()), clean, stored_recent, rejects)


def build_keywords(
    spark: SparkSession, dumps: Sequence[str] | str, out: str, rows_per_file: int = CONVERT_ROWS_PER_FILE
) -> KeywordBuild:
    """Convert keyword dump slices to text Parquet parts, then load them typed as ``keywords``.

    The dump text is read twice (split summaries, then one parsing pass whose result is
    staged as Parquet with each line's reject reason). The parts are written from the
    staging: every well-formed line as text, gzip-compressed, at most ``rows_per_file`` rows
    each. The typed load picks fields by name and casts them; the score keeps its fraction
    at 18 places. Rejects come from the staging too.
    """
    lines, blocks = dump_data_lines(spark, dumps)
    require_columns(blocks, KEYWORDS_SCHEMA)
    parsed = with_values(lines, KEYWORDS_SCHEMA.fieldNames())
    text = [F.col(value_column(name)).alias(name) for name in KEYWORDS_SCHEMA.fieldNames()]
    staged = materialize(
        parsed.select("file_name", "line_no", reject_reason(parsed, KEYWORDS_SCHEMA).alias("reason"), *text),
        _staging(out, "keyword_lines"),
    )
    well_formed = ~F.coalesce(F.col("reason").isin(INVALID_UTF8, FIELD_COUNT), F.lit(False))
    parts_path = _table(out, "keyword_parts")
    (
        staged.where(well_formed)
        .select("file_name", "line_no", *KEYWORDS_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", "gzip")
        .parquet(parts_path)
    )
    parts = spark.read.parquet(parts_path)
    typed, _ = load_typed(parts, KEYWORDS_SCHEMA)
    keywords = materialize(typed, _table(out, "keywords"))
    line_rejects = staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    rejects = materialize(line_rejects.unionByName(files_without_blocks(spark, dumps, blocks)), _table(out, "keyword_rejects"))
    return KeywordBuild(keywords, parts, rejects)


def build_corpus(
    spark: SparkSession,
    metadata_dumps: Sequence[str] | str,
    keyword_dumps: Sequence[str] | str,
    out: str,
    as_of: dt.date | str,
    rows_per_file: int = CONVERT_ROWS_PER_FILE,
) -> CorpusBuild:
    """Build both tables from a delivery as it arrives: tar.gz and zip archives beside plain files.

    How a dump is packed makes no difference to any table. A rerun leaves the same tables.
    """
    return CorpusBuild(
        build_metadata(spark, metadata_dumps, out, as_of), build_keywords(spark, keyword_dumps, out, rows_per_file)
    )


def derived_tables(metadata: DataFrame, as_of: dt.date | str) -> Iterator[tuple[str, DataFrame]]:
    """``meta_clean_all`` and ``metadata_recent`` (with lower-case columns), each computed when it is its turn."""
    yield "meta_clean_all", clean_metadata(metadata)
    yield "metadata_recent", with_lowercase(recent_metadata(metadata, as_of))


def publish_metadata(spark: SparkSession, metadata: DataFrame, place: str, as_of: dt.date | str) -> int:
    """Publish the derived metadata tables as the next release of a fixed place (see ``sources.releases``).

    Readers keep the old release until both tables are complete, also if a run fails.
    """
    return publish(spark, place, derived_tables(metadata, as_of), {"metadata_recent": ["year"]})
