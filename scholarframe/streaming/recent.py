"""Keep the recent-metadata table current while dumps land, without rebuilding it.

Every batch of new dumps adds three folders of its own: its accepted rows, its rejected lines, and
those distinct recent observations that no earlier batch has brought. Nothing that is already
there is rewritten, so readers are never without a table, and a batch that was stopped replaces
only its own folders when it runs again. The result is the same for any order of arrival and any
number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from scholarframe.operators.cleaning import recent_metadata
from scholarframe.schemas import METADATA_SCHEMA, RECENT_COLUMNS
from scholarframe.session import stage, temporary_tables
from scholarframe.sources.dumps import classify_lines, dump_data_lines, files_without_blocks, require_columns
from scholarframe.streaming.ingest import take_new_files

_BATCH = StructField("batch_id", LongType())
_RECENT = StructType([StructField(c, IntegerType() if c == "year" else StringType()) for c in RECENT_COLUMNS] + [_BATCH])
_REJECTS = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("reason", StringType()), _BATCH])


def _folder(out: str, table: str) -> str:
    return f"{out.rstrip('/')}/{table}"


def _read(spark: SparkSession, out: str, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(_folder(out, table))


def read_metadata_rows(spark: SparkSession, out: str) -> DataFrame:
    """All accepted metadata rows, each once, copies kept."""
    return _read(spark, out, "metadata", StructType([*METADATA_SCHEMA.fields, _BATCH])).drop("batch_id")


def read_recent(spark: SparkSession, out: str) -> DataFrame:
    """The distinct observations of the recent years."""
    return _read(spark, out, "metadata_recent", _RECENT).select(*RECENT_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines, and dumps without a COPY block, with the reason for each."""
    return _read(spark, out, "metadata_rejects", _REJECTS).drop("batch_id")


def new_observations(spark: SparkSession, rows: DataFrame, out: str, batch_id: int, as_of: dt.date | str) -> DataFrame:
    """The distinct recent observations among ``rows`` that no batch before ``batch_id`` has stored.

    Only the years that occur in ``rows`` are read; there are at most 21 of them.
    """
    recent = recent_metadata(rows, as_of)
    if batch_id == 0:
        return recent
    years = [row["year"] for row in recent.select("year").distinct().collect()]
    stored = _read(spark, out, "metadata_recent", _RECENT).where(F.col("year").isin(years) & (F.col("batch_id") < batch_id))
    # Rows are compared whole, with NULLs equal.
    return recent.subtract(stored.select(*recent.columns))


def maintain_recent_metadata(
    spark: SparkSession, landing: str, out: str, checkpoint: str, as_of: dt.date | str, max_files_per_trigger: int = 64
) -> None:
    """Take every metadata dump that is new in ``landing``, packed or plain, and bring all tables up to date.

    Under ``out`` stand ``metadata``, ``metadata_recent`` and ``metadata_rejects``; read them with the
    functions of this module. ``out`` and ``checkpoint`` belong together. Files may arrive late and in
    any order; each is taken once, also across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The new file names of one batch (bounded by maxFilesPerTrigger).
        paths = [row["path"] for row in batch.select("path").distinct().collect()]
        lines, blocks = dump_data_lines(session, paths)
        require_columns(blocks, METADATA_SCHEMA)
        staged = stage(classify_lines(lines, METADATA_SCHEMA), "metadata-lines")
        rows = staged.where("reason IS NULL").select(*METADATA_SCHEMA.fieldNames())
        rejects = staged.where("reason IS NOT NULL").select("file_name", "line_no", "reason")
        rejects = rejects.unionByName(files_without_blocks(session, paths, blocks))
        fresh = new_observations(session, rows, out, batch_id, as_of).hint("rebalance", "year")
        own = f"batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(f"{_folder(out, 'metadata')}/{own}")
        rejects.write.mode("overwrite").parquet(f"{_folder(out, 'metadata_rejects')}/{own}")
        fresh.write.mode("overwrite").partitionBy("year").parquet(f"{_folder(out, 'metadata_recent')}/{own}")

    def write_and_tidy(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            write(batch, batch_id)

    take_new_files(spark, landing, checkpoint, write_and_tidy, max_files_per_trigger=max_files_per_trigger)
