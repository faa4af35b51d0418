"""Incremental ingestion of dump slices as they land, exactly once across reruns and restarts.

A file stream over the landing folder tracks which files have been taken; its checkpoint
records every planned micro-batch and every committed one. Each micro-batch hands its new
files to the batch dump reader (so big files still split over many tasks) and writes the
rows to ``<out>/batch_id=<n>``, replacing that folder. A batch interrupted after writing but
before its commit is re-run with the same files on restart and rewrites the same folder, so
no row is lost or duplicated. Files that arrive late are simply picked up by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarframe.sources.dumps import dump_data_lines, with_fields

# The schema of Spark's binary-file source; only ``path`` is ever selected, so file
# contents are not read by the stream itself.
# Without it, a file stream ignores files a week older than the newest one it has seen.
ANY_AGE = "36500d"

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _write_batch(out: str, file_targets: DataFrame | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The new file names of one micro-batch (bounded by maxFilesPerTrigger).
        paths = [r["path"] for r in batch.select("path").distinct().collect()]
        target = f"{out.rstrip('/')}/batch_id={batch_id}"
        if not paths:
            rows = spark.createDataFrame([], "file_name string, line_no long, target string, fields array<string>")
        else:
            lines, _ = dump_data_lines(spark, paths)
            parsed = with_fields(lines).where(F.col("utf8_ok") & (F.col("n_fields") == F.size("columns")))
            rows = parsed.select("file_name", "line_no", "fields")
            if file_targets is not None:
                rows = rows.join(file_targets.select("file_name", "target"), "file_name", "left")
            else:
                rows = rows.withColumn("target", F.lit(None).cast("string"))
            rows = rows.select("file_name", "line_no", "target", "fields")
        rows.write.mode("overwrite").parquet(target)

    return write


def take_new_files(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    pattern: str | None = None,
    max_files_per_trigger: int = 64,
) -> None:
    """Hand the paths of all files that are new in ``landing`` to ``write``, batch by batch, and return.

    A batch that was stopped is handed over again with the same files and the same number.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("pathGlobFilter", pattern or "*")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(landing)
        .select("path")
    )
    query = (
        listing.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_new_slices(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    file_targets: DataFrame | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int = 64,
) -> None:
    """Take every dump file that has landed since the last run and append its rows to ``out``.

    Runs until the files present now are processed (``availableNow``) and returns. Rows are
    ``file_name, line_no, target, fields`` for data lines that are valid UTF-8 and have their
    COPY list's field count; ``target`` comes from ``file_targets`` (``file_name, target``).
    Files of every name and age are taken; ``pattern`` limits them to matching names.
    """
    take_new_files(spark, landing, checkpoint, _write_batch(out, file_targets), pattern, max_files_per_trigger)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The ingested rows, whatever the number of runs that wrote them."""
    return spark.read.parquet(out).select("file_name", "line_no", "target", "fields")
