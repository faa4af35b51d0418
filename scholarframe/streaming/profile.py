"""A missing-value profile of keywords kept up to date while keyword rows arrive.

The stream keeps two running sums per column (missing rows and all rows) in Spark's state
store; the checkpoint holds both the source offsets and that state, so a restart resumes
without counting a row twice. Each micro-batch replaces a small snapshot table with the
current totals, from which the percentages are read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarframe.functions.columns import pct_half_up
from scholarframe.operators.quality import keyword_missing_rules
from scholarframe.schemas import KEYWORDS_SCHEMA
from scholarframe.streaming.ingest import ANY_AGE


def _snapshot_writer(snapshot: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    return write


def stream_keyword_missing_profile(
    spark: SparkSession,
    source: str,
    snapshot: str,
    checkpoint: str,
    corrected: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the keyword files that have arrived under ``source`` and return the profile.

    ``source`` is a folder or glob of Parquet files with the keywords schema.
    """
    reader = spark.readStream.schema(KEYWORDS_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    rules = keyword_missing_rules(corrected)
    totals = rows.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(F.when(rule, 1).otherwise(0)).alias(name) for name, rule in rules.items()],
    )
    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(snapshot))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_profile(spark, snapshot, list(rules))


def read_profile(spark: SparkSession, snapshot: str, columns: list[str]) -> DataFrame:
    """Percent missing per column, rounded half up to two decimals, from the latest totals.

    Before any row has arrived there is no snapshot yet, and every percentage is NULL.
    """
    try:
        current = spark.read.parquet(snapshot)
    except AnalysisException:
        zero = ", ".join(["0 AS __rows"] + [f"0 AS `{c}`" for c in columns])
        current = spark.sql(f"SELECT {zero}")
    long = current.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])).alias("m"),
    )
    return long.select("m.column_name", pct_half_up(F.col("m.missing"), F.col("__rows")).alias("pct_missing"))
