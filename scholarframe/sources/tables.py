"""Typed tables: reading, loading text parts with types, materialising, keyed layout.

Output locations are always arguments. Writes use Spark's own overwrite: the old
table is removed first and the new one appears when its job commits. After a failed write the
table is missing until a rerun, which leaves exactly one copy of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarframe.schemas import KEYWORDS_SCHEMA, METADATA_SCHEMA
from scholarframe.sources.dumps import parse_value, value_ok

# Rows per Parquet part when a table is laid out for lookups by key.
KEYED_ROWS_PER_FILE = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``, checked against ``schema`` if given."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metadata", METADATA_SCHEMA)


def read_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keywords", KEYWORDS_SCHEMA)


def load_typed(text_rows: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Cast string columns to ``schema`` by name; rows with a value that fails go to rejects.

    Returns ``(typed, rejects)``. A schema field absent from the input is an error, not NULL.
    Numbers must be whole (integers) or plain decimals, dates ISO calendar dates.
    """
    missing = [f.name for f in schema.fields if f.name not in text_rows.columns]
    if missing:
        raise ValueError(f"input lacks schema fields: {', '.join(missing)}")
    ok = F.lit(True)
    for f in schema.fields:
        ok = ok & F.coalesce(value_ok(F.col(f.name), f.dataType), F.lit(False))
    flagged = text_rows.withColumn("__ok", ok)
    typed = flagged.where("__ok").select(*[parse_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    rejects = flagged.where(~F.col("__ok")).drop("__ok")
    return typed, rejects


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with the result of ``df`` and return the stored table.

    With ``partition_by``, rows are first rebalanced on the partition columns: adaptive
    execution clusters each partition value into few tasks (so each folder gets few files)
    and splits a value that is too large over several, so a big year never lands in one task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_keyed(df: DataFrame, path: str, key: str = "dkey", rows_per_file: int = KEYED_ROWS_PER_FILE) -> DataFrame:
    """Lay a table out for retrieval by ``key``: range-partitioned and sorted by the key.

    Each Parquet part then covers a narrow key range and its row groups carry tight min/max
    statistics, so a lookup reads only the parts and row groups whose range holds a key.
    A deterministic hash of the whole row is the second range key, so the rows of one hot key
    (a sentinel can hold a large share of the table) spread over several consecutive parts
    instead of one task, and a retried task sees the same bounds.
    """
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    out = df.repartitionByRange(F.col(key), tie).sortWithinPartitions(key)
    out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


# Largest number of distinct keys turned into an IN filter on the Parquet scan by ``lookup``.
MAX_IN_LIST_KEYS = 10_000
# Parquet scans skip row groups by each key of a list only up to this length; longer lists
# would be reduced to their smallest and largest key.
PUSHED_KEYS = 10


def lookup(
    spark: SparkSession,
    path: str,
    keys: DataFrame | Sequence[str],
    key: str = "dkey",
    max_in_list: int = MAX_IN_LIST_KEYS,
) -> DataFrame:
    """Rows of a keyed table whose ``key`` equals one of ``keys`` exactly (NULL matches nothing).

    A list of keys, or a DataFrame holding at most ``max_in_list`` distinct keys (counted
    first), becomes an ``IN`` filter pushed into the Parquet scan, so the min/max statistics
    of the key-ordered layout skip the files and row groups that cannot hold a key. More keys
    are matched by a semi join on the de-duplicated keys, which adaptive execution broadcasts
    when they are small.
    """
    table = spark.read.parquet(path)
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("__key")).where(F.col("__key").isNotNull()).distinct()
        few = wanted.limit(max_in_list + 1).collect()
        if len(few) > max_in_list:
            return table.join(wanted, table[key] == wanted["__key"], "left_semi")
        keys = [r["__key"] for r in few]
    keys = sorted({k for k in keys if k is not None})
    found = [F.col(key).isin(keys[n : n + PUSHED_KEYS]) for n in range(0, len(keys), PUSHED_KEYS)] or [F.lit(False)]
    while len(found) > 1:  # a balanced tree, so that many keys do not nest deeply
        found = [a if b is None else a | b for a, b in zip_longest(found[::2], found[1::2])]
    return table.where(found[0])
