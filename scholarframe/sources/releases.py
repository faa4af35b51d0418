"""Tables that are replaced together, in one fixed place, without a moment in which readers have none.

A place has two slots. A new release is written into the slot that readers do not use, over what a
release before the current one or a stopped run left there. Once all its tables are complete, one
small file is created that names the slot, and readers change to all new tables together. Creating
a file happens at once or not at all on every common file system, so a run that stops at any point
leaves the old release as it was.

The release before the current one stays until the next run, so queries that began on it can end.
Only one run may write to a place at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from scholarframe.sources.tables import materialize

SLOTS = ("a", "b")


class NoReleaseError(LookupError):
    """Nothing has been published in a place yet."""


def _marks(spark: SparkSession, place: str) -> tuple[JavaObject, JavaObject]:
    """The folder of the files that name releases, and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{place.rstrip('/')}/_releases")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def current_release(spark: SparkSession, place: str) -> int:
    """The number of the release that readers see; 0 if there is none."""
    folder, files = _marks(spark, place)
    if not files.exists(folder):
        return 0
    return max((int(status.getPath().getName()) for status in files.listStatus(folder)), default=0)


def _slot(place: str, number: int, table: str) -> str:
    return f"{place.rstrip('/')}/{SLOTS[number % 2]}/{table}"


def publish(
    spark: SparkSession, place: str, tables: Iterable[tuple[str, DataFrame]], partition_by: dict[str, Sequence[str]] | None = None
) -> int:
    """Write named tables as the next release of ``place`` and return its number.

    ``partition_by`` gives the partition columns of tables that have any.
    """
    number = current_release(spark, place) + 1
    for name, table in tables:
        materialize(table, _slot(place, number, name), (partition_by or {}).get(name))
    folder, files = _marks(spark, place)
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, str(number)), False).close()
    return number


def read_published(spark: SparkSession, place: str, table: str) -> DataFrame:
    """A table of the current release."""
    number = current_release(spark, place)
    if not number:
        raise NoReleaseError(f"no release in {place}")
    return spark.read.parquet(_slot(place, number, table))
