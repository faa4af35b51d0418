"""Session helpers: a configured local session and fresh folders in the shared work area.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Each run takes a new subfolder.
"""

from __future__ import annotations

import atexit
import contextlib
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Session settings for the jobs: adaptive execution re-plans joins and partition counts from
# run-time sizes, and skewed join partitions are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "scholarframe",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the job settings.

    ``checkpoint_dir`` is used only when the session has no ``spark.checkpoint.dir`` yet
    (as on a laptop or in tests); a cluster's own setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder; ``fallback`` is set only where none is configured."""
    current = shared_root(spark)
    if current:
        return current
    if not fallback:
        raise RuntimeError("spark.checkpoint.dir is not set; give a shared folder")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_root(spark: SparkSession) -> str | None:
    """The configured shared folder, from the session or its context."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    ctx = spark.sparkContext.getCheckpointDir()
    return ctx or None


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared work area, unique to this run."""
    root = shared_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; give a shared folder")
    return os.path.join(root.rstrip("/"), "scholarframe", f"{name}-{uuid.uuid4().hex[:12]}")


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a staged table of this run, if the session still runs."""
    with contextlib.suppress(Exception):
        hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop, True)


#: Staged tables of the innermost ``temporary_tables`` block, if any.
_scopes: list[list[tuple[SparkSession, str]]] = []


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables that ``stage`` writes inside the block when it ends, except those to keep.

    For a job whose result has been written inside the block: what it was computed from is then
    no longer read, and a long run does not fill the shared folder.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for spark, path in _scopes.pop():
            _remove(spark, path)


@contextlib.contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let each job of the block remove its shuffle files when it ends, instead of at some later time.

    For jobs that write large tables one after another: the written table replaces those files.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder of the shared work area and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the plan only once
    (``checkpoint()`` runs it a second time to write its files unless it was cached first),
    and the written table survives the loss of any executor. It is removed when the process
    that runs the job ends, as results may be read until then, or with the ``temporary_tables``
    block it is written in, unless ``keep`` is set.
    """
    path = fresh_path(df.sparkSession, name)
    atexit.register(_remove, df.sparkSession, path)
    if _scopes and not keep:
        _scopes[-1].append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
