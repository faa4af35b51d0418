"""Helpers shared by the text operators: rows through Arrow, words of a text, worker caches."""

from __future__ import annotations

import itertools
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Words for matching: runs of digits, letters and every character beyond ASCII, with A-Z
# lower-cased. All bytes of a UTF-8 character beyond ASCII are word bytes, so the rule works
# on bytes: this table lower-cases word bytes and turns every other byte into a blank.
WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def matching_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; a missing text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_TABLE).split()


def map_rows(
    df: DataFrame, task: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, batch_rows: int = 512
) -> DataFrame:
    """Run ``task`` over the rows of each partition, streamed through Arrow.

    ``task`` gets an iterator of tuples and yields tuples of ``schema`` (DDL text). At most
    ``batch_rows`` result rows are held before they are handed back to Spark.
    """
    struct = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(task(read(batches)))
        while group := list(itertools.islice(results, batch_rows)):
            columns = zip(*group, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, type=field.type) for values, field in zip(columns, arrow, strict=True)],
                schema=arrow,
            )

    return df.mapInArrow(run, struct)


def worker_cache(name: str, build: Callable[[], object]) -> object:
    """An object kept for the life of the worker process, so later tasks need not build it again."""
    store = sys.modules.setdefault("_text_worker_cache", types.ModuleType("_text_worker_cache"))
    if not hasattr(store, name):
        setattr(store, name, build())
    return getattr(store, name)
