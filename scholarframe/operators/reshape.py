"""Set operations and reshaping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_slices(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append slices into one table shaped like the first, keeping duplicates."""
    first = dfs[0]
    aligned = [first] + [d.select(*first.columns) for d in dfs[1:]]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide to long (melt). With no ids, a one-row result becomes a row per column."""
    return df.unpivot(list(ids), list(values), name, value)



def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows of a table, or the first ``n`` in ``order_by`` order.

    The limit is the point: Spark stops reading once it has ``n`` rows (or keeps a top-``n``
    per task when ordered), so a preview never scans the whole table into one place.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
