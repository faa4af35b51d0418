"""Character-encoding audit of title, author and journal over the whole table.

Labels come from built-in expressions (:func:`scholarframe.functions.encoding_label`), so
every row is labelled inside the JVM with no sampling. Only values whose bytes are not
valid UTF-8 go to Python, to guess which legacy character set they were written in.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scholarframe.functions.columns import pct, share
from scholarframe.functions.text import encoding_label, is_garbled
from scholarframe.schemas import ENCODING_COLUMNS

# The task functions below run in Python workers; ship them by value so workers need only
# the third-party packages, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_column(col: str) -> str:
    return f"predicted_encoding_{col}"


def with_encoding(df: DataFrame, cols: Sequence[str] = ENCODING_COLUMNS) -> DataFrame:
    """Add ``predicted_encoding_<col>``: NULL, ``ascii``, ``utf-8`` or ``other``."""
    return df.withColumns({label_column(c): encoding_label(c) for c in cols})


def _label_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # One small aggregate over every combination of labels, NULL labels included.
    return df.groupBy(*[encoding_label(c).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("rows"))


def encoding_combinations(df: DataFrame, cols: Sequence[str] = ENCODING_COLUMNS) -> DataFrame:
    """Rows per combination of labels, leaving out rows with any unlabelled value."""
    counts = _label_counts(df, cols).dropna(subset=list(cols))
    return counts.select(*[F.col(c).alias(f"{c}_encoding") for c in cols], "rows")


def encoding_profile(df: DataFrame, cols: Sequence[str] = ENCODING_COLUMNS, complete_rows: bool = True) -> DataFrame:
    """Rows and within-column share per ``(column_name, encoding)``.

    With ``complete_rows`` only rows where every column is labelled count; otherwise each
    column is counted over its own labelled rows. Both come from one grouped pass over the
    table; the reshaping runs on the handful of label combinations.
    """
    counts = _label_counts(df, cols)
    if complete_rows:
        counts = counts.dropna(subset=list(cols))
    long = counts.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("encoding")) for c in cols])).alias("l"),
    ).select("l.column_name", "l.encoding", "rows")
    per = long.where(F.col("encoding").isNotNull()).groupBy("column_name", "encoding").agg(F.sum("rows").alias("rows"))
    within = Window.partitionBy("column_name")
    return per.select(
        "column_name", "encoding", "rows", share(F.col("rows"), F.sum("rows").over(within)).alias("share")
    )


def garbled_counts(df: DataFrame, cols: Sequence[str] = ENCODING_COLUMNS) -> DataFrame:
    """Rows per column whose value looks like UTF-8 misread as Latin-1, and their percent."""
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(is_garbled(c)).alias(c) for c in cols])
    long = one.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("garbled_rows")) for c in cols])).alias("g"),
    )
    return long.select(
        "g.column_name", "g.garbled_rows", pct(F.col("g.garbled_rows"), F.col("__rows")).alias("pct_of_rows")
    )


@F.pandas_udf(StringType())
def guess_charset(values: pd.Series) -> pd.Series:
    """Best guess of the character set of each byte string (NULL when none fits)."""
    from charset_normalizer import from_bytes

    def one(raw):
        if raw is None:
            return None
        best = from_bytes(bytes(raw)).best()
        return best.encoding if best is not None else None

    return values.map(one)


def legacy_encodings(values: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Guess the character set of values whose bytes are not valid UTF-8.

    Values are de-duplicated first, so each distinct byte string is guessed once, and the
    guess is joined back as counts: ``(*group_cols, encoding, rows, distinct_values)``.
    """
    raw = F.col(value_col).cast("binary")
    text = F.col(value_col).cast("string")
    invalid = values.where(~F.is_valid_utf8(text)).select(*group_cols, raw.alias("__bytes"))
    distinct = invalid.groupBy(*group_cols, "__bytes").agg(F.count(F.lit(1)).alias("__n"))
    guessed = distinct.select(*group_cols, "__n", F.coalesce(guess_charset("__bytes"), F.lit("unknown")).alias("encoding"))
    return guessed.groupBy(*group_cols, "encoding").agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_values")
    )
