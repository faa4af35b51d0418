"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pct_half_up(part: Column, whole: Column, decimals: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``decimals`` places, as a double.

    Computed in exact integer arithmetic: rounding a double would turn a tie such as
    0.125 into 0.12 or 0.13 depending on its binary form. NULL when ``whole`` is 0.
    """
    scale = 10**decimals
    num = (part.cast("long") * F.lit(200 * scale) + whole.cast("long")).cast("decimal(20,0)")
    den = (whole.cast("long") * F.lit(2)).cast("decimal(20,0)")
    # num - num mod den is an exact multiple of den, so the decimal division is exact.
    rounded = ((num - num % den) / den).cast("long")
    return F.when(whole > 0, rounded.cast("double") / F.lit(float(scale)))


def pct(part: Column, whole: Column) -> Column:
    """Unrounded ``100 * part / whole`` as a double; NULL when ``whole`` is 0."""
    return F.when(whole > 0, (part.cast("long") * F.lit(100)).cast("double") / whole.cast("double"))


def share(part: Column, whole: Column) -> Column:
    """Unrounded ``part / whole`` as a double; NULL when ``whole`` is 0."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))
