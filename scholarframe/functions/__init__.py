"""Column expressions: publication years, date shapes, author lists, encodings, percentages."""

from scholarframe.functions.columns import pct, pct_half_up, share
from scholarframe.functions.dates import date_format, year_corrected, year_of
from scholarframe.functions.text import (
    author_count,
    encoding_label,
    is_garbled,
    is_missing_text,
    is_sentinel,
    like_any,
    not_like_all,
    split_authors,
)

__all__ = [
    "author_count",
    "date_format",
    "encoding_label",
    "is_garbled",
    "is_missing_text",
    "is_sentinel",
    "like_any",
    "not_like_all",
    "pct",
    "pct_half_up",
    "share",
    "split_authors",
    "year_corrected",
    "year_of",
]
