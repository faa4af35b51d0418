"""Column expressions for free-text publication dates.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Regular expressions use ``[0-9]`` for an ASCII digit and ``\\z`` for the
very end of the value (``$`` would also match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarframe.functions.columns import as_column

# Date-shape rules of the quality audit, in the order they are tried (first match wins).
# Each entry is (label, regular expression); the values follow the original audit,
# including its two slips: a tilde where a start anchor was meant, so an unanchored
# "~YYYY-M-D" is needed to match, and "YYYY-MM" reported as YYYY-MM-DD.
ORIGINAL_DATE_RULES = [
    ("YYYY", r"^[0-9]{4}\z"),
    ("YYYY-M", r"^[0-9]{4}-[0-9]\z"),
    ("YYYY-M-D", r"~[0-9]{4}-[0-9]-[0-9]"),
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}\z"),
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("YYYY-M-DD", r"^[0-9]{4}-[0-9]-[0-9]{2}\z"),
    ("YYYY-MM-D", r"^[0-9]{4}-[0-9]{2}-[0-9]\z"),
]

# The extra rule of the second audit pass: any other four digits and a hyphen.
CATCH_ALL_RULE = ("YYYY-X", r"^[0-9]{4}-")

# The same rules with the anchors and the month-only label repaired.
CORRECTED_DATE_RULES = [
    ("YYYY", r"^[0-9]{4}\z"),
    ("YYYY-M", r"^[0-9]{4}-[0-9]\z"),
    ("YYYY-M-D", r"^[0-9]{4}-[0-9]-[0-9]\z"),
    ("YYYY-MM", r"^[0-9]{4}-[0-9]{2}\z"),
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("YYYY-M-DD", r"^[0-9]{4}-[0-9]-[0-9]{2}\z"),
    ("YYYY-MM-D", r"^[0-9]{4}-[0-9]{2}-[0-9]\z"),
]

OTHER = "other"

RULE_SETS = {
    "original": ORIGINAL_DATE_RULES,
    "catch_all": ORIGINAL_DATE_RULES + [CATCH_ALL_RULE],
    "corrected": CORRECTED_DATE_RULES,
}


def year_of(col: str | Column = "pub_date") -> Column:
    """Publication year as stored: the first four characters when they are ASCII digits.

    No trimming and no range check, so ``' 2019'`` gives NULL and ``'0000'`` gives 0.
    """
    c = as_column(col)
    return F.when(c.rlike(r"^[0-9]{4}"), F.substring(c, 1, 4).cast("int")).cast("int")


def year_corrected(col: str | Column = "pub_date") -> Column:
    """Publication year after skipping leading blanks, tabs, newlines and carriage returns."""
    rest = F.regexp_replace(as_column(col), r"^[ \t\n\r]+", "")
    return year_of(rest)


def date_format(col: str | Column = "pub_date", rules: str = "original") -> Column:
    """Label the shape of a date after trimming U+0020 blanks; NULL and no match give ``other``."""
    trimmed = F.trim(as_column(col))
    chain = None
    for label, pattern in RULE_SETS[rules]:
        cond = trimmed.rlike(pattern)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit(OTHER))
