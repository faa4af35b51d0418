"""SQL fragments shared by the expected-result SQL of the jobs (DuckDB dialect).

The expected-result SQL states, independently of the DataFrame code, what a job returns; the
tests run it with DuckDB over the same Parquet tables and compare. Fragments are written
once here so every statement derives ``year``, date shapes and percentages the same way.
"""

from __future__ import annotations

from scholarframe.functions.dates import CATCH_ALL_RULE, CORRECTED_DATE_RULES, ORIGINAL_DATE_RULES


# Characters U+0000..U+00FF that, taken as one byte each, form well-formed UTF-8 (the byte
# ranges of the Unicode standard's table of well-formed UTF-8 sequences). RE2 matches this
# without recursion, so DuckDB can apply it to long values.
LATIN1_BYTES_FORM_UTF8 = (
    r"^(?:[\x{00}-\x{7F}]|[\x{C2}-\x{DF}][\x{80}-\x{BF}]|\x{E0}[\x{A0}-\x{BF}][\x{80}-\x{BF}]"
    r"|[\x{E1}-\x{EC}\x{EE}\x{EF}][\x{80}-\x{BF}]{2}|\x{ED}[\x{80}-\x{9F}][\x{80}-\x{BF}]"
    r"|\x{F0}[\x{90}-\x{BF}][\x{80}-\x{BF}]{2}|[\x{F1}-\x{F3}][\x{80}-\x{BF}]{3}"
    r"|\x{F4}[\x{80}-\x{8F}][\x{80}-\x{BF}]{2})*$"
)


def year_sql(col: str = "pub_date") -> str:
    return f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}') THEN CAST(substr({col}, 1, 4) AS INTEGER) END)"


def date_format_sql(col: str = "pub_date", rules: str = "original") -> str:
    chosen = {
        "original": ORIGINAL_DATE_RULES,
        "catch_all": ORIGINAL_DATE_RULES + [CATCH_ALL_RULE],
        "corrected": CORRECTED_DATE_RULES,
    }[rules]
    trimmed = f"trim({col}, ' ')"
    whens = " ".join(
        f"WHEN regexp_matches({trimmed}, '{pattern.replace(chr(92) + 'z', '$')}') THEN '{label}'" for label, pattern in chosen
    )
    return f"(CASE {whens} ELSE 'other' END)"


def pct_half_up_sql(part: str, whole: str, decimals: int = 2) -> str:
    scale = 10**decimals
    return (
        f"(CASE WHEN ({whole}) > 0 THEN CAST((CAST({part} AS BIGINT) * {200 * scale} + ({whole})) // (2 * ({whole})) AS DOUBLE)"
        f" / {scale} END)"
    )


def lower_full_sql(col: str) -> str:
    """Full Unicode lower-casing in DuckDB, whose ``lower`` maps one character at a time.

    Two rules of the full mapping change length or depend on neighbours: capital I with dot
    above becomes ``i`` plus a combining dot above, and a capital sigma that ends a word
    (a letter before it, none after) becomes final sigma.
    """
    final_sigma = f"regexp_replace({col}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


# Characters whose full upper-case mapping is several characters (Latin letters and
# ligatures of the Unicode special-casing data), which DuckDB's ``upper`` maps to one.
UPPER_EXPANSIONS = [
    ("ß", "SS"),
    ("ﬀ", "FF"),
    ("ﬁ", "FI"),
    ("ﬂ", "FL"),
    ("ﬃ", "FFI"),
    ("ﬄ", "FFL"),
    ("ﬅ", "ST"),
    ("ﬆ", "ST"),
    ("ŉ", "ʼN"),
]


def upper_full_sql(col: str) -> str:
    """Upper-casing in DuckDB with the multi-character mappings of the Latin letters above."""
    out = col
    for source, target in UPPER_EXPANSIONS:
        out = f"replace({out}, '{source}', '{target}')"
    return f"upper({out})"


def pct_sql(part: str, whole: str) -> str:
    return f"(CASE WHEN ({whole}) > 0 THEN CAST(100 * ({part}) AS DOUBLE) / ({whole}) END)"


def author_count_sql(col: str = "author") -> str:
    return f"CAST(coalesce(length({col}) - length(replace({col}, ';', '')), 0) + 1 AS INTEGER)"


def encoding_label_sql(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NULL OR {col} = '' THEN NULL "
        f"WHEN strlen({col}) = length({col}) THEN 'ascii' ELSE 'utf-8' END)"
    )
