"""Data-quality audits: missing values, flags, consistency, key uniqueness, dates, duplicates.

Every audit is one aggregation pass (partial aggregation before the shuffle, so hot keys
such as the ``'N/A'`` document key are combined map-side). Whole-table totals are a
one-row aggregate attached with a broadcast join on a constant key, never a window
without a partition and never a second full scan where the totals follow from the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarframe.functions.columns import pct, pct_half_up, share
from scholarframe.functions.dates import date_format, year_of
from scholarframe.functions.text import is_missing_text
from scholarframe.schemas import (
    KEYWORDS_COLUMNS,
    METADATA_COLUMNS,
    METADATA_DUPLICATE_KEYS,
    METADATA_NEGATIVE_MISSING,
    METADATA_NULL_MISSING,
    SENTINELS,
)

# Rows of a chunk when copy numbers of one large group of identical rows are generated.
COPY_NUMBER_CHUNK = 1_000_000


def with_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row ``totals`` frame to every row of ``df``.

    ``totals`` is a global aggregate, so it has exactly one row and is safe to broadcast.
    """
    key = "__total_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)


# ---------------------------------------------------------------------------------------
# Missing values


def metadata_missing_rules(corrected: bool = False) -> dict[str, Column]:
    """Missing-value test per metadata column.

    Text columns are missing when they hold a sentinel, numbers when negative and the load
    date when NULL. The original audit never counts a NULL text or number as missing;
    ``corrected`` does.
    """
    rules = {}
    for name in METADATA_COLUMNS:
        c = F.col(name)
        if name in METADATA_NEGATIVE_MISSING:
            rules[name] = (c.isNull() | (c < 0)) if corrected else F.coalesce(c < 0, F.lit(False))
        elif name in METADATA_NULL_MISSING:
            rules[name] = c.isNull()
        else:
            rules[name] = is_missing_text(name, null_is_missing=corrected)
    return rules


def keyword_missing_rules(corrected: bool = False) -> dict[str, Column]:
    """Missing-value test per keyword column.

    The original treats ``doc_count`` as missing only when NULL (its test reads as
    ``(doc_count < 0) IS NULL``) and never counts NULL text or scores.
    """
    rules = {}
    for name in ("dkey", "keywords", "keywords_lc"):
        rules[name] = is_missing_text(name, null_is_missing=corrected)
    for name in ("keyword_tokens", "keyword_score"):
        c = F.col(name)
        rules[name] = (c.isNull() | (c < 0)) if corrected else F.coalesce(c < 0, F.lit(False))
    dc = F.col("doc_count")
    rules["doc_count"] = (dc.isNull() | (dc < 0)) if corrected else dc.isNull()
    rules["insert_date"] = F.col("insert_date").isNull()
    return {name: rules[name] for name in KEYWORDS_COLUMNS}


def missing_profile(df: DataFrame, rules: dict[str, Column], decimals: int = 2) -> DataFrame:
    """Percent of rows missing per column, rounded half up: one row per column.

    All columns are measured in a single aggregate over the table.
    """
    measures = [F.count(F.lit(1)).alias("__rows")] + [
        F.sum(F.when(rule, 1).otherwise(0)).alias(f"__m{i}") for i, rule in enumerate(rules.values())
    ]
    one = df.agg(*measures)
    long = one.select(
        F.col("__rows"),
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"__m{i}").alias("missing")) for i, name in enumerate(rules)])
        ).alias("m"),
    )
    return long.select(
        F.col("m.column_name").alias("column_name"),
        pct_half_up(F.col("m.missing"), F.col("__rows"), decimals).alias("pct_missing"),
    )


def metadata_missing_profile(meta: DataFrame, corrected: bool = False) -> DataFrame:
    return missing_profile(meta, metadata_missing_rules(corrected))


def keyword_missing_profile(kw: DataFrame, corrected: bool = False) -> DataFrame:
    return missing_profile(kw, keyword_missing_rules(corrected))


# ---------------------------------------------------------------------------------------
# Flags, consistency and keys


def flag_share(df: DataFrame, col: str = "multi_row_flag", decimals: int = 2) -> DataFrame:
    """Rows and percent of all rows per value of ``col`` (NULL its own group).

    The total is the sum of the group counts, so the table is scanned once; Spark reuses
    the grouped exchange for the total.
    """
    groups = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = groups.agg(F.sum("rows").alias("__total"))
    return with_total(groups, total).select(
        col, "rows", pct_half_up(F.col("rows"), F.col("__total"), decimals).alias("pct_of_total")
    )


def keyword_consistency(kw: DataFrame, corrected: bool = False) -> DataFrame:
    """Rows breaking consistency rules, and their percent of rows with a key.

    A keyed row is inconsistent when its key is not 32 characters long, or when both
    keyword columns are present and the lower-case column differs from the keyword (the
    original compares the raw keyword, so any capital counts; ``corrected`` lower-cases it).
    A non-numeric score would also count, which a decimal column cannot hold.
    """
    kwd, lc = F.col("keywords"), F.col("keywords_lc")
    target = F.lower(kwd) if corrected else kwd
    broken = (F.length("dkey") != 32) | F.coalesce(lc != target, F.lit(False))
    out = kw.agg(
        F.count(F.when(broken, F.col("dkey"))).alias("inconsistent_rows"),
        F.count("dkey").alias("__keyed"),
    )
    return out.select(
        "inconsistent_rows", pct(F.col("inconsistent_rows"), F.col("__keyed")).alias("pct_inconsistent")
    )


def key_uniqueness(df: DataFrame, key: str = "dkey") -> DataFrame:
    """Distinct non-NULL keys and their percent of rows with a key."""
    out = df.agg(F.count_distinct(key).alias("distinct_keys"), F.count(key).alias("__keyed"))
    return out.select("distinct_keys", pct(F.col("distinct_keys"), F.col("__keyed")).alias("pct_distinct"))


def approx_key_uniqueness(df: DataFrame, key: str = "dkey", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct keys, with the exact count of keyed rows.

    The sketch is merged from partial aggregates, so no key is ever shuffled.
    """
    return df.agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("est_distinct_keys"),
        F.count(key).alias("keyed_rows"),
    )


# ---------------------------------------------------------------------------------------
# Dates


def date_validity(df: DataFrame, col: str = "pub_date") -> DataFrame:
    """Rows without and with a year, and the share without (0 to 1)."""
    y = year_of(col)
    out = df.agg(
        F.count_if(y.isNull()).alias("invalid_dates"),
        F.count_if(y.isNotNull()).alias("valid_dates"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return out.select("invalid_dates", "valid_dates", share(F.col("invalid_dates"), F.col("__rows")).alias("invalid_share"))


def invalid_date_values(df: DataFrame, col: str = "pub_date") -> DataFrame:
    """Each raw date that gives no year, with the number of titled rows carrying it."""
    return (
        df.where(year_of(col).isNull())
        .groupBy(col)
        .agg(F.count("title").alias("frequency"))
    )


def date_format_counts(df: DataFrame, col: str = "pub_date", rules: str = "original") -> DataFrame:
    """Rows per date-shape label; the counts add up to the row count."""
    return df.groupBy(date_format(col, rules).alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def unrecognised_dates(df: DataFrame, k: int = 100, col: str = "pub_date") -> DataFrame:
    """The ``k`` commonest raw dates that stay ``other`` even with the catch-all rule.

    Rows are grouped by the raw date once; the label is computed per distinct date, and the
    total row count is the sum over all groups.
    """
    groups = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"), F.count("dkey").alias("frequency"))
    total = groups.agg(F.sum("__n").alias("__total"))
    other = groups.where(date_format(col, "catch_all") == F.lit("other"))
    return (
        with_total(other, total)
        .select(col, "frequency", pct_half_up(F.col("frequency"), F.col("__total"), 4).alias("pct_of_total"))
        .orderBy(F.desc("frequency"), F.asc_nulls_first(col))
        .limit(k)
    )


# ---------------------------------------------------------------------------------------
# Duplicates


def with_copy_number(df: DataFrame, keys: Sequence[str] | None = None, chunk: int = COPY_NUMBER_CHUNK) -> DataFrame:
    """Number the rows within each group of rows equal on all columns (NULLs equal).

    Rows of a group are identical, so the group is counted with a partial aggregate and its
    rows are regenerated as copies 1..n. A group larger than ``chunk`` is cut into chunks
    that are spread over tasks before the rows are generated, so one huge group of copies
    never lands in a single task.
    """
    keys = list(keys or df.columns)
    if sorted(keys) != sorted(df.columns):
        raise ValueError("copy numbers need every column in the key: rows of a group must be identical")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    chunks = counts.select(
        *keys,
        "__n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__n") - 1) / chunk).cast("long"))).alias("__chunk"),
    )
    spread = chunks.repartition(F.xxhash64(*keys, "__chunk"))
    first = F.col("__chunk") * chunk + 1
    last = F.least(F.col("__n"), (F.col("__chunk") + 1) * chunk)
    numbered = spread.select(*keys, F.explode(F.sequence(first, last)).alias("copy_number"))
    return numbered.withColumn("copy_number", F.col("copy_number").cast("int"))


def duplicate_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Surplus copies (rows minus distinct key combinations) and first copies (distinct)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("first_copies"),
    )


def keyword_duplicates(kw: DataFrame) -> DataFrame:
    return duplicate_counts(kw, KEYWORDS_COLUMNS)


def metadata_duplicates(meta: DataFrame, keys: Sequence[str] = METADATA_DUPLICATE_KEYS) -> DataFrame:
    return duplicate_counts(meta, keys).select("duplicate_rows")


# ---------------------------------------------------------------------------------------
# Identifier agreement

# A DOI resolver prefix that the same identifier may carry in one column and not another.
DOI_RESOLVER_PREFIX = r"^(https?://)?(dx\.)?doi\.org/"


def normalise_doi(col: str) -> Column:
    """A DOI without surrounding blanks, resolver prefix or case; NULL for missing values."""
    c = F.col(col)
    bare = F.lower(F.regexp_replace(F.trim(c), DOI_RESOLVER_PREFIX, ""))
    return F.when(c.isNotNull() & ~c.isin(*SENTINELS), bare)


def doi_agreement(meta: DataFrame, pairs: Sequence[tuple[str, str]] = (("doc_doi", "meta_doi"), ("doc_doi", "doi"), ("meta_doi", "doi"))) -> DataFrame:
    """Per pair of DOI columns: rows where both hold a DOI, rows equal as stored, rows equal
    after normalising, and the percent equal after normalising. One aggregate pass."""
    measures = []
    for i, (a, b) in enumerate(pairs):
        both = normalise_doi(a).isNotNull() & normalise_doi(b).isNotNull()
        measures += [
            F.count_if(both).alias(f"both{i}"),
            F.count_if(both & (F.col(a) == F.col(b))).alias(f"raw{i}"),
            F.count_if(both & (normalise_doi(a) == normalise_doi(b))).alias(f"norm{i}"),
        ]
    one = meta.agg(*measures)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("left_column"),
                    F.lit(b).alias("right_column"),
                    F.col(f"both{i}").alias("rows_with_both"),
                    F.col(f"raw{i}").alias("equal_as_stored"),
                    F.col(f"norm{i}").alias("equal_normalised"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    ).alias("p")
    return one.select(rows).select(
        "p.*", pct(F.col("p.equal_normalised"), F.col("p.rows_with_both")).alias("pct_equal_normalised")
    )


# ---------------------------------------------------------------------------------------
# ISBN shapes

# ISBN shapes, tested in this order on the stored value (NULL and sentinels are missing).
ISBN_SHAPES = [
    ("isbn13", r"^[0-9]{13}\z"),
    ("isbn13_hyphenated", r"^[0-9]+(-[0-9]+)+\z"),
    ("isbn10", r"^[0-9]{9}[0-9X]\z"),
    ("isbn10_hyphenated", r"^[0-9]+(-[0-9]+)*-[0-9X]\z"),
]


def isbn_shape(col: str = "isbn") -> Column:
    """Shape of an ISBN value: missing, a 13- or 10-digit form (plain or hyphenated), or other.

    Hyphenated forms must hold 13 (or 10) characters once the hyphens are removed.
    """
    c = F.col(col)
    digits = F.regexp_replace(c, "-", "")
    chain = F.when(c.isNull() | c.isin(*SENTINELS), F.lit("missing"))
    for label, pattern in ISBN_SHAPES:
        size = 13 if label.startswith("isbn13") else 10
        chain = chain.when(c.rlike(pattern) & (F.length(digits) == size), F.lit(label))
    return chain.otherwise(F.lit("other"))


def isbn_check_digit_ok(col: str = "isbn") -> Column:
    """Whether the check digit of a 13- or 10-character ISBN (hyphens removed) is right.

    ISBN-13: digits weighted 1, 3, 1, ... sum to a multiple of 10. ISBN-10: digits weighted
    10 down to 1 (a final X counts 10) sum to a multiple of 11. NULL for other shapes.
    """
    shape = isbn_shape(col)
    digit = f"substring(regexp_replace(`{col}`, '-', ''), i + 1, 1)"
    thirteen = F.expr(
        f"aggregate(sequence(0, 12), 0, (acc, i) -> acc + cast({digit} as int) * (CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)) % 10 = 0"
    )
    ten = F.expr(
        f"aggregate(sequence(0, 9), 0, (acc, i) -> acc + (10 - i) * "
        f"(CASE WHEN {digit} = 'X' THEN 10 ELSE cast({digit} as int) END)) % 11 = 0"
    )
    return F.when(shape.startswith("isbn13"), thirteen).when(shape.startswith("isbn10"), ten)


def isbn_shape_audit(meta: DataFrame, col: str = "isbn") -> DataFrame:
    """Rows per ISBN shape, and how many of them carry a valid check digit (NULL where the
    shape has none). One aggregate over the table, grouped by the shape label."""
    labelled = meta.select(F.col(col).alias("isbn_value")).select(
        isbn_shape("isbn_value").alias("shape"), isbn_check_digit_ok("isbn_value").alias("__ok")
    )
    return labelled.groupBy("shape").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count("__ok") > 0, F.count_if(F.col("__ok"))).alias("valid_check_digit"),
    )


def document_observation_counts(meta: DataFrame) -> DataFrame:
    """Per document key with several observations: how many there are and how many distinct
    titles, journals, authors and publication dates they carry (NULL is not a value).

    Observations of one document are meant to agree on these columns; counts above 1 show
    where they do not. Distinct counts are planned by Spark as a grouping on (key, value)
    pairs first, so a sentinel key holding many rows is de-duplicated map-side.
    """
    per_doc = meta.where(F.col("dkey").isNotNull()).groupBy("dkey").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("journal").alias("journals"),
        F.count_distinct("author").alias("authors"),
        F.count_distinct("pub_date").alias("pub_dates"),
    )
    return per_doc.where(F.col("observations") > 1)
