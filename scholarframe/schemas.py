"""Table schemas, missing-value sentinels and the column sets the jobs work on.

Every column is nullable. Publication dates are free text, so they stay strings; the
derived ``year`` is computed from them (see :mod:`scholarframe.functions.dates`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# One observation of a document: 21 columns in their stored order.
METADATA_SCHEMA = StructType(
    [
        StructField("dkey", StringType()),
        StructField("raw_id", LongType()),
        StructField("meta_key", StringType()),
        StructField("doc_doi", StringType()),
        StructField("meta_doi", StringType()),
        StructField("doi", StringType()),
        StructField("doi_flag", StringType()),
        StructField("isbn", StringType()),
        StructField("journal", StringType()),
        StructField("doc_title", StringType()),
        StructField("meta_title", StringType()),
        StructField("title", StringType()),
        StructField("doc_pub_date", StringType()),
        StructField("meta_pub_date", StringType()),
        StructField("pub_date", StringType()),
        StructField("author", StringType()),
        StructField("doc_author", StringType()),
        StructField("meta_author", StringType()),
        StructField("doc_size", LongType()),
        StructField("insert_date", DateType()),
        StructField("multi_row_flag", StringType()),
    ]
)

# One keyword of a document. The score keeps its fraction at 18 places.
KEYWORDS_SCHEMA = StructType(
    [
        StructField("dkey", StringType()),
        StructField("keywords", StringType()),
        StructField("keywords_lc", StringType()),
        StructField("keyword_tokens", IntegerType()),
        StructField("keyword_score", DecimalType(38, 18)),
        StructField("doc_count", IntegerType()),
        StructField("insert_date", DateType()),
    ]
)

METADATA_COLUMNS = [f.name for f in METADATA_SCHEMA.fields]
KEYWORDS_COLUMNS = [f.name for f in KEYWORDS_SCHEMA.fields]

# In-band markers the corpus uses for a missing text value (exact, case-sensitive).
SENTINELS = ["N/A", "", "blank", "-1"]

# Metadata columns whose missing marker is a negative number, and the one tested for NULL.
METADATA_NEGATIVE_MISSING = ["raw_id", "doc_size"]
METADATA_NULL_MISSING = ["insert_date"]

# Columns that identify an observation when counting duplicate metadata rows.
METADATA_DUPLICATE_KEYS = [
    "dkey",
    "doi",
    "journal",
    "title",
    "doc_pub_date",
    "meta_pub_date",
    "doc_author",
    "meta_author",
    "doc_size",
    "insert_date",
    "multi_row_flag",
    "author",
    "pub_date",
]

# The narrowed table every descriptive statistic starts from, and the distinct key of
# the recent table.
CLEAN_COLUMNS = ["dkey", "title", "doi", "author", "journal", "pub_date"]
RECENT_COLUMNS = ["dkey", "title", "doi", "author", "pub_date", "journal", "year"]
LOWERCASE_COLUMNS = {"title_lwr": "title", "author_lwr": "author", "journal_lwr": "journal"}

# Author strings that are placeholders rather than names (LIKE patterns, case-sensitive).
PLACEHOLDER_AUTHOR_PATTERNS = ["", "%blank%", "%...%", "%&NA%", "%,%"]

# Text columns whose character encoding the quality audit labels.
ENCODING_COLUMNS = ["title", "author", "journal"]

# The typed columns of each dump target, used to reject lines whose values do not parse.
TYPED_SCHEMAS = {"metadata": METADATA_SCHEMA, "keywords": KEYWORDS_SCHEMA}
