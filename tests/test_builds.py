"""End-to-end builds on made-up dumps: accounting, compression, part sizes, reruns, errors."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from scholarframe.plans.pipelines import build_keywords, build_metadata
from scholarframe.schemas import KEYWORDS_SCHEMA, METADATA_COLUMNS

KW_COLUMNS = "dkey, keywords, keywords_lc, keyword_tokens, keyword_score, doc_count, insert_date"


def write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def keyword_dump(rows: list[str]) -> str:
    return "\n".join(["-- made-up dump", f"COPY docs.doc_keywords_0 ({KW_COLUMNS}) FROM stdin;", *rows, "\\.", ""])


def made_up_keywords(folder: str) -> list[str]:
    rows = [f"k{i % 7}\tword {i}\tword {i}\t2\t0.{i:04d}1234567890123456789\t1\t2021-03-0{1 + i % 9}" for i in range(40)]
    rows += ["bad\tw\tw\ttwo\t0.1\t1\t2021-01-01", "bad\tw\tw\t1\t0,0731\t1\t2021-01-01", "short\tline"]
    write(folder, "doc_keywords_0.sql", keyword_dump(rows))
    return rows


def test_accepted_plus_rejected_is_every_data_line_and_reruns_agree(spark):
    dumps = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = made_up_keywords(dumps)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = build_keywords(spark, dumps, out, rows_per_file=7)
    first_rows = Counter(map(tuple, first.keywords.collect()))
    rejects = first.rejects.collect()
    assert sum(first_rows.values()) + len(rejects) == len(rows)
    assert {r["reason"] for r in rejects} == {"bad_value", "field_count"}
    again = build_keywords(spark, dumps, out, rows_per_file=7)
    assert Counter(map(tuple, again.keywords.collect())) == first_rows
    # The score keeps 18 fraction digits (further digits are rounded half up), never an integer.
    expected = Decimal("0.00011234567890123456789").quantize(Decimal("1e-18"), ROUND_HALF_UP)
    assert expected in {r["keyword_score"] for r in again.keywords.collect()}


def test_metadata_build_derives_clean_and_recent_tables(spark):
    dumps = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up metadata rows in a column order that differs from the table's.
    order = list(reversed(METADATA_COLUMNS))
    base = {c: "x" for c in METADATA_COLUMNS}
    rows = []
    for i, date in enumerate(["2020-01-01", " 2019", "1999", "2021", "\\N"]):
        values = dict(base, dkey=f"d{i}", raw_id=str(i), doc_size="10", insert_date="2021-01-04", pub_date=date, journal="J Ö", title="Title Ä")
        rows.append("\t".join(values[c] for c in order))
    text = "\n".join([f"COPY docs.doc_meta_0 ({', '.join(order)}) FROM stdin;", *rows, "\\."])
    write(dumps, "doc_meta_0.sql", text)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = build_metadata(spark, dumps, out, "2021-12-31")
    assert built.metadata.count() == 5
    assert sorted(r["year"] for r in built.meta_clean_all.collect() if r["year"] is not None) == [1999, 2020, 2021]
    recent = built.metadata_recent.collect()
    assert sorted(r["year"] for r in recent) == [2020, 2021]
    assert all(r["journal_lwr"] == "j ö" and r["journal"] == "J Ö" and r["title_lwr"] == "title ä" for r in recent)
    assert os.path.isdir(os.path.join(out, "metadata_recent", "year=2020"))


def copy_text(value) -> str:
    """How a value is written in a COPY text dump: escapes for backslash, tab, newline, CR."""
    if value is None:
        return "\\N"
    if isinstance(value, Decimal):
        value = format(value, "f")
    text = str(value) if not hasattr(value, "isoformat") else value.isoformat()
    return text.replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")


def test_keywords_round_trip_through_a_dump(spark, odd):
    table = pq.read_table(os.path.join(odd, "keywords.parquet")).to_pylist()
    dumps = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ["\t".join(copy_text(row[c]) for c in KEYWORDS_SCHEMA.fieldNames()) for row in table]
    write(dumps, "doc_keywords_0.sql", keyword_dump(lines))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = build_keywords(spark, dumps, out, rows_per_file=5000)
    assert built.rejects.count() == 0
    expected = Counter(tuple(row[c] for c in KEYWORDS_SCHEMA.fieldNames()) for row in table)
    assert Counter(map(tuple, built.keywords.collect())) == expected


def test_metadata_round_trip_through_a_dump(spark, odd):
    table = pq.read_table(os.path.join(odd, "metadata.parquet")).to_pylist()
    dumps = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ["\t".join(copy_text(row[c]) for c in METADATA_COLUMNS) for row in table]
    text = "\n".join([f"COPY docs.doc_meta_0 ({', '.join(METADATA_COLUMNS)}) FROM stdin;", *lines, "\\.", ""])
    write(dumps, "doc_meta_0.sql", text)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = build_metadata(spark, dumps, out, "2021-12-31")
    assert built.rejects.count() == 0
    expected = Counter(tuple(row[c] for c in METADATA_COLUMNS) for row in table)
    assert Counter(map(tuple, built.metadata.collect())) == expected
