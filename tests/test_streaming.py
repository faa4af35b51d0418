"""Streaming ingestion and the streamed profile on made-up landing folders."""

from __future__ import annotations

import os
import tempfile

from scholarframe.streaming.ingest import ingest_new_slices, read_ingested
from scholarframe.streaming.profile import stream_keyword_missing_profile

COLUMNS = "dkey, keywords, keywords_lc, keyword_tokens, keyword_score, doc_count, insert_date"


def dump(lines: list[str]) -> str:
    return "\n".join(["-- made-up dump", f"COPY docs.doc_keywords_0 ({COLUMNS}) FROM stdin;", *lines, "\\.", ""])


def land(folder: str, name: str, text: str) -> None:
    # Written under a hidden name, then renamed into view, as a delivery would.
    hidden = os.path.join(folder, f".{name}.incoming")
    with open(hidden, "w") as f:
        f.write(text)
    os.rename(hidden, os.path.join(folder, name))


def test_each_line_once_across_reruns_and_late_files(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    row = "k{i}\tw{i}\tw{i}\t1\t0.5\t1\t2021-01-01"
    targets = spark.createDataFrame([("a.sql", "keywords"), ("b.sql", "keywords"), ("c.sql", "keywords")], "file_name string, target string")
    land(landing, "a.sql", dump([row.format(i=i) for i in range(3)]))
    land(landing, "b.sql", dump([row.format(i=i) for i in range(3, 5)] + ["too\tfew"]))
    ingest_new_slices(spark, landing, out, checkpoint, targets, max_files_per_trigger=1)
    ingest_new_slices(spark, landing, out, checkpoint, targets)
    land(landing, "c.sql", dump([row.format(i=9)]))
    ingest_new_slices(spark, landing, out, checkpoint, targets)
    got = sorted((r["file_name"], r["line_no"], r["target"], r["fields"][0]) for r in read_ingested(spark, out).collect())
    assert got == [
        ("a.sql", 3, "keywords", "k0"),
        ("a.sql", 4, "keywords", "k1"),
        ("a.sql", 5, "keywords", "k2"),
        ("b.sql", 3, "keywords", "k3"),
        ("b.sql", 4, "keywords", "k4"),
        ("c.sql", 3, "keywords", "k9"),
    ]


def test_profile_of_an_empty_stream_is_null(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    profile = stream_keyword_missing_profile(spark, landing, os.path.join(base, "snap"), os.path.join(base, "ck"))
    rows = profile.collect()
    assert len(rows) == 7 and all(r["pct_missing"] is None for r in rows)


def test_old_files_and_other_names_are_taken(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    row = "k{i}\tw\tw\t1\t0.5\t1\t2021-01-01"
    land(landing, "a.sql", dump([row.format(i=1)]))
    ingest_new_slices(spark, landing, out, checkpoint)
    land(landing, "late.dump", dump([row.format(i=2)]))
    month_ago = os.path.getmtime(os.path.join(landing, "a.sql")) - 30 * 86_400
    os.utime(os.path.join(landing, "late.dump"), (month_ago, month_ago))
    ingest_new_slices(spark, landing, out, checkpoint)
    assert {r["fields"][0] for r in read_ingested(spark, out).collect()} == {"k1", "k2"}
