"""The maintained recent table: any order of arrival, number of runs or restart gives the same rows."""

import glob
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from scholarframe.schemas import METADATA_COLUMNS
from scholarframe.streaming import recent

AS_OF = "2021-12-31"


def made_up_dumps():
    """Metadata dumps that share observations, with a bad line in each; the last has no COPY block."""
    rng = random.Random(4)
    dumps = {}
    for n in range(5):
        rows = []
        for _ in range(30):
            values = dict.fromkeys(METADATA_COLUMNS, "x") | {"raw_id": "1", "doc_size": "\\N", "insert_date": "2021-01-04"}
            values |= {"dkey": f"d{rng.randrange(12)}", "journal": rng.choice(["\\N", "J"]), "pub_date": rng.choice(["1999", "2001-02", "2015", "\\N"])}
            rows.append("\t".join(values.values()))
        dumps[f"meta_{n}.sql"] = "\n".join([f"COPY any.name_{n} ({', '.join(METADATA_COLUMNS)}) FROM stdin;", *rows, "short", "\\.", ""])
    return dumps | {"schema.sql": "CREATE TABLE any.name ();\n"}


def run(spark, waves, stop=None):
    """Land the dumps wave by wave, updating after each; ``stop`` is called before each update."""
    landing, out, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    dumps = made_up_dumps()
    for n, wave in enumerate(waves):
        for name in wave:
            with open(os.path.join(landing, name), "w") as file:
                file.write(dumps[name])
        if stop:
            stop(n, lambda: recent.maintain_recent_metadata(spark, landing, out, checkpoint, AS_OF))
        recent.maintain_recent_metadata(spark, landing, out, checkpoint, AS_OF, max_files_per_trigger=2)
    tables = (recent.read_recent, recent.read_metadata_rows, recent.read_rejects)
    return out, [Counter(map(tuple, read(spark, out).collect())) for read in tables]


def test_order_runs_and_restarts_do_not_matter(spark, monkeypatch):
    names = sorted(made_up_dumps())
    _, expected = run(spark, [names])
    assert max(expected[0].values()) == 1 and {row[-1] for row in expected[0]} == {2001, 2015}
    assert sum(expected[1].values()) == 150 and sum(expected[2].values()) == 6

    def stopped_before_its_last_table(n, update):
        if n == 1:
            with monkeypatch.context() as patch:
                # The folder of the recent table cannot be named, so the batch fails after two tables.
                folder = recent._folder
                patch.setattr(recent, "_folder", lambda out, table: 1 / 0 if table == "metadata_recent" else folder(out, table))
                patch.setattr(recent, "new_observations", lambda spark, rows, *_: recent.recent_metadata(rows, AS_OF))
                with pytest.raises((StreamingQueryException, ZeroDivisionError)):
                    update()

    _, found = run(spark, [names[3:], names[1:3], names[:1]], stopped_before_its_last_table)
    assert found == expected


def test_a_run_writes_only_years_with_new_observations(spark):
    out, _ = run(spark, [["meta_0.sql"], ["meta_0.sql", "schema.sql"]])
    folders = sorted(path[len(out) + 1 :] for path in glob.glob(f"{out}/metadata_recent/batch_id=*/year=*"))
    assert folders == ["metadata_recent/batch_id=0/year=2001", "metadata_recent/batch_id=0/year=2015"]
