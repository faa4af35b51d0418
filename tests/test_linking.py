"""Jobs that link rows: against DuckDB over the tables, and against plain Python for hot and long groups."""

from itertools import combinations

import pytest

from oracle import assert_same_rows
from scholarframe.operators import linking
from scholarframe.plans import linking_jobs as jobs
from scholarframe.schemas import METADATA_SCHEMA
from scholarframe.sources.tables import lookup

CASES = [
    (jobs.consolidate_publications, jobs.CONSOLIDATE_PUBLICATIONS_SQL),
    (jobs.coauthor_network, jobs.COAUTHOR_NETWORK_SQL),
    (jobs.keyword_trends, jobs.KEYWORD_TRENDS_SQL),
    (jobs.keyword_document_index, jobs.KEYWORD_DOCUMENT_INDEX_SQL),
    (jobs.slice_arrival_report, jobs.SLICE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), sql, folder)


def metadata(spark, rows):
    """Metadata rows of the given columns; the others are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in METADATA_SCHEMA.names) for row in rows], METADATA_SCHEMA)


def key(n):
    return f"{n:032X}"


def test_long_chains_and_a_hot_doi_become_one_publication_each(spark):
    chain = [{"dkey": key(n), "doi": f" https://doi.org/10.1/A{n + d}", "title": "b"} for n in range(1, 40) for d in (0, 1)]
    hot = [{"dkey": key(1000 + n), "doi": "10.2/x", "title": "t" if n % 3 else "N/A", "journal": f"j{n % 2}"} for n in range(300)]
    alone = [{"dkey": "N/A", "doi": "10.3/y"}, {"dkey": "n/a", "doi": None}, {"dkey": key(5000), "doi": "-1"}]
    found = linking.consolidate_publications(metadata(spark, chain + hot + alone)).collect()
    assert len(found) == 4
    assert {tuple(row) for row in found} == {
        (key(1).lower(), 78, "b", None, None, None),
        (key(1000).lower(), 300, "t", None, "j0", None),
        (key(5000).lower(), 1, None, None, None, None),
        ("10.3/y", 1, None, None, None, None),
    }


def test_every_pair_of_a_long_author_list_counts_once_per_document(spark):
    names = [f"Author {n}" for n in range(250)]
    rows = [{"dkey": "a", "author": " ; ".join(names)}, {"dkey": "a", "author": ";".join(reversed(names)) + ";;" + names[3]}]
    rows.append({"dkey": "b", "author": "Author 7;Author 3"})
    found = linking.coauthor_pairs(metadata(spark, rows), piece=40).collect()
    expected = {pair: 1 for pair in combinations(sorted(names), 2)}
    expected["Author 3", "Author 7"] = 2
    assert len(found) == len(expected)
    assert {(row["author_a"], row["author_b"]): row["documents"] for row in found} == expected


def test_one_keyword_is_found_in_the_index(spark, sf001, scratch_dir):
    from scholarframe.sources.tables import write_keyed

    index = jobs.keyword_document_index(spark, sf001)
    word = index.groupBy("keyword").count().orderBy("count", ascending=False).first()
    path = f"{scratch_dir}/keyword-index"
    write_keyed(index, path, key="keyword", rows_per_file=1000)
    assert lookup(spark, path, [word["keyword"]], key="keyword").count() == word["count"]
