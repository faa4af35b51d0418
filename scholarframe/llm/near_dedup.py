"""Near-duplicate documents by MinHash with tensored banding.

A table key is a pair of half keys, one from each of two small collections. With ``HALVES``
half keys in each collection there are HALVES**2 tables, while only 2 * HALVES * HALF_ROWS
minhashes are computed. With the defaults, documents of similarity 0.8 share a table with a
probability of 0.998. Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarframe.llm.rows import map_rows
from scholarframe.llm.similar_sets import U64, digest, mixed, prefix_hashes, range_hashes, similar_groups
from scholarframe.session import stage

HALVES = 10
HALF_ROWS = 3

#: Lower-cases A-Z and makes all ASCII white space a blank.
LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of a text; words are parted by ASCII white space, A-Z lower-cased."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], raw != 32, [False])).view(np.int8)))
    if not len(edges):
        return np.empty(0, U64)
    return range_hashes(prefix_hashes(raw), edges[::2], edges[1::2])


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; fewer words are one shingle."""
    tokens = word_hashes(text)
    if not len(tokens):
        return tokens
    size = min(words, len(tokens))
    starts = np.arange(len(tokens) - size + 1)
    return np.unique(range_hashes(prefix_hashes(tokens), starts, starts + size) + U64(size))


def multipliers(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=U64)) | U64(1)


def minhashes(members: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The minimum over the members for each factor."""
    out = np.full(len(factors), ~U64(0))
    for start in range(0, len(members), 4096):
        part = members[start : start + 4096]
        np.minimum(out, (factors[:, None] * part[None, :]).min(axis=1), out=out)
    return out


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every document row.

    Documents are linked when their sets of ``words``-word shingles share ``percent`` of their
    union; the component is the smallest id reachable over links. A text with fewer words is
    one shingle; a text without words, or a missing one, is linked with nothing. Ids are whole
    numbers; rows that repeat an id are one document, and a row without an id stays alone with
    a missing component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    factors = multipliers(2 * HALVES * HALF_ROWS)

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            members = shingles(text, words)
            lowest = minhashes(members, factors).reshape(-1, HALF_ROWS)
            ends = np.full(len(lowest), HALF_ROWS)
            weights = multipliers(HALF_ROWS)
            halves = mixed((mixed(lowest) * weights).sum(axis=1, dtype=U64) + ends.astype(U64)).view(np.int64).tolist()
            yield doc_id, len(members), digest(members), halves[:HALVES], halves[HALVES:]

    schema = "id long, n long, digest binary, a array<long>, b array<long>"
    prints = stage(map_rows(texts, task, schema), "fingerprints")
    keys = F.flatten(F.transform("a", lambda x, i: F.transform("b", lambda y, j: F.xxhash64(i, j, x, y))))
    known = prints.where("id IS NOT NULL")
    groups = similar_groups(known, keys, texts, lambda text: shingles(text, words), percent)
    groups = groups.groupBy(F.col("id").alias("i")).agg(F.min("component").alias("component"))
    return prints.join(groups, F.col("id") == F.col("i"), "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
