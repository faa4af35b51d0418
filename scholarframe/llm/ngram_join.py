"""Exact Jaccard join of documents on their word n-grams, by token-combination prefixes.

Two sets can only be similar if few members of one are missing in the other. With all members in
one order, the rarest first, similar sets therefore share some of the first members of each: their
prefixes. A rare member is a key by itself. A frequent one says little, so frequent members are
keys in pairs: they are dealt into small classes, and the prefix is extended until so many
members are in it that two similar sets must share a rare member or two members of one class.

Members that stand in one document only can match nothing. A document with more of them than may
be missing is done before any prefix is made, which one member in ``SAMPLE`` usually shows.
Sets that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarframe.llm.near_dedup import shingles
from scholarframe.llm.rows import map_rows
from scholarframe.llm.similar_sets import U64, candidate_clusters, confirmed_groups, digest, mixed
from scholarframe.session import stage

#: One member in so many is counted over all documents.
SAMPLE = 4
#: Members that stand in more documents are frequent.
RARE_DOCS = 4
#: Sets below this size use single members only; above it, a class gets so many members of a set on average.
SMALL_SET, CLASS_MEMBERS = 32, 24

#: Ids that are sent to every task (about 100 MB); more are joined by shuffling the rows.
MAX_BROADCAST_IDS = 4_000_000


def joined_by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with a written table of ids, without moving the rows if the ids are few enough."""
    return rows.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "id", how)


def spare(n: int | Column, percent: int) -> int | Column:
    """How many members of a set of ``n`` a similar set may lack."""
    missing = (100 - percent) * n / 100
    return F.floor(missing) if isinstance(n, Column) else (100 - percent) * n // 100


def prefix_keys(n: int, docs: np.ndarray, members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of ``n`` members; similar sets share one.

    ``members`` are those that stand in several sets, ``docs`` in how many each.
    """
    missing = spare(n, percent) - (n - len(members))
    if missing < 0:
        return np.empty(0, U64)
    order = np.lexsort((members, docs))
    members, frequent = members[order], docs[order] > RARE_DOCS
    keys = []
    # Similar sets meet at the level of the larger one.
    for level in range(n.bit_length(), (100 * n // percent).bit_length() + 1):
        classes = max(1, 2**level // CLASS_MEMBERS)
        paired = frequent & (2**level > SMALL_SET)
        own_class = np.where(paired, (members >> U64(20)) % U64(classes), U64(0)).astype(np.int64)
        # The first member of a class makes no pair yet.
        counts = ~paired
        pairs_at = np.flatnonzero(paired)
        first = pairs_at[np.unique(own_class[pairs_at], return_index=True)[1]]
        counts[pairs_at] = True
        counts[first] = False
        end = int(np.searchsorted(np.cumsum(counts), missing + 1)) + 1
        prefix, single = members[:end], ~paired[:end]
        salt = mixed(np.array([level], U64))
        keys.append(mixed(prefix[single] + salt))
        by_class = np.flatnonzero(~single)[np.argsort(own_class[:end][~single], kind="stable")]
        for step in range(1, len(by_class)):
            a, b = by_class[:-step], by_class[step:]
            same = own_class[a] == own_class[b]
            if not same.any():
                break
            keys.append(mixed(mixed(prefix[a[same]] + salt) + prefix[b[same]]))
    return np.unique(np.concatenate(keys))


def similar_ngram_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every document row.

    Documents are linked when their sets of ``words``-word shingles share ``percent`` of their
    union; every such link is found. The component is the smallest id reachable over links. A text
    with fewer words is one shingle; a text without words, or a missing one, is linked with nothing.
    Ids are whole numbers. Of different texts under one id, the one with the smallest set is
    compared; the others are linked only with equal sets. A row without an id stays alone with a
    missing component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text in rows:
            members = shingles(text, words)
            yield doc, len(members), digest(members), members[members % U64(SAMPLE) == 0].view(np.int64).tolist()

    described = stage(map_rows(texts, describe, "id long, n long, digest binary, sample array<long>"), "ngram-sets")
    known = described.where("id IS NOT NULL AND n > 0")
    # Equal sets are one from here on, and every id has one set.
    own = known.groupBy("id").agg(F.min(F.struct("n", "digest")).alias("own")).select("id", "own.*")
    first = stage(own.groupBy("n", "digest").agg(F.min("id").alias("id")), "distinct-sets")
    copies = stage(known.select("id").join(first, "id", "left_anti").distinct(), "copied-sets")
    sampled = joined_by_id(known, copies, "left_anti").select("id", F.explode("sample").alias("member"))
    alone = sampled.groupBy("member").agg(F.min("id").alias("id"), F.count("*").alias("docs")).where("docs = 1")
    alone = alone.groupBy("id").agg(F.count("*").alias("alone"))
    open_sets = first.join(alone, "id", "left").where(F.coalesce("alone", F.lit(0)) <= spare(F.col("n"), percent))
    open_sets = stage(open_sets.select("id", "n", "digest"), "open-sets")

    def list_members(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text, known_digest in rows:
            if digest(members := shingles(text, words)) == known_digest:
                yield doc, text, members.view(np.int64).tolist()

    open_texts = joined_by_id(texts, open_sets.select("id", "digest"), "inner")
    open_texts = stage(map_rows(open_texts, list_members, "id long, text string, members array<long>", 64), "open-texts")
    members = open_texts.select("id", F.explode("members").alias("member"))
    shared = members.groupBy("member").agg(F.count("*").alias("docs")).where("docs > 1")
    ranked = members.join(shared, "member").groupBy("id").agg(
        F.collect_list(F.struct(F.col("docs"), F.col("member"))).alias("shared")
    )
    ranked = ranked.join(open_sets, "id").select("id", "n", "shared.docs", "shared.member")

    def list_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, n, in_docs, found in rows:
            keys = prefix_keys(n, np.array(in_docs, np.int64), np.array(found, np.int64).view(U64), percent)
            yield from ((doc, key) for key in keys.view(np.int64).tolist())

    keyed = stage(map_rows(ranked, list_keys, "id long, key long", 4096), "prefix-keys")
    clusters = candidate_clusters(keyed).join(open_sets.select(F.col("id").alias("node"), "n"), "node")
    linked = confirmed_groups(clusters, open_texts.select("id", "text"), lambda text: shingles(text, words), percent)
    groups = first.join(linked, F.col("id") == F.col("node"), "left")
    groups = groups.select("n", "digest", F.coalesce("component", "id").alias("component"))
    return described.join(groups, ["n", "digest"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )
