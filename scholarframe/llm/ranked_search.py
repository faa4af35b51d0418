"""Ranked search for many queries at once, over posting lists in blocks of similar documents.

Each task indexes the documents it reads: the posting list of every query term is clustered by the
similarity of its documents, and each cluster keeps the highest weight of every other term,
coordinate by coordinate. No document of a block can score higher for a query than this summary,
so a block is skipped only when its summary cannot reach the query's best documents so far. The
best documents of all tasks are then ranked together: no posting list is gathered in one place.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarframe.llm.rows import map_rows, matching_words, worker_cache
from scholarframe.session import stage

# Terms of queries handled at once (with INDEX_DOCS, some hundred MB in a worker at most). More
# queries take one more pass over the documents for each block of this size.
BLOCK_TERMS = 16_384
# Documents indexed at once, and documents in a block of a posting list on average.
INDEX_DOCS, BLOCK_DOCS = 2048, 32
# Coordinates of the projection that the similarity of documents is judged by.
SKETCH = 32


def query_blocks(queries: DataFrame, id_col: str, text_col: str, max_terms: int) -> Iterator[list[tuple[str, Counter]]]:
    """Queries and the counts of their terms, streamed through the driver in blocks of a bounded size."""
    block: list[tuple[str, Counter]] = []
    size = 0
    texts = queries.groupBy(F.col(id_col).alias("id")).agg(F.array_join(F.sort_array(F.collect_set(text_col)), " "))
    for query, text in texts.toLocalIterator():
        terms = Counter(matching_words(text))
        if block and size + len(terms) > max_terms:
            yield block
            block, size = [], 0
        block.append((query, terms))
        size += len(terms)
    if size:
        yield block


class Queries:
    """A block of queries as term numbers with their factors, the rarest terms first.

    ``beside`` lists, for each term, all terms of the queries that hold it; ``places`` says where in
    such a list the terms of a query stand.
    """

    def __init__(self, queries: list[tuple[list[int], list[int]]], n_terms: int):
        self.terms = [np.array(terms, int) for terms, _ in queries]
        self.factors = [np.array(factors, np.float64) for _, factors in queries]
        beside: list[set[int]] = [set() for _ in range(n_terms)]
        for terms, _ in queries:
            for term in terms:
                beside[term].update(terms)
        self.beside = [np.array(sorted(terms), int) for terms in beside]
        self.places = [[np.searchsorted(self.beside[term], terms) for term in terms] for terms in self.terms]


class Postings:
    """Some documents as rows of term weights, and the posting lists of all terms in blocks."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, beside: list[np.ndarray], block_docs: int):
        self.ids, self.weights = ids, weights
        towards = np.random.default_rng(1).standard_normal((weights.shape[1], SKETCH), np.float32)
        sketch = weights.astype(np.float32) @ towards
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1), 1)[:, None]
        term_of, doc_of = np.nonzero(weights.T)
        ends = np.searchsorted(term_of, np.arange(weights.shape[1] + 1))
        self.lists = []
        for term, columns in enumerate(beside):
            docs = doc_of[ends[term] : ends[term + 1]]
            nearest = (sketch[docs] @ sketch[docs[::block_docs]].T).argmax(axis=1) if len(docs) > block_docs else np.zeros(len(docs), int)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
            highest = np.maximum.reduceat(weights[np.ix_(docs, columns)], starts) if len(docs) else np.zeros((0, len(columns)))
            self.lists.append((docs, np.diff(starts, append=len(docs)), highest))

    def search(self, queries: Queries, n: int, best: Best) -> None:
        """Offer all documents that can be among the best of query ``n``."""
        terms, factors = queries.terms[n], queries.factors[n]
        seen = np.zeros(len(self.ids), bool)
        for term, places in zip(terms, queries.places[n], strict=True):
            docs, sizes, highest = self.lists[term]
            reachable = highest[:, places] @ factors >= best.least
            found = docs[np.repeat(reachable, sizes)]
            found = found[~seen[found]]
            if len(found):
                seen[found] = True
                best.offer(self.weights[np.ix_(found, terms)] @ factors, self.ids[found])


class Best:
    """The ``k`` documents with the highest scores above 0; among equal scores, the smallest ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1.0
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = self.scores[-1]


def term_weights(n_words: int, counts: np.ndarray, n_docs: int, all_words: int) -> np.ndarray:
    """How much each term counts in a document: more with each occurrence, but ever less so, and less in long texts."""
    length = 75 + 25 * n_words * n_docs // all_words
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    block_terms: int = BLOCK_TERMS,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best documents of each query.

    Scores are whole numbers in the manner of BM25 (saturation 1.2, length share 0.25): the same on
    every machine. Equal scores are ranked by id. Terms are runs of digits, letters and characters
    beyond ASCII, with A-Z lower-cased; a term that a query repeats counts as often. Documents
    without terms, and missing texts, are never found, nor are rows without an id. Texts that share
    a query id are one query. Queries without terms, or whose terms occur nowhere, have no result
    rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    none = queries.select(F.col(query_col).alias("query")).where("false")
    result = none.selectExpr("query", "0 AS rank", "0L AS id", "0L AS score")
    for block in query_blocks(queries, query_col, query_text_col, block_terms):
        numbers = {term: n for n, term in enumerate(sorted({term for _, terms in block for term in terms}))}
        shared = spark.sparkContext.broadcast(numbers)

        def count(rows: Iterator[tuple], shared=shared) -> Iterator[tuple]:
            known = shared.value
            for doc, text in rows:
                words = matching_words(text)
                found = Counter(number for word in words if (number := known.get(word)) is not None)
                yield doc, len(words), list(found), list(found.values())

        counted = stage(map_rows(texts, count, "id long, n long, terms array<int>, counts array<long>"), "query-terms")
        n_docs, all_words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        rarity = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in frequency.items()}
        wanted = []
        for _, terms in block:
            known = sorted(((rarity.get(numbers[term], 0), times, numbers[term]) for term, times in terms.items()), reverse=True)
            known = [part for part in known if part[0]]
            wanted.append(([term for *_, term in known], [weight * times for weight, times, _ in known]))
        plan = spark.sparkContext.broadcast((wanted, len(numbers), [query for query, _ in block]))

        def search(rows: Iterator[tuple], plan=plan, name=f"queries_{plan._jbroadcast.id()}", n_docs=n_docs, all_words=all_words) -> Iterator[tuple]:
            wanted, n_terms, names = plan.value
            prepared = worker_cache(name, lambda: Queries(wanted, n_terms))
            best = [Best(k) for _ in names]
            while part := list(itertools.islice(rows, INDEX_DOCS)):
                weights = np.zeros((len(part), n_terms), np.int32)
                for at, (_, n, terms, counts) in enumerate(part):
                    weights[at, terms] = term_weights(n, np.array(counts, np.int64), n_docs, all_words)
                postings = Postings(np.array([row[0] for row in part]), weights, prepared.beside, block_docs)
                for n, own in enumerate(best):
                    postings.search(prepared, n, own)
            for query, own in zip(names, best, strict=True):
                for score, doc in zip(own.scores.tolist(), own.ids.tolist(), strict=True):
                    yield query, doc, int(score)

        query_type = queries.schema[query_col].dataType.simpleString()
        found = map_rows(counted.where("size(terms) > 0"), search, f"query {query_type}, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.unionByName(stage(ranked.select("query", "rank", "id", "score"), "ranked"))
    return result
