"""Ranked search against scores counted in plain Python. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from scholarframe.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {n: n + 32 for n in range(65, 91)}


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def brute_force(texts, queries, k):
    docs = {n: Counter(terms(text)) for n, text in enumerate(texts) if terms(text)}
    n_docs, all_words = len(docs), sum(sum(d.values()) for d in docs.values())
    df = Counter(term for d in docs.values() for term in d)
    out = set()
    for query, text in queries:
        scored = []
        for doc, counts in docs.items():
            m = 75 + 25 * sum(counts.values()) * n_docs // all_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text)
                if counts[t]
            )
            scored += [(-score, doc)] if score else []
        out |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def queries():
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma", "the", "of", "ein", "中文", "É", "12", "absent"]
    made_up = [(f"q{n}", " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for n in range(30)]
    return [*made_up, ("missing", None), ("blank", " !"), ("absent", "absent"), (None, "omega delta")]


@pytest.mark.parametrize("block_terms", [16_384, 80])
def test_equals_brute_force(spark, make_docs, odd_texts, queries, block_terms, monkeypatch):
    monkeypatch.setattr(ranked_search, "INDEX_DOCS", 40)
    rng = random.Random(2)
    words = ["alpha", "BETA", "gamma", "the", "the", "of", "ein", "x1", "omega"]
    texts = [*odd_texts, *(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(300)), *["alpha of"] * 30]
    asked = spark.createDataFrame([(*query, 1) for query in queries], "item_id string, text string, doc_id long")
    found = ranked_search.ranked_search(make_docs(texts), asked, k=7, block_terms=block_terms, block_docs=5).collect()
    expected = brute_force(texts, queries, 7)
    assert len(found) == len(expected) > 150
    assert {tuple(row) for row in found} == expected


def test_blocks_are_skipped_only_below_the_best(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(3)
    weights = (rng.integers(1, 1000, (500, 12)) * (rng.random((500, 12)) < 0.3)).astype(np.int32)
    queries = ranked_search.Queries([([0, 3, 5], [9, 4, 1])], 12)
    postings = ranked_search.Postings(np.arange(500), weights, queries.beside, 4)
    best, offered = ranked_search.Best(5), []
    offer = best.offer
    monkeypatch.setattr(best, "offer", lambda scores, ids: (offered.extend(ids), offer(scores, ids)))
    postings.search(queries, 0, best)
    scores = weights[:, [0, 3, 5]] @ np.array([9, 4, 1])
    assert best.ids.tolist() == np.lexsort((np.arange(500), -scores))[:5].tolist()
    assert len(offered) == len(set(offered)) < (scores > 0).sum()


def test_empty_tables(spark, make_docs, queries):
    asked = spark.createDataFrame(queries, "item_id string, text string")
    assert ranked_search.ranked_search(make_docs(["alpha"]).where("false"), asked).collect() == []
    assert ranked_search.ranked_search(make_docs([None, ""]), asked).collect() == []
    assert ranked_search.ranked_search(make_docs(["alpha"]), asked.where("false")).collect() == []
