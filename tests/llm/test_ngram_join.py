"""The n-gram join against a comparison of all pairs. All texts are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scholarframe.llm import ngram_join


def shingle_set(text, words):
    found = (text or "").encode().lower().replace(b"\x0b", b" ").split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components(sets, percent):
    least = list(range(len(sets)))

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            least[high] = low
    return [root(n) for n in range(len(sets))]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (1, 60)])
def test_equals_comparison_of_all_pairs(spark, make_docs, odd_texts, words, percent):
    rng = random.Random(11)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = [text for text in odd_texts if text is None or text.isascii() and "\x1c" not in text]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([5, 9, 60, 120, 400]))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 80)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    found = ngram_join.similar_ngram_documents(make_docs(texts), words, percent).collect()
    sets = [shingle_set(text, words) for text in texts]
    expected = components(sets, percent)
    assert len(set(expected)) < len(texts) - 20
    assert {tuple(row) for row in found} == {(n, len(own), expected[n]) for n, own in enumerate(sets)}


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_sets_share_a_key(percent):
    rng = random.Random(percent)
    members = [rng.getrandbits(64) for _ in range(500)]
    sets = []
    for _ in range(60):
        base = set(rng.sample(members, rng.choice([3, 20, 31, 32, 33, 100, 300])))
        for _ in range(6):
            gone = rng.sample(sorted(base), rng.randint(0, len(base) * (100 - percent) // 150))
            sets.append(base - set(gone) | {rng.getrandbits(64) for _ in range(rng.randint(0, len(gone)))})
    docs = Counter(member for own in sets for member in own)
    keys = []
    for own in sets:
        shared = np.array([m for m in own if docs[m] > 1], np.uint64)
        keys.append(set(ngram_join.prefix_keys(len(own), np.array([docs[int(m)] for m in shared]), shared, percent).tolist()))
    similar = 0
    for a, b in combinations(range(len(sets)), 2):
        # Equal sets are merged before keys are made.
        if sets[a] != sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            similar += 1
            assert keys[a] & keys[b]
    assert similar > 100


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{n}" for n in range(50))
    rows = [(7, text), (7, text + " more"), (3, text), (None, text), (4, None)]
    found = ngram_join.similar_ngram_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(row) for row in found if row["id"] is not None) == [(3, 46, 3), (4, 0, 4), (7, 46, 3), (7, 47, 7)]
    assert [tuple(row) for row in found if row["id"] is None] == [(None, 46, None)]


def test_empty_table(spark, make_docs):
    assert ngram_join.similar_ngram_documents(make_docs(["one"]).where("false")).collect() == []
