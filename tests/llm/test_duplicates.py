"""Duplicate documents, lines, strings and passages against brute-force versions."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from scholarframe.llm import passage_dedup
from scholarframe.operators.components import connected
from scholarframe.llm.line_dedup import similar_lines
from scholarframe.llm.near_dedup import similar_documents
from scholarframe.llm.passage_dedup import Fenwick, chains, shared_passages
from scholarframe.llm.similar_sets import linked_groups
from scholarframe.llm.suffix_dedup import without_repeats


def components_of(links, nodes):
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        head[b] = a
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts of which many are exact or edited copies of others."""
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("abcdefghij", k=5))

    texts = [[word() for _ in range(rng.randint(30, 200))] for _ in range(25)]
    for _ in range(60):
        text = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 3, 8])):
            text[rng.randrange(len(text))] = word()
        texts.append(text)
    return [" ".join(w + "\n" * (n % 12 == 11) for n, w in enumerate(t)) for t in texts] + [None, "", "one", "one", "a b"]


def test_components_of_a_long_chain_and_a_star(spark):
    rng = random.Random(1)
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)] + [(5, 5), (None, 3)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components_of([(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)], [*range(61), *range(100, 160)])


def test_linked_groups_match_all_pairs():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 14, rng.integers(1, 12))) for _ in range(120)]
    pairs = [(i, j) for i in range(120) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    want, got = components_of(pairs, range(120)), linked_groups([s.astype(np.uint64) for s in sets], 80)
    assert len(set(zip(want.values(), got.tolist(), strict=True))) == len(set(want.values())) == len(set(got.tolist()))


def test_unlinked_sets_of_a_large_cluster_take_little_time():
    # Sets that share most members, as lines of one form do, but too few to be linked; each tenth is an equal copy.
    rng = np.random.default_rng(3)
    common = np.arange(40, dtype=np.uint64)
    sets = [np.concatenate((common, np.unique(rng.integers(100, 1 << 40, 20)).astype(np.uint64))) for _ in range(9_000)]
    began = time.process_time()
    groups = linked_groups(sets + sets[:1_000], 80)
    assert time.process_time() - began < 10
    assert len(set(groups.tolist())) == 9_000 and (groups[9_000:] == groups[:1_000]).all()


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_near_duplicates(make_docs, copies, block, monkeypatch):
    monkeypatch.setattr("scholarframe.llm.similar_sets.BLOCK_MEMBERS", block)
    rows = {r.id: r for r in similar_documents(make_docs(copies), words=2).collect()}
    sets = []
    for text in copies:
        words = (text or "").split()
        sets.append({tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert {n: r.component for n, r in rows.items()} == components_of(links, range(len(sets)))
    assert all(rows[n].n_shingles == len(s) for n, s in enumerate(sets))


def test_near_duplicate_lines(make_docs, copies):
    texts = [t for t in copies for _ in range(1)]
    lines = [(d, n, line.strip()) for d, text in enumerate(texts) for n, line in enumerate((text or "").split("\n")) if line.strip()]
    runs = [{x[2][k : k + 8] for k in range(max(1, len(x[2]) - 7))} for x in lines]
    links = [(i, j) for i in range(len(runs)) for j in range(i) if 100 * len(runs[i] & runs[j]) >= 80 * len(runs[i] | runs[j])]
    want = {lines[n][:2] for n, first in components_of(links, range(len(lines))).items() if n != first}
    assert {(r.doc, r.line_no) for r in similar_lines(make_docs(texts)).collect()} == want


def test_lines_of_texts_with_the_same_id(make_docs):
    docs = make_docs(["a line to find again\nshort", "other words\n\na line to find again!\nshort"])
    both = docs.union(docs.withColumn("text", docs.source)).union(docs)
    assert {(r.doc, r.line_no) for r in similar_lines(both).collect()} == {(1, 2), (1, 3)}


def test_repeated_strings(make_docs, copies):
    texts = [*copies, "ab" * 300, "é" * 150, "x" * 199, "x" * 200]
    raw = [(t or "").encode() for t in texts]
    often = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    rows = {r.doc_id: r for r in without_repeats(make_docs(texts)).collect()}
    for n, text in enumerate(raw):
        gone = set()
        for k in range(len(text) - 199):
            if often[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert rows[n].n_bytes == len(text)
        assert bytes(rows[n].kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert sum(s.end - s.start for s in rows[n].removed) == len(gone)


def test_fenwick_and_chains():
    tree = Fenwick(4)
    tree.put(2, (5.0, 1))
    assert tree.before(2)[1] == -1 and tree.before(3) == (5.0, 1)
    found = list(chains([(0, 100), (5, 105), (10, 3), (12, 112), (500, 200)]))
    assert found[0] == [(0, 100), (5, 105), (12, 112)] and sorted(map(len, found)) == [1, 1, 3]


def test_shared_passages(make_docs):
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]

    passage = words(60)
    fuzzy = [w if n % 15 else "edited" for n, w in enumerate(passage)]
    texts = [words(100), words(30) + passage + words(40), passage, words(7) + fuzzy + words(90), words(80) + passage[:20], None, "", "one"]
    rows = shared_passages(make_docs([t if isinstance(t, str | None) else " ".join(t) for t in texts])).collect()
    spans = defaultdict(list)
    for r in rows:
        spans[r.doc].append((r.start, r.end, r.other, r.other_start, r.other_end))
    assert spans[2] == [(0, 60, 1, 30, 90)] and set(spans) == {2, 3}
    assert spans[3][0][0] in (7, 8) and spans[3][0][1:3] == (67, 1)


def test_passages_whose_parts_also_stand_elsewhere(make_docs):
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    passage = words(60)
    half, rest = passage[:30], passage[30:]
    # Documents 2 and 5 hold all of it; others before and between them hold a half.
    texts = [half + words(50), words(50) + rest, words(20) + passage, words(9) + half, rest + words(9), passage + words(20)]
    rows = shared_passages(make_docs([" ".join(t) for t in texts])).collect()
    assert [(r.doc, r.start, r.end, r.other, r.other_start, r.other_end, r.equal) for r in rows] == [(5, 0, 60, 2, 20, 80, 60)]


@pytest.mark.parametrize("others", [3, 40])
def test_a_passage_whose_only_long_run_stands_in_many_documents(make_docs, others):
    rng = random.Random(others)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    # Beyond the common line, every fifth word of the passage is edited.
    line, rest = words(16), words(35)
    edited = [word if n % 5 else "edited" for n, word in enumerate(rest)]
    around = [words(30) + line + words(60) for _ in range(2 * others)]
    texts = [*around[:others], words(50) + line + rest + words(50), *around[others:], words(70) + line + edited + words(50)]
    rows = shared_passages(make_docs([" ".join(t) for t in texts])).collect()
    assert [(r.doc, r.start, r.end, r.other, r.other_start, r.equal) for r in rows] == [(2 * others + 1, 70, 121, others, 50, 44)]


@pytest.mark.parametrize("gap", [20, 60, 120])
def test_two_passages_with_other_text_between_them(make_docs, gap):
    rng = random.Random(gap)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    one, two = words(60), words(60)
    rows = shared_passages(make_docs([" ".join(one + words(gap) + two) for _ in range(2)])).collect()
    if gap == 20:  # together they still meet the share
        assert [(r.start, r.end, r.equal) for r in rows] == [(0, 140, 120)]
    else:
        assert sorted((r.start, r.end, r.equal) for r in rows) == [(0, 60, 60), (60 + gap, 120 + gap, 60)]


@pytest.mark.parametrize(("edits", "recall"), [(5, 0.99), (7, 0.95)])
def test_edited_passages_are_found(make_docs, edits, recall):
    rng = random.Random(edits)

    def words(n):
        return [f"w{rng.randrange(100_000)}" for _ in range(n)]

    originals = [words(50) for _ in range(400)]
    copies = [list(passage) for passage in originals]
    for copy in copies:
        for at in rng.sample(range(1, 49), edits):
            copy[at] = "edited"
    texts = [words(20) + passage + words(20) for passage in originals + copies]
    found = {(r.doc, r.other) for r in shared_passages(make_docs([" ".join(t) for t in texts])).collect()}
    assert len(found & {(400 + n, n) for n in range(400)}) >= recall * 400


def test_the_search_for_passages_leaves_no_shuffle_files(spark, make_docs, monkeypatch):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for n in range(files.size()) if (name := files.apply(n).getName()).startswith("shuffle_")}

    rng = random.Random(8)
    passages = [[f"w{rng.randrange(100_000)}" for _ in range(60)] for _ in range(20)]
    docs = make_docs([" ".join([f"w{rng.randrange(100_000)}" for _ in range(20)] + p) for p in passages * 2])
    before = shuffle_files()
    found = shared_passages(docs)
    assert not shuffle_files() - before
    rows = set(map(tuple, found.collect()))
    assert {(r[0], r[3]) for r in rows} == {(20 + n, n) for n in range(20)}
    # The seeds compared in several portions give the same passages.
    monkeypatch.setattr(passage_dedup, "PORTION_SEEDS", 100)
    assert set(map(tuple, shared_passages(docs).collect())) == rows


def test_one_row_of_each_group_is_kept(spark):
    text, other = (" ".join(f"{letter}{n}" for n in range(80)) for letter in "ab")
    rows = [(7, text), (3, text), (3, text), (None, text), (None, other), (None, other), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(map(tuple, drop_near_copies(spark, docs, "").collect()), key=str)
    assert kept == sorted([(3, text), (None, other), (5, None), (6, "")], key=str)


def test_empty_tables(make_docs):
    none = make_docs(["x"]).where("doc_id < 0")
    assert similar_documents(none).count() == similar_lines(none).count() == without_repeats(none).count() == shared_passages(none).count() == 0
